"""Rare words have counts of their own, however many different words there are."""

import numpy as np
import pytest

from rulelake.llm.language_model import score_documents


def test_rare_words_with_equal_endings_are_told_apart(spark):
    common = " ".join(f"w{k} w{k}" for k in range(50_000))
    rows = [(1, common), (2, "parting"), (3, "starting")]
    found = {r.doc_id: r.log_score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == found[3] == pytest.approx(np.log(0.4 / 100_002))
