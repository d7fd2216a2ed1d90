"""Intermediate tables and their shuffles are deleted once nothing reads them."""

import os

from rulelake.llm.components import connected_components
from rulelake.llm.storage import discard, saved
from rulelake.session import checkpoint_root


def folders(spark, name: str) -> set[str]:
    path = f"{checkpoint_root(spark)}/rulelake/{name}".removeprefix("file:")
    return set(os.listdir(path)) if os.path.exists(path) else set()


def test_discarded_tables_leave_no_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, found = spark.conf.get(setting), folders(spark, "storage-test")
    first, second = (saved(spark.range(10).repartition(2), "storage-test") for _ in range(2))
    discard(first)
    assert len(folders(spark, "storage-test") - found) == 1
    assert second.count() == 10 and spark.conf.get(setting) == before


def test_components_keep_the_last_round_only(spark):
    found = folders(spark, "components")
    chain = spark.range(40).selectExpr("id as a", "id + 1 as b")
    groups = connected_components(chain)
    assert len(folders(spark, "components") - found) == 1
    assert {tuple(r) for r in groups.collect()} == {(k, 0) for k in range(41)}
