"""Corpus jobs over a data folder: each takes (spark, data_dir) and applies one operator to ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulelake.llm.fingerprints import compare_with_edits
from rulelake.llm.language_id import identify_languages, learn_languages
from rulelake.llm.language_model import score_documents
from rulelake.llm.license_scan import scan_licenses
from rulelake.llm.mixing import mix_sources, word_count
from rulelake.llm.near_duplicates import near_duplicates
from rulelake.llm.packing import pack, token_pieces
from rulelake.llm.passages import remove_repeated_passages
from rulelake.llm.repetition import repetition_report
from rulelake.llm.token_store import read_token_store, write_token_store
from rulelake.llm.tokens import default_tokenizer
from rulelake.session import fresh_dir
from rulelake.sources.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 4096


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and report each document's place and checksum."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, data_dir, "documents"), path, default_tokenizer(), END_ID)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the words that stay."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on three-word shingles that overlap by 85 in a hundred."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 4,096 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer(), END_ID, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes when sources share one and a half times all words 3 : 1 : 2."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    profiles = learn_languages(docs.where(~F.col("held_out")))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
                        "lang_pred", "score")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return repetition_report(read_table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    compared = compare_with_edits(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document's words are, given the word before, in the language of the whole corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))


# Licence phrases that the report counts by themselves.
COUNTED_NOTICES = ["gnu general public license", "apache license", "cc by", "mit license"]


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, where the main notices stand, and how far the terms restrict reuse."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    main = F.filter("notices", lambda n: n["phrase"].isin(COUNTED_NOTICES))
    return found.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"), F.array_min("main.word").alias("first_word"),
        F.array_max("main.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("main.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"))
