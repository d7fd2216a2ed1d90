"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from rulelake.session import fresh_dir
from rulelake.sources.tables import file_system

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows rereads the files instead of computing
    ``df`` again, on whichever executor it runs. So the shuffles that made
    them are deleted as soon as the files are written.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned and that nothing reads any more."""
    for table in tables:
        files, path = file_system(table.sparkSession, _folders.pop(table))
        files.delete(path, True)
