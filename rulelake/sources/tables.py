"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulelake.session import fresh_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps reread the files instead of computing ``df`` again, and all of
    them see the same rows in the same places.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path``, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    system, found = file_system(spark, path)
    return system.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless it is there: read with a schema, it is an empty table."""
    system, found = file_system(spark, path)
    system.mkdirs(found)
