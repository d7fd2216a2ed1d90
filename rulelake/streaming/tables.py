"""Tables that streams add to, each micro-batch exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulelake.sources.tables import make_folder

LOG = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("write", T.StringType()),
                    T.StructField("note", T.StringType())])


class StreamTable:
    """A Parquet table in a folder, with a log of the micro-batches that it holds.

    Every batch is written to a folder of its own and then entered in the log
    by one small file. Readers follow the log, so they see nothing of a write
    that was interrupted, and a batch that runs again after its entry was made
    is skipped. A table that was never written to is empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str | None = None) -> None:
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        self.schema = T.StructType.fromDDL(schema)
        make_folder(spark, f"{self.path}/rows")
        make_folder(spark, f"{self.path}/log")

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def holds(self, batch_id: int) -> bool:
        return bool(self.log().where(F.col("batch_id") == batch_id).take(1))

    def last_note(self) -> str | None:
        """What the latest batch noted."""
        last = self.log().orderBy(F.col("batch_id").desc()).first()
        return last and last.note

    def add(self, rows: DataFrame, batch_id: int, note: str = "") -> None:
        """Add a batch unless the table holds it already."""
        if self.holds(batch_id):
            return
        write = uuid.uuid4().hex
        writer = rows.select(*self.schema.names).write
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/rows/write={write}")
        self.spark.createDataFrame([(batch_id, write, note)], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before one."""
        log = self.log() if before is None else self.log().where(F.col("batch_id") < before)
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        return rows.join(log.select("write"), "write", "left_semi").select(*self.schema.names)
