"""Tables that streaming queries write batch by batch, one folder for each micro-batch.

A batch overwrites its own folder ``batch_id=<n>``, so a batch that is replayed after a failure
leaves the same table. Spark finds the folders itself and adds ``batch_id`` as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    """Write the rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch}")


def create_table(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Let the table be read before its first batch: batch -1 has no rows."""
    write_batch(spark.createDataFrame([], schema), root, -1)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches in one scan, with ``batch_id``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(root)


def read_last_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest batch, for queries whose batches each hold the whole table."""
    rows = read_batches(spark, root, schema)
    return rows.where(F.col(BATCH) == rows.agg(F.max(BATCH)).scalar()).drop(BATCH)
