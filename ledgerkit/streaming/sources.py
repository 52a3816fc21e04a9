"""Streaming sources: Parquet tables read as a stream of loads, and landing folders
read as a stream of file arrivals."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a stream: every file that
    lands is read once; the schema is the given one, or fixed once from the table,
    never inferred per batch."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_arrivals(spark: SparkSession, landing: str, with_content: bool = False) -> DataFrame:
    """Files landing under ``landing`` (recursively) as a stream of
    ``(path, modification_time, length[, content])``; each new file is emitted once
    and the offset advances when a batch commits. ``path`` is relative to ``landing``.
    Without ``with_content`` the file bytes are never read."""
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").load(landing))
    marker = landing.rstrip("/").split("://")[-1].lstrip("/") + "/"
    rel = F.regexp_extract("path", "^.*?" + re.escape(marker) + "(.*)$", 1)
    cols = [rel.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            "length"]
    if with_content:
        cols.append("content")
    return stream.select(*cols)
