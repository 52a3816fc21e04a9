"""Table scans and sinks over Parquet folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Natural key of the long KPI fact: one loaded value per source, KPI, market, product,
# organisation, team, scenario, period type, year, period and currency.
NATURAL_KEY = ["source", "kpi_key", "sls_mkt_key", "mru_key", "oru_key", "comm_team",
               "data_type", "type", "years", "months", "currency"]

FACT_COLUMNS = ["entry_id", "source", "kpi_key", "sls_mkt_key", "mru_key", "oru_key",
                "comm_team", "data_type", "type", "months", "years", "currency", "value",
                "loaded_at"]

MONEY = T.DecimalType(38, 6)

FACT_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("kpi_key", T.StringType()),
    T.StructField("sls_mkt_key", T.StringType()),
    T.StructField("mru_key", T.StringType()),
    T.StructField("oru_key", T.StringType()),
    T.StructField("comm_team", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("years", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("value", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<base_dir>/<name>.parquet``; filters and projections
    applied later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def scan(spark: SparkSession, source: str, schema: T.StructType | None = None,
         fmt: str = "parquet", **options) -> DataFrame:
    """Read a catalog table (``fmt='table'``) or files of any format, with an optional
    explicit schema (never inferred for CSV landing files)."""
    if fmt == "table":
        return spark.table(source)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name: missing columns become typed NULLs,
    present ones are cast to the target type, extra columns are dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        expr = F.col(src) if src is not None else F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append(df: DataFrame, target: DataFrame) -> DataFrame:
    """``INSERT INTO target (cols) SELECT ...``: rows of ``df`` aligned by name to the
    target's columns and types, appended after the target's rows."""
    return target.unionByName(conform(df, target.schema))


def write_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Truncate-and-load. ``df`` must not read from ``path`` (write elsewhere first)."""
    df.write.mode("overwrite").format(fmt).save(path)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, replace: bool = False,
                 location: str | None = None) -> DataFrame:
    """Create a typed Parquet catalog table if absent (or replace it)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not spark.catalog.tableExists(name):
        writer = spark.createDataFrame([], schema).write.format("parquet")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
    return spark.table(name)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Keep a copy of a table about to be replaced (``CREATE TABLE bkp AS SELECT``).

    An existing copy at ``path`` is replaced. Returns the copy as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partition(rows: DataFrame, path: str, partition: dict) -> None:
    """Replace exactly one partition of a Hive-style partitioned Parquet table, even
    when ``rows`` is empty (dynamic partition overwrite would keep the old files)."""
    sub = "/".join(f"{k}={v}" for k, v in partition.items())
    rows.drop(*partition).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{sub}")


def swap_in(df: DataFrame, path: str) -> str:
    """Write ``df`` to a fresh sibling folder, then rename it into place. The previous
    contents are kept under a ``.previous-<stamp>`` sibling, so a plan that reads
    ``path`` never has its input deleted under it. Returns the backup location."""
    import time

    spark = df.sparkSession
    stamp = time.strftime("%Y%m%d%H%M%S")
    staging = f"{path.rstrip('/')}.next-{stamp}"
    backup = f"{path.rstrip('/')}.previous-{stamp}"
    df.write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    kept = jvm.org.apache.hadoop.fs.Path(backup)
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, kept):
        raise OSError(f"could not move {path} to {backup}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        if replaces:
            fs.rename(kept, target)
        raise OSError(f"could not move {staging} to {path}; the table is as it was")
    return backup
