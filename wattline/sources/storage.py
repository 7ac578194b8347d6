"""Parquet tables this library writes: existence checks, creation and reads.

Tables are folders of Parquet files. Reads always pass the schema, so an
empty (just created) table reads as zero rows of the right shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sources.tables import QUARANTINE_SCHEMA, RUNS_SCHEMA, TELEMETRY_SCHEMA, read_parquet


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies directly in the folder ``path``; none when it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f"{path}/{found.getPath().getName()}" for found in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, unless an earlier call has done so; a file at ``target`` is never replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old, new = path(source), path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(new) and not fs.exists(old):
        return
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: list[str] | None = None) -> bool:
    """Create an empty table at ``path`` unless something is already there.

    Returns True when the table was created. An existing table, and every
    row in it, is left untouched.
    """
    if exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_parquet(spark, path, schema)


def read_telemetry_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TELEMETRY_SCHEMA)


def dated(schema: T.StructType) -> T.StructType:
    """A table's schema with the UTC date that it is partitioned by."""
    return T.StructType(schema.fields + [T.StructField("date", T.DateType())])


def _read_dated(spark: SparkSession, path: str, schema: T.StructType, dates: list | None) -> DataFrame:
    rows = read_table(spark, path, dated(schema))
    if dates is not None:
        rows = rows.filter(F.col("date").isin(dates))
    return rows.select(*schema.names)


def read_runs_table(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """Run-log rows, optionally only those of some fetch dates; the scan skips all others."""
    return _read_dated(spark, path, RUNS_SCHEMA, dates)


def read_quarantine(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """Quarantined polls, optionally only those of some fetch dates; the scan skips all others."""
    return _read_dated(spark, path, QUARANTINE_SCHEMA, dates)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table. Rows of one partition meet before they are written, so that it gets few files;
    a large partition is dealt to several tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def as_telemetry_table_rows(legacy: DataFrame) -> DataFrame:
    """Legacy telemetry rows in the partitioned table layout: new columns NULL, date derived."""
    return legacy.select(
        "id", "series_id", "timestamp", "overall_intensity", "fuel_gas_perc", "fuel_nuclear_perc",
        "fuel_wind_perc", "fuel_solar_perc",
        F.lit(None).cast("boolean").alias("quality_ok"),
        F.lit(None).cast("array<string>").alias("quality_errors"),
        F.lit(None).cast("boolean").alias("is_stale"),
        F.lit(None).cast("boolean").alias("ts_defaulted"),
        F.to_date("timestamp").alias("date"),
    )
