"""Table schemas and readers.

Landed polls are always read with a fixed schema, never inferred, so a
malformed landing file cannot change column types under a running job.
Tables live as Parquet: either one file ``<folder>/<name>.parquet`` or a
folder of that name (for example a telemetry table partitioned by date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("intensity_json", T.StringType()),
    T.StructField("generation_json", T.StringType()),
])

# Columns of the telemetry table as first created by the collector.
LEGACY_TELEMETRY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("overall_intensity", T.IntegerType()),
    T.StructField("fuel_gas_perc", T.DoubleType()),
    T.StructField("fuel_nuclear_perc", T.DoubleType()),
    T.StructField("fuel_wind_perc", T.DoubleType()),
    T.StructField("fuel_solar_perc", T.DoubleType()),
])

# The telemetry table this library writes: the legacy columns, the quality
# flags, and the UTC date it is partitioned by.
TELEMETRY_SCHEMA = T.StructType(LEGACY_TELEMETRY_SCHEMA.fields + [
    T.StructField("quality_ok", T.BooleanType()),
    T.StructField("quality_errors", T.ArrayType(T.StringType())),
    T.StructField("is_stale", T.BooleanType()),
    T.StructField("ts_defaulted", T.BooleanType()),
    T.StructField("date", T.DateType()),
])

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]

RUNS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_inserted", T.IntegerType()),
    T.StructField("execution_time_ms", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("target_time", T.TimestampType()),
    T.StructField("predicted", T.DoubleType()),
])

QUARANTINE_SCHEMA = T.StructType(POLLS_SCHEMA.fields + [
    T.StructField("reject_reason", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def use_feed_settings(spark: SparkSession) -> None:
    """Settings that the tables' meaning depends on: hours and dates are UTC, and feeds may repeat a JSON key.

    The last two are for speed and memory: HotSpot never compiles a method above
    8,000 bytes, which decoding a poll in one generated method exceeds, and
    batches of documents for Python are cut by their bytes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 22)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    use_feed_settings(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Landed polls, one row per delivery (copies of a poll are identical)."""
    return read_parquet(spark, table_path(folder, "polls"), POLLS_SCHEMA)


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly telemetry rows (legacy columns)."""
    return read_parquet(spark, table_path(folder, "grid_telemetry")).select(
        *[f.name for f in LEGACY_TELEMETRY_SCHEMA.fields])


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "predictions")).select(
        *[f.name for f in PREDICTIONS_SCHEMA.fields])


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "etl_runs")).select(
        *[f.name for f in RUNS_SCHEMA.fields])
