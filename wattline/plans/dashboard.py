"""The dashboard job: ingest what has landed, forecast every series, publish actual and predicted values side by side.

The job owns five lasting tables in one folder: telemetry, run log,
quarantine, predictions and the dashboard. All are partitioned by date and,
but for the dashboard, only ever grow. So the number of telemetry and
prediction rows of a date tells whether its part of the dashboard is still
right, and a run rebuilds only dates whose numbers have changed since. The
numbers are noted after a date was written: a run that stops before leaves the
date to the next one, and a rerun over the same polls changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import forecasts, telemetry as TM
from wattline.plans import ingest as I
from wattline.session import fresh_dir
from wattline.sources import storage
from wattline.sources import tables as T

DASHBOARD_SCHEMA = ("series_id string, metric string, target_time timestamp, actual double, predicted double, "
                    "issued_at timestamp, error double")
BUILT_SCHEMA = "date date, telemetry_rows bigint, prediction_rows bigint"


def dashboard_rows(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every series, metric and hour with an actual value, a usable forecast or both; the missing side is NULL.

    Actuals come from the canonical hourly rows, with the share of all other
    fuels as a metric of its own. Forecasts off the hour keep rows of their own.
    """
    hours = TM.complete_mix(TM.canonical_hours(telemetry), {f"_{m}": c for m, c in TM.METRIC_COLUMNS.items() if m != "intensity"})
    actual = TM.metric_values(hours, TM.METRIC_COLUMNS | {"other": "other"}).select(
        "series_id", "metric", F.col("timestamp").alias("target_time"), F.col("value").alias("actual"))
    both = actual.join(forecasts.latest_forecast(predictions), ["series_id", "metric", "target_time"], "full")
    return both.select("series_id", "metric", "target_time", "actual", "predicted", "issued_at",
                       (F.col("actual") - F.col("predicted")).alias("error"))


def add_forecasts(spark: SparkSession, issued: DataFrame, predictions: str) -> DataFrame:
    """Append forecasts whose series, metric, issue and target aren't stored yet; returns them."""
    issued = issued.withColumn("date", F.to_date("target_time")).checkpoint(eager=True)
    dates = [r[0] for r in issued.select("date").distinct().collect()]
    key = ["series_id", "metric", "issued_at", "target_time"]
    stored = storage.read_table(spark, predictions, storage.dated(T.PREDICTIONS_SCHEMA)).filter(F.col("date").isin(dates))
    new = issued.join(stored, key, "left_anti").checkpoint(eager=True)
    storage.append(new, predictions, ["date"])
    return new


def publish(spark: SparkSession, telemetry: str, predictions: str, dashboard: str) -> list:
    """Rebuild the dashboard's dates that have new telemetry or predictions; returns these dates."""
    schema = spark.createDataFrame([], DASHBOARD_SCHEMA).schema
    built = f"{dashboard}_built"
    storage.create_if_absent(spark, dashboard, storage.dated(schema), ["date"])
    storage.create_if_absent(spark, built, spark.createDataFrame([], BUILT_SCHEMA).schema)
    hours = storage.read_telemetry_table(spark, telemetry)
    issued = storage.read_table(spark, predictions, storage.dated(T.PREDICTIONS_SCHEMA))
    held = (hours.groupBy("date").agg(F.count(F.lit(1)).alias("telemetry_rows"))
            .join(issued.groupBy("date").agg(F.count(F.lit(1)).alias("prediction_rows")), "date", "full")
            .fillna(0))
    due = held.join(spark.read.schema(BUILT_SCHEMA).parquet(built), ["date", "telemetry_rows", "prediction_rows"], "left_anti").collect()
    dates = [r.date for r in due]
    if dates:
        rows = dashboard_rows(hours.filter(F.col("date").isin(dates)), issued.filter(F.col("date").isin(dates)))
        rows.withColumn("date", F.to_date("target_time")).hint("rebalance", "date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(dashboard)
        spark.createDataFrame([tuple(r) for r in due], BUILT_SCHEMA).write.mode("append").parquet(built)
    return dates


def dashboard_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Ingest the polls of ``folder``, forecast the day after each series' latest hour, and refresh the dashboard.

    ``state`` is the lasting folder of the job's tables. The first run takes
    over the telemetry, run log and predictions of ``folder``; later runs build
    on the job's own tables. Returns the dashboard.
    """
    state = state or fresh_dir(spark, "dashboard")
    tables = I.adopt_tables(spark, folder, state)
    predictions, dashboard = f"{state}/predictions", f"{state}/dashboard"
    if not storage.exists(spark, predictions):
        storage.append(T.read_predictions(spark, folder).withColumn("date", F.to_date("target_time")), predictions, ["date"])
    I.ingest_path(spark, T.table_path(folder, "polls"), tables)
    recent = TM.latest_hours(storage.read_telemetry_table(spark, tables.telemetry), forecasts.SEASON_HOURS)
    add_forecasts(spark, forecasts.seasonal_naive(TM.canonical_hours(recent)), predictions)
    publish(spark, tables.telemetry, predictions, dashboard)
    return spark.read.schema(DASHBOARD_SCHEMA + ", date date").parquet(dashboard).drop("date")
