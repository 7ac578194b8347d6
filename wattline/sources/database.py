"""Relational database sink for the hourly telemetry the dashboards read.

Rows go out through Spark's JDBC writer; the database driver jar must be on
the cluster's classpath. An hour is inserted only when the database holds
no row of that series in that hour: the job first reads back the hours the
database already has for the batch's time range (a pushed-down range
predicate, so only that slice travels), drops those hours, and appends the
rest. A retried job therefore never duplicates an hour it already wrote.
Spark commits each partition in its own transaction, so a failed task
leaves nothing behind. For several concurrent writers, a unique index on
(series_id, hour) in the database is the final guard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the dashboards' table holds: the collector's columns plus the series.
DATABASE_COLUMNS = ["series_id", "timestamp", "overall_intensity", "fuel_gas_perc", "fuel_nuclear_perc",
                    "fuel_wind_perc", "fuel_solar_perc"]


def stored_hours(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 start, end) -> DataFrame:
    """(series_id, hour) pairs the database holds between ``start`` and ``end`` inclusive."""
    query = (f"(SELECT series_id, timestamp FROM {table} "
             f"WHERE timestamp >= '{start}' AND timestamp < '{end}') AS held")
    held = spark.read.jdbc(url, query, properties=properties)
    return held.select("series_id", F.date_trunc("hour", "timestamp").alias("timestamp")).distinct()


def sync_new_hours(spark: SparkSession, rows: DataFrame, url: str, table: str,
                   properties: dict[str, str]) -> DataFrame:
    """Insert the hours of ``rows`` the database lacks; returns the rows inserted."""
    rows = rows.checkpoint(eager=True)
    bounds = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    if bounds[0] is None:
        return rows
    start = bounds[0]
    end = bounds[1].replace(minute=0, second=0, microsecond=0)
    held = stored_hours(spark, url, table, properties, start, f"{end:%Y-%m-%d %H}:59:59.999999")
    new = rows.join(held, ["series_id", "timestamp"], "left_anti").checkpoint(eager=True)
    new.select(*DATABASE_COLUMNS).write.jdbc(url, table, mode="append", properties=properties)
    return new
