"""Reports over the run log: health, errors, latency and missed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS_PER_DAY = 48
SLOT_SECONDS = 1800


def run_health_daily(runs: DataFrame) -> DataFrame:
    return runs.groupBy(F.to_date("run_timestamp").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("series_id").alias("series"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
        F.avg("execution_time_ms").alias("avg_ms"),
        F.max("execution_time_ms").alias("max_ms"),
    )


def error_head(message: F.Column) -> F.Column:
    """The message up to its first line break (the whole message if none)."""
    return F.regexp_extract(message, r"^([^\n]*)", 1)


def run_error_categories(runs: DataFrame) -> DataFrame:
    """Failed and partial runs grouped by the first line of their error message."""
    errors = runs.filter(F.col("error_message").isNotNull())
    return errors.groupBy("status", error_head(F.col("error_message")).alias("head")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("series_id").alias("series"),
        F.count_if(F.col("error_message").contains("\n")).alias("with_trace"),
        F.min("run_timestamp").alias("first_seen"),
        F.max("run_timestamp").alias("last_seen"),
    )


def run_latency_percentiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile run time per series (rank error <= n / accuracy)."""
    timed = runs.filter(F.col("execution_time_ms").isNotNull())
    q = F.percentile_approx("execution_time_ms", [0.5, 0.95], accuracy)
    return timed.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "series_id", "n", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p95_ms"))


def missed_runs(runs: DataFrame) -> DataFrame:
    """Half-hour run slots per series and UTC day with no logged run."""
    slot = F.floor(F.pmod(F.unix_seconds("run_timestamp"), F.lit(86400)) / SLOT_SECONDS).cast("int")
    daily = runs.select("series_id", F.to_date("run_timestamp").alias("date"), slot.alias("slot"), "status")
    counted = daily.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("slot").cast("int").alias("slots_filled"),
        F.count_if(F.col("status").isin("failure", "partial")).alias("failed"),
    )
    return counted.select("series_id", "date", "runs", "slots_filled",
                          (F.lit(SLOTS_PER_DAY) - F.col("slots_filled")).cast("int").alias("slots_missed"),
                          "failed")


# Reference SQL (DuckDB, over a view named etl_runs) stating what the reports
# above return; tests compare each report with it.

RUN_HEALTH_DAILY_SQL = """
SELECT CAST(timezone('UTC', run_timestamp) AS DATE) AS date, status, count(*) AS runs,
       count(DISTINCT series_id) AS series, CAST(coalesce(sum(rows_inserted), 0) AS BIGINT) AS rows_inserted,
       avg(execution_time_ms) AS avg_ms, max(execution_time_ms) AS max_ms
FROM etl_runs GROUP BY 1, 2
"""

RUN_ERROR_CATEGORIES_SQL = """
SELECT status, split_part(error_message, chr(10), 1) AS head, count(*) AS runs,
       count(DISTINCT series_id) AS series, count(*) FILTER (WHERE contains(error_message, chr(10))) AS with_trace,
       timezone('UTC', min(run_timestamp)) AS first_seen, timezone('UTC', max(run_timestamp)) AS last_seen
FROM etl_runs WHERE error_message IS NOT NULL GROUP BY 1, 2
"""

MISSED_RUNS_SQL = """
WITH r AS (
  SELECT series_id, CAST(timezone('UTC', run_timestamp) AS DATE) AS date, status,
         CAST(floor((epoch(timezone('UTC', run_timestamp)) % 86400) / 1800) AS INTEGER) AS slot
  FROM etl_runs)
SELECT series_id, date, count(*) AS runs, CAST(count(DISTINCT slot) AS INTEGER) AS slots_filled,
       CAST(48 - count(DISTINCT slot) AS INTEGER) AS slots_missed,
       count(*) FILTER (WHERE status IN ('failure', 'partial')) AS failed
FROM r GROUP BY 1, 2
"""
