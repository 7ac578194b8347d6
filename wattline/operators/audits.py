"""Feed-health reports over landed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import fuels as FU
from wattline.functions import timestamps as TS
from wattline.operators.decode import accepted, once_per_poll


def duplicate_deliveries(polls: DataFrame) -> DataFrame:
    """Deliveries and redeliveries of polls per series and UTC fetch date.

    Copies are counted per poll first (map-side partial counts), then
    rolled up per day, so a poll delivered many times never forms a large group.
    """
    per_poll = (polls.select("poll_id", "series_id", F.to_date("fetched_at").alias("date"))
                .groupBy("series_id", "date", "poll_id").agg(F.count(F.lit(1)).alias("copies")))
    return per_poll.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("copies").alias("deliveries"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
    )


def quality_daily_report(decoded: DataFrame) -> DataFrame:
    """Polls per series, fetch date and outcome (reject reason, failed check, accepted, stale)."""
    per_poll = once_per_poll(decoded, "series_id", F.to_date("fetched_at").alias("date"),
                             "reject_reason", "quality_errors", "is_stale")
    outcomes = F.when(
        F.col("reject_reason").isNotNull(), F.array(F.col("reject_reason"))
    ).otherwise(F.array_compact(F.concat(
        F.array(F.lit("accepted"), F.when(F.col("is_stale"), F.lit("stale"))),
        F.col("quality_errors"))))
    return (per_poll.select("series_id", "date", F.explode(outcomes).alias("outcome"))
            .groupBy("series_id", "date", "outcome").agg(F.count(F.lit(1)).alias("polls")))


def fuel_name_audit(entries: DataFrame) -> DataFrame:
    """Mix entries per fuel name as written, and whether the name is a tracked fuel."""
    lowered = F.lower(F.col("fuel"))
    return entries.groupBy("fuel").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("poll_id").alias("polls"),
    ).withColumn("tracked", F.when(lowered.isin(*FU.TRACKED_FUELS), lowered)).select(
        "fuel", "tracked", "entries", "polls")


def silent_series(decoded: DataFrame, as_of, threshold_hours: float = 2.0) -> DataFrame:
    """Series whose last accepted poll is more than ``threshold_hours`` before ``as_of``."""
    as_of = F.lit(as_of).cast("timestamp")
    last = (accepted(decoded).filter(F.col("fetched_at") <= as_of)
            .groupBy("series_id").agg(F.max("fetched_at").alias("last_fetched")))
    return last.withColumn("silent_hours", TS.hours_between(as_of, F.col("last_fetched"))).filter(
        F.col("silent_hours") > threshold_hours)


def ingest_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of reading age per series, with exact counts."""
    per_poll = once_per_poll(accepted(decoded), "series_id", "age_hours", "is_stale")
    q = F.percentile_approx("age_hours", [0.5, 0.9, 0.99], accuracy)
    return per_poll.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.count_if("is_stale").alias("stale")
    ).select("series_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"), "stale")


def series_hours_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Polls and approximate distinct series-hours per day (HyperLogLog++ sketch, mergeable)."""
    per_poll = once_per_poll(accepted(decoded), "series_id", "hour", "date")
    return per_poll.groupBy("date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.approx_count_distinct(F.struct("series_id", "hour"), rsd).alias("approx_series_hours"))


def poll_sample(polls: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample of polls, decided by a hash of poll_id and seed.

    The decision depends only on the poll, not on partitioning or on which
    copy is read, so every copy of a kept poll is kept and reruns agree.
    Sampling happens before the dedup, which then shuffles only kept rows.
    """
    h = F.xxhash64(F.col("poll_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    keep = h.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction)
    return polls.filter(keep).distinct()


# Reference SQL (DuckDB, over a view named polls) stating what the report
# above returns; tests compare the report with it.

DUPLICATE_DELIVERIES_SQL = """
WITH p AS (
  SELECT series_id, CAST(timezone('UTC', fetched_at) AS DATE) AS date, poll_id, count(*) AS copies
  FROM polls GROUP BY 1, 2, 3)
SELECT series_id, date, count(*) AS polls, sum(copies) AS deliveries,
       count(*) FILTER (WHERE copies > 1) AS redelivered, sum(copies) - count(*) AS extra_copies
FROM p GROUP BY 1, 2
"""
