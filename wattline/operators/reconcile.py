"""Stored telemetry held against the landed polls: differences, gaps and later corrections.

Both sides are reduced to one row per series and hour before they meet, by
aggregates that combine map-side, and they are partitioned by the very keys
of the join. So neither repeated deliveries nor a busy hour weigh on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import timestamps as TS
from wattline.operators.decode import once_per_poll
from wattline.operators.hourly import taken_hours
from wattline.operators.runlog import error_head
from wattline.operators.telemetry import VALUE_COLUMNS, feed_outages


def replay_audit(canonical: DataFrame, first: DataFrame) -> DataFrame:
    """Every hour that is stored or has landed, with the columns in which the two rows differ.

    ``canonical`` holds the stored hours, ``first`` the rows an ingest would
    store (``first_per_hour``). Two NULLs agree; numbers compare exactly.
    """
    stored = canonical.select("series_id", "timestamp", F.struct("id", *VALUE_COLUMNS).alias("stored"))
    landed = first.select("series_id", "timestamp", F.struct("id", *VALUE_COLUMNS).alias("landed"))
    both = stored.join(landed, ["series_id", "timestamp"], "full")
    different = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"landed.{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    rows = both.select(
        "series_id", F.col("timestamp").alias("hour"), F.col("stored.id").alias("stored_id"),
        F.col("landed.id").alias("poll_id"),
        F.when(F.col("stored").isNotNull() & F.col("landed").isNotNull(), different).alias("differences"))
    status = (F.when(F.col("poll_id").isNull(), "stored only").when(F.col("stored_id").isNull(), "polls only")
              .when(F.size("differences") == 0, "same").otherwise("differs"))
    return rows.select("series_id", "hour", "stored_id", "poll_id", status.alias("status"), "differences")


def late_actuals(decoded: DataFrame) -> DataFrame:
    """Hours kept with a forecast for which the feed later reported a valid actual, with the last such value.

    Polls are first reduced to one row per series, hour and reading start: its
    first poll and its last valid actual. Both the hour's winner and the
    correction come from these few rows, so the polls are decoded once. A
    correction shares the instant, not always the hour, since hours follow the
    written time. Readings without a start have no corrections.
    """
    ok = F.col("reject_reason").isNull()
    starts = decoded.groupBy("series_id", "hour", "from_ts").agg(
        F.min_by(F.struct("poll_id", "used_forecast", "overall_intensity"), F.when(ok, F.col("poll_id"))).alias("kept"),
        F.max_by(F.struct("poll_id", "overall_intensity"),
                 F.when(ok & ~F.col("used_forecast") & F.col("intensity_ok"), F.col("poll_id"))).alias("last"),
    ).filter(F.col("kept").isNotNull())
    same_hour = Window.partitionBy("series_id", "hour")
    same_start = Window.partitionBy("series_id", "from_ts", F.when(F.col("from_ts").isNull(), F.col("hour")))
    found = starts.withColumns({
        "winner": F.min("kept.poll_id").over(same_hour),
        "correction": F.max("last").over(same_start),
    }).filter((F.col("kept.poll_id") == F.col("winner")) & F.col("kept.used_forecast") & F.col("from_ts").isNotNull()
              & (F.col("correction.poll_id") > F.col("winner")))
    return found.select(
        "series_id", "hour", F.col("winner").alias("poll_id"),
        F.col("kept.overall_intensity").alias("kept_intensity"),
        F.col("correction.poll_id").alias("actual_poll_id"),
        F.col("correction.overall_intensity").alias("actual_intensity"),
        F.try_subtract("correction.overall_intensity", "kept.overall_intensity").alias("change"))


def gap_backfill(first: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Missing hours between a series' stored hours that landed polls can fill, with the poll an ingest would store.

    ``first`` is ``first_per_hour`` over the landed polls.
    """
    hour = F.date_trunc("hour", "timestamp")
    stretch = telemetry.groupBy("series_id").agg(F.min(hour).alias("_begin"), F.max(hour).alias("_end"))
    within = first.join(stretch, "series_id").filter(F.col("timestamp").between(F.col("_begin"), F.col("_end")))
    missing = within.join(taken_hours(telemetry), ["series_id", "date", "timestamp"], "left_anti")
    return missing.select("series_id", F.col("timestamp").alias("hour"), F.col("id").alias("poll_id"), "polls_in_hour")


def outage_causes(decoded: DataFrame, canonical: DataFrame, runs: DataFrame) -> DataFrame:
    """Every missing hour between a series' stored hours, with what the polls and the run log say about it.

    An accepted poll speaks for the hour of its reading; a rejected poll, whose
    reading may have no hour, and a failed run speak for the hour they happened in.
    """
    outages = feed_outages(canonical).select(
        "series_id", F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    failed = F.col("reject_reason").isNotNull()
    slot = F.when(failed, TS.floor_hour(F.col("fetched_at"))).otherwise(F.col("hour"))
    polls = once_per_poll(decoded, "series_id", slot.alias("hour"), "reject_reason").groupBy("series_id", "hour").agg(
        F.count_if(~failed).alias("readings"), F.count_if(failed).alias("rejected"),
        F.min_by("reject_reason", F.when(failed, F.col("poll_id"))).alias("_rejection"))
    failures = runs.filter(F.col("status").isin("failure", "partial")).groupBy(
        "series_id", TS.floor_hour(F.col("run_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("failed_runs"), F.min_by(F.struct("error_message"), "id").alias("_run"))
    rows = outages.join(polls, ["series_id", "hour"], "left").join(failures, ["series_id", "hour"], "left").fillna(
        0, ["readings", "rejected", "failed_runs"])
    cause = (F.when(F.col("readings") > 0, "not ingested").when(F.col("rejected") > 0, "rejected")
             .when(F.col("failed_runs") > 0, "run failed").otherwise("no reading"))
    reason = (F.when(F.col("cause") == "rejected", F.col("_rejection"))
              .when(F.col("cause") == "run failed", error_head(F.col("_run.error_message"))))
    return rows.withColumn("cause", cause).select(
        "series_id", "hour", "cause", reason.alias("reason"), "readings", "rejected", "failed_runs")
