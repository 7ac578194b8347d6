"""Hourly dedup: one stored reading per series and hour.

The collector stores at most one row per series and hour: the earliest
arrival (lowest poll_id) holds the hour for good, whatever its quality,
and an hour already present in stored telemetry is never written again.

Both sides of the existence test are grouped on ``(series_id, hour)``,
so Spark plans the anti join on two inputs already hash-partitioned on the
join keys and adds no further shuffle. ``min_by`` aggregates partially
before the shuffle, so a hot hour costs one row per map partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.decode import once_per_poll, telemetry_row_columns

# Column order of a telemetry row written by this library.
TELEMETRY_COLUMNS_ORDERED = [
    "id", "series_id", "timestamp", "date", "overall_intensity", "fuel_gas_perc", "fuel_nuclear_perc",
    "fuel_wind_perc", "fuel_solar_perc", "quality_ok", "quality_errors", "is_stale", "ts_defaulted",
]

_ROW_FIELDS = [c for c in TELEMETRY_COLUMNS_ORDERED if c not in ("series_id", "timestamp")]


def poll_facts(decoded: DataFrame) -> DataFrame:
    """One row per poll with everything the hourly dedup and run outcomes read.

    Deriving both from this one frame lets Spark reuse its shuffle, so the
    polls are decoded once for the pair.
    """
    return once_per_poll(decoded, "series_id", "reject_reason", "hour", "date", "overall_intensity",
                         "gas", "nuclear", "wind", "solar", "quality_ok", "quality_errors", "is_stale",
                         "ts_defaulted")


def first_per_hour(decoded: DataFrame, deduped: bool = False) -> DataFrame:
    """The earliest accepted poll of each series and reading hour, as a telemetry row.

    ``deduped`` says the input already holds one row per poll (``poll_facts``).
    Rejected polls are excluded inside the aggregate (their ordering key is
    NULL) rather than by a filter, so the input subtree stays identical to
    other consumers of the same frame and Spark can reuse its shuffle.
    """
    rows = decoded.select(*telemetry_row_columns(), F.col("reject_reason").isNull().alias("_ok"))
    if not deduped:
        rows = rows.distinct()
    grouped = rows.groupBy("series_id", "timestamp").agg(
        F.min_by(F.struct(*_ROW_FIELDS), F.when(F.col("_ok"), F.col("id"))).alias("w"),
        F.count_if(F.col("_ok")).alias("polls_in_hour"),
    ).filter(F.col("polls_in_hour") > 0)
    return grouped.select(
        F.col("w.id").alias("id"), "series_id", "timestamp",
        *[F.col(f"w.{c}").alias(c) for c in _ROW_FIELDS if c != "id"],
        "polls_in_hour",
    ).select(*TELEMETRY_COLUMNS_ORDERED, "polls_in_hour")


def hour_winners(decoded: DataFrame) -> DataFrame:
    """The rows of ``first_per_hour`` without the number of polls.

    Copies of a poll are identical and can't change which row wins, so only
    the winners of each partition are shuffled, not every poll.
    """
    return first_per_hour(decoded, deduped=True).drop("polls_in_hour")


def hour_occupancy(telemetry: DataFrame) -> DataFrame:
    """Stored rows per series and hour (timestamp floored to the hour)."""
    return (telemetry
            .select("series_id", F.date_trunc("hour", "timestamp").alias("hour"))
            .groupBy("series_id", "hour")
            .agg(F.count(F.lit(1)).alias("rows")))


def _stored_date(telemetry: DataFrame):
    """The stored row's UTC date: the table's partition column when it has one.

    Joining on the partition column lets dynamic partition pruning read only
    the dates a batch touches; a row's date is always its hour's date.
    """
    if "date" in telemetry.columns:
        return F.col("date")
    return F.to_date(F.date_trunc("hour", "timestamp"))


def taken_hours(telemetry: DataFrame) -> DataFrame:
    """Distinct (series_id, date, hour) triples holding at least one stored row."""
    return telemetry.select("series_id", _stored_date(telemetry).alias("date"),
                            F.date_trunc("hour", "timestamp").alias("timestamp")).distinct()


def new_hours(first: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Rows of ``first_per_hour`` whose hour no stored row occupies yet."""
    return (first.join(taken_hours(telemetry), ["series_id", "date", "timestamp"], "left_anti")
            .select(*TELEMETRY_COLUMNS_ORDERED))


def claimed_hours(first: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Winners whose hour is free or already held by the winner's own row.

    A stored row with id equal to the winner's poll_id was written by an
    earlier, possibly interrupted, run over the same polls; it does not block
    the winner, so a rerun yields the same outcome as the first run.
    """
    stored = telemetry.select(
        "series_id", _stored_date(telemetry).alias("date"),
        F.date_trunc("hour", "timestamp").alias("timestamp"), F.col("id").alias("stored_id"))
    blocked = first.join(
        stored,
        (first["series_id"] == stored["series_id"]) & (first["date"] == stored["date"])
        & (first["timestamp"] == stored["timestamp"]) & (first["id"] != stored["stored_id"]),
        "left_anti")
    return blocked.select(*TELEMETRY_COLUMNS_ORDERED)


def run_outcomes(decoded: DataFrame, inserted: DataFrame, deduped: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Run status of every poll, as the run log records it.

    ``inserted`` holds the telemetry rows this batch stores (id = poll_id);
    ``deduped`` says ``decoded`` already holds one row per poll; columns of
    the poll named in ``keep`` are passed on.
    Rejected polls fail with the reject reason; a poll whose row is stored
    succeeds; every other accepted poll is skipped. Quality failures never
    change the status and are not written as an error message.
    """
    polls = decoded.select("poll_id", "series_id", "reject_reason", "quality_errors", *keep)
    if not deduped:
        polls = polls.distinct()
    ids = inserted.select(F.col("id").alias("poll_id"), F.lit(True).alias("_inserted"))
    joined = polls.join(ids, "poll_id", "left")
    failed = F.col("reject_reason").isNotNull()
    status = (F.when(failed, F.lit("failure"))
              .when(F.col("_inserted"), F.lit("success"))
              .otherwise(F.lit("skipped")))
    return joined.select(
        "poll_id", "series_id",
        status.alias("status"),
        F.when(F.col("_inserted") & ~failed, F.lit(1)).otherwise(F.lit(0)).alias("rows_inserted"),
        F.when(failed, F.concat(F.lit("Pipeline failed: "), F.col("reject_reason"))).alias("error_message"),
        F.when(~failed, F.col("quality_errors")).alias("quality_errors"),
        *keep,
    )
