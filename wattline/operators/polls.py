"""Per-poll views of decoded polls: one row per distinct poll_id.

Each view is a projection of ``decode.decode_polls`` followed by a dedup on
poll_id, so every view of the same polls agrees row for row, and a poll
delivered twice is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import fuels as FU
from wattline.operators.decode import accepted, once_per_poll, rejected


def intensity_ingest(decoded: DataFrame) -> DataFrame:
    """The current intensity reading of every poll whose intensity document decodes."""
    return once_per_poll(
        decoded.filter("intensity_decoded"),
        "series_id", "fetched_at", "from_text", "to_text", "actual", "actual_kind", "actual_text",
        "forecast", "forecast_kind")


def generation_ingest(decoded: DataFrame) -> DataFrame:
    """Mix entries of the current generation record, one row per poll and position."""
    entries = decoded.filter("generation_present").select(
        "poll_id", F.explode("entries").alias("e"))
    return entries.select(
        "poll_id",
        F.col("e.pos").alias("pos"),
        F.col("e.fuel").alias("fuel"),
        F.col("e.perc").alias("perc"),
        FU.perc_kind(F.col("e")).alias("perc_kind"),
    ).distinct()


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Polls whose documents do not decode, with the first failing reason."""
    return once_per_poll(rejected(decoded), "series_id", "fetched_at", "reject_reason")


def intensity_fallback(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "chosen_value", "chosen_kind", "used_forecast")


def window_timestamps(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "from_ts", "to_ts", "start_ts", "ts_defaulted")


def hour_bucket(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "series_id", "hour", "date")


def fuel_mix_wide(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), *FU.TRACKED_FUELS)


def telemetry_rows(decoded: DataFrame) -> DataFrame:
    """Each accepted poll shaped as a stored telemetry row, keyed by poll_id."""
    rows = accepted(decoded).select(
        "poll_id", "series_id", F.col("hour").alias("timestamp"), "date", "overall_intensity",
        *[F.col(f).alias(FU.FUEL_COLUMNS[f]) for f in FU.TRACKED_FUELS],
        "quality_ok", "quality_errors", "is_stale", "ts_defaulted")
    return rows.distinct()


def poll_pairing(decoded: DataFrame) -> DataFrame:
    """Readings paired with the mix landed in the same poll (pairing by poll, never by time)."""
    paired = decoded.filter(F.col("intensity_decoded") & F.col("generation_decoded"))
    return once_per_poll(paired, "series_id", "from_text", "actual", "mix_entries")


def freshness_check(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "age_hours", "is_stale")


def fuel_check(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), *[f"{f}_ok" for f in FU.TRACKED_FUELS])


def intensity_check(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "intensity_ok", F.col("intensity_reason").alias("reason"))


def timestamp_check(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "timestamp_ok", "ts_defaulted")


def quality_verdict(decoded: DataFrame) -> DataFrame:
    return once_per_poll(accepted(decoded), "quality_ok", "quality_errors")


def stale_readings(decoded: DataFrame) -> DataFrame:
    """Accepted polls whose reading hour is more than two hours older than the fetch."""
    return once_per_poll(accepted(decoded).filter("is_stale"),
                         "series_id", "fetched_at", "hour", "age_hours")


def mix_sum_audit(decoded: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Accepted polls whose whole mix (every entry) does not add up to about 100."""
    totals = accepted(decoded).select(
        "poll_id", "series_id", F.col("mix_entries").alias("entries"),
        FU.mix_total(F.col("entries")).alias("mix_total"))
    return once_per_poll(totals.filter(F.abs(F.col("mix_total") - 100.0) > tolerance),
                         "series_id", "entries", "mix_total")
