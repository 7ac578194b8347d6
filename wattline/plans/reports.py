"""Runnable reports over a folder of tables.

Each function takes a session and the folder holding the tables
(``polls.parquet``, ``grid_telemetry.parquet``, ``predictions.parquet``,
``etl_runs.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import audits, forecasts, hourly, polls as P, published as PB, reconcile, runlog, telemetry as TM
from wattline.operators.decode import decode_polls
from wattline.sources import tables as T


def decoded(spark: SparkSession, folder: str, keep_documents: bool = False) -> DataFrame:
    """Landed polls decoded (one row per landed row)."""
    return decode_polls(T.read_polls(spark, folder), keep_documents=keep_documents)


def canonical(spark: SparkSession, folder: str) -> DataFrame:
    return TM.canonical_hours(T.read_telemetry(spark, folder))


def _latest(df: DataFrame, column: str):
    """Largest value of one column: a single scalar, computed by an aggregate."""
    return df.agg(F.max(column)).first()[0]


# Per-poll decode views -------------------------------------------------------

def intensity_ingest(spark, folder):
    """Current intensity reading of each poll: window strings, actual and forecast with their JSON kinds."""
    return P.intensity_ingest(decoded(spark, folder))


def generation_ingest(spark, folder):
    """Mix entries of each poll's current generation record, one row per poll and position."""
    return P.generation_ingest(decoded(spark, folder))


def payload_rejects(spark, folder):
    """Polls whose documents do not decode, with the first failing reason."""
    return P.payload_rejects(decoded(spark, folder))


def intensity_fallback(spark, folder):
    """Chosen intensity of each accepted poll: actual, or the forecast when actual is missing or zero."""
    return P.intensity_fallback(decoded(spark, folder))


def window_timestamps(spark, folder):
    """Reading-window instants of each accepted poll; a missing start defaults to the fetch time."""
    return P.window_timestamps(decoded(spark, folder))


def hour_bucket(spark, folder):
    """Reading hour of each accepted poll (written hour read as UTC)."""
    return P.hour_bucket(decoded(spark, folder))


def fuel_mix_wide(spark, folder):
    """Gas, nuclear, wind and solar shares of each accepted poll (first case-insensitive match)."""
    return P.fuel_mix_wide(decoded(spark, folder))


def telemetry_rows(spark, folder):
    """Each accepted poll shaped as a stored telemetry row with its quality flags."""
    return P.telemetry_rows(decoded(spark, folder))


def poll_pairing(spark, folder):
    """Readings paired with the mix landed in the same poll."""
    return P.poll_pairing(decoded(spark, folder))


def intensity_check(spark, folder):
    """Whether each accepted poll's intensity is a number within 0 to 1000, with the failing reason."""
    return P.intensity_check(decoded(spark, folder))


def fuel_check(spark, folder):
    """Whether each of an accepted poll's four shares lies within 0 to 100."""
    return P.fuel_check(decoded(spark, folder))


def timestamp_check(spark, folder):
    """Whether each accepted poll has a reading time, and whether it was defaulted."""
    return P.timestamp_check(decoded(spark, folder))


def freshness_check(spark, folder):
    """Reading age of each accepted poll and whether it is stale (over two hours)."""
    return P.freshness_check(decoded(spark, folder))


def quality_verdict(spark, folder):
    """Overall quality verdict of each accepted poll and the failed check names."""
    return P.quality_verdict(decoded(spark, folder))


def stale_readings(spark, folder):
    """Accepted polls whose reading is more than two hours older than the fetch."""
    return P.stale_readings(decoded(spark, folder))


def mix_sum_audit(spark, folder):
    """Accepted polls whose whole mix does not add up to about 100 percent."""
    return P.mix_sum_audit(decoded(spark, folder))


# Hourly dedup -----------------------------------------------------------------

def first_per_hour(spark, folder):
    """Earliest accepted poll per series and hour, as the telemetry row it would store."""
    return hourly.first_per_hour(decoded(spark, folder))


def hour_occupancy(spark, folder):
    """Stored telemetry rows per series and hour; a count above zero means the hour is taken."""
    return hourly.hour_occupancy(T.read_telemetry(spark, folder))


def new_hours(spark, folder):
    """First-per-hour rows whose hour stored telemetry does not hold yet."""
    return hourly.new_hours(hourly.hour_winners(decoded(spark, folder)), T.read_telemetry(spark, folder))


def run_outcomes(spark, folder):
    facts = hourly.poll_facts(decoded(spark, folder))
    inserted = hourly.new_hours(hourly.first_per_hour(facts, deduped=True), T.read_telemetry(spark, folder))
    return hourly.run_outcomes(facts, inserted, deduped=True)


def hourly_mix_report(spark, folder):
    """Hourly intensity and the mix completed with Other, from landed polls alone."""
    first = hourly.first_per_hour(decoded(spark, folder))
    shares = {"gas": "fuel_gas_perc", "nuclear": "fuel_nuclear_perc", "wind": "fuel_wind_perc",
              "solar": "fuel_solar_perc"}
    mixed = TM.complete_mix(first, shares)
    return mixed.select("series_id", F.col("timestamp").alias("hour"), "overall_intensity",
                        *shares, "other", "quality_ok")


# Feed health --------------------------------------------------------------------

def duplicate_deliveries(spark, folder):
    """Polls landed more than once, per series and fetch date."""
    return audits.duplicate_deliveries(T.read_polls(spark, folder))


def quality_daily_report(spark, folder):
    """Polls per series, fetch date and outcome, to watch feed health."""
    return audits.quality_daily_report(decoded(spark, folder))


def fuel_name_audit(spark, folder):
    """Mix entries per fuel name as written, and which names count as tracked fuels."""
    return audits.fuel_name_audit(P.generation_ingest(decoded(spark, folder)))


def silent_series(spark, folder, as_of=None):
    polls = T.read_polls(spark, folder)
    as_of = as_of if as_of is not None else _latest(polls, "fetched_at")
    return audits.silent_series(decoded(spark, folder), as_of)


def ingest_lag_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile reading age per series."""
    return audits.ingest_lag_quantiles(decoded(spark, folder))


def series_hours_approx(spark, folder):
    """Polls and approximate distinct series-hours per reading date."""
    return audits.series_hours_approx(decoded(spark, folder))


def poll_sample(spark, folder, fraction: float = 0.01, seed: int = 0):
    """Reproducible per-poll random sample of landed polls for manual audit."""
    return audits.poll_sample(T.read_polls(spark, folder), fraction, seed)


# Stored telemetry -----------------------------------------------------------------

def telemetry_dedup_repair(spark, folder):
    """Canonical hourly rows: the first stored row of each series and hour."""
    return canonical(spark, folder)


def telemetry_duplicate_hours(spark, folder):
    """Series hours holding more than one stored row, with their ids."""
    return TM.duplicate_hours(T.read_telemetry(spark, folder))


def mix_completion(spark, folder):
    """Stored shares in decimal with an Other share so the mix sums to exactly 100."""
    return TM.mix_completion(T.read_telemetry(spark, folder))


def mix_long(spark, folder):
    """The completed mix, one row per stored row and fuel, for charting."""
    return TM.mix_long(T.read_telemetry(spark, folder))


def last_24h(spark, folder, as_of=None):
    tel = T.read_telemetry(spark, folder)
    as_of = as_of if as_of is not None else _latest(tel, "timestamp")
    return TM.last_24h(tel, as_of)


def hour_coverage_daily(spark, folder):
    """Stored and missing hours per series and day."""
    return TM.hour_coverage_daily(canonical(spark, folder))


def daily_intensity_stats(spark, folder):
    """Hours stored, valid hours and intensity range and mean per series and day."""
    return TM.daily_intensity_stats(canonical(spark, folder))


def diurnal_profile(spark, folder):
    """Mean intensity and renewable share by hour of day per series."""
    return TM.diurnal_profile(canonical(spark, folder))


def renewable_share_daily(spark, folder):
    """Mean and peak wind plus solar share per series and day."""
    return TM.renewable_share_daily(canonical(spark, folder))


def intensity_wind_correlation(spark, folder):
    """How strongly intensity falls as wind share rises, per series."""
    return TM.intensity_wind_correlation(canonical(spark, folder))


def intensity_quantiles_approx(spark, folder):
    """Approximate 10th, 50th and 90th percentile of valid intensity per series."""
    return TM.intensity_quantiles(canonical(spark, folder))


def greenest_hours(spark, folder):
    """The three lowest-carbon hours per series and day."""
    return TM.greenest_hours(canonical(spark, folder))


def intensity_rolling_24h(spark, folder):
    """Trailing 24-hour mean intensity of each valid hourly reading."""
    return TM.intensity_rolling_24h(canonical(spark, folder))


def intensity_hourly_change(spark, folder):
    """Hour-over-hour intensity change where both hours are valid."""
    return TM.intensity_hourly_change(canonical(spark, folder))


def carbon_weighted_mix_daily(spark, folder):
    """Intensity-weighted daily mean of each tracked share per series."""
    return TM.carbon_weighted_mix_daily(canonical(spark, folder))


def feed_outages(spark, folder):
    """Runs of consecutive missing hours between a series' stored hours."""
    return TM.feed_outages(canonical(spark, folder))


# Forecasts --------------------------------------------------------------------------

def latest_forecast(spark, folder):
    """Most recent usable forecast per series, metric and target hour."""
    return forecasts.latest_forecast(T.read_predictions(spark, folder))


def backfilled_predictions(spark, folder):
    """Forecasts issued at or after their own target time."""
    return forecasts.backfilled_predictions(T.read_predictions(spark, folder))


def actual_vs_predicted(spark, folder):
    """Latest forecasts aligned with the stored value of their hour, with the error."""
    return forecasts.actual_vs_predicted(T.read_predictions(spark, folder), canonical(spark, folder))


def forecast_error_summary(spark, folder):
    """Forecast error scores per series and metric."""
    return forecasts.error_scores(actual_vs_predicted(spark, folder), "series_id", "metric")


def forecast_drift(spark, folder):
    """Change of forecast error between consecutive weeks per series and metric, to flag forecasts that stop fitting."""
    return forecasts.forecast_drift(actual_vs_predicted(spark, folder))


def forecast_error_by_lead(spark, folder):
    """Forecast error scores per metric and lead time."""
    return forecasts.error_scores(actual_vs_predicted(spark, folder), "metric", "lead_hours")


def forecast_vs_baseline(spark, folder):
    """Whether the stored forecasts beat the seasonal naive rule on the same targets, per series and metric."""
    return forecasts.forecast_vs_baseline(actual_vs_predicted(spark, folder), canonical(spark, folder))


def forecast_coverage(spark, folder):
    """Share of stored hours per series, metric and day that had a usable forecast."""
    return forecasts.forecast_coverage(T.read_predictions(spark, folder), canonical(spark, folder))


def seasonal_naive_backtest(spark, folder):
    """Scores of the seasonal naive rule over the whole stored history."""
    return forecasts.seasonal_naive_backtest(canonical(spark, folder))


def forecast_multi_day(spark, folder, horizon: int = 72, issued_at=None):
    """Seasonal naive forecast several days ahead (default 72 hours)."""
    return forecasts.seasonal_naive(canonical(spark, folder), issued_at=issued_at, horizon=horizon)


# Run log ------------------------------------------------------------------------------

def run_health_daily(spark, folder):
    """Runs, rows inserted and run time per day and status."""
    return runlog.run_health_daily(T.read_runs(spark, folder))


def run_error_categories(spark, folder):
    """Failed and partial runs grouped by the first line of their error."""
    return runlog.run_error_categories(T.read_runs(spark, folder))


def run_latency_percentiles(spark, folder):
    """Approximate median and 95th percentile run time per series."""
    return runlog.run_latency_percentiles(T.read_runs(spark, folder))


def missed_runs(spark, folder):
    """Half-hour run slots with no logged run, per series and day."""
    return runlog.missed_runs(T.read_runs(spark, folder))


# The feed's own values ----------------------------------------------------------------

def feed_forecast_error(spark, folder):
    """Error scores of the forecasts that the feed itself publishes, per series and lead time."""
    return PB.feed_forecast_error(PB.published_values(T.read_polls(spark, folder)))


def half_hourly_curve(spark, folder):
    """Half-hourly intensity of each series: actuals where the feed has reported them, else its latest forecasts."""
    return PB.half_hourly_curve(PB.published_values(T.read_polls(spark, folder)))


# Stored telemetry against landed polls ------------------------------------------------

def telemetry_replay_audit(spark, folder):
    """Stored telemetry compared hour by hour with what the landed polls give."""
    return reconcile.replay_audit(canonical(spark, folder), hourly.hour_winners(decoded(spark, folder)))


def late_actuals(spark, folder):
    """Hours kept with a forecast for which the feed later reported the actual value."""
    return reconcile.late_actuals(decoded(spark, folder))


def telemetry_gap_backfill(spark, folder):
    """Missing telemetry hours that landed polls can fill."""
    return reconcile.gap_backfill(hourly.first_per_hour(decoded(spark, folder)), T.read_telemetry(spark, folder))


def outage_causes(spark, folder):
    """Why each missing telemetry hour is missing."""
    return reconcile.outage_causes(decoded(spark, folder), canonical(spark, folder), T.read_runs(spark, folder))
