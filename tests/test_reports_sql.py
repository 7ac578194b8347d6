"""Reports over stored telemetry, forecasts and the run log, checked against reference SQL."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck, rows_of, spark_rows
from wattline.operators import audits, forecasts, runlog, telemetry
from wattline.plans import reports

# (report, reference SQL, number of key columns)
CASES = [
    ("telemetry_dedup_repair", telemetry.CANONICAL_HOURS_SQL, 2),
    ("hour_occupancy", telemetry.HOUR_OCCUPANCY_SQL, 2),
    ("telemetry_duplicate_hours", telemetry.DUPLICATE_HOURS_SQL, 2),
    ("hour_coverage_daily", telemetry.HOUR_COVERAGE_DAILY_SQL, 2),
    ("daily_intensity_stats", telemetry.DAILY_INTENSITY_STATS_SQL, 2),
    ("diurnal_profile", telemetry.DIURNAL_PROFILE_SQL, 2),
    ("renewable_share_daily", telemetry.RENEWABLE_SHARE_DAILY_SQL, 2),
    ("intensity_wind_correlation", telemetry.INTENSITY_WIND_CORRELATION_SQL, 1),
    ("greenest_hours", telemetry.GREENEST_HOURS_SQL, 3),
    ("intensity_rolling_24h", telemetry.INTENSITY_ROLLING_24H_SQL, 2),
    ("intensity_hourly_change", telemetry.INTENSITY_HOURLY_CHANGE_SQL, 2),
    ("feed_outages", telemetry.FEED_OUTAGES_SQL, 2),
    ("carbon_weighted_mix_daily", telemetry.CARBON_WEIGHTED_MIX_DAILY_SQL, 2),
    ("mix_completion", telemetry.MIX_COMPLETION_SQL, 1),
    ("mix_long", telemetry.MIX_LONG_SQL, 4),
    ("last_24h", telemetry.LAST_24H_SQL, 1),
    ("latest_forecast", forecasts.LATEST_FORECAST_SQL, 4),
    ("backfilled_predictions", forecasts.BACKFILLED_PREDICTIONS_SQL, 4),
    ("actual_vs_predicted", forecasts.ACTUAL_VS_PREDICTED_SQL, 3),
    ("forecast_error_summary", forecasts.FORECAST_ERROR_SUMMARY_SQL, 2),
    ("forecast_drift", forecasts.FORECAST_DRIFT_SQL, 3),
    ("forecast_vs_baseline", forecasts.FORECAST_VS_BASELINE_SQL, 2),
    ("forecast_error_by_lead", forecasts.FORECAST_ERROR_BY_LEAD_SQL, 2),
    ("forecast_coverage", forecasts.FORECAST_COVERAGE_SQL, 3),
    ("seasonal_naive_backtest", forecasts.SEASONAL_NAIVE_BACKTEST_SQL, 2),
    ("forecast_multi_day", forecasts.FORECAST_MULTI_DAY_SQL, 4),
    ("run_health_daily", runlog.RUN_HEALTH_DAILY_SQL, 2),
    ("run_error_categories", runlog.RUN_ERROR_CATEGORIES_SQL, 2),
    ("missed_runs", runlog.MISSED_RUNS_SQL, 2),
    ("duplicate_deliveries", audits.DUPLICATE_DELIVERIES_SQL, 2),
]

KEY_ORDER = {"mix_long": ["id", "fuel", "series_id", "timestamp", "share"],
             "forecast_multi_day": ["series_id", "metric", "target_time", "issued_at", "predicted"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables, scale, name, sql, keys):
    folder = tables(scale)
    got = getattr(reports, name)(spark, folder)
    cols = KEY_ORDER.get(name, got.columns)
    want = duck(folder, sql)
    assert sorted(want.columns) == sorted(got.columns)
    assert_same_rows(spark_rows(got, cols), rows_of(want, cols), keys, name)


def test_forecast_job_matches_sql(spark, tables):
    from wattline.plans import forecast_jobs
    folder = tables("sf0.01")
    got = forecast_jobs.forecast(spark, folder)
    cols = ["series_id", "metric", "target_time", "issued_at", "predicted"]
    assert_same_rows(spark_rows(got, cols), rows_of(duck(folder, forecasts.FORECAST_SQL), cols), 3, "forecast")
