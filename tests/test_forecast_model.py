"""Forecasting with a user-supplied model through applyInPandas."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from wattline.operators import forecasts, telemetry as TM
from wattline.sources import tables as T


def last_value_model(history: pd.DataFrame, horizon: int, issued_at: pd.Timestamp) -> pd.DataFrame:
    return pd.DataFrame({"h": range(1, horizon + 1), "predicted": [float(history["value"].iloc[-1])] * horizon})


def test_model_forecast_issues_at_latest_hour(spark, tables):
    folder = tables("sf0.001")
    canonical = TM.canonical_hours(T.read_telemetry(spark, folder))
    got = forecasts.model_forecast(canonical, last_value_model, horizon=6)
    issues = {r.series_id: r.issued_at for r in canonical.groupBy("series_id").agg(F.max("timestamp").alias("issued_at")).collect()}
    rows = got.collect()
    assert rows
    for r in rows:
        assert r.issued_at == issues[r.series_id]
        assert 1 <= (r.target_time - r.issued_at).total_seconds() / 3600 <= 6
    per_group = got.groupBy("series_id", "metric").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_group) == (6, 6)


def test_model_gets_whole_history(spark):
    hours = spark.range(600).selectExpr(  # made up for the test: a series longer than a month
        "id", "'long' as series_id", "timestamp '2025-06-01' + make_dt_interval(0, id) as timestamp", "100 as overall_intensity",
        *(f"10D as fuel_{fuel}_perc" for fuel in ("gas", "nuclear", "wind", "solar")))

    def count_model(history: pd.DataFrame, horizon: int, issued_at: pd.Timestamp) -> pd.DataFrame:
        return pd.DataFrame({"h": [1], "predicted": [float(len(history))]})

    got = forecasts.model_forecast(TM.canonical_hours(hours), count_model, horizon=1).collect()
    assert {r.predicted for r in got} == {600.0} and len(got) == 5


def test_profile_model_counts_from_the_issue_hour():
    hours = pd.date_range("2025-06-01", periods=46, freq="h")  # the last two hours before the issue have no value
    history = pd.DataFrame({"timestamp": hours, "value": [float(t.hour) for t in hours]})
    got = forecasts.daily_profile_model(history, 3, hours[-1] + pd.Timedelta(hours=2))
    assert got["predicted"].tolist() == [0.0, 1.0, 2.0]
