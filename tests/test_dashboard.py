"""The dashboard job: its rows against a plain-Python version, reruns, and later polls."""

from __future__ import annotations

from datetime import timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_queries as B
from frames import assert_same_rows, spark_rows
from landing import split_polls
from wattline.plans import dashboard as D
from wattline.sources import storage
from wattline.sources import tables as T

METRICS = ("intensity", "gas", "nuclear", "wind", "solar")
COLUMNS = ["series_id", "metric", "target_time", "actual", "predicted", "issued_at", "error"]


def utc(t):
    return t.astimezone(timezone.utc)


def expected(folder):
    """The dashboard after one refresh, computed row by row."""
    read = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()
    hours = {}
    for rid, series, at, *values in sorted(read("grid_telemetry", 'id, series_id, "timestamp", overall_intensity, fuel_gas_perc, fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc')):
        hours.setdefault((series, utc(at).replace(minute=0, second=0, microsecond=0)), values)
    for key, (p, _) in B.first_per_hour(B.load(folder)[0]).items():
        hours.setdefault(key, [p["overall_intensity"], *(p[f] for f in METRICS[1:])])
    actual, latest = {}, {}
    for (series, hour), values in hours.items():
        latest[series] = max(latest.get(series, hour), hour)
        for metric, value in zip(METRICS, values):
            if value is not None:
                actual[series, metric, hour] = float(value)
        actual[series, "other", hour] = float(100 - sum(B.dec3(v) for v in values[1:] if v is not None))
    forecasts = {}
    stored = [(s, m, utc(i), utc(t), p) for s, m, i, t, p in read("predictions", "series_id, metric, issued_at, target_time, predicted")]
    known = {row[:4] for row in stored}
    for series, last in latest.items():
        for h in range(1, 25):
            for metric in METRICS:
                row = (series, metric, last, last + timedelta(hours=h))
                value = actual.get((series, metric, row[3] - timedelta(hours=24)))
                if value is not None and row not in known:
                    stored.append((*row, value))
    for series, metric, issued, target, predicted in stored:
        key = (series, metric, target)
        if predicted is not None and issued < target and (key not in forecasts or issued > forecasts[key][1]):
            forecasts[key] = (predicted, issued)
    rows = []
    for key in actual.keys() | forecasts.keys():
        a, (p, issued) = actual.get(key), forecasts.get(key, (None, None))
        rows.append((*key, a, p, issued, None if a is None or p is None else a - p))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_holds_actual_and_predicted(spark, tables, scale):
    got = D.dashboard_refresh(spark, tables(scale))
    assert got.columns == COLUMNS
    assert_same_rows(spark_rows(got, COLUMNS), expected(tables(scale)), 3, "dashboard")


def sizes(spark, state):
    names = ("grid_telemetry", "etl_runs", "quarantine", "predictions", "dashboard", "dashboard_built")
    return {name: spark.read.parquet(f"{state}/{name}").count() for name in names}


def test_later_polls_build_on_the_tables_and_a_rerun_adds_nothing(spark, tables, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    for name in ("grid_telemetry", "etl_runs", "predictions"):
        spark.read.parquet(T.table_path(tables("sf0.001"), name)).write.parquet(T.table_path(folder, name))
    files = split_polls(tables("sf0.001"), tmp_path / "parts", 2)
    half = T.read_parquet(spark, str(files[0]), T.POLLS_SCHEMA)
    half.write.parquet(T.table_path(folder, "polls"))
    first = D.dashboard_refresh(spark, folder, state).count()
    before = sizes(spark, state)
    assert D.dashboard_refresh(spark, folder, state).count() == first
    assert sizes(spark, state) == before
    T.read_parquet(spark, str(files[1]), T.POLLS_SCHEMA).write.mode("append").parquet(T.table_path(folder, "polls"))
    rows = spark_rows(D.dashboard_refresh(spark, folder, state), COLUMNS)
    actuals = [r[:4] for r in rows if r[3] is not None]
    assert_same_rows(actuals, [r[:4] for r in expected(tables("sf0.001")) if r[3] is not None], 3, "later polls")
    after = sizes(spark, state)
    assert all(after[name] > before[name] for name in before)


def test_a_stopped_refresh_is_made_good(spark, tables, tmp_path, monkeypatch):
    folder, state = tables("sf0.001"), str(tmp_path / "state")

    def stop(*_):
        raise RuntimeError("made up for the test: the run ends before the dashboard is written")

    monkeypatch.setattr(D, "dashboard_rows", stop)
    with pytest.raises(RuntimeError):
        D.dashboard_refresh(spark, folder, state)
    monkeypatch.undo()
    assert_same_rows(spark_rows(D.dashboard_refresh(spark, folder, state), COLUMNS), expected(folder), 3, "made good")


def test_only_dates_with_news_are_rebuilt(spark, tables, tmp_path):
    folder, state = tables("sf0.001"), str(tmp_path / "state")
    D.dashboard_refresh(spark, folder, state)
    paths = [f"{state}/{name}" for name in ("grid_telemetry", "predictions", "dashboard")]
    assert D.publish(spark, *paths) == []
    one = storage.read_telemetry_table(spark, paths[0]).limit(1).withColumn("id", F.lit(0).cast("long")).checkpoint()
    storage.append(one, paths[0], ["date"])
    assert D.publish(spark, *paths) == [one.first().date]
