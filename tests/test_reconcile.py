"""Feed values and reconciliation reports, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta, timezone

import duckdb
import pytest

import brute_queries as B
from brute_decode import parse_window, parsed
from frames import assert_same_rows, spark_rows
from wattline.operators import forecasts
from wattline.plans import reports
from wattline.sources import tables as T

HOUR = timedelta(hours=1)
VALUES = ("overall_intensity", "fuel_gas_perc", "fuel_nuclear_perc", "fuel_wind_perc", "fuel_solar_perc")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, tables):
    folder = tables(request.param)
    polls, raw = B.load(folder)
    return folder, polls, raw


def floor(t):
    return t.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def stored(folder):
    """The lowest-id stored row of each series and hour."""
    rows = duckdb.sql(f"SELECT series_id, \"timestamp\", id, {', '.join(VALUES)} FROM read_parquet('{folder}/grid_telemetry.parquet') ORDER BY id DESC").fetchall()
    return {(s, floor(t)): rest for s, t, *rest in rows}


def gap_hours(taken):
    hours = defaultdict(set)
    for series, hour in taken:
        hours[series].add(hour)
    return {(s, min(h) + k * HOUR) for s, h in hours.items() for k in range((max(h) - min(h)) // HOUR) if min(h) + k * HOUR not in h}


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def published(polls, raw):
    """(poll, place, start, actual, forecast) of every listed half hour."""
    documents = {pid: text for pid, _, _, text, _ in raw}
    for pid, p in polls.items():
        if not p["intensity_decoded"]:
            continue
        for pos, e in enumerate(parsed(documents[pid])["data"]):
            start = parse_window(e.get("from")) if isinstance(e, dict) else None
            if start is not None:
                values = e.get("intensity") if isinstance(e.get("intensity"), dict) else {}
                yield p, pos, start, number(values.get("actual")), number(values.get("forecast"))


def check(spark, folder, name, columns, want, keys=2):
    got = getattr(reports, name)(spark, folder)
    assert got.columns == columns
    assert want, "the tables hold cases of this report"
    assert_same_rows(spark_rows(got, columns), want, keys, name)


def test_feed_forecast_error(spark, case):
    folder, polls, raw = case
    rows = list(published(polls, raw))
    actuals = {}
    for p, pos, start, actual, _ in sorted(rows, key=lambda r: r[0]["poll_id"]):
        if pos == 0 and actual:
            actuals[p["series_id"], start] = actual
    errors = defaultdict(list)
    for p, _, start, _, forecast in rows:
        if start > p["fetched_at"] and forecast is not None and (p["series_id"], start) in actuals:
            errors[p["series_id"], (start - p["fetched_at"]) // HOUR].append(actuals[p["series_id"], start] - forecast)
    want = [(s, lead, len(e), sum(map(abs, e)) / len(e), math.sqrt(sum(x * x for x in e) / len(e)), sum(e) / len(e)) for (s, lead), e in errors.items()]
    check(spark, folder, "feed_forecast_error", ["series_id", "lead_hours", "n", "mae", "rmse", "bias"], want)


def test_half_hourly_curve(spark, case):
    folder, polls, raw = case
    best = {}
    for p, pos, start, actual, forecast in published(polls, raw):
        for value, is_actual in ((actual, True), (forecast, False)):
            if value is not None and 0 <= value <= 1000 and not (is_actual and value == 0):
                word = (is_actual, p["poll_id"], -pos, value)
                best[p["series_id"], start] = max(best.get((p["series_id"], start), word), word)
    want = [(s, start, value, is_actual, pid) for (s, start), (is_actual, pid, _, value) in best.items()]
    check(spark, folder, "half_hourly_curve", ["series_id", "from_ts", "intensity", "is_actual", "poll_id"], want)


def test_telemetry_replay_audit(spark, case):
    folder, polls, _ = case
    kept = stored(folder)
    first = {key: B.telemetry_row(p) for key, (p, _) in B.first_per_hour(polls).items()}
    want = []
    for key in kept.keys() | first.keys():
        a, b = kept.get(key), first.get(key)
        differences = None
        if a and b:
            differences = tuple(c for c, x, y in zip(VALUES, a[1:], b[4:9]) if x != y)
        status = "stored only" if not b else "polls only" if not a else "differs" if differences else "same"
        want.append((*key, a and a[0], b and b[0], status, differences))
    check(spark, folder, "telemetry_replay_audit", ["series_id", "hour", "stored_id", "poll_id", "status", "differences"], want)


def test_replay_audit_tells_null_from_values(spark):
    at = "2025-06-01 10:00:00"
    columns = "id long, series_id string, timestamp string, overall_intensity int, fuel_gas_perc double, fuel_nuclear_perc double, fuel_wind_perc double, fuel_solar_perc double"
    frame = lambda rows: spark.createDataFrame(rows, columns).withColumn("timestamp", reports.F.col("timestamp").cast("timestamp"))
    from wattline.operators.reconcile import replay_audit
    kept = frame([(1, "a", at, None, 1.0, None, 3.0, 4.0), (2, "b", at, 5, 1.0, 2.0, 3.0, 4.0)])
    landed = frame([(7, "a", at, None, 1.0, 2.0, 3.0, 4.5), (8, "b", at, 5, 1.0, 2.0, 3.0, 4.0), (9, "B", at, 5, 1.0, 2.0, 3.0, 4.0)])
    got = {r.series_id: (r.status, r.differences) for r in replay_audit(kept, landed).collect()}
    assert got == {"a": ("differs", ["fuel_nuclear_perc", "fuel_solar_perc"]), "b": ("same", []), "B": ("polls only", None)}


def test_late_actuals(spark, case):
    folder, polls, _ = case
    corrections = {}
    for p in sorted(polls.values(), key=lambda p: p["poll_id"]):
        if p["reject_reason"] is None and not p["used_forecast"] and p["intensity_ok"]:
            corrections[p["series_id"], p["from_ts"]] = p
    want = []
    for (series, hour), (p, _) in B.first_per_hour(polls).items():
        c = corrections.get((series, p["from_ts"]))
        if p["used_forecast"] and p["from_ts"] is not None and c and c["poll_id"] > p["poll_id"]:
            kept, actual = p["overall_intensity"], c["overall_intensity"]
            want.append((series, hour, p["poll_id"], kept, c["poll_id"], actual, None if kept is None else actual - kept))
    check(spark, folder, "late_actuals", ["series_id", "hour", "poll_id", "kept_intensity", "actual_poll_id", "actual_intensity", "change"], want)


def test_telemetry_gap_backfill(spark, case):
    folder, polls, _ = case
    gaps = gap_hours(stored(folder))
    want = [(*key, p["poll_id"], n) for key, (p, n) in B.first_per_hour(polls).items() if key in gaps]
    check(spark, folder, "telemetry_gap_backfill", ["series_id", "hour", "poll_id", "polls_in_hour"], want)


def test_outage_causes(spark, case):
    folder, polls, _ = case
    readings = {key: n for key, (_, n) in B.first_per_hour(polls).items()}
    rejected, failed = defaultdict(list), defaultdict(list)
    for p in polls.values():
        if p["reject_reason"] is not None:
            rejected[p["series_id"], floor(p["fetched_at"])].append((p["poll_id"], p["reject_reason"]))
    for rid, series, at, message in duckdb.sql(f"SELECT id, series_id, run_timestamp, error_message FROM read_parquet('{folder}/etl_runs.parquet') WHERE status IN ('failure', 'partial')").fetchall():
        failed[series, floor(at)].append((rid, message and message.split("\n")[0]))
    want = []
    for key in gap_hours(stored(folder)):
        counts = (readings.get(key, 0), len(rejected[key]), len(failed[key]))
        cause, reason = "no reading", None
        if counts[0]:
            cause = "not ingested"
        elif counts[1]:
            cause, reason = "rejected", min(rejected[key])[1]
        elif counts[2]:
            cause, reason = "run failed", min(failed[key], key=lambda r: r[0])[1]
        want.append((*key, cause, reason, *counts))
    check(spark, folder, "outage_causes", ["series_id", "hour", "cause", "reason", "readings", "rejected", "failed_runs"], want)


def test_baseline_repeats_the_last_day_known_at_issue(spark):
    at = lambda text: reports.F.lit(text).cast("timestamp")
    hours = spark.createDataFrame([("s", f"2025-06-0{d} 12:00:00", v) for d, v in ((1, 10), (2, 20), (3, 30))], "series_id string, t string, overall_intensity int")
    canonical = hours.select("series_id", at("2025-01-01").alias("timestamp"), "t", "overall_intensity", *[reports.F.lit(None).cast("double").alias(c) for c in VALUES[1:]])
    canonical = canonical.withColumn("timestamp", reports.F.col("t").cast("timestamp"))
    errors = spark.range(1).select(
        reports.F.lit("s").alias("series_id"), reports.F.lit("intensity").alias("metric"), at("2025-06-03 12:00:00").alias("target_time"),
        at("2025-06-02 06:00:00").alias("issued_at"), reports.F.lit(25.0).alias("predicted"), reports.F.lit(30.0).alias("actual"))
    row = forecasts.forecast_vs_baseline(errors, canonical).first()  # issued 30 hours ahead: two days back
    assert (row.n, row.mae, row.baseline_mae, row.skill) == (1, 5.0, 20.0, 0.75)
