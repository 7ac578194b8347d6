"""Poll-side queries checked against the plain-Python decoder over whole tables."""

from __future__ import annotations

import pytest

import brute_queries as B
from frames import assert_same_rows, spark_rows
from wattline.plans import reports

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, tables):
    folder = tables(request.param)
    polls, raw = B.load(folder)
    return folder, polls, raw


def accepted(polls):
    return [p for p in polls.values() if p["reject_reason"] is None]


def check(spark, folder, name, cols, want, keys=1):
    got = getattr(reports, name)(spark, folder)
    assert got.columns == cols, (name, got.columns)
    assert_same_rows(spark_rows(got, cols), want, keys, name)


def test_payload_rejects(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], p["series_id"], p["fetched_at"], p["reject_reason"]) for p in polls.values()
            if p["reject_reason"] is not None]
    check(spark, folder, "payload_rejects", ["poll_id", "series_id", "fetched_at", "reject_reason"], want)


def test_intensity_ingest(spark, case):
    folder, polls, _ = case
    cols = ["poll_id", "series_id", "fetched_at", "from_text", "to_text", "actual", "actual_kind", "actual_text",
            "forecast", "forecast_kind"]
    want = [tuple(p[c] for c in cols) for p in polls.values() if p["intensity_decoded"]]
    check(spark, folder, "intensity_ingest", cols, want)


def test_generation_ingest(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], e["pos"], e["fuel"], e["perc"], e["perc_kind"])
            for p in polls.values() if p["generation_present"] for e in p["entries"]]
    check(spark, folder, "generation_ingest", ["poll_id", "pos", "fuel", "perc", "perc_kind"], want, keys=2)


@pytest.mark.parametrize("name,cols", [
    ("intensity_fallback", ["poll_id", "chosen_value", "chosen_kind", "used_forecast"]),
    ("window_timestamps", ["poll_id", "from_ts", "to_ts", "start_ts", "ts_defaulted"]),
    ("hour_bucket", ["poll_id", "series_id", "hour", "date"]),
    ("fuel_mix_wide", ["poll_id", "gas", "nuclear", "wind", "solar"]),
    ("freshness_check", ["poll_id", "age_hours", "is_stale"]),
    ("fuel_check", ["poll_id", "gas_ok", "nuclear_ok", "wind_ok", "solar_ok"]),
    ("timestamp_check", ["poll_id", "timestamp_ok", "ts_defaulted"]),
    ("quality_verdict", ["poll_id", "quality_ok", "quality_errors"]),
])
def test_accepted_views(spark, case, name, cols):
    folder, polls, _ = case
    extra = {"timestamp_ok": True}

    def val(p, c):
        if c in extra:
            return extra[c]
        v = p[c]
        return tuple(v) if isinstance(v, list) else v
    want = [tuple(val(p, c) for c in cols) for p in accepted(polls)]
    check(spark, folder, name, cols, want)


def test_intensity_check(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], p["intensity_ok"], p["intensity_reason"]) for p in accepted(polls)]
    check(spark, folder, "intensity_check", ["poll_id", "intensity_ok", "reason"], want)


def test_telemetry_rows(spark, case):
    folder, polls, _ = case
    cols = ["poll_id", "series_id", "timestamp", "date", "overall_intensity", "fuel_gas_perc", "fuel_nuclear_perc",
            "fuel_wind_perc", "fuel_solar_perc", "quality_ok", "quality_errors", "is_stale", "ts_defaulted"]
    check(spark, folder, "telemetry_rows", cols, [B.telemetry_row(p) for p in accepted(polls)])


def test_poll_pairing(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], p["series_id"], p["from_text"], p["actual"], p["mix_entries"]) for p in accepted(polls)]
    check(spark, folder, "poll_pairing", ["poll_id", "series_id", "from_text", "actual", "mix_entries"], want)


def test_stale_readings(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], p["series_id"], p["fetched_at"], p["hour"], p["age_hours"])
            for p in accepted(polls) if p["is_stale"]]
    check(spark, folder, "stale_readings", ["poll_id", "series_id", "fetched_at", "hour", "age_hours"], want)


def test_mix_sum_audit(spark, case):
    folder, polls, _ = case
    want = [(p["poll_id"], p["series_id"], p["mix_entries"], p["mix_total"]) for p in accepted(polls)
            if abs(p["mix_total"] - 100) > 0.5]
    check(spark, folder, "mix_sum_audit", ["poll_id", "series_id", "entries", "mix_total"], want)


def test_first_per_hour(spark, case):
    folder, polls, _ = case
    want = [B.telemetry_row(w) + (n,) for (w, n) in B.first_per_hour(polls).values()]
    got = reports.first_per_hour(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), want, 1, "first_per_hour")


def test_new_hours(spark, case):
    folder, polls, _ = case
    taken = B.stored_hours(folder)
    want = [B.telemetry_row(w) for key, (w, _) in B.first_per_hour(polls).items() if key not in taken]
    got = reports.new_hours(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), want, 1, "new_hours")


def test_run_outcomes(spark, case):
    folder, polls, _ = case
    want = B.outcomes(polls, B.stored_hours(folder))
    got = reports.run_outcomes(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), want, 1, "run_outcomes")


def test_hourly_mix_report(spark, case):
    folder, polls, _ = case
    got = reports.hourly_mix_report(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), B.hourly_mix(polls), 2, "hourly_mix_report")


def test_quality_daily_report(spark, case):
    folder, polls, _ = case
    counts = {}
    for p in polls.values():
        date = p["fetched_at"].date()
        if p["reject_reason"] is not None:
            outs = [p["reject_reason"]]
        else:
            outs = ["accepted"] + (["stale"] if p["is_stale"] else []) + p["quality_errors"]
        for o in outs:
            counts[(p["series_id"], date, o)] = counts.get((p["series_id"], date, o), 0) + 1
    want = [(s, d, o, n) for (s, d, o), n in counts.items()]
    got = reports.quality_daily_report(spark, folder)
    from frames import _norm
    want = [tuple(_norm(x) for x in r) for r in want]
    assert_same_rows(spark_rows(got, got.columns), want, 3, "quality_daily_report")


def test_fuel_name_audit(spark, case):
    folder, polls, _ = case
    agg = {}
    for p in polls.values():
        if not p["generation_present"]:
            continue
        for e in p["entries"]:
            a = agg.setdefault(e["fuel"], [0, set()])
            a[0] += 1
            a[1].add(p["poll_id"])
    tracked = lambda f: f.lower() if f is not None and f.lower() in ("gas", "nuclear", "wind", "solar") else None
    want = [(f, tracked(f), n, len(ids)) for f, (n, ids) in agg.items()]
    got = reports.fuel_name_audit(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), want, 1, "fuel_name_audit")


def test_silent_series(spark, case):
    folder, polls, _ = case
    as_of = max(p["fetched_at"] for p in polls.values())
    last = {}
    for p in accepted(polls):
        last[p["series_id"]] = max(last.get(p["series_id"], p["fetched_at"]), p["fetched_at"])
    want = [(s, t, B.hours(as_of - t)) for s, t in last.items() if B.hours(as_of - t) > 2]
    got = reports.silent_series(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), want, 1, "silent_series")


def _rank_ok(values, q, got, n):
    """``got`` is a value present whose rank lies within 0.01 n (at least 1) of q n."""
    values = sorted(values)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= tol for r in ranks)


def test_ingest_lag_quantiles(spark, case):
    folder, polls, _ = case
    ages = {}
    for p in accepted(polls):
        ages.setdefault(p["series_id"], []).append(p["age_hours"])
    got = {r.series_id: r for r in reports.ingest_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(ages)
    for s, vals in ages.items():
        r = got[s]
        assert r.n == len(vals)
        assert r.stale == sum(v > 2 for v in vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, len(vals)), (s, q, v)


def test_series_hours_approx(spark, case):
    folder, polls, _ = case
    per_day = {}
    for p in accepted(polls):
        d = per_day.setdefault(p["date"], [0, set()])
        d[0] += 1
        d[1].add((p["series_id"], p["hour"]))
    got = {r.date: r for r in reports.series_hours_approx(spark, folder).collect()}
    assert set(got) == set(per_day)
    for d, (n, pairs) in per_day.items():
        assert got[d].polls == n
        assert abs(got[d].approx_series_hours - len(pairs)) <= 0.05 * len(pairs)


def test_duplicate_polls_counted_once(spark, case):
    folder, polls, raw = case
    assert len(raw) > len(polls), "the test tables carry redelivered polls"
    assert reports.payload_rejects(spark, folder).count() + reports.quality_verdict(spark, folder).count() == len(polls)
