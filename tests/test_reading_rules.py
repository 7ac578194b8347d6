"""Decoding and validation rules on small hand-built polls, odd ones included.

All documents below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattline.functions.variants import numeric_text_value
from wattline.operators.decode import decode_polls
from wattline.sources.tables import POLLS_SCHEMA, use_feed_settings

FETCH = datetime(2025, 12, 9, 15, 10)


def intensity(actual=..., forecast=..., frm="2025-12-09T14:30Z", to="2025-12-09T15:00Z"):
    it = {}
    if actual is not ...:
        it["actual"] = actual
    if forecast is not ...:
        it["forecast"] = forecast
    rec = {"intensity": it}
    if frm is not ...:
        rec["from"] = frm
    if to is not ...:
        rec["to"] = to
    return json.dumps({"data": [rec]})


def generation(mix, as_list=False):
    rec = {"generationmix": mix}
    return json.dumps({"data": [rec] if as_list else rec})


GOOD_MIX = [{"fuel": "gas", "perc": 45.5}, {"fuel": "nuclear", "perc": 20.0},
            {"fuel": "wind", "perc": 25.3}, {"fuel": "solar", "perc": 5.2}]


def run(spark, docs, fetched=None):
    rows = [(i + 1, "s1", (fetched or {}).get(i, FETCH), ij, gj) for i, (ij, gj) in enumerate(docs)]
    out = decode_polls(spark.createDataFrame(rows, POLLS_SCHEMA)).collect()
    return [r.asDict() for r in sorted(out, key=lambda r: r.poll_id)]


def test_intensity_bounds(spark):
    cases = [150, 0, 1000, 250.5, None, -10, 1500, "150"]
    got = run(spark, [(intensity(actual=v, forecast=None if v != 0 else ...), generation(GOOD_MIX)) for v in cases])
    # 0 falls back to the forecast, which is absent here: the value is lost, as the collector did.
    assert [g["intensity_ok"] for g in got] == [True, False, True, True, False, False, False, False]
    assert [g["intensity_reason"] for g in got] == [None, "null", None, None, "null", "range", "range", "type"]
    assert got[3]["overall_intensity"] == 250  # half to even
    assert got[7]["chosen_value"] == 150.0 and got[7]["overall_intensity"] == 150


def test_fallback_to_forecast(spark):
    got = run(spark, [(intensity(actual=0, forecast=120), generation(GOOD_MIX)),
                      (intensity(actual=None, forecast=120), generation(GOOD_MIX)),
                      (intensity(forecast=120), generation(GOOD_MIX)),
                      (intensity(actual="", forecast=7), generation(GOOD_MIX)),
                      (intensity(actual=180, forecast=120), generation(GOOD_MIX))])
    assert [g["chosen_value"] for g in got] == [120.0, 120.0, 120.0, 7.0, 180.0]
    assert [g["used_forecast"] for g in got] == [True, True, True, True, False]


def test_fuel_shares(spark):
    mix = [{"fuel": "GAS", "perc": 10}, {"fuel": "gas", "perc": 20}, {"fuel": " wind", "perc": 30},
           {"fuel": "ＳＯＬＡＲ", "perc": 3}, {"fuel": "nuclear", "perc": "50"}, {"fuel": "coal"}]
    got = run(spark, [(intensity(actual=180), generation(mix, as_list=True)),
                      (intensity(actual=180), generation([{"fuel": "wind", "perc": -5}, {"fuel": "solar", "perc": 150},
                                                          {"fuel": "gas", "perc": 100}, {"fuel": "nuclear", "perc": 25.7}]))])
    assert (got[0]["gas"], got[0]["nuclear"], got[0]["wind"], got[0]["solar"]) == (10.0, 50.0, 0.0, 0.0)
    assert got[0]["reject_reason"] is None
    assert (got[1]["gas_ok"], got[1]["nuclear_ok"], got[1]["wind_ok"], got[1]["solar_ok"]) == (True, True, False, False)
    assert got[1]["quality_errors"] == ["wind", "solar"]


def test_window_times(spark):
    forms = ["2025-12-09T14:00Z", "2025-12-09T14:00+00:00", "2025-12-09T14:30+01:00", "2025-12-09T14:30:15Z",
             "2025-12-09T14:30:00.000Z", "2025-12-09", "invalid", "", None]
    got = run(spark, [(intensity(actual=180, frm=f), generation(GOOD_MIX)) for f in forms])
    assert [g["from_ts"] for g in got[:4]] == [datetime(2025, 12, 9, 14, 0), datetime(2025, 12, 9, 14, 0),
                                               datetime(2025, 12, 9, 13, 30), datetime(2025, 12, 9, 14, 30, 15)]
    assert all(g["from_ts"] is None and g["ts_defaulted"] for g in got[4:])
    assert got[2]["hour"] == datetime(2025, 12, 9, 14, 0)  # written hour relabelled as UTC
    assert got[5]["hour"] == datetime(2025, 12, 9, 15, 0)  # defaulted to the fetch hour
    assert all(g["timestamp_ok"] for g in got)


def test_freshness_edges(spark):
    doc = (intensity(actual=180, frm="2025-12-09T13:00Z"), generation(GOOD_MIX))
    got = run(spark, [doc, doc, (intensity(actual=180, frm="2025-12-09T16:00Z"), generation(GOOD_MIX))],
              fetched={0: datetime(2025, 12, 9, 15, 0, 0), 1: datetime(2025, 12, 9, 15, 0, 1)})
    assert [g["is_stale"] for g in got] == [False, True, False]  # exactly 2 h is fresh; future is fresh
    assert all(g["quality_ok"] for g in got), "staleness warns but never fails quality"


@pytest.mark.parametrize("ij,gj,reason", [
    (None, generation(GOOD_MIX), "intensity unreadable"),
    ('{"data":[{"intensity":{"actual":NaN}}]}', generation(GOOD_MIX), "intensity unreadable"),
    ('{"data":[{"from":"2025-12-09T14', generation(GOOD_MIX), "intensity unreadable"),
    ('{"data":[]}', generation(GOOD_MIX), "No intensity data returned"),
    ('{"data":{}}', generation(GOOD_MIX), "No intensity data returned"),
    ('{"error":"x"}', generation(GOOD_MIX), "No intensity data returned"),
    ('{"data":{"from":"x"}}', generation(GOOD_MIX), "intensity malformed"),
    ('{"data":[{"intensity":null}]}', generation(GOOD_MIX), "intensity malformed"),
    ('{"data":[5]}', generation(GOOD_MIX), "intensity malformed"),
    (intensity(actual=180), None, "generation unreadable"),
    (intensity(actual=180), '{"data":[]}', "No generation data returned"),
    (intensity(actual=180), '{"data":null}', "No generation data returned"),
    (intensity(actual=180), '{"data":{"generationmix":null}}', "generation malformed"),
    (intensity(actual=180), generation([{"fuel": None, "perc": 1}, {"fuel": "gas", "perc": 2}]), "generation malformed"),
    (intensity(actual=180), generation([{"fuel": "gas", "perc": None}]), "generation malformed"),
    (intensity(actual=180), generation([{"fuel": "gas", "perc": "abc"}]), "generation malformed"),
    (intensity(actual=180), generation([{"fuel": "gas", "perc": 1}, {"fuel": "nuclear", "perc": 1},
                                        {"fuel": "wind", "perc": 1}, {"fuel": "solar", "perc": 1},
                                        {"fuel": None}]), None),
    (intensity(actual=180), generation([{"perc": 1}, {"fuel": "gas"}]), None),
    (intensity(actual=180), '{"data":{"from":"x"}}', None),
])
def test_reject_reasons(spark, ij, gj, reason):
    assert run(spark, [(ij, gj)])[0]["reject_reason"] == reason


@pytest.mark.parametrize("document, reason", [
    (intensity(120) + " xyz", "intensity unreadable"),
    (intensity(120) * 2, "intensity unreadable"),
    (intensity(120) + "],[1", "intensity unreadable"),
    (intensity(120)[:-1] + ', "data": ' + intensity(120)[9:], None),
    ('{"data": 0}', "intensity malformed"),
    ('{"data": ""}', "intensity malformed"),
    ('{"data": false}', "intensity malformed"),
    ('{"data": {}}', "No intensity data returned"),
])
def test_json_is_read_strictly(spark, document, reason):
    polls = spark.createDataFrame([(1, "s", FETCH, document, generation(GOOD_MIX))], POLLS_SCHEMA)
    use_feed_settings(spark)
    assert decode_polls(polls).first().reject_reason == reason


def test_number_text_with_a_line_end_is_no_number(spark):
    values = spark.createDataFrame([("50",), ("50\n",)], "s string").select(numeric_text_value(F.col("s"))).collect()
    assert [v[0] for v in values] == [50.0, None]
