"""Plain documents are looked up in batches; only the others are parsed into variants, with the same results.

All documents below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import timezone

import pyarrow as pa
import pytest
from brute_decode import decode
from pyspark.sql import functions as F
from test_reading_rules import FETCH, GOOD_MIX, generation, intensity, run

from wattline.functions import plain
from wattline.functions.fuels import TRACKED_FUELS
from wattline.sources.tables import use_feed_settings

READING = intensity(actual=161, forecast=158)
MIX = generation(GOOD_MIX)


def test_plain_documents_need_no_variants(spark):
    rows = [(READING, MIX), (intensity(actual=None), generation(GOOD_MIX, as_list=True)), (intensity(actual="161"), generation([{"fuel": "gas"}]))]
    polls = spark.createDataFrame(rows, "i string, g string")
    found = polls.select(plain.readings(F.col("i")).alias("reading"), plain.shares(F.col("g")).alias("shares"), plain.entries(F.col("g")).alias("entries")).collect()
    assert [r.reading and tuple(r.reading)[2:] for r in found] == [(161.0, "number", 158.0, "number"), (None, "null", None, "absent"), None]
    assert [r.shares and tuple(r.shares) for r in found] == [(4, 45.5, 20.0, 25.3, 5.2)] * 2 + [None]
    assert [r.entries and [tuple(e) for e in r.entries] for r in found] == [[(e["fuel"], e["perc"]) for e in GOOD_MIX]] * 2 + [None]


def test_published_forms_are_read_without_parsing_each_document():
    closer = [json.dumps(json.loads(d), separators=(",", ":")) for d in (READING, MIX)]
    wider = [json.dumps(json.loads(d), indent=2) for d in (READING, MIX)]
    repeated = READING.replace('"actual": 161', '"actual": 161, "actual": 162')
    expected = [plain._reading(READING)] * 3 + [None] * 3
    found = plain._published_readings(pa.array([READING, closer[0], wider[0], repeated, READING + "x", None]))
    assert [r and tuple(r.values()) for r in found.to_pylist()] == expected
    mixes = pa.array([MIX, None, closer[1], generation([{"fuel": "GAS", "perc": -0.0}, {"fuel": "gas", "perc": 2}], as_list=True), MIX + "]", wider[1]])
    known = [plain._shares(MIX), None, plain._shares(MIX), (2, 0.0, 0.0, 0.0, 0.0), None, plain._shares(MIX)]
    assert [r and tuple(r.values()) for r in plain._published_shares(mixes).to_pylist()] == known
    entries = plain._published_entries(mixes).to_pylist()
    assert [e and [tuple(x.values()) for x in e] for e in entries] == [
        plain._entries(MIX), None, plain._entries(MIX), [("GAS", 0.0), ("gas", 2.0)], None, plain._entries(MIX)]


ODD = {
    "text after the document": (READING + "x", MIX + " {}"),
    "not a number": (READING.replace("161", "NaN"), MIX.replace("45.5", "Infinity")),
    "repeated keys": (READING.replace('"actual": 161', '"actual": 161, "actual": "x"'), MIX.replace('"perc": 45.5', '"perc": 45.5, "perc": null')),
    "negative zero": (intensity(actual=-0.0, forecast=7), generation([{"fuel": "gas", "perc": -0.0}])),
    "list for a reading": ('{"data": [{"intensity": []}]}', '{"data": {"generationmix": {}}}'),
    "truth for a number": (intensity(actual=True, forecast=1), generation([{"fuel": "gas", "perc": True}])),
    "repeated fuel": (READING, generation([{"fuel": "Gas", "perc": 1}, {"fuel": "gas", "perc": 2}])),
    "name beyond ASCII": (intensity(actual=1, frm="２025"), generation([{"fuel": "ｇas", "perc": 1}, {"fuel": "wind", "perc": 2}])),
    "no entries": (intensity(frm=5, to=None), generation([])),
}


@pytest.mark.parametrize("name", ODD)
def test_odd_documents_follow_the_same_rules(spark, name):
    use_feed_settings(spark)
    got, want = run(spark, [ODD[name]])[0], decode(1, "s1", FETCH.replace(tzinfo=timezone.utc), *ODD[name])
    assert got["reject_reason"] == want["reject_reason"]
    if want["reject_reason"] is None:
        fields = ("from_text", "to_text", "actual", "actual_kind", "forecast", "forecast_kind", "chosen_kind", "mix_entries", *TRACKED_FUELS)
        assert {f: got[f] for f in fields if f in want} == {f: want[f] for f in fields if f in want}
        assert [(e["pos"], e["fuel"], e["perc"]) for e in got["entries"]] == [(e["pos"], e["fuel"], e["perc"]) for e in want["entries"]]


def test_deep_nesting_is_left_to_the_variants(spark):
    deep = READING[:-1] + ', "x": ' + "[" * 1200 + "]" * 1200 + "}"
    assert run(spark, [(deep, MIX)])[0]["reject_reason"] == "intensity unreadable"
