"""Hot keys: one poll delivered very often and one series-hour holding many polls.

The polls below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wattline.operators import audits, hourly
from wattline.operators.decode import decode_polls
from wattline.sources.tables import POLLS_SCHEMA

MIX = json.dumps({"data": {"generationmix": [{"fuel": "gas", "perc": 40.0}, {"fuel": "wind", "perc": 30.0}]}})


def reading(frm, actual):
    return json.dumps({"data": [{"from": frm, "to": None, "intensity": {"actual": actual, "forecast": 100}}]})


def hot_polls(spark):
    t0 = datetime(2025, 7, 1, 10, 5)
    rows = [(1, "hot", t0, reading("2025-07-01T10:00Z", 150), MIX)] * 1000          # one poll, 1000 copies
    rows += [(1000 + i, "hot", t0 + timedelta(seconds=i), reading("2025-07-01T10:30Z", 200 + i % 50), MIX)
             for i in range(1000)]                                                   # 1000 polls, one hour
    rows += [(5000 + i, f"s{i % 7}", t0 + timedelta(hours=i), reading(None, 90), MIX) for i in range(1000)]
    return spark.createDataFrame(rows, POLLS_SCHEMA).repartition(8)


def test_hot_hour_and_hot_copies(spark):
    polls = hot_polls(spark)
    first = hourly.first_per_hour(decode_polls(polls))
    hot = first.filter(F.col("series_id") == "hot").collect()
    assert len(hot) == 1
    assert hot[0].id == 1 and hot[0].polls_in_hour == 1001 and hot[0].overall_intensity == 150
    assert first.count() == 1 + first.filter(F.col("series_id") != "hot").count()
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan, "the hot hour is combined map-side"
    deliveries = audits.duplicate_deliveries(polls).filter(F.col("series_id") == "hot").collect()
    assert [(r.polls, r.deliveries, r.redelivered, r.extra_copies) for r in deliveries] == [(1001, 2000, 1, 999)]
