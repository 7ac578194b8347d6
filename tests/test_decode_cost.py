"""The decode is the costliest step of every job over polls: what it does per poll and per mix entry is bounded here."""

from __future__ import annotations

from wattline.operators import hourly
from wattline.operators.decode import decode_polls
from wattline.sources import tables as T


def test_mix_entries_are_read_in_two_passes(spark):
    decoded = decode_polls(spark.createDataFrame([], T.POLLS_SCHEMA)).select("entries", "series_id")
    plan = decoded._jdf.queryExecution().analyzed().toString()
    assert "transform(" in plan
    entries = [line for line in plan.splitlines() if " AS entries#" in line]
    assert entries and max(line.count("transform(") for line in entries) == 2


def test_times_are_not_parsed_by_a_pattern(spark):
    decoded = decode_polls(spark.createDataFrame([], T.POLLS_SCHEMA)).select("from_ts", "to_ts", "hour")
    assert "gettimestamp" not in decoded._jdf.queryExecution().optimizedPlan().toString().lower()


def test_only_the_winners_of_the_hours_are_shuffled(spark):
    decoded = decode_polls(spark.createDataFrame([], T.POLLS_SCHEMA))
    plan = hourly.hour_winners(decoded)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
