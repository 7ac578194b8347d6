"""Compaction keeps every row, leaves merged dates alone, and finishes what an interrupted run began."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wattline.plans import compaction
from wattline.sources import storage, tables


def files(table):
    return {path.relative_to(table): path.stat().st_mtime_ns for path in Path(table).rglob("*.parquet") if path.is_file()}


def rows(spark, table):
    return Counter(map(str, storage.read_telemetry_table(spark, table).collect()))


@pytest.fixture
def table(spark, tables_of_appends, tmp_path):
    path = str(tmp_path / "grid telemetry")
    for part in tables_of_appends:
        storage.append(part, path, ["date"])
    return path


@pytest.fixture(scope="module")
def tables_of_appends(spark, tables):
    from wattline.sources.tables import read_telemetry
    stored = storage.as_telemetry_table_rows(read_telemetry(spark, tables("odd")))
    no_date = stored.limit(3).withColumn("timestamp", F.lit(None).cast("timestamp")).withColumn("date", F.lit(None).cast("date"))
    return [stored.where("id % 3 = 0"), stored.where("id % 3 <> 0 or id is null"), stored.limit(5), no_date, no_date]


def test_rows_stay_and_a_second_run_changes_no_file(spark, table):
    want, before = rows(spark, table), files(table)
    found = compaction.compact(spark, table).collect()
    assert rows(spark, table) == want
    assert sum(row.rows for row in found) == sum(want.values())
    assert all(row.files_after == 1 <= row.files_before for row in found)
    assert sum(row.files_before for row in found) == len(before) > len(found) == len(files(table))
    merged = files(table)
    again = compaction.compact(spark, table).collect()
    assert files(table) == merged and all(row.files_before == row.files_after == 1 for row in again)


def test_large_dates_get_several_files_once(spark, table):
    want, target = rows(spark, table), 6000
    found = compaction.compact(spark, table, target).collect()
    assert rows(spark, table) == want
    assert all(row.files_after <= row.files_before for row in found)
    merged = files(table)
    compaction.compact(spark, table, target)
    assert files(table) == merged


@pytest.mark.parametrize("moved", [0, 1, 4, 9])
def test_an_interrupted_run_is_finished_by_the_next(spark, table, monkeypatch, moved):
    want, done, move = rows(spark, table), [], storage.move

    def stopping(*args):
        if len(done) == moved:
            raise KeyboardInterrupt
        done.append(move(*args))

    monkeypatch.setattr(storage, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, table)
    monkeypatch.setattr(storage, "move", move)
    found = compaction.compact(spark, table).collect()
    assert rows(spark, table) == want and all(row.files_after == 1 for row in found)


def test_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "empty")
    storage.create_if_absent(spark, path, tables.TELEMETRY_SCHEMA, ["date"])
    assert compaction.compact(spark, path).collect() == []
