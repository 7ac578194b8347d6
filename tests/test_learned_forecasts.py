"""The model of all series and pretrained models that take many series at once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wattline.operators import forecasts, global_model
from wattline.operators import telemetry as TM
from wattline.plans import forecast_jobs, reports
from wattline.sources import tables as T

KEY = ["series_id", "metric", "issued_at", "target_time"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_global_model_beats_the_last_day(spark, tables, scale):
    folder = tables(scale)
    rows = forecast_jobs.forecast_global_model(spark, folder).cache()
    values = global_model.valid_values(reports.canonical(spark, folder)).cache()
    latest = forecasts.issue_times(reports.canonical(spark, folder))
    issues = latest.union(latest.select("series_id", F.col("issued_at") - F.expr("INTERVAL 24 HOURS")))
    known = values.join(issues, "series_id").filter("timestamp <= issued_at").select("series_id", "metric", "issued_at").distinct()
    assert rows.count() == rows.select(*KEY).distinct().count() == 24 * known.count()
    assert rows.filter("predicted IS NULL OR isnan(predicted) OR predicted < 0 OR predicted > IF(metric = 'intensity', 1000, 100)").isEmpty()
    actual = values.select("series_id", "metric", F.col("timestamp").alias("target_time"), F.col("value").alias("actual"))
    earlier = actual.select("series_id", "metric", (F.col("target_time") + F.expr("INTERVAL 24 HOURS")).alias("target_time"), F.col("actual").alias("earlier"))
    trial = rows.join(actual, KEY[:2] + ["target_time"]).join(earlier, KEY[:2] + ["target_time"])
    scores = trial.groupBy("metric").agg(F.count("*").alias("n"), F.avg(F.expr("abs(actual - predicted)")).alias("own"), F.avg(F.expr("abs(actual - earlier)")).alias("last_day")).collect()
    assert scores and all(r.own <= r.last_day for r in scores if r.n >= 200), [tuple(r) for r in scores]


def test_stored_model_is_used_as_it_is(spark, tables, tmp_path):
    path = str(tmp_path / "weights")
    spark.createDataFrame([(m, [1.0] + [0.0] * 6) for m in TM.METRIC_COLUMNS], global_model.WEIGHTS_SCHEMA).write.parquet(path)
    rows = forecast_jobs.forecast_global_model(spark, tables("sf0.001"), model=path)
    # With all weight on the last day, the model repeats it wherever it is stored and valid.
    naive = forecasts.seasonal_naive(reports.canonical(spark, tables("sf0.001"))).join(rows.withColumnRenamed("predicted", "own"), KEY)
    valid = naive.filter("predicted BETWEEN 0 AND IF(metric = 'intensity', 1000, 100)")
    assert valid.count() > 0 and valid.filter("abs(predicted - own) > 1e-9").isEmpty()


def test_batched_model_equals_the_same_model_per_series(spark, tables):
    canonical = TM.canonical_hours(T.read_telemetry(spark, tables("sf0.001")))
    one = forecasts.model_forecast(canonical, forecasts.daily_profile_model).withColumnRenamed("predicted", "one")
    many = forecasts.batched_model_forecast(canonical, forecasts.load_daily_profiles)
    both = one.join(many, KEY, "full")
    assert both.count() > 0 and both.filter("coalesce(abs(one - predicted), 1) > 1e-9").isEmpty()


def test_weights_are_loaded_once_per_worker(spark, tables, tmp_path):
    log = str(tmp_path / "loads")

    def load():
        with open(log, "a") as file:
            file.write(f"{os.getpid()}\n")
        return lambda histories, horizon: [[float(len(v))] * horizon for v in histories["values"]]

    canonical = TM.canonical_hours(T.read_telemetry(spark, tables("sf0.01"))).repartition(40, "series_id")
    rows = forecasts.batched_model_forecast(canonical, load)
    counts = TM.metric_values(canonical).groupBy("series_id", "metric").count()
    assert rows.join(counts, ["series_id", "metric"]).filter("predicted <> count").isEmpty()
    assert rows.count() == 24 * counts.count()
    loads = Counter(open(log).read().split())
    assert set(loads.values()) == {1}
