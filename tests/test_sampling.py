"""The reproducible poll sample: per-series size bound, stability and whole copies."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wattline.plans import reports


def test_sample_size_within_bound_per_series(spark, tables):
    folder = tables("sf0.01")
    f = 0.05
    sample = reports.poll_sample(spark, folder, fraction=f, seed=7)
    n = {r.series_id: r.n for r in spark.read.parquet(f"{folder}/polls.parquet")
         .groupBy("series_id").agg(F.countDistinct("poll_id").alias("n")).collect()}
    k = {r.series_id: r.k for r in sample.groupBy("series_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    for s, total in n.items():
        assert abs(k.get(s, 0) - f * total) <= 4 * math.sqrt(f * total) + 1, s


def test_sample_is_reproducible_and_one_row_per_poll(spark, tables):
    folder = tables("odd")
    a = reports.poll_sample(spark, folder, fraction=0.1, seed=3)
    b = reports.poll_sample(spark, folder, fraction=0.1, seed=3)
    c = reports.poll_sample(spark, folder, fraction=0.1, seed=4)
    ids = lambda df: sorted(r.poll_id for r in df.select("poll_id").collect())
    assert ids(a) == ids(b)
    assert ids(a) != ids(c)
    assert a.count() == a.select("poll_id").distinct().count()
