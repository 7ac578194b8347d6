"""One forecasting model for all series.

A forecast starts from what a series had at the same hour of the day over the
last four weeks. It moves with what the last week, the last day and the day
before had at that hour, and with the level of these two days, which counts the
less or the more the further ahead the hour is. How far it moves is learned by
least squares, per metric, from all series together. So a new series with a few
days of data is forecast with what the others have taught.

The sums that least squares needs are added up in one aggregate over all
training hours; only these few numbers per metric are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import checks as C
from wattline.functions import timestamps as TS
from wattline.operators.forecasts import PREDICTION_COLUMNS, issue_times
from wattline.operators.telemetry import METRIC_COLUMNS, metric_values

WEIGHTS_SCHEMA = "metric string, weights array<double>"
FEATURES = ("last_day", "day_before", "last_week", "level", "level_before", "level_ahead", "level_before_ahead")

# Days before the trial that the model learns from, and hours that count as the last four weeks.
TRAINING_DAYS, MONTH_HOURS = 14, 28 * 24


def valid_values(canonical: DataFrame) -> DataFrame:
    """The stored values that lie within the range of their metric."""
    ok = F.when(F.col("metric") == "intensity", C.valid_intensity(F.col("value"))).otherwise(C.share_ok(F.col("value")))
    return metric_values(canonical).filter(ok)


def features(values: DataFrame, issues: DataFrame, most_hours: int | None = None) -> DataFrame:
    """What is known at each issue about each of the next 24 hours: ``month`` and, relative to it, the features.

    Values after the issue are never read. ``most_hours`` leaves out older ones;
    without it, a series whose last value is long past still has its forecasts.
    Hours of the day without a value take the mean of all.
    """
    known = values.join(issues, "series_id").withColumn("age", TS.hours_between(F.col("issued_at"), F.col("timestamp"))).filter(F.col("age") >= 0)
    if most_hours:
        known = known.filter(F.col("age") < most_hours)
    within = lambda hours, after=0: F.when((F.col("age") < hours) & (F.col("age") >= after), F.col("value"))
    hourly = known.groupBy("series_id", "metric", "issued_at", F.hour("timestamp").alias("hour")).agg(
        F.avg(within(24)).alias("day"), F.avg(within(48, 24)).alias("before"), F.avg(within(7 * 24)).alias("week"), F.avg(within(MONTH_HOURS)).alias("month"),
        F.max(F.struct("timestamp", "value")).alias("last"))
    profile = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("day", "before", "week", "month"))))
    series = hourly.groupBy("series_id", "metric", "issued_at").agg(
        profile.alias("profile"), F.avg(F.col("day") - F.col("month")).alias("level"), F.avg(F.col("before") - F.col("month")).alias("level_before"),
        F.coalesce(F.avg("month"), F.max("last")["value"]).alias("month_level"))
    steps = series.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(24)))).withColumn(
        "target_time", F.col("issued_at") + F.make_interval(hours=F.col("h")))
    at = F.try_element_at("profile", F.hour("target_time"))
    month = F.coalesce(at["month"], F.col("month_level"))
    week = F.coalesce(at["week"], month)
    # Days without data stand for no change.
    level = F.coalesce("level", F.lit(0.0))
    before, ahead = F.coalesce("level_before", level), F.col("h") / 24
    return steps.select(
        "series_id", "metric", "issued_at", "target_time", month.alias("month"),
        F.coalesce(at["day"] - month, level).alias("last_day"), F.coalesce(at["before"] - month, before).alias("day_before"),
        (week - month).alias("last_week"), level.alias("level"), before.alias("level_before"),
        (level * ahead).alias("level_ahead"), (before * ahead).alias("level_before_ahead"))


def learn(canonical: DataFrame) -> DataFrame:
    """The model's weights per metric, from the days before each series' last one."""
    values = valid_values(canonical)
    days = F.explode(F.sequence(F.lit(2), F.lit(TRAINING_DAYS + 1)))
    issues = issue_times(canonical).withColumn("day", days).select(
        "series_id", (F.col("issued_at") - F.make_interval(hours=F.col("day") * 24)).alias("issued_at"))
    actual = values.select("series_id", "metric", F.col("timestamp").alias("target_time"), F.col("value").alias("actual"))
    rows = features(values, issues, MONTH_HOURS).join(actual, ["series_id", "metric", "target_time"])
    rows = rows.withColumn("wanted", F.col("actual") - F.col("month"))
    pairs = [(a, b) for k, a in enumerate(FEATURES) for b in (*FEATURES[k:], "wanted")]
    sums = {r.metric: r for r in rows.groupBy("metric").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).collect()}

    def solved(metric: str) -> list[float]:
        if metric not in sums:
            return [0.0] * len(FEATURES)
        of = lambda a, b: sums[metric][f"{a}*{b}"]
        square = np.array([[of(*sorted((a, b), key=FEATURES.index)) for b in FEATURES] for a in FEATURES])
        return np.linalg.lstsq(square, np.array([of(a, "wanted") for a in FEATURES]), rcond=1e-10)[0].tolist()

    return canonical.sparkSession.createDataFrame([(m, solved(m)) for m in METRIC_COLUMNS], WEIGHTS_SCHEMA)


def _bounded(value: Column) -> Column:
    most = F.when(F.col("metric") == "intensity", float(C.INTENSITY_MAX)).otherwise(float(C.SHARE_MAX))
    return F.greatest(F.lit(0.0), F.least(value, most))


def forecast(canonical: DataFrame, issues: DataFrame, weights: DataFrame) -> DataFrame:
    """The next 24 hours of every metric after each issue (series_id, issued_at), by a stored model."""
    rows = features(valid_values(canonical), issues).join(F.broadcast(weights.limit(len(METRIC_COLUMNS))), "metric")
    moved = sum((F.col("weights")[k] * F.col(name) for k, name in enumerate(FEATURES)), F.col("month"))
    return rows.withColumn("predicted", _bounded(moved)).select(*PREDICTION_COLUMNS)
