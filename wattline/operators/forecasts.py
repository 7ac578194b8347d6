"""Forecasts per series and metric, and their comparison with what happened.

The default forecaster is seasonal naive: the value 24 hours before the
target, matched by time (an equi-join on the shifted hour, never a row
offset, since stored hours can be missing). It is a transparent baseline;
a pretrained model supplied by the user runs through ``applyInPandas``.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import timestamps as TS
from wattline.functions.loaded import loaded_once
from wattline.operators.telemetry import metric_values
from wattline.sources.tables import PREDICTIONS_SCHEMA

SEASON_HOURS = 24
PREDICTION_COLUMNS = [f.name for f in PREDICTIONS_SCHEMA.fields]


def issue_times(canonical: DataFrame, issued_at=None) -> DataFrame:
    """One issue time per series: ``issued_at`` if given, else the series' latest canonical hour."""
    if issued_at is None:
        return canonical.groupBy("series_id").agg(F.max("timestamp").alias("issued_at"))
    return canonical.select("series_id").distinct().withColumn("issued_at", F.lit(issued_at).cast("timestamp"))


def _targets(issues: DataFrame, horizon: int) -> DataFrame:
    """Each issue fanned out to its horizon steps (one row per series and step)."""
    return issues.select("series_id", "issued_at", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))


def seasonal_naive(canonical: DataFrame, issued_at=None, horizon: int = SEASON_HOURS) -> DataFrame:
    """Forecast ``horizon`` hours after each issue time by repeating the last stored day.

    For target t = issued_at + h hours the base hour is t - 24k hours with
    the smallest k that puts it at or before ``issued_at``; the prediction
    is the stored value there. With horizon 24 that is simply t - 24h. A
    missing or NULL base value gives no row, for that target and for every
    target that would repeat it. Values after ``issued_at`` are never read.
    """
    issues = issue_times(canonical, issued_at)
    steps = _targets(issues, horizon).withColumn(
        "k", F.ceil(F.col("h") / F.lit(SEASON_HOURS)).cast("int"))
    steps = steps.select(
        "series_id", "issued_at",
        (F.col("issued_at") + F.make_interval(hours=F.col("h"))).alias("target_time"),
        (F.col("issued_at") + F.make_interval(hours=F.col("h") - F.col("k") * SEASON_HOURS)).alias("base_time"),
    )
    values = metric_values(canonical).select(
        "series_id", "metric", F.col("timestamp").alias("base_time"), F.col("value").alias("predicted"))
    joined = steps.join(values, ["series_id", "base_time"], "inner")
    return joined.filter(F.col("base_time") <= F.col("issued_at")).select(*PREDICTION_COLUMNS)


def latest_forecast(predictions: DataFrame) -> DataFrame:
    """The latest usable forecast of each series, metric and target hour.

    Usable means a non-NULL value issued strictly before its target;
    backfilled rows are ignored. ``max_by`` aggregates partially, so repeated
    issues of one target collapse map-side.
    """
    usable = predictions.filter(F.col("predicted").isNotNull() & (F.col("issued_at") < F.col("target_time")))
    best = usable.groupBy("series_id", "metric", "target_time").agg(
        F.max_by(F.struct("issued_at", "predicted"), F.col("issued_at")).alias("b"))
    return best.select(
        "series_id", "metric", F.col("b.issued_at").alias("issued_at"), "target_time",
        F.col("b.predicted").alias("predicted"),
        TS.whole_hours(F.col("target_time"), F.col("b.issued_at")).alias("lead_hours"))


def backfilled_predictions(predictions: DataFrame) -> DataFrame:
    """Forecasts issued at or after their own target (unfit for any fair comparison)."""
    late = predictions.filter(F.col("issued_at") >= F.col("target_time")).distinct()
    return late.withColumn("hours_late", TS.whole_hours(F.col("issued_at"), F.col("target_time")))


def actual_vs_predicted(predictions: DataFrame, canonical: DataFrame) -> DataFrame:
    """Latest forecasts aligned with the stored value of their target hour."""
    latest = latest_forecast(predictions)
    actual = metric_values(canonical).select(
        "series_id", "metric", F.col("timestamp").alias("target_time"), F.col("value").alias("actual"))
    joined = latest.join(actual, ["series_id", "metric", "target_time"], "inner")
    return joined.select(
        "series_id", "metric", "target_time", "issued_at", "lead_hours", "predicted", "actual",
        (F.col("actual") - F.col("predicted")).alias("error"))


def error_scores(errors: DataFrame, *keys: str) -> DataFrame:
    """Count, MAE, RMSE and bias of ``error`` per key."""
    e = F.col("error")
    return errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
    )


def forecast_drift(errors: DataFrame) -> DataFrame:
    """Change of the mean absolute error from one calendar week to the next, per series and metric.

    Weeks begin on Monday; a week whose predecessor has no forecast is left out.
    """
    weeks = errors.groupBy("series_id", "metric", F.to_date(F.date_trunc("week", "target_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("error"))).alias("mae"))
    before = weeks.select("series_id", "metric", F.date_add("week", 7).alias("week"),
                          F.col("n").alias("previous_n"), F.col("mae").alias("previous_mae"))
    return weeks.join(before, ["series_id", "metric", "week"]).select(
        "series_id", "metric", "week", "n", "previous_n", "mae", "previous_mae",
        (F.col("mae") - F.col("previous_mae")).alias("change"))


def forecast_vs_baseline(errors: DataFrame, canonical: DataFrame) -> DataFrame:
    """Whether forecasts beat the seasonal naive rule on the same targets, per series and metric.

    ``errors`` is ``actual_vs_predicted``. The baseline repeats the last day
    known when the forecast was issued, so it lies as many whole days before
    the target as the lead needs. Targets whose baseline hour isn't stored, or
    has no value, are left out on both sides. ``skill`` is positive where the
    forecasts are better.
    """
    days = F.ceil(TS.hours_between(F.col("target_time"), F.col("issued_at")) / SEASON_HOURS).cast("int")
    asked = errors.select("series_id", "metric", "actual", "predicted",
                          (F.col("target_time") - F.make_interval(hours=days * SEASON_HOURS)).alias("timestamp"))
    pairs = asked.join(metric_values(canonical), ["series_id", "metric", "timestamp"])
    scores = pairs.groupBy("series_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("value"))).alias("baseline_mae"))
    return scores.withColumn("skill", 1 - F.try_divide("mae", "baseline_mae"))


def forecast_coverage(predictions: DataFrame, canonical: DataFrame) -> DataFrame:
    """Share of stored hours (per series, metric and day) with a usable forecast."""
    stored = metric_values(canonical).select("series_id", "metric", F.col("timestamp").alias("target_time"))
    covered = latest_forecast(predictions).select("series_id", "metric", "target_time", F.lit(True).alias("_f"))
    joined = stored.join(covered, ["series_id", "metric", "target_time"], "left")
    counts = joined.groupBy("series_id", "metric", F.to_date("target_time").alias("date")).agg(
        F.count(F.lit(1)).alias("stored_hours"),
        F.count("_f").alias("forecast_hours"))
    return counts.withColumn("coverage", F.col("forecast_hours") / F.col("stored_hours"))


def seasonal_naive_backtest(canonical: DataFrame) -> DataFrame:
    """Score the seasonal naive rule on history: each hour against the same hour a day earlier."""
    values = metric_values(canonical)
    earlier = values.select("series_id", "metric",
                            (F.col("timestamp") + F.expr(f"INTERVAL {SEASON_HOURS} HOURS")).alias("timestamp"),
                            F.col("value").alias("base"))
    pairs = values.join(earlier, ["series_id", "metric", "timestamp"], "inner")
    return error_scores(pairs.withColumn("error", F.col("value") - F.col("base")), "series_id", "metric")


def model_forecast(canonical: DataFrame, model: Callable[[pd.DataFrame, int, pd.Timestamp], pd.DataFrame],
                   horizon: int = SEASON_HOURS) -> DataFrame:
    """Forecast every series and metric with a user-supplied pretrained model.

    ``model(history, horizon, issued_at)`` receives one series and metric as a
    pandas frame with columns ``timestamp`` and ``value`` (sorted by time) and
    returns a frame with ``h`` (1..horizon, hours after ``issued_at``) and
    ``predicted``. Forecasts are issued at each series' latest canonical hour,
    which can be later than the last value. The model gets the whole history:
    at most one row per hour.
    """
    _ship_by_value(model)
    issues = issue_times(canonical)
    values = metric_values(canonical).join(issues, "series_id")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        issued = pdf["issued_at"].iloc[0]
        out = model(pdf[["timestamp", "value"]].reset_index(drop=True), horizon, issued)
        return pd.DataFrame({
            "series_id": pdf["series_id"].iloc[0],
            "metric": pdf["metric"].iloc[0],
            "issued_at": issued,
            "target_time": issued + pd.to_timedelta(out["h"].astype("int64"), unit="h"),
            "predicted": out["predicted"].astype("float64"),
        })

    return values.groupBy("series_id", "metric").applyInPandas(run, schema=PREDICTIONS_SCHEMA)


def batched_model_forecast(canonical: DataFrame, load: Callable[[], Callable[[pd.DataFrame, int], np.ndarray]],
                           horizon: int = SEASON_HOURS) -> DataFrame:
    """Forecast every series and metric with a pretrained model that takes many series in one call.

    ``load()`` reads the model's weights; each Python worker calls it once and
    keeps the model for all its tasks. The model is then called with
    ``(histories, horizon)``, where every row of ``histories`` is one series and
    metric with its ``issued_at`` and the arrays ``timestamps`` and ``values`` in
    order of time, and returns one row of ``horizon`` values for each. Values
    that are NaN give no forecast.
    """
    _ship_by_value(load)
    key = uuid.uuid4().hex
    points = F.sort_array(F.collect_list(F.struct("timestamp", "value")))
    histories = metric_values(canonical).groupBy("series_id", "metric").agg(points.alias("p")).join(issue_times(canonical), "series_id").select(
        "series_id", "metric", "issued_at", F.col("p.timestamp").alias("timestamps"), F.col("p.value").alias("values"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                predicted = np.asarray(loaded_once(key, load)(rows, horizon), float)
                out = rows[["series_id", "metric", "issued_at"]].loc[rows.index.repeat(horizon)].reset_index(drop=True)
                out["target_time"] = out["issued_at"] + pd.to_timedelta(np.tile(np.arange(1, horizon + 1), len(rows)), unit="h")
                out["predicted"] = predicted.ravel()
                yield out[out["predicted"].notna()]

    return histories.mapInPandas(run, schema=PREDICTIONS_SCHEMA)


def _ship_by_value(fn: Callable) -> None:
    """Serialize ``fn``'s module with the task, so workers need not have it installed."""
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)


def daily_profile_model(history: pd.DataFrame, horizon: int, issued_at: pd.Timestamp) -> pd.DataFrame:
    """A small pretrained-style model: mean of each hour of day over the history.

    Stands in for a user's model in examples and tests; any callable with
    the same signature can replace it.
    """
    by_hour = history.groupby(history["timestamp"].dt.hour)["value"].mean()
    hs = range(1, horizon + 1)
    preds = [by_hour.get((issued_at + pd.Timedelta(hours=h)).hour, history["value"].iloc[-1]) for h in hs]
    return pd.DataFrame({"h": list(hs), "predicted": preds})


def load_daily_profiles() -> Callable[[pd.DataFrame, int], np.ndarray]:
    """The hour-of-day profile model for many series at once, in the form that ``batched_model_forecast`` loads."""
    def predict(histories: pd.DataFrame, horizon: int) -> np.ndarray:
        out = np.empty((len(histories), horizon))
        for k, (issued, times, values) in enumerate(zip(histories["issued_at"], histories["timestamps"], histories["values"])):
            hours = pd.DatetimeIndex(times).hour.to_numpy()
            counts = np.bincount(hours, minlength=24)
            profile = np.where(counts > 0, np.bincount(hours, values, minlength=24) / np.maximum(counts, 1), values[-1])
            out[k] = profile[(issued.hour + np.arange(1, horizon + 1)) % 24]
        return out
    return predict


# Reference SQL (DuckDB, over views named predictions and grid_telemetry)
# stating what the reports above return; tests compare each report with it.

_METRIC_VALUES_SQL = """
WITH t AS (
  SELECT id, series_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, overall_intensity,
         fuel_gas_perc, fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc,
         row_number() OVER (PARTITION BY series_id, date_trunc('hour', timezone('UTC', "timestamp"))
                            ORDER BY id) AS rn
  FROM grid_telemetry),
c AS (SELECT * FROM t WHERE rn = 1),
mv AS (
  SELECT series_id, 'intensity' AS metric, hour, CAST(overall_intensity AS DOUBLE) AS value FROM c UNION ALL
  SELECT series_id, 'gas', hour, fuel_gas_perc FROM c UNION ALL
  SELECT series_id, 'nuclear', hour, fuel_nuclear_perc FROM c UNION ALL
  SELECT series_id, 'wind', hour, fuel_wind_perc FROM c UNION ALL
  SELECT series_id, 'solar', hour, fuel_solar_perc FROM c),
v AS (SELECT * FROM mv WHERE value IS NOT NULL)
"""

LATEST_FORECAST_SQL = """
WITH p AS (
  SELECT DISTINCT series_id, metric, timezone('UTC', issued_at) AS issued_at,
         timezone('UTC', target_time) AS target_time, predicted
  FROM predictions WHERE predicted IS NOT NULL AND issued_at < target_time),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, metric, target_time ORDER BY issued_at DESC) AS rn FROM p)
SELECT series_id, metric, issued_at, target_time, predicted,
       CAST(floor(epoch(target_time - issued_at) / 3600) AS INTEGER) AS lead_hours
FROM r WHERE rn = 1
"""

BACKFILLED_PREDICTIONS_SQL = """
SELECT DISTINCT series_id, metric, timezone('UTC', issued_at) AS issued_at, timezone('UTC', target_time) AS target_time,
       predicted, CAST(floor(epoch(issued_at - target_time) / 3600) AS INTEGER) AS hours_late
FROM predictions WHERE issued_at >= target_time
"""

ACTUAL_VS_PREDICTED_SQL = _METRIC_VALUES_SQL + f""",
lf AS ({LATEST_FORECAST_SQL})
SELECT lf.series_id, lf.metric, lf.target_time, lf.issued_at, lf.lead_hours, lf.predicted, v.value AS actual,
       v.value - lf.predicted AS error
FROM lf JOIN v ON v.series_id = lf.series_id AND v.metric = lf.metric AND v.hour = lf.target_time
"""

FORECAST_ERROR_SUMMARY_SQL = f"""
WITH e AS ({ACTUAL_VS_PREDICTED_SQL})
SELECT series_id, metric, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM e GROUP BY 1, 2
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH e AS ({ACTUAL_VS_PREDICTED_SQL})
SELECT metric, lead_hours, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM e GROUP BY 1, 2
"""

FORECAST_DRIFT_SQL = f"""
WITH e AS ({ACTUAL_VS_PREDICTED_SQL}),
w AS (SELECT series_id, metric, CAST(date_trunc('week', target_time) AS DATE) AS week, count(*) AS n, avg(abs(error)) AS mae
      FROM e GROUP BY 1, 2, 3)
SELECT a.series_id, a.metric, a.week, a.n, b.n AS previous_n, a.mae, b.mae AS previous_mae, a.mae - b.mae AS change
FROM w a JOIN w b ON a.series_id = b.series_id AND a.metric = b.metric AND a.week = b.week + 7
"""

FORECAST_VS_BASELINE_SQL = f"""
WITH e AS ({ACTUAL_VS_PREDICTED_SQL}),
b AS (SELECT *, target_time - CAST(ceil(epoch(target_time - issued_at) / 86400) AS INTEGER) * INTERVAL 24 HOUR AS base_time FROM e),
h AS (SELECT series_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, arg_min(struct_pack(
        intensity := CAST(overall_intensity AS DOUBLE), gas := fuel_gas_perc, nuclear := fuel_nuclear_perc,
        wind := fuel_wind_perc, solar := fuel_solar_perc), id) AS v FROM grid_telemetry GROUP BY 1, 2),
p AS (SELECT b.*, CASE metric WHEN 'intensity' THEN v.intensity WHEN 'gas' THEN v.gas WHEN 'nuclear' THEN v.nuclear
                              WHEN 'wind' THEN v.wind WHEN 'solar' THEN v.solar END AS base
      FROM b JOIN h ON h.series_id = b.series_id AND h.hour = b.base_time)
SELECT series_id, metric, count(*) AS n, avg(abs(actual - predicted)) AS mae, avg(abs(actual - base)) AS baseline_mae,
       1 - avg(abs(actual - predicted)) / nullif(avg(abs(actual - base)), 0) AS skill
FROM p WHERE base IS NOT NULL GROUP BY 1, 2
"""

FORECAST_COVERAGE_SQL = _METRIC_VALUES_SQL + f""",
lf AS ({LATEST_FORECAST_SQL})
SELECT v.series_id, v.metric, CAST(v.hour AS DATE) AS date, count(*) AS stored_hours,
       count(lf.predicted) AS forecast_hours, count(lf.predicted) / count(*) AS coverage
FROM v LEFT JOIN lf ON v.series_id = lf.series_id AND v.metric = lf.metric AND v.hour = lf.target_time
GROUP BY 1, 2, 3
"""

SEASONAL_NAIVE_BACKTEST_SQL = _METRIC_VALUES_SQL + """
SELECT a.series_id, a.metric, count(*) AS n, avg(abs(a.value - b.value)) AS mae,
       sqrt(avg((a.value - b.value) * (a.value - b.value))) AS rmse, avg(a.value - b.value) AS bias
FROM v a JOIN v b ON a.series_id = b.series_id AND a.metric = b.metric AND b.hour = a.hour - INTERVAL 24 HOUR
GROUP BY 1, 2
"""


def seasonal_naive_sql(horizon: int = SEASON_HOURS) -> str:
    """Reference SQL of the seasonal naive forecast issued at each series' latest canonical hour."""
    return _METRIC_VALUES_SQL + f""",
i AS (SELECT series_id, max(hour) AS issued_at FROM c GROUP BY 1),
s AS (SELECT i.series_id, i.issued_at, h,
             i.issued_at + h * INTERVAL 1 HOUR AS target_time,
             i.issued_at + (h - 24 * CAST(ceil(h / 24.0) AS INTEGER)) * INTERVAL 1 HOUR AS base_time
      FROM i, range(1, {horizon} + 1) r(h))
SELECT s.series_id, v.metric, s.issued_at, s.target_time, v.value AS predicted
FROM s JOIN v ON v.series_id = s.series_id AND v.hour = s.base_time
"""


FORECAST_SQL = seasonal_naive_sql(SEASON_HOURS)
FORECAST_MULTI_DAY_SQL = seasonal_naive_sql(72)
