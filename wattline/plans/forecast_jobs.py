"""Forecast jobs: issue predictions from stored telemetry and append them to the predictions table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import forecasts, global_model, telemetry as TM
from wattline.session import fresh_dir
from wattline.sources import storage
from wattline.sources import tables as T


def append_predictions(spark: SparkSession, rows: DataFrame, predictions: str) -> DataFrame:
    """Append forecast rows to a predictions table (created if absent); returns the rows appended."""
    storage.create_if_absent(spark, predictions, T.PREDICTIONS_SCHEMA)
    rows = rows.select(*forecasts.PREDICTION_COLUMNS).checkpoint(eager=True)
    storage.append(rows, predictions)
    return rows


def _work_predictions(spark: SparkSession, folder: str, name: str) -> str:
    """A writable predictions table seeded with ``folder``'s stored predictions."""
    path = f"{fresh_dir(spark, name)}/predictions"
    storage.append(T.read_predictions(spark, folder), path)
    return path


def forecast(spark: SparkSession, folder: str, issued_at=None, horizon: int = forecasts.SEASON_HOURS) -> DataFrame:
    """Seasonal naive forecast of every series and metric, appended to the predictions table."""
    canonical = TM.canonical_hours(T.read_telemetry(spark, folder))
    rows = forecasts.seasonal_naive(canonical, issued_at=issued_at, horizon=horizon)
    return append_predictions(spark, rows, _work_predictions(spark, folder, "forecast"))


def forecast_user_model(spark: SparkSession, folder: str,
                        model: Callable[[pd.DataFrame, int, pd.Timestamp], pd.DataFrame] | None = None,
                        horizon: int = forecasts.SEASON_HOURS) -> DataFrame:
    """Forecast with a user's pretrained model (default: the hour-of-day profile model) and append."""
    canonical = TM.canonical_hours(T.read_telemetry(spark, folder))
    rows = forecasts.model_forecast(canonical, model or forecasts.daily_profile_model, horizon)
    return append_predictions(spark, rows, _work_predictions(spark, folder, "forecast-model"))


def forecast_user_model_batched(spark: SparkSession, folder: str,
                                load: Callable[[], Callable[[pd.DataFrame, int], np.ndarray]] = forecasts.load_daily_profiles,
                                horizon: int = forecasts.SEASON_HOURS) -> DataFrame:
    """Forecast with a pretrained model that is loaded once per worker and takes many series in one call, and append."""
    canonical = TM.canonical_hours(T.read_telemetry(spark, folder))
    rows = forecasts.batched_model_forecast(canonical, load, horizon)
    return append_predictions(spark, rows, _work_predictions(spark, folder, "forecast-batched"))


def forecast_global_model(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Forecast with one model of all series: a trial for each series' last day, and the day after it.

    ``model`` is the lasting place of the model's weights. It is learned there
    from the hours before the trial if it doesn't exist; a stored one is used as
    it is. Only the forecasts for the coming day are added to the predictions.
    """
    canonical = TM.canonical_hours(T.read_telemetry(spark, folder)).checkpoint(eager=True)
    model = model or f"{fresh_dir(spark, 'global-model')}/weights"
    if not storage.exists(spark, model):
        global_model.learn(canonical).write.parquet(model)
    latest = forecasts.issue_times(canonical)
    trial = latest.withColumn("issued_at", F.col("issued_at") - F.make_interval(hours=F.lit(forecasts.SEASON_HOURS)))
    weights = spark.read.schema(global_model.WEIGHTS_SCHEMA).parquet(model)
    rows = global_model.forecast(canonical, latest.union(trial), weights).checkpoint(eager=True)
    append_predictions(spark, rows.join(latest, ["series_id", "issued_at"], "left_semi"), _work_predictions(spark, folder, "forecast-global"))
    return rows
