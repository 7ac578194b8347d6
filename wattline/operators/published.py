"""What the feed itself publishes: past actuals and coming forecasts of every half hour.

An intensity document lists one or more half hours. The first is the current
reading, which the ingest stores; the others are kept nowhere else, though
they hold the feed's own forecasts. ``published_values`` reads them all, one
row per listed half hour, from the polls whose current reading decodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import checks as C
from wattline.functions import timestamps as TS
from wattline.functions import variants as V
from wattline.operators.forecasts import error_scores


def published_values(polls: DataFrame) -> DataFrame:
    """One row per landed poll and listed half hour that has a readable start.

    ``pos`` is its place in the document, ``from_ts`` its start as an instant;
    ``actual`` and ``forecast`` are NULL unless they are JSON numbers.
    """
    ident = ["poll_id", "series_id", "fetched_at"]
    parsed = polls.select(*ident, V.parse_strict(F.col("intensity_json")).alias("_doc"))
    listed = parsed.select(*ident, V.as_array(V.field(F.col("_doc"), "$.data")).alias("_data"))
    current = listed.select(*ident, "_data", F.get("_data", 0).alias("_first"))
    current = current.select(*ident, "_data", V.as_object(F.col("_first")).isNotNull().alias("_object"),
                             V.field(F.col("_first"), "$.intensity").alias("_intensity"))
    # An array set to NULL has no rows, so no filter has to be kept from the scan.
    readable = F.col("_object") & (F.col("_intensity").isNull() | V.as_object(F.col("_intensity")).isNotNull())
    elements = current.select(*ident, F.posexplode(F.when(readable, F.col("_data"))).alias("pos", "_element"))
    element = F.col("_element")
    fields = elements.select(
        *ident, "pos",
        TS.parse_window_time(F.try_variant_get(element, "$.from", "string")).alias("from_ts"),
        V.field(element, "$.intensity.actual").alias("_actual"),
        V.field(element, "$.intensity.forecast").alias("_forecast"))
    return fields.select(
        *ident, "pos", "from_ts",
        *[V.number(F.col(c), V.kind(F.col(c))).alias(c[1:]) for c in ("_actual", "_forecast")],
    ).filter(F.col("from_ts").isNotNull())


def feed_forecast_error(published: DataFrame) -> DataFrame:
    """Error scores of the feed's own forecasts, per series and whole hours of lead.

    A forecast is a number for a half hour that starts after the fetch. It is
    held against the last actual reported for that half hour as a current
    reading; 0 stands for a missing one. The window holds the polls that
    mention one half hour of one series: those of a day or two.
    """
    half_hour = Window.partitionBy("series_id", "from_ts")
    reading = (F.col("pos") == 0) & (F.col("actual") != 0)
    values = published.distinct().withColumn(
        "actual", F.max_by("actual", F.when(reading, F.col("poll_id"))).over(half_hour))
    ahead = values.filter((F.col("from_ts") > F.col("fetched_at")) & F.col("forecast").isNotNull() & F.col("actual").isNotNull())
    errors = ahead.select("series_id", TS.whole_hours(F.col("from_ts"), F.col("fetched_at")).alias("lead_hours"),
                          (F.col("actual") - F.col("forecast")).alias("error"))
    return error_scores(errors, "series_id", "lead_hours")


def half_hourly_curve(published: DataFrame) -> DataFrame:
    """The feed's latest word on every half hour of a series: the last valid actual, else the last valid forecast.

    One partial aggregate keeps the best actual and the best forecast, so
    repeated deliveries and any number of polls for a half hour cost one row
    per partition.
    """
    def latest(value: str, valid: Column) -> Column:
        order = F.struct(F.col("poll_id"), -F.col("pos"))
        return F.max_by(F.struct(F.col(value).alias("intensity"), F.col("poll_id")), F.when(valid, order))

    actual, forecast = F.col("actual"), F.col("forecast")
    best = published.groupBy("series_id", "from_ts").agg(
        latest("actual", C.valid_intensity(actual) & (actual != 0)).alias("_actual"),
        latest("forecast", C.valid_intensity(forecast)).alias("_forecast"))
    word = F.coalesce("_actual", "_forecast")
    return best.filter(word.isNotNull()).select(
        "series_id", "from_ts", word["intensity"].alias("intensity"),
        F.col("_actual").isNotNull().alias("is_actual"), word["poll_id"].alias("poll_id"))
