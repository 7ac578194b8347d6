"""Analytics over stored hourly telemetry.

Most reports read the canonical hourly rows: stored telemetry reduced to the
first stored row (lowest id) of each series and hour. The reduction is a
partial-then-final aggregate, so any number of duplicate rows in one hour
collapses map-side. After it a series holds at most one row per hour, which
bounds every per-series window below by the hours of its history (about
8,800 a year), however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import checks as C

SHARE_COLUMNS = ("fuel_gas_perc", "fuel_nuclear_perc", "fuel_wind_perc", "fuel_solar_perc")
VALUE_COLUMNS = ("overall_intensity",) + SHARE_COLUMNS

# Forecast metric names and the stored column each one reads.
METRIC_COLUMNS = {
    "intensity": "overall_intensity",
    "gas": "fuel_gas_perc",
    "nuclear": "fuel_nuclear_perc",
    "wind": "fuel_wind_perc",
    "solar": "fuel_solar_perc",
}

SHARE_DECIMAL = "decimal(9,3)"
HOUR_SECONDS = 3600


def canonical_hours(telemetry: DataFrame) -> DataFrame:
    """One row per series and hour: the lowest-id stored row, timestamp set to the hour.

    ``dropped`` counts the other rows stored in that hour.
    """
    hourly = telemetry.select(
        "id", "series_id", F.date_trunc("hour", "timestamp").alias("timestamp"), *VALUE_COLUMNS)
    grouped = hourly.groupBy("series_id", "timestamp").agg(
        F.min_by(F.struct("id", *VALUE_COLUMNS), F.col("id")).alias("k"),
        F.count(F.lit(1)).alias("n"),
    )
    return grouped.select(
        F.col("k.id").alias("id"), "series_id", "timestamp",
        *[F.col(f"k.{c}").alias(c) for c in VALUE_COLUMNS],
        (F.col("n") - 1).alias("dropped"),
    )


def duplicate_hours(telemetry: DataFrame) -> DataFrame:
    """Series hours holding two or more stored rows, with their ids ascending."""
    hourly = telemetry.select("id", "series_id", F.date_trunc("hour", "timestamp").alias("hour"))
    return (hourly.groupBy("series_id", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("rows") >= 2))


def _valid_intensity(df: DataFrame) -> DataFrame:
    return df.filter(C.valid_intensity(F.col("overall_intensity")))


def hour_coverage_daily(canonical: DataFrame) -> DataFrame:
    stored = canonical.withColumn("date", F.to_date("timestamp"))
    return stored.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("hours_stored"),
        (F.lit(24) - F.count(F.lit(1))).cast("int").alias("hours_missing"),
        F.count_if(C.valid_intensity(F.col("overall_intensity"))).cast("int").alias("valid_intensity_hours"),
    )


def daily_intensity_stats(canonical: DataFrame) -> DataFrame:
    valid = C.valid_intensity(F.col("overall_intensity"))
    x = F.when(valid, F.col("overall_intensity"))
    return canonical.withColumn("date", F.to_date("timestamp")).groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(valid).alias("valid_hours"),
        F.min(x).alias("min_intensity"),
        F.max(x).alias("max_intensity"),
        F.avg(x).alias("avg_intensity"),
    )


def _renewable_ok() -> F.Column:
    return C.share_ok(F.col("fuel_wind_perc")) & C.share_ok(F.col("fuel_solar_perc"))


def diurnal_profile(canonical: DataFrame) -> DataFrame:
    valid = C.valid_intensity(F.col("overall_intensity"))
    renew_ok = _renewable_ok()
    renewable = F.col("fuel_wind_perc") + F.col("fuel_solar_perc")
    return canonical.groupBy("series_id", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count_if(valid).alias("n_intensity"),
        F.avg(F.when(valid, F.col("overall_intensity"))).alias("avg_intensity"),
        F.count_if(renew_ok).alias("n_renewable"),
        F.avg(F.when(renew_ok, renewable)).alias("avg_renewable"),
    )


def renewable_share_daily(canonical: DataFrame) -> DataFrame:
    renewable = F.col("fuel_wind_perc") + F.col("fuel_solar_perc")
    rows = canonical.filter(_renewable_ok()).withColumn("date", F.to_date("timestamp"))
    return rows.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(renewable).alias("avg_renewable"),
        F.max(renewable).alias("max_renewable"),
    )


def intensity_wind_correlation(canonical: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares slope of intensity on wind share, per series."""
    rows = canonical.filter(C.valid_intensity(F.col("overall_intensity")) & C.share_ok(F.col("fuel_wind_perc")))
    x, y = F.col("fuel_wind_perc"), F.col("overall_intensity").cast("double")
    stats = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(y, x).alias("_corr"),
        F.covar_pop(y, x).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(
        "series_id", "n",
        F.when(defined, F.col("_corr")).alias("corr"),
        F.when(defined, F.col("_cov") / F.col("_vx")).alias("slope"),
    )


def intensity_quantiles(canonical: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid intensity per series.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so the rank error is at most n / accuracy.
    """
    rows = _valid_intensity(canonical)
    q = F.percentile_approx("overall_intensity", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "series_id", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def greenest_hours(canonical: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` lowest-intensity hours of each series and day (ties: earlier hour)."""
    rows = _valid_intensity(canonical).withColumn("date", F.to_date("timestamp"))
    w = Window.partitionBy("series_id", "date").orderBy("overall_intensity", "timestamp")
    return (rows.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("series_id", "date", F.col("rank").cast("int"), F.col("timestamp").alias("hour"),
                    "overall_intensity"))


def intensity_rolling_24h(canonical: DataFrame) -> DataFrame:
    """Trailing 24-hour mean of valid intensity, by time (missing hours shrink the window).

    A range frame over the hour in seconds keeps rows with
    ``hour - 24h < h <= hour``. The window partitions by series; a series
    holds at most one canonical row per hour (see module notes).
    """
    rows = _valid_intensity(canonical).withColumn("_t", F.unix_seconds("timestamp"))
    w = Window.partitionBy("series_id").orderBy("_t").rangeBetween(-(24 * HOUR_SECONDS - 1), 0)
    return rows.select(
        "series_id", F.col("timestamp").alias("hour"), "overall_intensity",
        F.avg("overall_intensity").over(w).alias("avg_24h"),
        F.count(F.lit(1)).over(w).alias("n_24h"),
    )


def intensity_hourly_change(canonical: DataFrame) -> DataFrame:
    """Change from exactly one hour earlier, where both hours have valid readings.

    An equi-join on (series, hour - 1h): no window, nothing bridged over gaps.
    """
    cur = _valid_intensity(canonical).select("series_id", F.col("timestamp").alias("hour"), "overall_intensity")
    prev = cur.select("series_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                      F.col("overall_intensity").alias("previous"))
    return cur.join(prev, ["series_id", "hour"], "inner").select(
        "series_id", "hour", "overall_intensity", "previous",
        (F.col("overall_intensity") - F.col("previous")).alias("change"))


def feed_outages(canonical: DataFrame) -> DataFrame:
    """Runs of consecutive missing hours between a series' stored hours.

    Each stored hour is paired with the next stored hour of its series; a
    pair more than an hour apart brackets one outage.
    """
    w = Window.partitionBy("series_id").orderBy("_t")
    rows = canonical.select("series_id", F.unix_seconds("timestamp").alias("_t"))
    nxt = rows.withColumn("_next", F.lead("_t").over(w)).filter(F.col("_next") - F.col("_t") > HOUR_SECONDS)
    return nxt.select(
        "series_id",
        F.timestamp_seconds(F.col("_t") + HOUR_SECONDS).alias("gap_start"),
        F.timestamp_seconds(F.col("_next") - HOUR_SECONDS).alias("gap_end"),
        ((F.col("_next") - F.col("_t")) / HOUR_SECONDS - 1).cast("int").alias("missing_hours"),
    )


def carbon_weighted_mix_daily(canonical: DataFrame) -> DataFrame:
    """Per series and day, each tracked share averaged with the hour's intensity as weight.

    Hours with valid intensity and all four shares within 0 to 100 count; a
    share weighted this way shows which fuels the high-carbon hours lean on.
    """
    ok = C.valid_intensity(F.col("overall_intensity"))
    for c in SHARE_COLUMNS:
        ok = ok & C.share_ok(F.col(c))
    w = F.col("overall_intensity").cast("double")
    rows = canonical.filter(ok).withColumn("date", F.to_date("timestamp"))
    sums = rows.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("hours"), F.sum(w).alias("_w"),
        *[F.sum(w * F.col(c)).alias(f"_{c}") for c in SHARE_COLUMNS])
    names = {"fuel_gas_perc": "gas", "fuel_nuclear_perc": "nuclear", "fuel_wind_perc": "wind",
             "fuel_solar_perc": "solar"}
    return sums.select("series_id", "date", "hours",
                       *[F.when(F.col("_w") > 0, F.col(f"_{c}") / F.col("_w")).alias(f"weighted_{names[c]}")
                         for c in SHARE_COLUMNS])


def _share_decimal(c: str) -> F.Column:
    return F.round(F.col(c), 3).try_cast(SHARE_DECIMAL)


def complete_mix(df: DataFrame, shares: dict[str, str]) -> DataFrame:
    """Add ``other`` so that the shares sum to exactly 100 in decimal arithmetic.

    ``shares`` maps output names to input columns. Shares are rounded half
    up to 3 places; a NULL share stays NULL and counts as 0 in ``other``.
    ``other`` is not clamped: shares above 100 make it negative.
    """
    out = df.withColumns({name: _share_decimal(col) for name, col in shares.items()})
    total = None
    for name in shares:
        term = F.coalesce(F.col(name), F.lit(0).cast(SHARE_DECIMAL))
        total = term if total is None else total + term
    return out.withColumn("other", (F.lit(100).cast(SHARE_DECIMAL) - total).try_cast(SHARE_DECIMAL))


_MIX = {"gas": "fuel_gas_perc", "nuclear": "fuel_nuclear_perc", "wind": "fuel_wind_perc", "solar": "fuel_solar_perc"}


def mix_completion(telemetry: DataFrame) -> DataFrame:
    completed = complete_mix(telemetry.select("id", "series_id", "timestamp", *SHARE_COLUMNS), _MIX)
    return completed.select("id", "series_id", "timestamp", *_MIX, "other",
                            (F.col("other") < 0).alias("other_negative"))


def mix_long(telemetry: DataFrame) -> DataFrame:
    """The completed mix unpivoted to one row per stored row and fuel."""
    completed = mix_completion(telemetry)
    return completed.unpivot(["id", "series_id", "timestamp"], [*_MIX, "other"], "fuel", "share")


def last_24h(telemetry: DataFrame, as_of) -> DataFrame:
    """Stored rows with ``as_of - 24h < timestamp <= as_of``.

    Plain comparisons on the stored timestamp reach the Parquet scan as
    pushed filters (and prune date partitions of a partitioned table).
    """
    as_of = F.lit(as_of).cast("timestamp")
    return telemetry.filter((F.col("timestamp") > as_of - F.expr("INTERVAL 24 HOURS"))
                            & (F.col("timestamp") <= as_of))


def latest_hours(telemetry: DataFrame, hours: int) -> DataFrame:
    """Stored rows of the last ``hours`` hours of each series, counted from its own latest hour."""
    hour = F.date_trunc("hour", "timestamp")
    latest = telemetry.groupBy("series_id").agg(F.max(hour).alias("_latest"))
    recent = telemetry.join(latest, "series_id").filter(hour > F.col("_latest") - F.make_interval(hours=F.lit(hours)))
    return recent.select(telemetry.columns)


def metric_values(canonical: DataFrame, columns: dict[str, str] = METRIC_COLUMNS) -> DataFrame:
    """Canonical rows in long form: one row per series, metric and hour with a non-NULL value."""
    long = canonical.select(
        "series_id", "timestamp",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                            for m, c in columns.items()])).alias("mv"))
    return long.select("series_id", F.col("mv.metric").alias("metric"), "timestamp",
                       F.col("mv.value").alias("value")).filter(F.col("value").isNotNull())


# Reference SQL (DuckDB, over a view named grid_telemetry) stating what the
# reports above return; tests compare each report with it.

CANONICAL_HOURS_SQL = """
WITH t AS (
  SELECT id, series_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
         overall_intensity, fuel_gas_perc, fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc
  FROM grid_telemetry),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, hour ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY series_id, hour) AS n
  FROM t)
SELECT id, series_id, hour AS "timestamp", overall_intensity, fuel_gas_perc, fuel_nuclear_perc,
       fuel_wind_perc, fuel_solar_perc, n - 1 AS dropped
FROM r WHERE rn = 1
"""

HOUR_OCCUPANCY_SQL = """
SELECT series_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS "rows"
FROM grid_telemetry GROUP BY 1, 2
"""

DUPLICATE_HOURS_SQL = """
SELECT series_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS "rows",
       list(id ORDER BY id) AS ids
FROM grid_telemetry GROUP BY 1, 2 HAVING count(*) >= 2
"""

HOUR_COVERAGE_DAILY_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL})
SELECT series_id, CAST("timestamp" AS DATE) AS date, CAST(count(*) AS INTEGER) AS hours_stored,
       CAST(24 - count(*) AS INTEGER) AS hours_missing,
       CAST(count(*) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS INTEGER) AS valid_intensity_hours
FROM c GROUP BY 1, 2
"""

DAILY_INTENSITY_STATS_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL})
SELECT series_id, CAST("timestamp" AS DATE) AS date, count(*) AS hours,
       count(*) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS valid_hours,
       min(overall_intensity) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS min_intensity,
       max(overall_intensity) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS max_intensity,
       avg(overall_intensity) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS avg_intensity
FROM c GROUP BY 1, 2
"""

DIURNAL_PROFILE_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL})
SELECT series_id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS n_intensity,
       avg(overall_intensity) FILTER (WHERE overall_intensity BETWEEN 0 AND 1000) AS avg_intensity,
       count(*) FILTER (WHERE fuel_wind_perc BETWEEN 0 AND 100 AND fuel_solar_perc BETWEEN 0 AND 100) AS n_renewable,
       avg(fuel_wind_perc + fuel_solar_perc)
         FILTER (WHERE fuel_wind_perc BETWEEN 0 AND 100 AND fuel_solar_perc BETWEEN 0 AND 100) AS avg_renewable
FROM c GROUP BY 1, 2
"""

RENEWABLE_SHARE_DAILY_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL})
SELECT series_id, CAST("timestamp" AS DATE) AS date, count(*) AS hours,
       avg(fuel_wind_perc + fuel_solar_perc) AS avg_renewable, max(fuel_wind_perc + fuel_solar_perc) AS max_renewable
FROM c WHERE fuel_wind_perc BETWEEN 0 AND 100 AND fuel_solar_perc BETWEEN 0 AND 100
GROUP BY 1, 2
"""

INTENSITY_WIND_CORRELATION_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
s AS (
  SELECT series_id, count(*) AS n, corr(overall_intensity, fuel_wind_perc) AS r,
         covar_pop(overall_intensity, fuel_wind_perc) AS cov, var_pop(fuel_wind_perc) AS vx,
         var_pop(overall_intensity) AS vy
  FROM c WHERE overall_intensity BETWEEN 0 AND 1000 AND fuel_wind_perc BETWEEN 0 AND 100
  GROUP BY 1)
SELECT series_id, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS corr,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / vx END AS slope
FROM s
"""

GREENEST_HOURS_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
r AS (
  SELECT series_id, CAST("timestamp" AS DATE) AS date, "timestamp" AS hour, overall_intensity,
         row_number() OVER (PARTITION BY series_id, CAST("timestamp" AS DATE)
                            ORDER BY overall_intensity, "timestamp") AS rank
  FROM c WHERE overall_intensity BETWEEN 0 AND 1000)
SELECT series_id, date, CAST(rank AS INTEGER) AS rank, hour, overall_intensity FROM r WHERE rank <= 3
"""

INTENSITY_ROLLING_24H_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
v AS (SELECT series_id, "timestamp" AS hour, overall_intensity FROM c
      WHERE overall_intensity BETWEEN 0 AND 1000)
SELECT a.series_id, a.hour, a.overall_intensity, avg(b.overall_intensity) AS avg_24h, count(*) AS n_24h
FROM v a JOIN v b ON a.series_id = b.series_id
  AND b.hour > a.hour - INTERVAL 24 HOUR AND b.hour <= a.hour
GROUP BY 1, 2, 3
"""

INTENSITY_HOURLY_CHANGE_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
v AS (SELECT series_id, "timestamp" AS hour, overall_intensity FROM c
      WHERE overall_intensity BETWEEN 0 AND 1000)
SELECT a.series_id, a.hour, a.overall_intensity, b.overall_intensity AS previous,
       a.overall_intensity - b.overall_intensity AS change
FROM v a JOIN v b ON a.series_id = b.series_id AND b.hour = a.hour - INTERVAL 1 HOUR
"""

FEED_OUTAGES_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
n AS (SELECT series_id, "timestamp" AS hour,
             lead("timestamp") OVER (PARTITION BY series_id ORDER BY "timestamp") AS next_hour
      FROM c)
SELECT series_id, hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST(epoch(next_hour - hour) / 3600 - 1 AS INTEGER) AS missing_hours
FROM n WHERE next_hour > hour + INTERVAL 1 HOUR
"""

MIX_COMPLETION_SQL = """
WITH m AS (
  SELECT id, series_id, timezone('UTC', "timestamp") AS "timestamp",
         CAST(round(fuel_gas_perc, 3) AS DECIMAL(9,3)) AS gas,
         CAST(round(fuel_nuclear_perc, 3) AS DECIMAL(9,3)) AS nuclear,
         CAST(round(fuel_wind_perc, 3) AS DECIMAL(9,3)) AS wind,
         CAST(round(fuel_solar_perc, 3) AS DECIMAL(9,3)) AS solar
  FROM grid_telemetry)
SELECT id, series_id, "timestamp", gas, nuclear, wind, solar,
       CAST(100 - (coalesce(gas, 0) + coalesce(nuclear, 0) + coalesce(wind, 0) + coalesce(solar, 0))
            AS DECIMAL(9,3)) AS other,
       (100 - (coalesce(gas, 0) + coalesce(nuclear, 0) + coalesce(wind, 0) + coalesce(solar, 0))) < 0
         AS other_negative
FROM m
"""

MIX_LONG_SQL = f"""
WITH m AS ({MIX_COMPLETION_SQL})
SELECT id, series_id, "timestamp", fuel, share FROM (
  SELECT id, series_id, "timestamp", 'gas' AS fuel, gas AS share FROM m UNION ALL
  SELECT id, series_id, "timestamp", 'nuclear', nuclear FROM m UNION ALL
  SELECT id, series_id, "timestamp", 'wind', wind FROM m UNION ALL
  SELECT id, series_id, "timestamp", 'solar', solar FROM m UNION ALL
  SELECT id, series_id, "timestamp", 'other', other FROM m)
"""

LAST_24H_SQL = """
WITH a AS (SELECT max("timestamp") AS as_of FROM grid_telemetry)
SELECT id, series_id, timezone('UTC', "timestamp") AS "timestamp", overall_intensity, fuel_gas_perc,
       fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc
FROM grid_telemetry, a
WHERE "timestamp" > as_of - INTERVAL 24 HOUR AND "timestamp" <= as_of
"""

CARBON_WEIGHTED_MIX_DAILY_SQL = f"""
WITH c AS ({CANONICAL_HOURS_SQL}),
v AS (SELECT * FROM c WHERE overall_intensity BETWEEN 0 AND 1000 AND fuel_gas_perc BETWEEN 0 AND 100
        AND fuel_nuclear_perc BETWEEN 0 AND 100 AND fuel_wind_perc BETWEEN 0 AND 100
        AND fuel_solar_perc BETWEEN 0 AND 100)
SELECT series_id, CAST("timestamp" AS DATE) AS date, count(*) AS hours,
       CASE WHEN sum(overall_intensity) > 0 THEN sum(overall_intensity * fuel_gas_perc) / sum(overall_intensity) END
         AS weighted_gas,
       CASE WHEN sum(overall_intensity) > 0 THEN sum(overall_intensity * fuel_nuclear_perc) / sum(overall_intensity) END
         AS weighted_nuclear,
       CASE WHEN sum(overall_intensity) > 0 THEN sum(overall_intensity * fuel_wind_perc) / sum(overall_intensity) END
         AS weighted_wind,
       CASE WHEN sum(overall_intensity) > 0 THEN sum(overall_intensity * fuel_solar_perc) / sum(overall_intensity) END
         AS weighted_solar
FROM v GROUP BY 1, 2
"""
