"""Decode landed polls into readings, mixes, reject reasons and quality flags.

One landed poll holds two documents fetched together: an intensity document
``{"data": [{"from", "to", "intensity": {"actual", "forecast"}}]}`` and a
generation document ``{"data": R}`` or ``{"data": [R]}`` with
``R = {"generationmix": [{"fuel", "perc"}, ...]}``.

``decode_polls`` is a single narrow projection over the landed rows, without
a shuffle. Plain documents are read a batch at a time (see ``functions.plain``),
and only the others are parsed into variants and taken apart. It keeps one
output row per landed row; deduplicating copies of a poll is left to the
consumer (see ``once_per_poll``), so that it runs on narrow decoded columns
rather than on the raw documents.

Reject reasons, first true one wins:

1. ``intensity unreadable``: document NULL or not strict JSON.
2. ``No intensity data returned``: ``data`` missing, null, ``[]`` or ``{}``.
3. ``intensity malformed``: ``data`` not a list, ``data[0]`` not an object,
   or ``intensity`` present but not an object.
4. ``generation unreadable``.
5. ``No generation data returned``.
6. ``generation malformed``: current record not an object, ``generationmix``
   null or not a list, or the fuel lookup fails (see ``fuels.search_fails``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from wattline.functions import checks as C
from wattline.functions import fuels as FU
from wattline.functions import plain as PL
from wattline.functions import timestamps as TS
from wattline.functions import variants as V

REJECT_REASONS = (
    "intensity unreadable",
    "No intensity data returned",
    "intensity malformed",
    "generation unreadable",
    "No generation data returned",
    "generation malformed",
)


# The current intensity record as far as it is read; NULL when it is not an object.
RECORD_TYPE = "struct<`from`:variant,`to`:variant,intensity:variant>"


def _empty(v: Column) -> Column:
    """No data: missing, null, an empty list or an empty object."""
    return F.coalesce(F.to_json(v), F.lit("null")).isin("null", "[]", "{}")


def _is_object(v: Column) -> Column:
    return V.as_object(v).isNotNull()


def decode_polls(polls: DataFrame, keep_documents: bool = False) -> DataFrame:
    """Decode every landed row; one output row per input row.

    Output columns: poll identity, reject_reason, the raw intensity fields
    (from_text, to_text, actual/forecast with kinds), the decoded mix
    (entries, gas/nuclear/wind/solar shares), the chosen intensity, window
    timestamps, the reading hour, freshness and the six quality checks.
    Documents are JSON texts, or variants where the landing was parsed already.
    """
    docs = ["intensity_json", "generation_json"] if keep_documents else []
    ident = ["poll_id", "series_id", "fetched_at"]

    def is_text(name: str) -> bool:
        return not isinstance(polls.schema[name].dataType, VariantType)

    raw = ["intensity_json", "generation_json"]
    text = {d: F.col(d) if is_text(d) else F.to_json(d) for d in raw}
    read = polls.select(*ident, *raw, PL.readings(text["intensity_json"]).alias("_reading"),
                        PL.shares(text["generation_json"]).alias("_mix"), PL.entries(text["generation_json"]).alias("_listed"))
    plain = ["_reading", "_mix", "_listed"]
    odd = lambda document, found: F.when(F.col(found).isNull(), F.col(document))
    parsed = read.select(
        *ident, *[text[d].alias(d) for d in docs], *plain,
        *[V.parse_strict(odd(d, p)).alias(v) if is_text(d) else odd(d, p).alias(v)
          for d, p, v in (("intensity_json", "_reading", "_iv"), ("generation_json", "_mix", "_gv"))],
    )

    # Read the current intensity record and generation record. What is wrong with
    # a document is looked into only where the record isn't there as expected.
    i_doc, g_doc = F.col("_iv"), F.col("_gv")
    nav = parsed.select(
        *ident, *docs, *plain, "_iv", "_gv",
        F.try_variant_get(i_doc, "$.data[0]", RECORD_TYPE).alias("_rec"),
        F.coalesce(F.try_variant_get(g_doc, "$.data[0]", FU.MIX_TYPE),
                   F.try_variant_get(g_doc, "$.data", FU.MIX_TYPE)).alias("_g_rec"),
    )
    rec, g_rec = F.col("_rec"), F.col("_g_rec")
    mix = g_rec["generationmix"]
    other_mix = F.coalesce(V.field(g_doc, "$.data[0].generationmix"), V.field(g_doc, "$.data.generationmix"))
    reading, shares = F.col("_reading"), F.col("_mix")
    located = nav.select(
        *ident, *docs, *plain,
        F.when(reading.isNotNull(), F.lit(None).cast("string"))
         .when(rec.isNotNull(), F.when(rec["intensity"].isNotNull() & ~_is_object(rec["intensity"]), F.lit(REJECT_REASONS[2])))
         .when(i_doc.isNull(), F.lit(REJECT_REASONS[0]))
         .when(_empty(V.field(i_doc, "$.data")), F.lit(REJECT_REASONS[1]))
         .otherwise(F.lit(REJECT_REASONS[2])).alias("_i_reason"),
        F.when(shares.isNotNull() | mix.isNotNull(), F.lit(None).cast("string"))
         .when(g_doc.isNull(), F.lit(REJECT_REASONS[3]))
         .when(_empty(V.field(g_doc, "$.data")), F.lit(REJECT_REASONS[4]))
         .when(g_rec.isNull() | other_mix.isNotNull(), F.lit(REJECT_REASONS[5])).alias("_g_reason"),
        rec["from"].alias("_from"),
        rec["to"].alias("_to"),
        V.field(rec["intensity"], "$.actual").alias("_actual"),
        V.field(rec["intensity"], "$.forecast").alias("_forecast"),
        FU.decode_entries(mix).alias("entries"),
    )
    named = located.withColumn("_names", FU.lowered_names(F.col("entries")))
    fields = named.select(*[c for c in named.columns if c != "_names"],
                          *[FU.first_match_position(F.col("_names"), f).alias(f"_{f}_at") for f in FU.TRACKED_FUELS])

    probes = fields.select(
        *fields.columns,
        *[F.schema_of_variant(F.col(c)).alias(c + "_s") for c in ("_actual", "_forecast")],
    )
    kinds = probes.select(
        *fields.columns,
        *[F.coalesce(reading[f"{c}_kind"], V.kind_from_schema(F.col(f"_{c}"), F.col(f"_{c}_s"))).alias(f"{c}_kind")
          for c in ("actual", "forecast")],
    )

    positions = {f: F.col(f"_{f}_at") for f in FU.TRACKED_FUELS}
    actual_text = V.text(F.col("_actual"), F.col("actual_kind"))
    forecast_text = V.text(F.col("_forecast"), F.col("forecast_kind"))
    values = kinds.select(
        *ident, *docs, *plain, "entries", "actual_kind", "forecast_kind",
        F.coalesce(reading["from_text"], V.string(F.col("_from"))).alias("from_text"),
        F.coalesce(reading["to_text"], V.string(F.col("_to"))).alias("to_text"),
        F.coalesce(reading["actual"], V.number(F.col("_actual"), F.col("actual_kind"))).alias("actual"),
        actual_text.alias("actual_text"),
        F.coalesce(reading["forecast"], V.number(F.col("_forecast"), F.col("forecast_kind"))).alias("forecast"),
        forecast_text.alias("forecast_text"),
        (F.col("actual_kind") == "boolean").alias("_actual_bool"),
        F.try_variant_get(F.col("_actual"), "$", "boolean").alias("_actual_bool_value"),
        "_i_reason",
        F.coalesce("_g_reason", F.when(FU.search_fails(F.col("entries"), list(positions.values())), F.lit(REJECT_REASONS[5])))
         .alias("_g_reason"),
        *[F.col(f"_{f}_at") for f in FU.TRACKED_FUELS],
    )

    # Intensity fallback: actual unless it is null, absent, zero or empty text.
    a_kind = F.col("actual_kind")
    actual_falsy = (a_kind.isin("null", "absent")
                    | ((a_kind == "number") & (F.col("actual") == 0))
                    | ((a_kind == "string") & (F.col("actual_text") == ""))
                    | (F.col("_actual_bool") & ~F.coalesce(F.col("_actual_bool_value"), F.lit(True))))
    chosen_kind = F.when(actual_falsy, F.col("forecast_kind")).otherwise(a_kind)
    chosen_num = F.when(actual_falsy, F.col("forecast")).otherwise(F.col("actual"))
    chosen_text = F.when(actual_falsy, F.col("forecast_text")).otherwise(F.col("actual_text"))

    entries = F.col("entries")
    from_ts = TS.parse_window_time(F.col("from_text"))
    readings = values.select(
        *ident, *docs, F.coalesce(entries, FU.plain_entries(F.col("_listed"))).alias("entries"),
        "from_text", "to_text", "actual", "actual_kind", "actual_text", "forecast", "forecast_kind",
        F.coalesce(F.col("_i_reason"), F.col("_g_reason")).alias("reject_reason"),
        F.col("_i_reason").isNull().alias("intensity_decoded"),
        F.col("_g_reason").isNull().alias("generation_decoded"),
        (F.col("_g_reason").isNull() | (F.col("_g_reason") == REJECT_REASONS[5])).alias("generation_present"),
        actual_falsy.alias("used_forecast"),
        chosen_kind.alias("chosen_kind"),
        V.number_or_numeric_text(chosen_num, chosen_text, chosen_kind).alias("chosen_value"),
        *[F.coalesce(shares[f], FU.share(entries, positions[f])).alias(f) for f in FU.TRACKED_FUELS],
        F.coalesce(shares["mix_entries"], F.when(entries.isNull(), F.lit(0)).otherwise(F.size(entries))).alias("mix_entries"),
        from_ts.alias("from_ts"),
        TS.parse_window_time(F.col("to_text")).alias("to_ts"),
        F.when(from_ts.isNotNull(), TS.written_hour(F.col("from_text")))
         .otherwise(TS.floor_hour(F.col("fetched_at"))).alias("hour"),
    )

    flags = {
        "intensity": C.intensity_ok(F.col("chosen_value"), F.col("chosen_kind")),
        "timestamp": F.col("start_ts").isNotNull(),
        **{f: C.share_ok(F.col(f)) for f in FU.TRACKED_FUELS},
    }
    staged = readings.withColumns({
        "start_ts": F.coalesce(F.col("from_ts"), F.col("fetched_at")),
        "ts_defaulted": F.col("from_ts").isNull(),
        "date": F.to_date(F.col("hour")),
        "age_hours": TS.hours_between(F.col("fetched_at"), F.col("hour")),
    })
    out = staged.withColumns({
        "is_stale": F.col("age_hours") > TS.STALE_AFTER_HOURS,
        "intensity_ok": flags["intensity"],
        "intensity_reason": C.intensity_reason(F.col("chosen_value"), F.col("chosen_kind")),
        "timestamp_ok": flags["timestamp"],
        **{f"{f}_ok": flags[f] for f in FU.TRACKED_FUELS},
        "quality_errors": C.quality_errors(flags),
        "overall_intensity": F.bround(F.col("chosen_value"), 0).try_cast("int"),
    }).withColumn("quality_ok", F.size("quality_errors") == 0)
    fenced = ("poll_id", "reject_reason")
    return out.select(*[_pushdown_fence(F.col(c)).alias(c) for c in fenced], *[c for c in out.columns if c not in fenced])


def _pushdown_fence(c: Column) -> Column:
    """``c`` unchanged, wrapped so that filters on decoded columns stay above the decode.

    Catalyst pushes a filter through deterministic projections by inlining
    them, which here would re-run the whole decode inside the filter (twice
    per row, and without shared sub-expressions). A projection holding a
    non-deterministic expression is not crossed, so the always-true test on
    the partition id keeps filters on top of the decoded rows. It goes with the
    columns that views read or filter on, since pruning a column prunes its test.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def accepted(decoded: DataFrame) -> DataFrame:
    """Polls whose documents decoded; these go on to validation and storage."""
    return decoded.filter(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull())


def once_per_poll(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep one row per poll_id.

    Copies of a poll are identical rows, so a distinct over poll_id and
    columns derived from the poll is a dedup by poll_id. It is a plain hash
    aggregate: copies collapse map-side before the shuffle, so even a poll
    delivered very many times costs one row per partition on the wire.
    """
    cols = ["poll_id", *[c for c in columns if not (isinstance(c, str) and c == "poll_id")]]
    return df.select(*cols).distinct()


def telemetry_row_columns() -> list[Column]:
    """The stored telemetry shape of a decoded, accepted poll (id = poll_id)."""
    return [
        F.col("poll_id").alias("id"),
        F.col("series_id"),
        F.col("hour").alias("timestamp"),
        F.col("date"),
        F.col("overall_intensity"),
        F.col("gas").alias("fuel_gas_perc"),
        F.col("nuclear").alias("fuel_nuclear_perc"),
        F.col("wind").alias("fuel_wind_perc"),
        F.col("solar").alias("fuel_solar_perc"),
        F.col("quality_ok"),
        F.col("quality_errors"),
        F.col("is_stale"),
        F.col("ts_defaulted"),
    ]
