"""Generation-mix entries and the four tracked fuel shares.

A mix is an array of ``{fuel, perc}`` objects. The tracked share of a fuel
is the first entry whose lower-cased name equals it exactly (no trimming,
so ' solar' or full-width letters never match); later repeats are ignored
and an absent fuel counts as 0. Everything here is an array expression on
one row, so pivoting the mix needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions import variants as V

# The fuels stored in telemetry, in the order they are validated.
TRACKED_FUELS = ("gas", "nuclear", "wind", "solar")

# Stored column of each tracked fuel.
FUEL_COLUMNS = {
    "gas": "fuel_gas_perc",
    "nuclear": "fuel_nuclear_perc",
    "wind": "fuel_wind_perc",
    "solar": "fuel_solar_perc",
}

# A generation record as far as it is read: an entry that is not an object is NULL, and so is a mix that is not a list.
MIX_TYPE = "struct<generationmix:array<struct<fuel:variant,perc:variant>>>"


def decode_entries(mix: Column) -> Column:
    """Array of ``{fuel, perc}`` variants, as typed by ``MIX_TYPE``, to an array of decoded entry structs.

    Lambda bodies run interpreted, without common-subexpression elimination,
    and once per entry. So the first pass stores each type, the second reads
    each value once, and the JSON kind of a share is left to the view that
    lists it (``perc_kind``).
    """
    typed = F.transform(mix, lambda e, i: F.struct(
        i.alias("pos"),
        e["fuel"].alias("fuel_v"),
        e["perc"].alias("perc_v"),
        F.schema_of_variant(e["fuel"]).alias("fuel_type"),
        F.schema_of_variant(e["perc"]).alias("perc_type"),
        e.isNull().alias("not_object"),
    ))
    return F.transform(typed, lambda x: F.struct(
        x["pos"].alias("pos"),
        F.when(x["fuel_type"] == "STRING", F.try_variant_get(x["fuel_v"], "$", "string")).alias("fuel"),
        F.when(V.is_number_type(x["perc_type"]), F.try_variant_get(x["perc_v"], "$", "double"))
         .when(x["perc_type"] == "STRING", V.numeric_text_value(F.try_variant_get(x["perc_v"], "$", "string"))).alias("perc"),
        x["perc_type"].alias("perc_type"),
        # The name search cannot read past an entry that is not an object or
        # whose fuel is present but not text (JSON null included).
        (x["not_object"] | F.coalesce(x["fuel_type"] != "STRING", F.lit(False))).alias("blocks"),
    ))


def plain_entries(mix: Column) -> Column:
    """The entries of a plain mix, in the shape of ``decode_entries``."""
    return F.transform(mix, lambda e, i: F.struct(
        i.alias("pos"), e["fuel"].alias("fuel"), e["perc"].alias("perc"), F.lit("DOUBLE").alias("perc_type"), F.lit(False).alias("blocks")))


def perc_kind(entry: Column) -> Column:
    """JSON kind of a decoded entry's share."""
    return V.kind_from_schema(entry["perc_type"], entry["perc_type"])


def lowered_names(entries: Column) -> Column:
    """The entries' fuel names in lower case, in order."""
    return F.transform(entries["fuel"], F.lower)


def first_match_position(names: Column, fuel: str) -> Column:
    """1-based position of the first of the lower-case ``names`` that is ``fuel``, 0 if none."""
    return F.coalesce(F.array_position(names, F.lit(fuel)), F.lit(0))


def share(entries: Column, position: Column) -> Column:
    """Share of the entry at a 1-based position; 0.0 when absent or unmatched."""
    return F.when(position > 0, F.coalesce(F.get(entries, position - 1)["perc"], F.lit(0.0))) \
        .otherwise(F.lit(0.0))


def search_fails(entries: Column, positions: list[Column]) -> Column:
    """True when looking the four fuels up in turn would hit an unreadable entry.

    Each lookup walks entries from the start until its fuel matches, or to
    the end when it never does; ``positions`` holds where each one matches. It
    fails on passing a blocking entry before the match, or when the matched
    share is neither absent (0) nor a number or numeric text.
    """
    n = F.when(entries.isNull(), F.lit(0)).otherwise(F.size(entries))
    reach = F.greatest(*[F.when(p > 0, p).otherwise(n + 1) for p in positions])
    blocker = F.coalesce(F.array_position(entries["blocks"], F.lit(True)), F.lit(0))
    fails = (blocker > 0) & (blocker < reach)
    for p in positions:
        matched = F.get(entries, p - 1)
        fails = fails | ((p > 0) & matched["perc"].isNull() & matched["perc_type"].isNotNull())
    return fails


def mix_total(entries: Column) -> Column:
    """Sum of every readable share in the mix, repeats and untracked fuels included."""
    return F.coalesce(
        F.aggregate(entries["perc"], F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
        F.lit(0.0))
