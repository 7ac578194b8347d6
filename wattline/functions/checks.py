"""Data-quality checks on a decoded reading.

Checks flag rows and never remove them: a reading that fails is still
stored, with ``quality_ok`` false and the failed check names listed. Every
flag is true or false, never NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.fuels import TRACKED_FUELS

INTENSITY_MIN, INTENSITY_MAX = 0, 1000
SHARE_MIN, SHARE_MAX = 0, 100

# Check names, in the order they run and are listed in quality_errors.
CHECK_NAMES = ("intensity", "timestamp") + TRACKED_FUELS


def in_range(x: Column, lo: float, hi: float) -> Column:
    """Inclusive range test that is false (not NULL) for NULL and NaN."""
    return F.coalesce(x.between(lo, hi) & ~F.isnan(x), F.lit(False))


def intensity_ok(chosen_value: Column, chosen_kind: Column) -> Column:
    """The chosen intensity is a JSON number within 0 to 1000 inclusive."""
    return (chosen_kind == "number") & in_range(chosen_value, INTENSITY_MIN, INTENSITY_MAX)


def intensity_reason(chosen_value: Column, chosen_kind: Column) -> Column:
    """First failing intensity reason: 'null', 'type' or 'range'; NULL when ok."""
    return (F.when(chosen_kind.isin("null", "absent"), F.lit("null"))
            .when(chosen_kind != "number", F.lit("type"))
            .when(~in_range(chosen_value, INTENSITY_MIN, INTENSITY_MAX), F.lit("range")))


def share_ok(x: Column) -> Column:
    return in_range(x, SHARE_MIN, SHARE_MAX)


def valid_intensity(x: Column) -> Column:
    """Stored intensity is usable: non-NULL and within 0 to 1000."""
    return in_range(x, INTENSITY_MIN, INTENSITY_MAX)


def quality_errors(flags: dict[str, Column]) -> Column:
    """Names of failed checks, in check order; empty when all pass, as nearly always, and then no list is searched."""
    failed = F.array_compact(F.array(*[F.when(~flags[name], F.lit(name)) for name in CHECK_NAMES]))
    return F.when(reduce(and_, [flags[name] for name in CHECK_NAMES]), F.array().cast("array<string>")).otherwise(failed)
