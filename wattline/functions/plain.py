"""Plain documents, read a batch at a time.

Nearly every landed document is plain: strict JSON whose current record holds
numbers, names and times of the expected kinds. Looking these up costs a
fraction of taking a variant apart value by value. Whatever isn't plain comes
back as NULL and is left to the variants, which tell all the odd cases apart.

Documents with only the members that the feeds publish match a regular
expression as a whole, and their values are found for a whole batch at once.
Other documents, which may be plain too, are parsed one by one.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.fuels import TRACKED_FUELS

READING = pa.struct([("from_text", pa.string()), ("to_text", pa.string()), ("actual", pa.float64()), ("actual_kind", pa.string()),
                     ("forecast", pa.float64()), ("forecast_kind", pa.string())])
SHARES = pa.struct([("mix_entries", pa.int32()), *[(f, pa.float64()) for f in TRACKED_FUELS]])
ENTRIES = pa.list_(pa.struct([("fuel", pa.string()), ("perc", pa.float64())]))


def _spaced(form: str) -> str:
    """A regular expression with JSON's white space allowed wherever ``form`` has a blank."""
    return form.replace(" ", r"[\x20\t\n\r]*")


# Texts in ASCII without escapes, and numbers that are surely finite.
_TEXT = r'"[\x20!#-\[\]-~]*"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,15})(?:\.[0-9]{1,16})?"
_TIME = rf'"(?:from|to)" : {_TEXT}'
_VALUE = rf'(?:"(?:actual|forecast)" : (?:null|{_NUMBER})|"index" : (?:null|{_TEXT}))'
_ENTRY = rf'\{{ "fuel" : {_TEXT} , "perc" : {_NUMBER} \}}'
_MIX = rf'\{{ (?:{_TIME} , )*"generationmix" : \[ {_ENTRY}(?: , {_ENTRY})* \](?: , {_TIME})* \}}'
PUBLISHED_READING = _spaced(
    rf'^ \{{ "data" : \[ \{{ (?:{_TIME} , )*"intensity" : \{{ {_VALUE}(?: , {_VALUE})* \}}(?: , {_TIME})* \}} \] \}} $')
PUBLISHED_MIX = _spaced(rf'^ \{{ "data" : (?:{_MIX}|\[ {_MIX} \]) \}} $')

# The variants' parser refuses documents nested deeper than this.
MOST_NESTED = 1000


def _refuse(what: Any) -> None:
    raise ValueError(f"not plain: {what}")


_DECODER = json.JSONDecoder(parse_constant=_refuse)


def _data(document: str) -> Any:
    if len(document) > MOST_NESTED and document.count("[") + document.count("{") > MOST_NESTED:
        _refuse("nesting")
    return _DECODER.decode(document)["data"]


def _number(value: Any) -> float:
    """A JSON number, with -0.0 as 0.0."""
    if type(value) not in (int, float) or not math.isfinite(value):
        _refuse(value)
    return value + 0.0


def _time(value: Any) -> str | None:
    """A text; NULL for anything else."""
    if type(value) is not str:
        return None
    return value if value.isascii() else _refuse(value)


def _reading(document: str) -> tuple:
    record = _data(document)[0]
    values = record["intensity"]
    if type(values) is not dict:
        _refuse(values)
    found = []
    for name in ("actual", "forecast"):
        value = values.get(name)
        found += (None, "null" if name in values else "absent") if value is None else (_number(value), "number")
    return _time(record.get("from")), _time(record.get("to")), *found


def _entries(document: str) -> list[tuple[str, float]]:
    data = _data(document)
    mix = (data[0] if type(data) is list else data)["generationmix"]
    if type(mix) is not list:
        _refuse(mix)
    entries = [(e["fuel"], _number(e["perc"])) for e in mix]
    if not all(fuel.isascii() for fuel, _ in entries):
        _refuse(mix)
    return entries


def _shares(document: str) -> tuple:
    entries = _entries(document)
    first = {fuel.lower(): perc for fuel, perc in reversed(entries)}
    return len(entries), *[first.get(f, 0.0) for f in TRACKED_FUELS]


def _each(documents: pa.Array, read: Callable[[str], Any]) -> list:
    """What ``read`` finds in each document, None where it isn't plain."""
    def found(document: str | None) -> Any:
        try:
            return read(document)
        except (ValueError, TypeError, LookupError, AttributeError, ArithmeticError, RecursionError):
            return None
    return [found(document) for document in documents.to_pylist()]


def _structs(rows: list, kind: pa.StructType) -> pa.Array:
    columns = zip(*[row or (None,) * len(kind) for row in rows]) if rows else [()] * len(kind)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind),
                                      mask=pa.array([row is None for row in rows], pa.bool_()))


def _published(documents: pa.Array, form: str) -> pa.Array:
    """The documents of a form, and NULL for the others."""
    return pc.if_else(pc.match_substring_regex(documents, form), documents, None)


def _first(documents: pa.Array, form: str) -> pa.Array:
    """What the group ``found`` of ``form`` holds where it first matches in each document."""
    return pc.struct_field(pc.extract_regex(documents, _spaced(form)), 0)


def _doubles(texts: pa.Array) -> pa.Array:
    return pc.add(pc.cast(texts, pa.float64()), 0.0)


def _published_readings(documents: pa.Array) -> pa.Array:
    """``_reading`` of every published document that repeats no name."""
    documents = _published(documents, PUBLISHED_READING)
    times = [_first(documents, rf'"{name}" : "(?P<found>[^"]*)') for name in ("from", "to")]
    values = [_first(documents, rf'"{name}" : (?P<found>[a-z0-9.-]+)') for name in ("actual", "forecast")]
    names = pc.count_substring_regex(documents, _spaced('"(?:from|to|actual|forecast)" :'))
    for found in (*times, *values):
        names = pc.subtract(names, pc.cast(pc.is_valid(found), names.type))
    columns = times
    for found in values:
        null = pc.equal(found, "null")
        columns += [_doubles(pc.if_else(null, None, found)), pc.fill_null(pc.if_else(null, "null", "number"), "absent")]
    return pa.StructArray.from_arrays(columns, fields=list(READING), mask=pc.fill_null(pc.not_equal(names, 0), True))


def _published_shares(documents: pa.Array) -> pa.Array:
    documents = _published(documents, PUBLISHED_MIX)
    shares = [_first(documents, rf'"fuel" : "(?i:{fuel})" , "perc" : (?P<found>[0-9.-]+)') for fuel in TRACKED_FUELS]
    columns = [pc.count_substring_regex(documents, _spaced('"perc" :')), *[pc.fill_null(_doubles(found), 0.0) for found in shares]]
    return pa.StructArray.from_arrays(columns, fields=list(SHARES), mask=pc.is_null(documents))


def _published_entries(documents: pa.Array) -> pa.Array:
    documents = _published(documents, PUBLISHED_MIX)
    parts = pc.split_pattern_regex(documents, _spaced(r'\{ "fuel" : '))
    found = pc.extract_regex(parts.flatten(), _spaced(r'^"(?P<fuel>[^"]*)" , "perc" : (?P<perc>[0-9.-]+)')).drop_null()
    entries = pa.StructArray.from_arrays([pc.struct_field(found, 0), _doubles(pc.struct_field(found, 1))], fields=list(ENTRIES.value_type))
    counts = pc.fill_null(pc.subtract(pc.list_value_length(parts), 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts.to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries, type=ENTRIES, mask=pc.is_null(documents))


def _with_others(documents: pa.Array, found: pa.Array, read: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``found``, and for the documents that it is NULL for what ``read`` makes of them."""
    others = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
    if not len(others):
        return found
    order = np.arange(len(found))
    order[others] = len(found) + np.arange(len(others))
    return pa.concat_arrays([found, read(documents.take(pa.array(others)))]).take(pa.array(order))


def readings(document: Column) -> Column:
    """The current reading of a plain intensity document."""
    def read(documents: pa.Array) -> pa.Array:
        return _with_others(documents, _published_readings(documents), lambda others: _structs(_each(others, _reading), READING))
    return F.arrow_udf(read, "from_text string, to_text string, actual double, actual_kind string, forecast double, forecast_kind string")(document)


def shares(document: Column) -> Column:
    """The number of entries and the tracked shares of a plain generation document."""
    def read(documents: pa.Array) -> pa.Array:
        return _with_others(documents, _published_shares(documents), lambda others: _structs(_each(others, _shares), SHARES))
    return F.arrow_udf(read, "mix_entries int, " + ", ".join(f"{f} double" for f in TRACKED_FUELS))(document)


def entries(document: Column) -> Column:
    """The mix entries of a plain generation document, in order."""
    def listed(documents: pa.Array) -> pa.Array:
        rows = _each(documents, _entries)
        return pa.array([row if row is None else [{"fuel": fuel, "perc": perc} for fuel, perc in row] for row in rows], ENTRIES)

    def read(documents: pa.Array) -> pa.Array:
        return _with_others(documents, _published_entries(documents), listed)
    return F.arrow_udf(read, "array<struct<fuel:string,perc:double>>")(document)
