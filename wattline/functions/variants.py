"""Column helpers for loosely typed JSON held as Spark variants.

Feed documents mix numbers, numeric text, JSON null and missing keys in the
same field, and each of these must be told apart. A document is parsed once
into a variant, typed values are read out of it with built-in expressions, and
Catalyst prunes what a job never reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string counts as a number when it is a plain decimal literal: optional
# sign, digits with an optional fraction. No exponent, no spaces, no NaN.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_strict(document: Column) -> Column:
    """A JSON text as variant; NULL when it is not exactly one JSON value.

    The parser stops after the first value it completes, so the text is read
    as the first of two elements: with anything left over, the second one,
    an end mark, is not where it belongs.
    """
    pair = as_array(F.try_parse_json(F.concat(F.lit("["), document, F.lit(',"#end#"]'))))
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == "#end#")
    return F.when(whole, F.get(pair, 0))


def field(v: Column, path: str) -> Column:
    """The sub-document at ``path``; SQL NULL when the key is missing."""
    return F.try_variant_get(v, path, "variant")


def as_array(v: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """``map<string, variant>`` when the value is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_number_type(schema: Column) -> Column:
    """Whether a ``schema_of_variant`` text names a JSON number."""
    return schema.startswith("DECIMAL") | schema.isin(*_NUMBER_TYPES)


def kind_from_schema(v: Column, schema: Column) -> Column:
    """JSON kind from a value and its ``schema_of_variant`` text.

    'absent' means the key is missing (SQL NULL); 'null' means JSON null.
    """
    return (F.when(v.isNull(), F.lit("absent"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(is_number_type(schema), F.lit("number"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))


def kind(v: Column) -> Column:
    """JSON kind of a scalar slot: number, string, null, absent, boolean, array or object."""
    return kind_from_schema(v, F.schema_of_variant(v))


def number(v: Column, kind_col: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    return F.when(kind_col == "number", F.try_variant_get(v, "$", "double"))


def text(v: Column, kind_col: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind_col == "string", F.try_variant_get(v, "$", "string"))


def string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL, for a slot whose kind isn't needed."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def numeric_text_value(s: Column) -> Column:
    """Double value of text that reads fully as a decimal number, else NULL."""
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))


def number_or_numeric_text(num: Column, txt: Column, kind_col: Column) -> Column:
    """A JSON number, or numeric text converted to double; NULL otherwise."""
    return (F.when(kind_col == "number", num)
            .when(kind_col == "string", numeric_text_value(txt)))
