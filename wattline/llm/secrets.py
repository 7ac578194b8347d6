"""Secrets in whole texts: known forms by pattern, others because they look random.

Everything is built-in expressions. Long tokens take a battery of tests for the encoding that their characters suggest:
whether all characters are about equally frequent (chi-squared), whether letter case and digits change as often as by
chance (runs), and whether neighbours are unrelated (serial correlation). Each test measures how far the token is from what
names, words and paths do; the combined evidence is a p-value. Among the tokens of a document, the false discovery rate is
controlled, with more credit for longer tokens, of which the tests can tell more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms: pattern, the group that holds the secret, and its least length in characters.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: Tokens that are tested for randomness.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

#: By encoding: the characters it is inferred from, their number, and the chance that two characters of ordinary tokens of
#: this look are equal.
ENCODINGS = {"hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16, 0.14), "base32": (r"^[A-Z2-7]+=*$", 32, 0.075), "base64": (r"", 64, 0.065)}

#: How often ordinary tokens change between small letters, capitals, digits and signs.
CHANGES = 0.12

#: The false discovery rate, and the length for which a token has the usual credit.
RATE, USUAL_LENGTH = 0.01, 32.0

SPANS = "array<struct<start: bigint, end: bigint, value: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, though `body` may use it many times."""
    return F.transform(F.array(value), body)[0]


def running_totals(sizes: Column) -> Column:
    """0 and the sum up to each number. Built in pieces of about the root of their number, as an array is copied whenever it grows."""
    grown = lambda numbers, start: F.aggregate(numbers, F.array(start), lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)))
    zero, step = F.lit(0).cast("bigint"), F.ceil(F.sqrt(F.size(sizes))).cast("int")

    def joined(blocks: Column) -> Column:
        starts = grown(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, size: total + size)), zero)
        return let(starts, lambda starts: F.concat(F.array(zero), F.flatten(F.transform(
            blocks, lambda block, k: let(grown(block, starts[k]), lambda sums: F.slice(sums, 2, F.size(block)))))))

    blocks = F.transform(F.sequence(F.lit(0), F.greatest(step - 1, F.lit(0))), lambda k: F.slice(sizes, k * step + 1, step))
    return let(blocks, joined)


def spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost, non-overlapping matches whose group has at least so many characters: start, end (exclusive) and the group's text."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    size = lambda part: F.length(part).cast("bigint")

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: size(part["gap"]) + F.coalesce(size(part["match"]), F.lit(0)))
        return let(let(sizes, running_totals), lambda ends: F.transform(parts, lambda part, k: F.struct(
            (ends[k] + size(part["gap"])).alias("start"), ends[k + 1].alias("end"), part["value"].alias("value"))))

    kept = F.filter(let(parts, placed), lambda span: F.coalesce(F.length(span["value"]) >= least, F.lit(False)))
    # Nearly all texts have no match, and learn so in one pass.
    return F.when(text.rlike(pattern), kept).otherwise(F.array()).cast(SPANS)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def chance_ordinary(token: Column) -> Column:
    """The p-value of a token: the chance that an ordinary one looks as random, by the three tests together."""
    length = F.length(token).cast("double")
    inferred = lambda place: F.when(token.rlike(ENCODINGS["hex"][0]), ENCODINGS["hex"][place]).when(
        token.rlike(ENCODINGS["base32"][0]), ENCODINGS["base32"][place]).otherwise(ENCODINGS["base64"][place]).cast("double")
    letters = F.split(token, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + F.pow(length - F.length(F.replace(token, letter, F.lit(""))), F.lit(2.0)))
    chi_squared = inferred(1) * squares / length - length
    # What the statistic is for ordinary tokens, whose characters repeat more often, and its spread.
    ordinary = inferred(1) * (1 + (length - 1) * inferred(2)) - length
    uniform = (ordinary - chi_squared) / (inferred(1) * F.sqrt(4 * inferred(2)))
    runs = F.length(F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", ".")).cast("double")
    changing = (runs - 1 - (length - 1) * CHANGES) / F.sqrt((length - 1) * CHANGES * (1 - CHANGES))

    def correlation(codes: Column) -> Column:
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return let(let(total(codes) / length, lambda mean: F.transform(codes, lambda code: code - mean)), lambda off: F.coalesce(F.try_divide(
            total(F.zip_with(F.slice(off, 1, F.size(off) - 1), F.slice(off, 2, F.size(off)), lambda a, b: a * b)), total(F.transform(off, lambda a: a * a))), F.lit(1.0)))

    unrelated = 1 - F.abs(let(F.transform(letters, lambda letter: F.ascii(letter).cast("double")), correlation)) * F.sqrt(length)
    return upper_tail((uniform + changing + unrelated) / 3**0.5)


def random_spans(text: Column, rate: float = RATE) -> Column:
    """Tokens that are random by the battery, with the false discovery rate controlled within the text."""
    tested = F.transform(spans(text, TOKEN, 0, 20), lambda span: F.struct(
        let(span["value"], lambda token: chance_ordinary(token) / F.least(F.lit(4.0), F.length(token) / USUAL_LENGTH)).alias("chance"), span.alias("span")))
    discovered = lambda tests: F.slice(tests, 1, F.coalesce(F.array_max(F.transform(
        tests, lambda test, k: F.when(test["chance"] <= rate * (k + 1) / F.size(tests), k + 1).otherwise(0))), F.lit(0)))
    found = F.transform(let(F.array_sort(tested), discovered), lambda test: test["span"])
    return F.when(text.rlike(TOKEN), found).otherwise(F.array()).cast(SPANS)


def written(kinds: dict[str, Column]) -> Column:
    """All spans as kind:start:end, by start and then in the order of the kinds, joined by commas."""

    def named(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), F.concat_ws(
            ":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string")).alias("text"))

    every = F.concat(*(F.transform(found, named(rank, kind)) for rank, (kind, found) in enumerate(kinds.items())))
    return F.array_join(F.transform(F.array_sort(every), lambda span: span["text"]), ",")
