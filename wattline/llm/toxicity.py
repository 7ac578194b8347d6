"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters, accents, and digits and signs that stand for letters become plain small letters.
One Aho-Corasick pass then adds up the weights of all lexicon entries, which are word beginnings or whole words. Phrases
in which an entry is harmless take its weight back. The sum is normalised by the text's length and calibrated.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import text_function
from wattline.llm.quality_classifier import calibrated

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKE = dict(zip("авекмнорстухіјѕԁցαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux"))

#: Digits and signs that stand for letters inside words.
STAND_IN = dict(zip("0134578@$", "oieastbas"))

#: Characters that are not seen: soft hyphen, zero-width marks, combining accents.
UNSEEN = {0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)}

#: Everyday phrases in which a word of abuse means no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "sore loser", "moron test")

#: Lengths of the word beginnings that can become entries.
STEMS = (4, 5, 6, 7, 8)

#: An entry must occur in this share of the toxic texts, and so many times likelier there than in others.
LEAST_SHARE, LEAST_RATIO = 0.02, 8.0


@lru_cache(maxsize=1)
def fold_table() -> np.ndarray:
    """For each code point of the first two planes its folded one: a small letter, a blank, or 0 to leave it out."""
    table = np.full(0x20000, 32, np.uint32)
    for code in range(0x21, len(table)):
        if code in UNSEEN:
            table[code] = 0
            continue
        letter = unicodedata.normalize("NFKD", chr(code))[0].lower()[0]
        letter = STAND_IN.get(letter, LOOK_ALIKE.get(letter, letter))
        if letter.isalpha():
            table[code] = ord(letter)
    return table


def folded(text: str) -> str:
    """The text in plain small letters, with blanks for all else and around it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = fold_table()
    codes = table[np.minimum(codes, len(table) - 1)]
    if not codes.all():
        codes = codes[codes > 0]
    return " " + codes.tobytes().decode("utf-32-le", "replace") + " "


@lru_cache(maxsize=2)
def automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds all entries at once; an exception phrase counts minus the entries inside it."""
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(entry, weight)
    if len(found):
        found.make_automaton()
        inner = {phrase: sum(weight for _, weight in found.iter(phrase)) for phrase in map(folded, exceptions)}
        for phrase, weight in inner.items():
            if weight and phrase not in found:
                found.add_word(phrase, -weight)
        found.make_automaton()
    return found


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights; slope and shift turn a text's strength into a probability."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    shift: float = 0.0

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Summed weights, over the logarithm of the number of letters."""
        found = automaton(self.entries, self.exceptions)
        sums = [sum(weight for _, weight in found.iter(folded(text))) if text and len(found) else 0.0 for text in texts.to_pylist()]
        lengths = np.array([len(text or "") for text in texts.to_pylist()])
        return np.log1p(np.maximum(sums, 0.0) / np.log2(lengths + 8.0))

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is toxic; null counts as empty."""
        lexicon = self
        return text_function(lambda texts: pa.array(1 / (1 + np.exp(-np.clip(lexicon.slope * lexicon.strengths(texts) + lexicon.shift, -30, 30)))), "double")(text)


def candidates(texts: pa.Array) -> pa.Array:
    """Each text's possible entries, and its three longest words, by which near copies know each other."""
    rows = []
    for text in texts.to_pylist():
        words = set(folded(text or "").split())
        entries = {f" {word[:n]}" for word in words for n in STEMS if len(word) >= n} | {f" {word} " for word in words if len(word) > 2}
        rows.append({"entries": sorted(entries), "origin": " ".join(sorted(words, key=lambda word: (len(word), word))[-3:])})
    return pa.array(rows, pa.struct({"entries": pa.list_(pa.string()), "origin": pa.string()}))


def fit(rows: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon from rows of text and label (0 or 1), and calibrate it on them.

    Of near copies, one is counted, so that their common words are not taken for signs of toxicity. The number of entries is
    bounded, since each must occur in a share of the toxic texts. Without toxic labels the lexicon is empty.
    """
    rows = rows.persist()
    found = text_function(candidates, "struct<entries: array<string>, origin: string>")
    texts = rows.select("label", found("text").alias("found")).select("label", "found.*").dropDuplicates(["origin"])
    toxic = F.col("label") == 1
    counts = texts.select("label", F.explode(F.concat("entries", F.array(F.lit("")))).alias("entry")).groupBy("entry").agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("other"))
    totals = counts.where("entry = ''").select(F.col("toxic").alias("all_toxic"), F.col("other").alias("all_other"))
    ratio = F.log(((F.col("toxic") + 0.5) / (F.col("all_toxic") + 1)) / ((F.col("other") + 0.5) / (F.col("all_other") + 1)))
    kept = counts.where("entry <> '' and toxic > 2").join(F.broadcast(totals)).where(F.col("toxic") >= LEAST_SHARE * F.col("all_toxic"))
    found = kept.select("entry", ratio.alias("weight"), "toxic").where(F.col("weight") >= float(np.log(LEAST_RATIO))).collect()
    entries: dict[str, float] = {}
    for entry, weight, toxic in sorted(found, key=lambda row: (-row.toxic * row.weight, row.entry)):
        # Of a word's beginnings, the one that tells most stays.
        if not any(entry.startswith(other) or other.startswith(entry) for other in entries):
            entries[entry] = round(weight, 3)
    lexicon = Lexicon(tuple(entries.items()), exceptions)
    strength = text_function(lambda texts: pa.array(lexicon.strengths(texts)), "double")
    table = rows.select(strength("text").alias("strength"), "label").toArrow()
    rows.unpersist()
    labels = table["label"].to_numpy().astype(np.float64)
    if not entries or not 0 < labels.mean() < 1:
        return Lexicon(lexicon.entries, exceptions, 1.0, -3.0)
    return Lexicon(lexicon.entries, exceptions, *calibrated(table["strength"].to_numpy(), labels))
