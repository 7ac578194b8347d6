"""Personal data in whole texts.

Spans of fixed form (mail and network addresses, payment cards, international phone numbers) are always found. Besides,
loose generators propose everything that might be personal: groups of digits with any separators, and addresses written
with "at" and "dot". Boosted trees judge each proposal by its format and what stands around it.

No labels are needed. The trees learn from examples that are set into the texts of a bounded sample of documents, where a text
has a span of fixed form in the place of that span: personal data without the fixed form (national phone numbers, spelled-out
addresses, cards in odd groups) against ordinary numbers (orders, dates, amounts). Long numbers of the texts themselves that
fail the check digit of cards are ordinary too; all other proposals stay out, as nobody knows what they are. A threshold
for numbers and one for addresses are set on documents that the trees haven't seen.

A null or empty text has no spans; repeated rows get equal ones.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import boosting
from wattline.llm.batches import text_function

#: Documents that the trees are fitted on at most, and the examples from each.
FIT_DOCUMENTS, EXAMPLES = 10_000, 4

#: Least precision at a threshold, on examples that the trees haven't seen, and the least threshold.
PRECISION, LEAST_CHANCE = 0.99, 0.5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "other")

#: Loose forms: digits in any grouping, and spelled-out mail addresses.
NUMBERS = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}(?![A-Za-z0-9])")
SPELLED = re.compile(
    r" ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,64}(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Za-z0-9-]{1,64})+"
    r"| at [A-Za-z0-9-]{1,64}(?: dot [A-Za-z0-9-]{1,64})+")

#: Words that announce personal data, and words that announce other numbers, in English, German, French and Spanish.
PERSONAL_WORDS = (
    "tel", "phone", "telephone", "call", "fax", "mobile", "contact", "card", "visa", "mail", "email", "write", "telefon", "handy", "anruf",
    "karte", "kontakt", "téléphone", "appelez", "carte", "courriel", "teléfono", "llame", "tarjeta", "correo",
)
ORDINARY_WORDS = (
    "order", "invoice", "reference", "ref", "item", "part", "serial", "model", "version", "isbn", "ticket", "tracking", "build", "total", "id",
    "bestellung", "rechnung", "artikel", "commande", "facture", "article", "pedido", "factura", "artículo",
)
PERSONAL, ORDINARY = (re.compile(rf"(?i)\b(?:{'|'.join(words)})\b") for words in (PERSONAL_WORDS, ORDINARY_WORDS))

#: Characters before a proposal in which such words count, and the stretch of a text around an example.
NEAR, STRETCH = 30, 200

SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [2 * int(d) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed(text: str) -> list[tuple[int, int, str]]:
    """Spans of fixed form as (start, end, kind), end exclusive: leftmost and non-overlapping within each kind."""
    found, last = [], 0
    for host in HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < host.start():
            last = host.end()
            found.append((start, last, "email"))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(number := digits(match[0])) <= 19 and passes_luhn(number):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def loose(text: str) -> list[tuple[int, int]]:
    """What might be personal data besides the fixed forms; spans may overlap."""
    found = {match.span() for match in NUMBERS.finditer(text)}
    for match in SPELLED.finditer(text):
        start = match.start()
        while start > max(0, match.start() - 64) and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.add((start, match.end()))
    return sorted(found)


def features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a proposal."""
    own, before = text[start:end], text[max(0, start - NEAR) : start]
    sizes = [len(group) for group in re.findall(r"[0-9]+", own)] or [0]
    count = sum(sizes)
    last = own.split()[-1].split(".")[-1]
    card = 0 if not 14 <= count <= 19 else 1 if passes_luhn(digits(own)) else -1
    return [float(value) for value in (
        is_address(own), len(own), count, len(sizes), sizes[0], sizes[-1], max(sizes), min(sizes), card, own[0] == "+", own[0] == "0", "(" in own,
        own.count("."), own.count("-"), own.count("/"), own.count(" "), own[:2] in ("19", "20"), own.count("dot"), own.count("["),
        len(last), last.islower(),
        PERSONAL.search(before) is not None, ORDINARY.search(before) is not None,
    )]


def is_address(own: str) -> bool:
    """Whether a loose proposal is a spelled-out address rather than a number."""
    return any(c.isalpha() for c in own)


def personal_example(draw: random.Random, words: list[str]) -> str:
    """Made-up personal data without a fixed form, often after a word that announces it."""
    number = lambda count: "".join(draw.choices("0123456789", k=count))
    area, middle, last = number(3), number(3), number(4)
    kind = draw.randrange(8)
    if kind < 3:
        at, dot = draw.choice([(" [at] ", " [dot] "), ("(at)", "."), (" (at) ", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot ")])
        name = draw.choice(words) + draw.choice(["", ".", "_"]) + draw.choice([draw.choice(words), number(2)])
        own = f"{name}{at}{draw.choice(words)}{dot}{draw.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}"
    elif kind < 6:
        own = draw.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"0{area} {middle} {last}", f"0{area}/{middle}{last}", f"{area}.{middle}.{last}", f"0{area[:2]} {middle}{area[2]} {last}"])
    elif kind < 7:
        card = number(15)
        card += next(d for d in "0123456789" if passes_luhn(card + d))
        own = draw.choice([".", "/", "  "]).join(card[k : k + 4] for k in range(0, 16, 4))
    else:
        return f"{draw.choice(PERSONAL_WORDS)} 0{area}{middle}{last}"
    return f"{draw.choice(PERSONAL_WORDS)}{draw.choice([' ', ': '])}{own}" if draw.random() < 0.5 else own


def ordinary_example(draw: random.Random, words: list[str]) -> str:
    """A made-up number that isn't personal, or words that only look like an address."""
    number = lambda count: "".join(draw.choices("0123456789", k=count))
    date = f"{draw.randrange(1900, 2100)}-{draw.randrange(1, 13):02}-{draw.randrange(1, 29):02}"
    day, month, year = reversed(date.split("-"))
    own = draw.choice([
        number(draw.randrange(7, 20)), number(draw.randrange(7, 20)), f"{date} {number(2)}", f"{day}.{month}.{year}", f"{day}/{month}/{year} - {month}/{day}/{year}",
        " ".join(f"{int(year) + k}-{int(year) + k + 4}" for k in range(0, 5 * draw.randrange(1, 4), 5)), f"{year}-{number(6)}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", ".".join([number(2), *(number(3) for _ in range(draw.randrange(2, 4)))]),
        " ".join(number(draw.randrange(1, 4)) for _ in range(draw.randrange(7, 15))), f"{number(1)}.{number(9)}",
        *[f"{draw.choice(words)} (at) {draw.choice(words)}.{draw.choice(words).capitalize()}"] * 3,
    ])
    return f"{draw.choice(ORDINARY_WORDS)} {own}" if draw.random() < 0.5 else own


def examples(text: str) -> list[list[float]]:
    """Rows of a label (1: personal) and features, from made-up data set into a text and from its own long numbers."""
    draw = random.Random(zlib.crc32(text.encode()))
    known = fixed(text)
    rows = []
    for k in range(EXAMPLES):
        start, end = draw.choice(known)[:2] if known else (draw.randrange(len(text) + 1),) * 2
        before = text[max(0, start - STRETCH) : start]
        before = before if known else before[: before.rfind(" ") + 1]
        words = re.findall(r"[A-Za-z]{2,12}", text[max(0, start - STRETCH) : end + STRETCH]) or ["info", "name"]
        own = (ordinary_example if k % 2 else personal_example)(draw, words)
        stretch = f"{before}{own} {text[end : end + STRETCH].lstrip()}"
        inside = [span for span in loose(stretch) if span[0] >= len(before) and span[1] <= len(before) + len(own)]
        if inside:
            rows.append([float(k % 2 == 0), *features(stretch, *max(inside, key=lambda span: span[1] - span[0]))])
    sure = [span for span in loose(text) if 16 <= len(digits(text[slice(*span)])) <= 19 and not is_address(text[slice(*span)]) and not overlaps(span, known)]
    return rows + [[0.0, *features(text, *span)] for span in draw.sample(sure, min(EXAMPLES, len(sure)))]


@dataclass(frozen=True)
class Finder:
    """Boosted trees and the chances from which numbers and addresses are taken; without trees, only fixed forms are found."""

    trees: tuple = ()
    thresholds: tuple[float, float] = (2.0, 2.0)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """All spans of each text; those that the trees add overlap no other."""
        known = [fixed(text) for text in texts]
        if not self.trees:
            return known
        proposed = [[span for span in loose(text) if not overlaps(span, own)] for text, own in zip(texts, known)]
        rows = [features(text, *span) for text, spans in zip(texts, proposed) for span in spans]
        chances = iter(boosting.chances(self.trees, np.array(rows, float)).tolist() if rows else [])
        for text, own, spans in zip(texts, known, proposed):
            added: list[tuple[int, int, str]] = []
            for chance, (start, end) in sorted(((next(chances), span) for span in spans), key=lambda pair: (-pair[0], pair[1])):
                if chance >= self.thresholds[is_address(text[start:end])] and not overlaps((start, end), sorted(added)):
                    added.append((start, end, "other"))
            own += added
            own.sort(key=lambda span: (span[0], KINDS.index(span[2])))
        return known

    def find(self, text: Column) -> Column:
        """The spans of a text column; a null text has none."""
        finder = self

        def found(texts: pa.Array) -> pa.Array:
            rows = finder.spans([text or "" for text in texts.to_pylist()])
            return pa.array([[dict(zip(("start", "end", "kind"), span)) for span in row] for row in rows], pa.list_(
                pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})))

        return text_function(found, SPANS)(text)

    def redact(self, text: Column) -> Column:
        """The text with each span replaced by its kind in brackets; null stays null."""
        finder = self

        def redacted(texts: pa.Array) -> pa.Array:
            plain = texts.to_pylist()
            out = []
            for text, spans in zip(plain, finder.spans([text or "" for text in plain])):
                parts, at = [], 0
                for start, end, kind in spans:
                    if end > at:
                        parts += [text[at:start], f"[{kind}]" if start >= at else ""]
                        at = end
                out.append(text if text is None else "".join([*parts, text[at:]]))
            return pa.array(out, pa.string())

        return text_function(redacted, "string")(text)


def overlaps(span: tuple[int, int], others: list[tuple]) -> bool:
    """Whether a span shares a character with any of some spans, which are sorted by start."""
    at = bisect_left(others, (span[1],))
    return any(other[1] > span[0] for other in others[max(0, at - 8) : at])


def threshold(chances: np.ndarray, labels: np.ndarray) -> float:
    """The least chance from which on the examples are precise enough; 2, which no chance reaches, if there is none."""
    order = np.argsort(-chances, kind="stable")
    ends = np.append(np.diff(chances[order]) < 0, True)[: len(order)]  # equal chances are taken together
    precise = np.flatnonzero(ends & (np.cumsum(labels[order]) >= PRECISION * np.arange(1, len(order) + 1)))
    return max(LEAST_CHANCE, float(chances[order[precise[-1]]])) if len(precise) else 2.0


def fit(documents: DataFrame, most: int = FIT_DOCUMENTS) -> Finder:
    """Fit on at most `most` documents (doc_id, text), drawn by the hash of their ids.

    With fewer than 20 examples to set thresholds on, the finder keeps to fixed forms.
    """
    drawn = documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most)

    def described(texts: pa.Array) -> pa.Array:
        return pa.array([examples(text or "") for text in texts.to_pylist()], pa.list_(pa.list_(pa.float64())))

    found = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(text_function(described, "array<array<double>>")("text").alias("rows"))
    made = sorted(row.rows for row in found.collect())
    unseen, seen = (np.array([row for rows in part for row in rows]) for part in (made[::4], [rows for k, rows in enumerate(made) if k % 4]))
    if len(unseen) < 20 or len(np.unique(seen[:, 0])) < 2:
        return Finder()
    trees = boosting.fit(seen[:, 1:], seen[:, 0])
    chances = boosting.chances(trees, unseen[:, 1:])
    return Finder(trees, tuple(threshold(chances[unseen[:, 1] == kind], unseen[unseen[:, 1] == kind, 0]) for kind in (0, 1)))
