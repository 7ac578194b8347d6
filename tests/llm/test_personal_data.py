"""Personal data: fixed forms against plain patterns over whole tables, and what the trees add.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wattline.llm import pii, queries

#: Pattern of each fixed form, and the test that a match must pass.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda own: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda own: all(int(part) <= 255 for part in own.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda own: 14 <= len(re.sub(r"[^0-9]", "", own)) <= 19 and luhn(re.sub(r"[^0-9]", "", own))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda own: 10 <= len(re.sub(r"[^0-9]", "", own)) <= 15),
}


def luhn(number):
    total = 0
    for k, digit in enumerate(reversed(number)):
        total += sum(map(int, str(int(digit) * (1 + k % 2))))
    return total % 10 == 0


def plain_spans(text):
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, passes)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if passes(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def expected(text):
    spans = plain_spans(text or "")
    written = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    return *(sum(span[2] == kind for span in spans) for kind in PLAIN), hashlib.sha256(written.encode()).hexdigest()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_fixed_forms_equal_plain_patterns_over_whole_tables(spark, tables, name):
    texts = spark.read.parquet(f"{tables(name)}/documents.parquet").select("doc_id", "text").collect()
    found = queries.personal_spans(spark, tables(name)).collect()
    rows = [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found]
    assert sorted(rows) == sorted((r.doc_id, *expected(r.text)) for r in texts)


def test_cards_and_phones_equal_plain_patterns():
    draw = random.Random(5)
    parts = ["+", "+1 ", "0", "42", " ", "-", "(555) ", "4242424242424242", "4242 4242 4242 4242", "555-0142", ".", "7", "\n", "a"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=12))
        assert pii.fixed(text) == plain_spans(text)


@pytest.fixture(scope="module")
def finder(spark, tables):
    return pii.fit(spark.read.parquet(f"{tables('sf0.01')}/documents.parquet"))


@pytest.mark.parametrize("text, personal", [
    ("please call us on 020 7946 0958 before noon", "020 7946 0958"),
    ("the office is at (212) 555-0142 all week", "(212) 555-0142"),
    ("Telefon 030/1234567 ab acht Uhr", "030/1234567"),
    ("write to jo.smith [at] example [dot] org today", "jo.smith [at] example [dot] org"),
    ("mail: jo(at)example.org", "jo(at)example.org"),
])
def test_personal_data_without_a_fixed_form_is_added(spark, finder, text, personal):
    row = spark.createDataFrame([(text,)], "text string").select(finder.find(F.col("text")).alias("found"), finder.redact(F.col("text")).alias("clean")).first()
    assert [text[span.start : span.end] for span in row.found] == [personal]
    assert row.clean == text.replace(personal, "[other]")


@pytest.mark.parametrize("text", [
    "your order 12345678901 has been sent", "we met on 2023-05-17 10:30 in town", "12 345 678 people lived there", "from 1990-1995 1996-2001",
    "invoice 2024-000123-77 is due", "pi is 3.14159265358", "the values 12 45 78 90 33 21 11 are listed", "we stood there (at) noon.Then we left", "", None,
])
def test_ordinary_numbers_are_left_alone(finder, text):
    assert finder.spans([text or ""]) == [[]]


def test_without_documents_only_fixed_forms_are_found(spark):
    finder = pii.fit(spark.createDataFrame([], "doc_id bigint, text string"))
    assert finder.spans(["call 020 7946 0958 or jo@example.org"]) == [[(22, 36, "email")]]
