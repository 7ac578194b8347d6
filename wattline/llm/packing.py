"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised once, where they lie, and cut into pieces that fit a sequence. The pieces are dealt at random into
groups of bounded size; each group is packed on its own by first-fit decreasing, with a tournament tree over the free
room of its sequences, so that the first one with enough room is found in logarithmic time.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm.batches import bound_batches, text_function
from wattline.llm.bpe import REMEMBERED_WORDS, byte_letters

#: Words of the byte-level vocabulary: contractions, letters, digits and signs, each with the blank before it, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space other than single blanks and line ends between words; \0 marks the starts of lines below.
UNEVEN = re.compile(r"[ \n][ \n]|[\t\v\f\r\x00\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: White space as long as this is rare.
LONG_BLANK = re.compile(r"\s{65536}")

#: Documents that are packed together, on average.
GROUP_DOCUMENTS = 4096

PIECE = "struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>"


def plain_tokenizer(spec: bytes) -> Tokenizer:
    """The tokenizer of a file, less any truncation and padding."""
    tokenizer = Tokenizer.from_str(spec.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteBpe:
    """A byte-level vocabulary, by the content of its tokenizer file; remembers the tokens of words."""

    def __init__(self, spec: bytes):
        content = json.loads(spec)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in content["model"]["vocab"].items() if all(c in byte for c in token)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = {text: np.int32(k).tobytes() for text, k in special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        ranks = {token: k for token, k in ranks.items() if k not in special.values()}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.line_end = array("i", self.words.encode_ordinary("\n")).tobytes()
        self.known: dict[str, bytes] = {}
        self.slow = lru_cache(lambda: plain_tokenizer(spec))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers; special tokens in the text are recognised.

        No word reaches over a single blank or line end, so evenly spaced text is looked up by what lies between them.
        """
        parts = [None if UNEVEN.search(text) or text[-1:] in (" ", "\n", "") or any(s in text for s in self.special)
                 else ("\0" + text.replace("\n", " \n \0")).split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(list(set().union(*filter(None, parts)).difference(self.known)))
        known = self.known.__getitem__
        return [b"".join(map(known, own)) if own else self.encode_uneven(text) for text, own in zip(texts, parts)]

    def encode_uneven(self, text: str) -> bytes:
        """Any text, without the look-up. The fast library can't tell words apart around very long white space; a slower one can."""
        if LONG_BLANK.search(text):
            return array("i", self.slow().encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(self.special[part] if k % 2 else array("i", self.words.encode_ordinary(part)).tobytes()
                        for k, part in enumerate(self.split_special.split(text)))

    def learn(self, parts: list[str]) -> None:
        """Remember the tokens of new parts, encoded together: a line end between two of them is always a token."""
        parts = [part for part in parts if part != "\n"]
        written = "\n".join(part[1:] if part[0] == "\0" else " " + part for part in parts)
        ids = np.array(self.words.encode_ordinary(written), np.int32)
        line_end = np.frombuffer(self.line_end, np.int32)[0]
        ends = [*(4 * np.flatnonzero(ids == line_end)).tolist(), 4 * len(ids)]
        packed, start = ids.tobytes(), 0
        for part, end in zip(parts, ends):
            self.known[part] = packed[start:end]
            start = end + 4
        self.known["\n"] = self.line_end


@lru_cache(maxsize=2)
def byte_bpe(spec: bytes) -> ByteBpe:
    """One vocabulary per Python worker."""
    return ByteBpe(spec)


def pieces(text: Column, spec: bytes, end_id: int, capacity: int = 2048, with_ids: bool = False) -> Column:
    """Each text's pieces, as an array of structs; a null text counts as empty and still has its end token.

    spec: the content of the tokenizer file. end_id: the id put after every document. with_ids: add the pieces' token ids.
    """

    def cut(texts: pa.Array) -> pa.Array:
        bpe, counts, rows, ids = byte_bpe(spec), [], [], []
        for encoded in bpe.encode(texts.fill_null("").to_pylist()):
            encoded += np.int32(end_id).tobytes()
            at = [*range(0, len(encoded) // 4, capacity), len(encoded) // 4]
            parts = [encoded[4 * a : 4 * b] for a, b in zip(at, at[1:])]
            rows += [(a, len(part) // 4, zlib.crc32(part), len(encoded) // 4) for a, part in zip(at, parts)]
            counts.append(len(parts))
            if with_ids:
                ids += parts
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 4)]
        if with_ids:
            ends = np.cumsum([0, *(len(part) // 4 for part in ids)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
            names.append("ids")
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]).astype(np.int32)), pa.StructArray.from_arrays(columns, names))

    return text_function(cut, f"array<{PIECE[:-1] + ', ids: array<int>>' if with_ids else PIECE}>")(text)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; `capacity` is at least every length.

    The tree's leaves are the free room of the sequences; every node holds the larger of its two children.
    """
    size = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * size)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < size:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - size, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack(rows: DataFrame, key: list[str], documents: int, length: str = "length", capacity: int = 2048, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """The rows with sequence_id and offset: where each piece lies.

    key: columns that tell documents apart; their hash deals documents into groups. documents: how many there are.
    Sequences of different groups differ in their ids; pieces lie in a sequence without gaps.
    """

    def place(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            found = [first_fit_decreasing(np.asarray(row, np.int64), capacity) for row in lists.to_pylist()]
            flat = [np.concatenate([pair[k] for pair in found] or [np.zeros(0, np.int64)]) for k in (0, 1)]
            places = pa.StructArray.from_arrays([pa.array(column) for column in flat], ["sequence", "offset"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(pair[0]) for pair in found)]).astype(np.int32)), places)

    bound_batches(rows.sparkSession)
    groups = max(1, -(-documents // group_documents))
    where = F.arrow_udf(place, "array<struct<sequence: bigint, offset: bigint>>")
    grouped = (
        rows.select(F.pmod(F.xxhash64(*key, F.lit("packing")), F.lit(groups)).alias("group"), F.struct("*").alias("piece"))
        .groupBy("group")
        .agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        .withColumn("places", where(F.transform("pieces", lambda piece: piece[length].cast("bigint"))))
    )
    placed = grouped.select("group", F.inline(F.arrays_zip("pieces", "places")))
    return placed.select("pieces.*", (F.col("group") * (1 << 32) + F.col("places.sequence")).alias("sequence_id"), F.col("places.offset").alias("offset"))
