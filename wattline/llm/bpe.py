"""Byte-pair encoding and decoding of text columns with a public vocabulary file.

A word is first cut greedily into the longest tokens that fit. Byte-pair merging gives exactly these tokens if and only
if it keeps every two neighbours apart when it is run on the two alone, so one vectorised look-up over all neighbouring
pairs of a slice of text verifies the proposals; only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.llm.batches import text_function

#: A Python worker forgets its words' tokens when it remembers more words than this.
REMEMBERED_WORDS = 300_000

#: Words of more letters are merged with a heap.
LONG_WORD = 256

#: The rank of two tokens that never merge.
NEVER = 1 << 40

#: White space as the vocabulary's normaliser sees it.
SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\p{Z}\p{L}\p{N}]+")

#: In texts of these characters alone, the standard library's faster patterns find the same words.
PLAIN = re.compile(r"[\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-ſ]*")
PLAIN_WORDS = re.compile(r"[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|(?:[^\s\w]|_)+")


def lowered(text: str) -> str:
    """Composed and in lower case, letter by letter: no letter's form depends on its place in the word."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """A word-level vocabulary in which a word's last token carries a suffix.

    spec: the content of a tokenizer file with a byte-level BPE model, NFC and lower-case normalisation.
    """

    def __init__(self, spec: bytes):
        content = json.loads(spec)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = dict(model["vocab"])
        self.ranks = {self.ids[left] << 20 | self.ids[right]: k for k, (left, right) in enumerate(model["merges"])}
        self.joined = [self.ids[left + right] for left, right in model["merges"]]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = {text: np.int32(k).tobytes() for text, k in special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.names = [""] * (1 + max([*self.ids.values(), *special.values()]))
        for token, k in [*self.ids.items(), *special.items()]:
            self.names[k] = token
        cut = len(self.suffix)
        self.last = {token[:-cut]: k for token, k in self.ids.items() if token.endswith(self.suffix)}
        self.longest_last = max(map(len, self.last))
        self.inner = {token: k for token, k in self.ids.items() if not token.endswith(self.suffix)}
        self.longest: dict[str, int] = {}  # by a token's first two letters
        for token in self.inner:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.letters = dict(enumerate(byte_letters()))
        self.apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Exact merging: join the neighbours of lowest rank, the first of them first, until no pair has a rank."""
        if len(tokens) > LONG_WORD:
            return self.merge_long(tokens)
        rank, joined = self.ranks.get, self.joined
        ranks = [rank(left << 20 | right, NEVER) for left, right in zip(tokens, tokens[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            k = ranks.index(lowest)
            tokens[k : k + 2] = [joined[lowest]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(tokens[k - 1] << 20 | tokens[k], NEVER)
            if k < len(ranks):
                ranks[k] = rank(tokens[k] << 20 | tokens[k + 1], NEVER)
        return tokens

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same for words of any length: pairs wait in a heap, by rank and then by place, and tokens know their neighbours."""
        rank, end = self.ranks.get, len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(found, k) for k in range(end - 1) if (found := rank(tokens[k] << 20 | tokens[k + 1])) is not None]
        heapify(heap)
        while heap:
            lowest, k = heappop(heap)
            right = after[k]
            # A pair counts only if both tokens are still there as they were.
            if tokens[k] < 0 or right == end or rank(tokens[k] << 20 | tokens[right]) != lowest:
                continue
            tokens[k], tokens[right] = self.joined[lowest], -1
            after[k] = following = after[right]
            if following < end:
                before[following] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < end and (found := rank(tokens[left] << 20 | tokens[after[left]])) is not None:
                    heappush(heap, (found, left))
        return [token for token in tokens if token >= 0]

    def letters_of(self, token: str) -> list[int]:
        """The one-character tokens that a token or a word is made of; the suffix stays with the last."""
        if token.endswith(self.suffix):
            body = token[: -len(self.suffix)]
            return [*map(self.inner.__getitem__, body[:-1]), self.last[body[-1]]]
        return [*map(self.inner.__getitem__, token)]

    def propose(self, word: str) -> list[int]:
        """Longest tokens first to last; the last one carries the suffix."""
        out, start, end = [], 0, len(word)
        last, inner, longest = self.last, self.inner, self.longest.get
        while end - start > self.longest_last or (token := last.get(word[start:])) is None:
            stop = min(end - 1, start + longest(word[start : start + 2], 1))
            while (token := inner.get(word[start:stop])) is None:
                stop -= 1
            out.append(token)
            start = stop
        out.append(token)
        return out

    def stays_apart(self, code: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are; a word of one token has neighbour 0, which is none."""
        left, right = divmod(code, len(self.names) + 1)
        tokens = [left, right - 1] if right else [left]
        return self.merge([letter for token in tokens for letter in self.letters_of(self.names[token])]) == tokens

    def learn(self, words: list[str]) -> None:
        """Find and remember the tokens of new words."""
        if not words:
            return
        written = [word.encode().decode("latin-1").translate(self.letters) for word in words]
        proposed = [self.propose(word) for word in written]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((token for tokens in proposed for token in tokens), np.int64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        right = np.append(flat[1:], 0) + 1
        right[ends - 1] = 0
        codes = flat * (len(self.names) + 1) + right
        checked = np.ones(len(flat), bool)
        checked[(ends - 1)[sizes > 1]] = False  # the last token of several has no right neighbour
        pairs, which = np.unique(codes[checked], return_inverse=True)
        for code in pairs.tolist():
            if code not in self.apart:
                self.apart[code] = self.stays_apart(code)
        holds = np.ones(len(flat), bool)
        holds[checked] = np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))[which]
        right_words = np.logical_and.reduceat(holds, ends - sizes)
        packed = flat.astype(np.int32).tobytes()
        for word, text, good, start, end in zip(words, written, right_words.tolist(), (4 * (ends - sizes)).tolist(), (4 * ends).tolist()):
            if good:
                self.words[word] = packed[start:end]
            else:
                self.words[word] = array("i", self.merge(self.letters_of(text + self.suffix))).tobytes()

    def learn_parts(self, parts: list[str], words: Callable[[str], list[str]]) -> None:
        """Remember the tokens of what stands between white space: one or more words each."""
        found = [words(part) for part in parts]
        self.learn(list({word for part in found for word in part} - self.words.keys()))
        known = self.words.__getitem__
        self.known.update((part, b"".join(map(known, own))) for part, own in zip(parts, found))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The tokens of texts that hold no special token."""
        if len(self.known) > REMEMBERED_WORDS or len(self.words) > REMEMBERED_WORDS:
            self.known.clear()
            self.words.clear()
        plain = [PLAIN.fullmatch(text) is not None for text in texts]
        parts = [text.lower().split() if even else SPACE.sub(" ", lowered(text)).split(" ") for text, even in zip(texts, plain)]
        for even, words in ((True, PLAIN_WORDS.findall), (False, WORDS.findall)):
            self.learn_parts(list(set().union(*(own for own, kind in zip(parts, plain) if kind is even)).difference(self.known)), words)
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as packed 32-bit integers; a null text has none."""
        # Odd places hold the special tokens themselves.
        split = [self.split_special.split(text) if text and any(s in text for s in self.special) else [text or ""] for text in texts]
        encoded = iter(self.encode_plain([part for text in split for part in text[::2]]))
        return [b"".join(self.special[part] if k % 2 else next(encoded) for k, part in enumerate(text)) for text in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary writes them, with blanks between: the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def word_bpe(spec: bytes) -> WordBpe:
    """One vocabulary per Python worker."""
    return WordBpe(spec)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Packed ids as an Arrow list array."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(text: Column, spec: bytes) -> Column:
    """Token ids of a text column, as array<int>; null and empty texts give an empty array.

    spec: the content of the tokenizer file. Its special tokens are recognised in the text; none is added.
    """
    return text_function(lambda texts: id_lists(word_bpe(spec).encode(texts.to_pylist())), "array<int>")(text)


def decode(ids: Column, spec: bytes) -> Column:
    """The text of token ids: the tokens as the vocabulary writes them, joined by blanks; null for null."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            yield pa.array([None if row is None else word_bpe(spec).decode(row) for row in lists.to_pylist()], pa.string())

    return F.arrow_udf(apply, "string")(ids)


def digests(text: Column, spec: bytes) -> Column:
    """A round trip in one pass: n_tokens, and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""

    def trip(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(spec)
        encoded = bpe.encode(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [
                pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                pa.array([hashlib.sha256(bpe.decode(np.frombuffer(ids, "<i4").tolist()).encode()).hexdigest() for ids in encoded]),
            ],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return text_function(trip, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")(text)
