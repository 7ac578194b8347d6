"""Hashes of the words of whole texts, found with array operations over their UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that are hashed at once; a longer text is cut between words, and a longer word into parts.
WINDOW = 1 << 20

#: Whether a byte is white space, and each byte with ASCII letters in lower case.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)

FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, for positions in a window."""
    one = np.ones(1, np.uint64)
    return tuple(
        np.cumprod(np.concatenate([one, np.full(WINDOW, number, np.uint64)]), dtype=np.uint64) for number in (FACTOR, pow(FACTOR, -1, 1 << 64))
    )


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in lower case, and the place of each text's first word (one more than texts).

    data: the texts' bytes, end to end; offsets: where each begins, and the end of the last. Words lie between white space.
    """
    blank = BLANK[data]
    edge = np.ones(len(data) + 1, bool)  # whether a word may begin at a byte, or end before it
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~blank)
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    hashes = np.empty(len(starts), np.uint64)
    up, down = powers()
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + WINDOW, "right")))
        window = data[first : min(ends[stop - 1], first + WINDOW)]
        sums = np.zeros(len(window) + 1, np.uint64)
        np.cumsum((LOWER[window] + np.uint64(1)) * up[: len(window)], out=sums[1:])
        begin, end = starts[at:stop] - first, np.minimum(ends[at:stop] - first, len(window))
        hashes[at:stop] = (sums[end] - sums[begin]) * down[begin]
        for more in range(first + WINDOW, ends[at], WINDOW):
            part = data[more : min(more + WINDOW, ends[at])]
            hashes[at : at + 1] = mix(hashes[at : at + 1]) * np.uint64(FACTOR) + ((LOWER[part] + np.uint64(1)) * up[: len(part)]).sum(dtype=np.uint64)
        at = stop
    return mix(hashes), np.searchsorted(starts, offsets)

