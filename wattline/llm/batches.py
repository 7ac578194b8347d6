"""Arrow helpers shared by the corpus operators: column functions that work on bounded slices of a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one call of a column function sees at most, unless a single text is longer.
SLICE_BYTES = 1 << 21

#: Bytes after which Spark closes a batch for Python, however few rows it has.
BATCH_BYTES = 1 << 22


def bound_batches(spark: SparkSession) -> None:
    """Let the session cut batches for Python by their bytes: by rows alone, long texts or blocks of vectors fill the memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array, each of about `most` bytes; a longer text is alone in its slice."""
    lengths = texts.fill_null("").cast(pa.binary()) if texts.null_count else texts.cast(pa.binary())
    ends = np.cumsum(np.diff(np.frombuffer(lengths.buffers()[1], np.int32)[lengths.offset : lengths.offset + len(texts) + 1]).astype(np.int64)) if len(texts) else np.zeros(0, np.int64)
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def text_function(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function over texts: `function` maps a slice of a string array to an array of equal length."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            done = [function(part) for part in slices(texts)]
            yield pa.concat_arrays(done) if done else function(texts)

    bound_batches(SparkSession.active())
    return F.arrow_udf(apply, returns)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice of texts, end to end, and the offset of each text (one more than texts); null is empty."""
    data = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1].astype(np.int64)
    if data.buffers()[2] is None or not len(data):
        return np.zeros(0, np.uint8), np.zeros(len(data) + 1, np.int64)
    return np.frombuffer(data.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
