"""Labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.
FIT_DOCUMENTS = 10_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int = FIT_DOCUMENTS) -> DataFrame:
    """text and label (0 or 1) of labelled documents outside the held-out fold; at most `most`, drawn by the hash of their ids."""
    known = labels.where(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
    drawn = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id", "label")).limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
