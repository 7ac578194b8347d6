"""From raw documents to training sequences: the corpus operators as stages over one table.

Every stage takes what its predecessor kept, written and read back as Parquet. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import labels, near_texts, packing, pii, quality_classifier, quality_rules
from wattline.llm.queries import LIKELY, table, tokenizer
from wattline.llm.stored import stored


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds unlikely to be good; it learns from the labelled ones among them."""
    rows = labels.labelled(docs, table(spark, sf_dir, "labels"), "quality", folds=5, held_out=0)
    return docs.where(quality_classifier.fit(rows).score(F.col("text")) >= LIKELY)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are outliers of their language and source."""
    return quality_rules.passing(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id."""
    others = stored(near_texts.classes(docs).where(~F.col("kept")).select("doc_id").distinct(), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    redacted = docs.withColumn("text", pii.fit(docs).redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with the token ids, in sequences of 2048."""
    piece = F.inline(packing.pieces(F.col("text"), tokenizer("byte_bpe_50k.json"), end_id=1, with_ids=True))
    return packing.pack(docs.select("doc_id", piece), ["doc_id"], docs.count())


STAGES = [
    ("quality classifier", keep_likely_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
