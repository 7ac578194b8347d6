"""The corpus operators as jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    bpe, labels, mixing, near_texts, near_vectors, packing, pii, prefix_trie, quality_classifier, quality_rules, secrets, toxicity, warc, whitening,
)
from wattline.llm.stored import stored
from wattline.session import fresh_dir

#: A document counts as label 1 from this probability on.
LIKELY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> bytes:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names; executors get it with their tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def scored(documents: DataFrame, model: toxicity.Lexicon | quality_classifier.QualityModel, folds: int, held_out: int) -> DataFrame:
    scores = documents.select("doc_id", (labels.fold("doc_id", folds) == held_out).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, 0 to 1, by a lexicon learned outside the held-out quarter of the labels."""
    documents = table(spark, folder, "documents")
    rows = labels.labelled(documents, table(spark, folder, "labels"), "toxic", folds=4, held_out=2)
    return scored(documents, toxicity.fit(rows), folds=4, held_out=2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, 0 to 1, by a model fitted outside the held-out fifth of the labels."""
    documents = table(spark, folder, "documents")
    rows = labels.labelled(documents, table(spark, folder, "labels"), "quality", folds=5, held_out=0)
    return scored(documents, quality_classifier.fit(rows), folds=5, held_out=0)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text that they decode to."""
    return table(spark, folder, "documents").select("doc_id", bpe.digests(F.col("text"), tokenizer("word_bpe_49k.json")).alias("trip")).select("doc_id", "trip.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    documents = table(spark, folder, "documents")
    piece = F.inline(packing.pieces(F.col("text"), tokenizer("byte_bpe_50k.json"), end_id=1))
    return packing.pack(documents.select("doc_id", piece), ["doc_id"], documents.count())


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back, and tell how each capture's payload is stored."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    payload = F.col("payload")
    records = warc.read_archives(spark, path).withColumns({"digest": F.sha1(payload), "bytes": F.octet_length(payload)}).drop("payload")
    page_of = lambda column: F.regexp_extract(column, r"^urn:capture:(-?\d+):", 1)
    revisit = F.col("response.record_type") == "revisit"
    return warc.captures(records).select(
        page_of("capture_id").cast("bigint").alias("page_id"),
        F.when(revisit, F.col("metadata.fields")["payload-bytes"].cast("bigint")).otherwise(F.col("response.bytes").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.payload_digest", ":", -1)).otherwise(F.col("response.digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.when(revisit, page_of("response.refers_to").cast("bigint")).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics, and whether the quality rules keep it."""
    documents = table(spark, folder, "documents").select("doc_id", *quality_rules.GROUP, "text")
    found = stored(quality_rules.statistics(documents), "statistics")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality_rules.verdicts(found).select(*columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts and a digest of the known forms, and all spans with the random tokens."""
    text = F.coalesce("text", F.lit(""))
    found = {kind: secrets.spans(text, *form) for kind, form in secrets.KNOWN.items()} | {"random": secrets.random_spans(text)}
    rows = table(spark, folder, "documents").select("doc_id", *(column.alias(kind) for kind, column in found.items()))
    known = {kind: F.col(kind) for kind in secrets.KNOWN}
    return rows.select(
        "doc_id",
        *(F.size(column).cast("bigint").alias(f"n_{kind}") for kind, column in known.items()),
        F.sha2(secrets.written(known).cast("binary"), 256).alias("base_sha256"),
        secrets.written(known | {"random": F.col("random")}).alias("spans"),
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts and a digest of the fixed forms, and all spans with those that the trees add."""
    documents = table(spark, folder, "documents")
    rows = documents.select("doc_id", pii.fit(documents).find(F.col("text")).alias("found"))
    known = F.filter("found", lambda span: span["kind"] != "other")
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, pii.KINDS[:4]), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written("found").alias("spans"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one that stays."""
    return near_texts.classes(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links, its component, and whether it is the one that stays."""
    return near_vectors.link_counts(table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's place along the leading components of all different vectors, in standard deviations."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whitened(vectors, whitening.fit(vectors))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources are held to target weights."""
    return mixing.mix(table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversations that begin alike: members, leaves and savings of every shared beginning."""
    return prefix_trie.nodes(prefix_trie.rebuilt(table(spark, folder, "conversations")))
