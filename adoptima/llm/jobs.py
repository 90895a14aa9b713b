"""One function per job over a folder of tables: ``(spark, source_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.llm import (
    language_model, licenses, near_duplicates, neighbours, packing, quality_model, quality_rules, ranked_search,
    secrets, toxicity, word_pieces,
)
from adoptima.sources.tables import table_path

#: One vector in so many is searched for.
QUERY_EVERY = 100


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_notices(_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they stand."""
    found = secrets.secret_spans(_table(spark, source_dir, "documents"))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), "secrets",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality of every document."""
    docs = _table(spark, source_dir, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, source_dir, "labels"))
    return quality_model.quality_scores(docs, model).select(
        "doc_id", quality_model.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_model.KEEP_FROM).cast("int").alias("predicted"),
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = word_pieces.encode_documents(_table(spark, source_dir, "documents"), path)
    return word_pieces.decode_documents(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.rule_verdicts(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return packing.packed_sequences(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = _table(spark, source_dir, "documents")

    def held_out(doc_id: F.Column) -> F.Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))

    scored = language_model.text_likelihoods(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned toxicity of every document."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, source_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
