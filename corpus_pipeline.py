"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents, so a stage that
fails can be repeated by itself. All stages but the last return the columns of
``documents``; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptima.llm.near_duplicates import drop_near_duplicates
from adoptima.llm.packing import packed_sequences
from adoptima.llm.quality_model import drop_low_quality, fit_quality_model
from adoptima.llm.quality_rules import drop_rule_breakers
from adoptima.llm.secrets import redact_secrets
from adoptima.llm.staging import staged
from adoptima.sources.tables import table_path


def learned_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds good."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return drop_rule_breakers(docs)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, packed into sequences."""
    return packed_sequences(docs)


STAGES = [
    ("learned_quality", learned_quality),
    ("quality_rules", quality_rules),
    ("near_duplicates", one_of_each_copy),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
