"""The toxicity model on made-up texts: a word that is only bad next to another one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adoptima.llm import toxicity
from corpora import ODD_TEXTS, documents, prose


def test_pairs_of_words_are_learned(spark):
    def text(i: int) -> str:
        return prose(i, 40) + " " + ("blorp " if i & 1 else "") + ("zindle " if i & 2 else "") + prose(-i, 40)

    texts = [text(i) for i in range(800)] + ODD_TEXTS + ["blorp zindle " + "x" * 300_000]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i & 3 == 3)) for i in range(800)] + [(5, None), (7, 9), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(docs, toxicity.fit_toxicity_model(docs, labels)).withColumn("held", toxicity.is_held_out(F.col("doc_id"))).collect()
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    held = [row for row in rows if row["held"] and row["doc_id"] < 800]
    right = sum((row["score"] >= 0.5) == (row["doc_id"] & 3 == 3) for row in held)
    assert len(held) > 100 and right / len(held) > 0.95


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row["score"] for row in toxicity.toxicity_scores(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_machine_equals_sum_over_pairs():
    rng = np.random.default_rng(3)
    weights, factors = rng.normal(size=20), rng.normal(size=(20, 4))
    places, values = [3, 7, 11, 19], [0.5, 2.0, 1.0, 0.1]
    pairs = sum(
        factors[a] @ factors[b] * x * y for i, (a, x) in enumerate(zip(places, values)) for b, y in zip(places[i + 1 :], values[i + 1 :])
    )
    output = toxicity._machine([(places, values)], weights, factors)[-1]
    assert output == pytest.approx([weights[places] @ values + pairs])
