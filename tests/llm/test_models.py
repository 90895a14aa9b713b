"""Learned scores: held-out accuracy, exact counts, and gradients against differences."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from adoptima.llm import recurrent
from adoptima.llm.language_model import FIRST_GROUP, GROUPS, count_words, group_of, text_likelihoods
from adoptima.llm.quality_model import drop_low_quality, fit_quality_model, is_held_out, quality_scores
from corpora import ODD_TEXTS, documents, prose


def test_quality_model_tells_prose_from_runs_of_one_word(spark):
    texts = [prose(i, 120) if i % 3 else f"{prose(i, 2).split()[0]} " * 120 for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    rows = quality_scores(docs, model).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    held = [row for row in rows if row["held_out"] and row["doc_id"] < 400]
    right = sum((row["score"] >= 0.5) == (row["doc_id"] % 3 > 0) for row in held)
    assert held and right / len(held) > 0.95
    clashing = docs.withColumn("score", F.lit("own")).withColumn("quality", F.lit(None).cast("int"))
    left = drop_low_quality(clashing, model)
    good = {row["doc_id"] for row in rows if row["score"] >= 0.7}
    assert left.columns == clashing.columns
    assert {row["doc_id"]: (row["text"], row["score"]) for row in left.collect()} == {i: (texts[i], "own") for i in good}


def test_quality_model_without_labels_or_rows(spark):
    docs = documents(spark, ["a b", None])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [row["score"] for row in quality_scores(docs, model).collect()] == [0.5, 0.5]
    assert quality_scores(docs.limit(0), model).count() == 0


def test_likelihoods_keep_exact_counts(spark, monkeypatch):
    monkeypatch.setattr("adoptima.llm.word_table.frequent_from.__defaults__", (12,))  # most words take the join
    texts = [prose(i, 60) for i in range(40)] + ODD_TEXTS
    rows = text_likelihoods(documents(spark, texts), F.col("doc_id") % 5 != 0).collect()

    def tokens(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]

    counts = Counter(token for i, text in enumerate(texts) if i % 5 for token in tokens(text))
    total = log10(counts.total() + len(counts) + 1)
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[token] > 0 for token in own))
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(sum(log10(counts[token] + 1) - total for token in own))
        assert row["score"] < 0


@pytest.mark.parametrize("shared", [1000, 1 << 18])
def test_groups_hold_all_words_that_the_network_does_not_know(spark, monkeypatch, shared):
    monkeypatch.setattr("adoptima.llm.word_table.frequent_from.__defaults__", (shared,))
    texts = [" ".join(f"слово{i} w{i}" for i in range(0, 1200, step)) for step in (1, 1, 2, 3, 5)]
    counts = count_words(documents(spark, texts))
    exact = Counter(word for text in texts for word in text.encode().split())
    apart = set(list(counts.common)[: FIRST_GROUP - 1])
    tokens, words = [0] * GROUPS, [0] * GROUPS
    for word in exact.keys() - apart:
        tokens[group_of(word)] += exact[word]
        words[group_of(word)] += 1
    assert counts.group_tokens.tolist() == tokens and counts.group_words.tolist() == words
    assert (counts.tokens, counts.distinct) == (exact.total() + len(texts), len(exact) + 1)
    assert counts.of_network_words().sum() == counts.tokens


def test_long_words_do_not_pass_through_the_driver(spark):
    unspaced = ["字" * 5000, "字" * 5000, "short words", "short words"]
    counts = count_words(documents(spark, unspaced))
    assert set(counts.common) == {b"short", b"words"}
    assert [row["n"] for row in counts.rare.collect()] == [2]


def test_likelihoods_without_training_texts(spark):
    rows = text_likelihoods(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert sorted((row["n_tokens"], row["n_known"], row["train_tokens"]) for row in rows) == [(1, 0, 0), (3, 0, 0)]


def test_likelihoods_learn_from_texts_behind_many_others(spark):
    texts = [*("a b " * (2000 + i) for i in range(80)), *("c d e f " * (1000 + i) for i in range(40)), "c d e f " * 50]
    rows = text_likelihoods(documents(spark, texts).coalesce(1), F.col("doc_id") < 120).collect()
    last = next(row for row in rows if row["doc_id"] == 120)
    assert last["score"] > last["base_score"] / 4


def test_training_reads_every_word_once(monkeypatch):
    monkeypatch.setattr(recurrent, "TOKENS_AT_ONCE", 100)
    texts = [np.append(np.arange(1, n), 0).astype(np.int32) for n in (3, 400, 1, 70, 9)]
    pairs = []
    for before, after, _ in recurrent._windows(texts, 4):
        pairs += [pair for pair in zip(before.ravel().tolist(), after.ravel().tolist()) if pair[1] != recurrent.NO_WORD]
    assert sorted(pairs) == sorted(pair for text in texts for pair in zip([0, *text[:-1].tolist()], text.tolist()))


def test_recurrent_gradient_equals_differences():
    rng = np.random.default_rng(0)
    weights = {name: value.astype(float) * 3 for name, value in recurrent.new_weights().items()}
    targets = rng.integers(0, recurrent.VOCABULARY, (6, 2))
    inputs = rng.integers(0, 9, (6, 2))

    def loss(w):
        window = recurrent._advance(w, inputs, np.zeros((2, recurrent.HIDDEN)))
        states = window.states.reshape(-1, recurrent.HIDDEN).astype(float)
        return -recurrent._word_log_probabilities(w, states, targets.ravel()).mean(), window

    slopes = recurrent._slopes(weights, inputs, targets, loss(weights)[1])
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        sides = []
        for step in (1e-2, -1e-2):
            moved = weights | {name: weights[name].copy()}
            moved[name][place] += step
            sides.append(loss(moved)[0])
        assert slope[place] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=1e-2)


def test_recurrent_likelihood_does_not_depend_on_company_and_learns():
    texts = [np.append(np.tile([5, 9, 7], n), 0).astype(np.int32) for n in (3, 40, 1, 200)]
    weights = recurrent.new_weights()
    alone = [recurrent.log_likelihoods(weights, [text])[0] for text in texts]
    assert recurrent.log_likelihoods(weights, texts) == pytest.approx(alone, rel=1e-4)
    trained = recurrent.train(weights, texts * 30, lanes=8)
    assert recurrent.log_likelihoods(trained, texts).sum() > sum(alone) / 2
