"""A learned toxicity score: a factorization machine over hashed terms.

Besides a weight for every term the machine learns a short vector for each, and
two terms that occur together add the product of their vectors. So a word can
count for more next to another one, or in a short text, which weights that are
only added up can't express.

Terms are words and their first letters, hashed into buckets. Only buckets
that occur in toxic texts clearly more or less often than in others take part:
the rest, mostly rare words, would let the machine learn its texts by heart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log2, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.llm.staging import staged

_WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Lengths of the beginnings of words that are terms of their own.
BEGINNINGS = (4, 6, 8)
BUCKETS = 1 << 18
#: How many standard errors a bucket's log odds ratio must lie from 0, and most buckets that take part.
TELLING, MAX_TERMS = 3.5, 4096
#: Most labelled texts that the machine learns from.
MAX_LABELLED = 20_000
#: Features for the length of a text, two for each doubling.
LENGTHS = 64
FACTORS, EPOCHS, BATCH, RATE, SHRINK, SEED = 4, 12, 32, 0.05, 1e-4, 5
TOXIC_FROM = 0.5
#: Words whose terms a task remembers.
_REMEMBERED = 200_000


def word_terms(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    return [crc32(term.encode()) % BUCKETS for term in (word, *(f"^{word[:n]}" for n in BEGINNINGS if len(word) > n))]


def word_counts(text: str | None) -> Counter[str]:
    return Counter(match.group() for match in _WORD.finditer((text or "").lower()))


def _features(terms: dict[int, int], words: int) -> tuple[list[int], list[float]]:
    """Places and values: how often each term occurs, its share of the words, and the text's length."""
    places = [*terms, *(MAX_TERMS + term for term in terms), 2 * MAX_TERMS + min(int(2 * log2(words + 1)), LENGTHS - 1)]
    values = [*((1 + log(n)) / 2 for n in terms.values()), *(5 * sqrt(n / words) for n in terms.values()), 1.0]
    return places, values


@dataclass(frozen=True)
class ToxicityModel:
    #: Number of each telling bucket.
    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: Iterator[str | None], known: dict[str, list[int]]) -> list[float]:
        """Probability of being toxic for each text; ``known`` keeps the terms of words between calls."""
        rows = []
        for text in texts:
            found: Counter[int] = Counter()
            counts = word_counts(text)
            for word, n in counts.items():
                if (own := known.get(word)) is None:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    own = known[word] = [self.terms[term] for term in word_terms(word) if term in self.terms]
                for term in own:
                    found[term] += n
            rows.append(_features(found, counts.total()))
        raw = self.bias + _machine(rows, self.weights, self.factors)[-1]
        return (1 / (1 + np.exp(-np.clip(raw, -30, 30)))).tolist()


def _machine(rows: list[tuple[list[int], list[float]]], weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    """The machine's output for each row, last, and what its slopes are made of."""
    owner = np.repeat(np.arange(len(rows)), [len(places) for places, _ in rows])
    place = np.fromiter((p for places, _ in rows for p in places), np.int64, len(owner))
    value = np.fromiter((v for _, values in rows for v in values), float, len(owner))
    scaled = factors[place] * value[:, None]
    sums = np.zeros((len(rows), factors.shape[1]))
    np.add.at(sums, owner, scaled)
    pairs = (sums**2).sum(1) - np.bincount(owner, (scaled**2).sum(1), len(rows))
    return owner, place, value, scaled, sums, np.bincount(owner, weights[place] * value, len(rows)) + pairs / 2


def _train(rows: list[tuple[list[int], list[float]]], labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors, fitted by adaptive gradient steps on the logistic loss."""
    rng, size = np.random.default_rng(SEED), 2 * MAX_TERMS + LENGTHS
    weights, factors, bias = np.zeros(size), rng.normal(0, 0.02, (size, FACTORS)), 0.0
    seen, seen_factors, seen_bias = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4), 1.0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            owner, place, value, scaled, sums, raw = _machine([rows[i] for i in chosen], weights, factors)
            error = 1 / (1 + np.exp(-np.clip(bias + raw, -30, 30))) - labels[chosen]
            touched, where = np.unique(place, return_inverse=True)
            push = error[owner] * value
            slope = np.bincount(where, push, len(touched)) + SHRINK * weights[touched]
            seen[touched] += slope**2
            weights[touched] -= RATE * slope / np.sqrt(seen[touched])
            slopes = SHRINK * factors[touched]
            np.add.at(slopes, where, push[:, None] * (sums[owner] - scaled))
            seen_factors[touched] += slopes**2
            factors[touched] -= RATE / 5 * slopes / np.sqrt(seen_factors[touched])
            seen_bias += error.sum() ** 2
            bias -= RATE * error.sum() / sqrt(seen_bias)
    return bias, weights, factors


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back from learning: a fifth of them, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _hashed_terms(docs: DataFrame) -> DataFrame:
    """Of every row: whether it is toxic, its number of words, and its buckets with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, buckets, counts = [], [], []
            for text in batch.column(1):
                found: Counter[int] = Counter()
                own = word_counts(text.as_py())
                for word, n in own.items():
                    for term in word_terms(word):
                        found[term] += n
                words.append(own.total())
                buckets.append([*found])
                counts.append([*found.values()])
            rows = [batch.column(0), pa.array(words, pa.int64()), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(rows, ["toxic", "words", "buckets", "counts"])

    kind = "toxic int, words long, buckets array<int>, counts array<long>"
    return docs.select("toxic", "text").mapInArrow(run, kind)


def _telling_buckets(hashed: DataFrame) -> dict[int, int]:
    """Number the buckets whose share of toxic texts stands out."""
    sizes = hashed.groupBy("toxic").count().collect()
    toxic, clean = (sum(row["count"] for row in sizes if row["toxic"] == kind) + 1.0 for kind in (1, 0))
    within = hashed.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        (F.sum("toxic") + 0.5).alias("bad"), (F.sum(1 - F.col("toxic")) + 0.5).alias("good")
    )
    odds = F.log(F.col("bad") / toxic) - F.log(F.col("good") / clean)
    stands_out = F.abs(odds) / F.sqrt(1 / F.col("bad") + 1 / F.col("good"))
    chosen = within.select("bucket", stands_out.alias("by")).filter(F.col("by") > TELLING).orderBy(F.desc("by"), "bucket").limit(MAX_TERMS)
    return {row["bucket"]: number for number, row in enumerate(chosen.collect())}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the labelled documents that are not held out, at most ``max_labelled`` of them.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with anything else do not
    count). Which labels are used depends on a hash of the id alone. With labels
    of one kind only, or none, every text scores that share (0.5 without any).
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    marked = marked.filter(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("labelled")))
    marked = marked.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(max_labelled)
    # The labels are few whatever the size of the corpus, so no text is shuffled.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(marked), F.col("doc_id") == F.col("labelled"))
    hashed = staged(_hashed_terms(texts), "toxicity")
    terms = _telling_buckets(hashed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, buckets, counts in zip(*(batch[name].to_pylist() for name in ("words", "buckets", "counts"))):
                rows.append(_features({terms[b]: n for b, n in zip(buckets, counts) if b in terms}, words))
            yield pa.record_batch(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                ["toxic", "places", "values"],
            )

    # At most max_labelled rows of a few hundred numbers. Their order decides the steps, so it is fixed.
    found = hashed.mapInArrow(run, "toxic int, places array<int>, values array<double>").toArrow().to_pylist()
    found.sort(key=lambda row: (row["toxic"], row["places"], row["values"]))
    y = np.array([row["toxic"] for row in found], float)
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
        size = 2 * MAX_TERMS + LENGTHS
        return ToxicityModel({}, log(share / (1 - share)), np.zeros(size), np.zeros((size, FACTORS)))
    return ToxicityModel(terms, *_train([(row["places"], row["values"]) for row in found], y))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row of ``docs``.

    Only the text is looked at, all of it. Null and empty texts get the score of
    a text without words; null and repeated ids pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            scores = model.scores((text.as_py() for text in batch.column(1)), known)
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
