"""A learned quality score: word vectors by random indexing, pooled, under a small network.

Each word has a fixed sparse random vector; adding up those of its neighbours
over the whole corpus gives its context vector. A document is the mean and the
spread of its words' vectors, which show odd vocabulary, and how alike
neighbouring words are, which shows runs of one word. A two-layer network learns labels from that, and a temperature,
fitted on rows it has not seen, turns its output into probabilities.

Words are hashed into a fixed number of buckets, so the vectors take two
megabytes however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.llm.staging import shuffle_width

BUCKETS, SIZE = 1 << 14, 32
#: What is pooled of a document: mean, spread, likeness of neighbours and number of words.
FEATURES = 2 * SIZE + 2
#: Entries of a word's random vector that are not zero, and how far away neighbours may stand.
NONZERO, WINDOW = 2, 2
#: Rows of the table that travel together when tasks add up their parts.
SLICE = 256
#: Most labelled rows that the network learns from.
MAX_LABELLED = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 30, 128, 3e-3
KEEP_FROM = 0.7
SEED = 11

_RNG = np.random.default_rng(SEED)
_PLACES = _RNG.integers(0, SIZE, (BUCKETS, NONZERO))
_SIGNS = _RNG.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def word_buckets(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS


def _neighbour_sums(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of the random vectors around its words, as one flat array."""
    sums = np.zeros(BUCKETS * SIZE)
    for shift in range(1, WINDOW + 1):
        together = owners[shift:] == owners[:-shift]
        left, right = codes[:-shift][together].astype(np.int64), codes[shift:][together].astype(np.int64)
        for word, other in ((left, right), (right, left)):
            for i in range(NONZERO):
                sums += np.bincount(word * SIZE + _PLACES[other, i], _SIGNS[other, i], BUCKETS * SIZE)
    return sums


def _slices(table: np.ndarray, salt: int) -> pa.RecordBatch:
    rows = [part.astype(np.int64).tobytes() for part in table.reshape(-1, SLICE * SIZE)]
    places = pa.array(range(len(rows)), pa.int32())
    return pa.record_batch([places, pa.array([salt] * len(rows), pa.int32()), pa.array(rows, pa.binary())], _SUMS.names)


_SUMS = pa.schema({"slice": pa.int32(), "salt": pa.int32(), "sums": pa.binary()})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, part in zip(batch.column(0).to_pylist(), batch.column(2)):
            numbers = np.frombuffer(part.as_buffer(), np.int64)
            sums[place] = sums[place] + numbers if place in sums else numbers.copy()
    rows = [pa.array(sums, pa.int32()), pa.array([0] * len(sums), pa.int32())]
    yield pa.record_batch([*rows, pa.array([part.tobytes() for part in sums.values()], pa.binary())], schema=_SUMS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vector of each bucket, of length one, from all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, codes, held, salt = np.zeros(BUCKETS * SIZE), [], 0, 0
        for batch in batches:
            for text in batch.column(0):
                codes.append(word_buckets(text.as_py()))
                held += len(codes[-1])
                salt = (salt + len(codes[-1])) % 64
                if held > 500_000:
                    table += _neighbour_sums(np.concatenate(codes), np.repeat(np.arange(len(codes)), [*map(len, codes)]))
                    codes, held = [], 0
        if held:
            table += _neighbour_sums(np.concatenate(codes), np.repeat(np.arange(len(codes)), [*map(len, codes)]))
        yield _slices(table, salt)

    kind = "slice int, salt int, sums binary"
    width = min(shuffle_width(docs.sparkSession), BUCKETS // SLICE)
    parts = docs.select("text").mapInArrow(run, kind)
    near = parts.repartition(width, "slice", "salt").mapInArrow(_add_up, kind)
    rows = near.repartition(width, "slice").mapInArrow(_add_up, kind).collect()
    table = np.zeros((BUCKETS // SLICE, SLICE * SIZE))
    for row in rows:
        table[row["slice"]] += np.frombuffer(row["sums"], np.int64)
    table = table.reshape(BUCKETS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A text's features, from the vectors of its words.

    Mean and standard deviation in each direction, the mean product of
    neighbouring words' vectors (1 for one word repeated, also without a
    neighbour), and the logarithm of the number of words.
    """
    codes = word_buckets(text)
    total, squares, likeness = np.zeros(SIZE), np.zeros(SIZE), 0.0
    for start in range(0, len(codes), 1 << 16):
        rows = vectors[codes[start : start + (1 << 16) + 1]]
        likeness += float(np.einsum("ij,ij->", rows[1:], rows[:-1]))
        rows = rows[: 1 << 16]
        total += rows.sum(0)
        squares += np.einsum("ij,ij->j", rows, rows)
    count = max(len(codes), 1)
    mean = total / count
    spread = np.sqrt(np.maximum(squares / count - mean**2, 0))
    return np.concatenate([mean, spread, [likeness / (count - 1) if count > 1 else 1.0, np.log(count)]])


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.shift) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, text: str | None) -> float:
        """Probability that the text is a good one."""
        return float(1 / (1 + np.exp(-np.clip(self.raw(pooled(text, self.vectors)) / self.temperature, -30, 30))))


def _train(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two layers, fitted by Adam on the logistic loss."""
    rng = np.random.default_rng(SEED)
    weights = [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            x, y = features[order[start : start + BATCH]], labels[order[start : start + BATCH]]
            hidden = np.tanh(x @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) / len(y)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def _temperature(raw: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the network's output under which the labels are likeliest."""
    tried = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(labels == 1, -raw, raw) / t).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back from learning: a quarter of them, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from the labelled documents that are not held out, at most ``max_labelled`` of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; null rows do
    not count). Word vectors come from all texts of ``docs``. With labels of one
    kind only, or none, every text scores that share of good ones (0.5 without any).
    """
    vectors = word_vectors(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(text.as_py(), vectors).astype(np.float32).tobytes() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "features"])

    marked = labels.select(F.col("doc_id").cast("long").alias("labelled"), "quality").filter(
        F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))
    )
    pool = docs.select(F.col("doc_id").cast("long"), "text").filter(~is_held_out(F.col("doc_id")))
    known = pool.mapInArrow(run, "doc_id long, features binary").join(marked, F.col("doc_id") == F.col("labelled"))
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(max_labelled).select("features", "quality").toArrow()
    y = np.array(rows.column("quality").to_pylist(), float)
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(y), FEATURES).astype(float)
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        flat = (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), flat)
    shift, spread = x.mean(0), x.std(0)
    # What is the same in all labelled texts says nothing about others that differ in it.
    scale = np.where(spread > 1e-6, spread + 1e-6, np.inf)
    held = np.arange(len(y)) % 5 == 0
    weights = _train((x[~held] - shift) / scale, y[~held])
    model = QualityModel(vectors, shift, scale, weights)
    return QualityModel(vectors, shift, scale, weights, _temperature(model.raw(x[held]), y[held]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Only the text is looked at. Null and empty texts get the score of a text
    without words; null and repeated ids pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``keep_from``."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) >= keep_from for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
