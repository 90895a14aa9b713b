"""How likely each document is under a model of the corpus, word by word.

Two models are combined. A gated recurrent network (:mod:`recurrent`) predicts
the most frequent words, and for every other word the group of those that end
like it: endings tell languages and word forms apart, so rarer words have a
context too, however many there are. Word counts, smoothed by one, say which word of the group it
is. Both learn from every training document: every task trains the network on
all texts of its own share, and the weights are averaged.

Counts of the frequent words go to every task. The others, most of a large
vocabulary, are joined by word and added up per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptima.llm import recurrent
from adoptima.llm.recurrent import Weights
from adoptima.llm.staging import shuffle_width, staged
from adoptima.llm.word_table import frequent_from, is_shared, word_counts

#: Rounds of training, after each of which the tasks' weights are averaged. Each text belongs to one of them.
ROUNDS = 2
#: Tokens that are scored together.
TOKENS_AT_ONCE = 1_000_000
#: Numbers for the network: 0 ends a text, then come the most frequent words, then groups of all others.
GROUPS = 256
FIRST_GROUP = recurrent.VOCABULARY - GROUPS
#: Bytes at the end of a word that say which group it is in.
ENDING = 4


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def group_of(word: bytes) -> int:
    return crc32(word[-ENDING:]) % GROUPS


@dataclass(frozen=True)
class SharedWords:
    """The words that every task knows: their places by frequency, and their numbers for the network."""

    places: dict[bytes, int]
    numbers: np.ndarray

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place, -1 for those that are not shared."""
        return np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))

    def for_network(self, words: list[bytes], found: np.ndarray) -> np.ndarray:
        """The network's numbers for a text's words and its end."""
        numbers = np.full(len(words) + 1, recurrent.END, np.int32)
        known = found >= 0
        numbers[:-1][known] = self.numbers[found[known]]
        others = np.flatnonzero(~known)
        numbers[others] = [FIRST_GROUP + group_of(words[i]) for i in others]
        return numbers


@dataclass(frozen=True)
class WordCounts:
    """Counts over the training texts. ``common`` numbers the shared words, most frequent first.

    ``group_tokens`` and ``group_words`` count the tokens and distinct words of
    each group that the network does not tell apart.
    """

    common: dict[bytes, int]
    common_counts: np.ndarray
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int
    group_tokens: np.ndarray
    group_words: np.ndarray

    def shared(self) -> SharedWords:
        return SharedWords(self.common, _network_numbers(self.common))

    def of_network_words(self) -> np.ndarray:
        """Counts by the network's numbers."""
        known = self.common_counts[: FIRST_GROUP - 1]
        counts = np.zeros(recurrent.VOCABULARY)
        counts[recurrent.END], counts[1 : len(known) + 1], counts[FIRST_GROUP:] = self.texts, known, self.group_tokens
        return counts

    @property
    def log_total(self) -> float:
        """Logarithm of what a word's count plus one is divided by."""
        return log10(self.tokens + self.distinct + 1)

    @property
    def log_group_totals(self) -> np.ndarray:
        """The same within each group."""
        return np.log10(self.group_tokens + self.group_words + 1)


def _network_numbers(common: dict[bytes, int]) -> np.ndarray:
    """The network's number for each shared word, in their order."""
    numbers = [i + 1 if i + 1 < FIRST_GROUP else FIRST_GROUP + group_of(word) for i, word in enumerate(common)]
    return np.array(numbers, np.int32)


def count_words(training: DataFrame) -> WordCounts:
    counts = staged(word_counts(training.select(F.coalesce("text", F.lit(""))), words_of), "words")
    shared = is_shared(frequent_from(counts))
    common = counts.filter(shared).toArrow().to_pylist()
    common.sort(key=lambda row: (-row["n"], row["word"]))
    places = {row["word"]: i for i, row in enumerate(common)}
    common_counts = np.array([row["n"] for row in common], np.int64)
    grouped = _network_numbers(places)[FIRST_GROUP - 1 :] - FIRST_GROUP
    group_tokens = np.bincount(grouped, common_counts[FIRST_GROUP - 1 :], GROUPS)
    group_words = np.bincount(grouped, minlength=GROUPS)
    rare = counts.filter(~shared)
    group = F.crc32(F.substring("word", -ENDING, ENDING)) % GROUPS
    for row in rare.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        group_tokens[row["group"]] += row["n"]
        group_words[row["group"]] += row["words"]
    texts = training.count()
    tokens, distinct = int(common_counts[: FIRST_GROUP - 1].sum() + group_tokens.sum()), len(common[: FIRST_GROUP - 1])
    return WordCounts(
        places, common_counts, rare, texts, tokens + texts, distinct + int(group_words.sum()) + bool(texts),
        group_tokens, group_words,
    )


def train_network(training: DataFrame, shared: Broadcast, counts: np.ndarray) -> Weights:
    """Average the weights that all tasks reach on their own texts, ``ROUNDS`` times.

    The first ones start at the words' frequencies. A hash of the text says in
    which round it is read, so the rounds together cover every text once.
    """
    weights = recurrent.new_weights(counts)
    names = list(weights)
    for turn in range(ROUNDS):
        start = weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = 0

            def numbered() -> Iterator[np.ndarray]:
                nonlocal tokens
                for batch in batches:
                    for text in batch.column(0):
                        words = words_of(text.as_py())
                        tokens += len(words) + 1
                        yield shared.value.for_network(words, shared.value.find(words))

            reached = recurrent.train(start, numbered())
            if tokens:
                flat = np.concatenate([reached[name].ravel() for name in names]).astype(np.float64)
                yield pa.record_batch([pa.array([(flat * tokens).tobytes()]), pa.array([tokens])], ["sums", "tokens"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, tokens = 0.0, 0
            for batch in batches:
                for sums, count in zip(batch.column(0), batch.column(1)):
                    total, tokens = total + np.frombuffer(sums.as_buffer(), np.float64), tokens + count.as_py()
            if tokens:
                yield pa.record_batch([pa.array([total.tobytes()]), pa.array([tokens])], ["sums", "tokens"])

        kind = "sums binary, tokens long"
        width = min(shuffle_width(training.sparkSession), 16)
        own = training.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        rows = own.mapInArrow(run, kind).repartition(width, "tokens").mapInArrow(add_up, kind).collect()
        if not rows:
            continue
        flat = sum(np.frombuffer(row["sums"], np.float64) for row in rows) / sum(row["tokens"] for row in rows)
        ends = np.cumsum([weights[name].size for name in names])[:-1]
        parts = zip(names, np.split(flat.astype(np.float32), ends))
        weights = {name: part.reshape(start[name].shape) for name, part in parts}
    return weights


def text_likelihoods(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model of those where ``is_training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (sum of log10 word
    frequencies, smoothed by one) and ``score`` (log10 probability under the
    model). A null text counts as empty and has its end only; null and
    repeated ids pass through; without training texts all words are unknown.
    """
    training = docs.filter(F.coalesce(is_training, F.lit(False))).select("text")
    counts = count_words(training)
    shared = docs.sparkSession.sparkContext.broadcast(counts.shared())
    weights = train_network(training, shared, counts.of_network_words())
    log_counts = np.log10(counts.common_counts + 1.0)
    end_count, log_group_totals = log10(counts.texts + 1), counts.log_group_totals

    def score(texts: list[str | None]) -> list[tuple]:
        split = [words_of(text) for text in texts]
        found = [shared.value.find(words) for words in split]
        numbers = [shared.value.for_network(*one) for one in zip(split, found)]
        natural = recurrent.log_likelihoods(weights, numbers)
        rows = []
        for words, places, own, value in zip(split, found, numbers, natural):
            known = places[places >= 0]
            rare = Counter(words[i] for i in np.flatnonzero(places < 0))
            in_groups = log_counts[places[places >= FIRST_GROUP - 1]].sum()
            in_groups -= log_group_totals[own[own >= FIRST_GROUP] - FIRST_GROUP].sum()
            rows.append((
                len(places) + 1, len(known) + bool(counts_texts), float(log_counts[known].sum()) + end_count,
                value / log(10) + float(in_groups), [{"word": w, "times": n} for w, n in rare.items()],
            ))
        return rows

    counts_texts = counts.texts
    kinds = {
        "row": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_common": pa.int64(),
        "log_common": pa.float64(), "log_network": pa.float64(),
        "rare": pa.list_(pa.struct({"word": pa.binary(), "times": pa.int64()})),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                texts, size, end = [], 0, start
                while end < len(batch) and size < 6 * TOKENS_AT_ONCE:
                    texts.append(batch.column(2)[end].as_py())
                    size += len(texts[-1] or "")
                    end += 1
                columns = list(zip(*score(texts)))
                part = batch.slice(start, end - start)
                arrays = [pa.array(values, kind) for values, kind in zip(columns, list(kinds.values())[2:])]
                yield pa.record_batch([part.column(0), part.column(1), *arrays], list(kinds))
                start = end

    scored = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
            run,
            "row long, doc_id long, n_tokens long, n_common long, log_common double, log_network double,"
            " rare array<struct<word:binary,times:long>>",
        ),
        "likelihoods",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("one")).select("row", "one.word", "one.times")
        .join(counts.rare, "word").groupBy("row")
        .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("log_rare"))
    )
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("times", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + log_rare - F.col("n_tokens") * counts.log_total).alias("base_score"),
        (F.col("log_network") + log_rare).alias("score"),
    )
