"""Distinct words of a corpus with their counts, and the part of them that fits on every machine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most words that are sent to every task, a few megabytes. Rarer ones take another way.
SHARED_WORDS = 1 << 18
#: Most bytes of such a word. Where texts have no spaces, a word can be a whole document.
SHARED_BYTES = 64
#: Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 300_000


def word_counts(texts: DataFrame, split: Callable[[str], Iterable[str | bytes]]) -> DataFrame:
    """``word`` (binary) and ``n`` (bigint) over the single text column of ``texts``; nulls have no words.

    Words of type ``str`` are counted as their UTF-8 bytes.
    Tasks count before the shuffle, so a very common word sends one row per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str | bytes] = Counter()

        def flush() -> pa.RecordBatch:
            rows = [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())]
            held.clear()
            return pa.record_batch(rows, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(split(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_from(counts: DataFrame, most: int = SHARED_WORDS) -> int:
    """The least count from which on there are at most ``most`` words."""
    step = F.floor(F.log(F.col("n").cast("double")) * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    total, least = 0, 1 << 62
    for row in steps.orderBy(F.desc("step")).collect():
        total += row["words"]
        if total > most:
            break
        least = row["least"]
    return least


def is_shared(least: int) -> Column:
    """Whether a word of :func:`word_counts` is common and short enough to go to every task."""
    return (F.col("n") >= least) & (F.octet_length("word") <= SHARED_BYTES)
