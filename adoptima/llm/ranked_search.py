"""The best matching documents for each of many queries, by Block-Max MaxScore.

Documents are indexed in shards: for every term that a query asks for, a shard
holds the documents that contain it, in compressed blocks, each with the most
that it could add to a score. While a query runs, lists whose bounds together
can't lift a document into the current best ten are not essential: no document
is looked for there. Documents found in the other lists are looked up in them
only where the bound of the block in question still leaves them a chance, and
only those blocks are decompressed. Each task keeps one list of best documents
per query over all its shards; Spark merges those.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.llm.staging import staged
from adoptima.operators.topn import top_n

#: Every byte in a term as it is, with A-Z lower-cased; those between terms become spaces.
_TERM_BYTES = bytes(n if n > 0x7F or chr(n).isalnum() else 0x20 for n in range(256)).lower()
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Bytes of a text whose terms are held at a time.
PIECE = 1 << 20
#: Documents in a shard (their numbers take two bytes) and in a block.
SHARD_DOCS, BLOCK_DOCS = 1 << 14, 128
#: Terms, with repeats, that the queries of one pass over the documents may have.
TERMS_AT_ONCE = 1 << 20
#: Weight of a document's length, in percent, and how slowly repeats of a term lose value.
LENGTH_PERCENT, SATURATION = 75, 8

_INDEX = (
    "ids array<long>, words array<long>, terms array<binary>, holders array<long>, starts array<int>, "
    "last array<int>, most array<long>, fewest array<long>, blocks array<binary>"
)
_FOUND = "query int, item_id long, doc_id long, score long"


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms, a piece of the text at a time.

    Terms are runs of digits, letters and whatever is not ASCII, with A-Z lower-cased.
    """
    data, start = (text or "").encode(), 0
    while start < len(data):
        gap = _GAP.search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        yield data[start:end].translate(_TERM_BYTES).split()
        start = end


def _shard(ids: list[int], words: list[int], postings: dict[bytes, tuple[list[int], list[int]]]) -> dict[str, list]:
    """One index row: per term the first of its blocks, per block its last document and its bounds."""
    row: dict[str, list] = {"ids": [ids], "words": [words], "terms": [[*postings]]}
    row |= {name: [[]] for name in ("holders", "starts", "last", "most", "fewest", "blocks")}
    lengths = np.array(words, np.int64)
    for places, counts in postings.values():
        row["holders"][0].append(len(places))
        row["starts"][0].append(len(row["last"][0]))
        for start in range(0, len(places), BLOCK_DOCS):
            where = np.array(places[start : start + BLOCK_DOCS], np.uint16)
            often = np.array(counts[start : start + BLOCK_DOCS], np.int64)
            row["last"][0].append(int(where[-1]))
            row["most"][0].append(int(often.max()))
            row["fewest"][0].append(int(lengths[where].min()))
            row["blocks"][0].append(zlib.compress(where.tobytes() + often.tobytes(), 1))
    row["starts"][0].append(len(row["last"][0]))
    return row


def build_index(docs: DataFrame, asked: frozenset[bytes]) -> DataFrame:
    """Index rows of all ``docs`` that have a term, each for a shard of them, with the lists of the terms in ``asked``."""
    schema = pa.schema({
        "ids": pa.list_(pa.int64()), "words": pa.list_(pa.int64()), "terms": pa.list_(pa.binary()), "holders": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()), "last": pa.list_(pa.int32()), "most": pa.list_(pa.int64()), "fewest": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        words: list[int] = []
        postings: dict[bytes, tuple[list[int], list[int]]] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total, found = 0, Counter()
                for terms in text_terms(text.as_py()):
                    total += len(terms)
                    found.update(filter(asked.__contains__, terms))
                if not total:
                    continue
                for term, n in found.items():
                    places, counts = postings.setdefault(term, ([], []))
                    places.append(len(ids))
                    counts.append(n)
                ids.append(doc_id)
                words.append(total)
                if len(ids) == SHARD_DOCS:
                    yield pa.RecordBatch.from_pydict(_shard(ids, words, postings), schema)
                    ids, words, postings = [], [], {}
        if ids:
            yield pa.RecordBatch.from_pydict(_shard(ids, words, postings), schema)

    return docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX)


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents."""

    docs: int
    words: int
    weights: dict[bytes, int]

    def lengths(self, words: list[int]) -> np.ndarray:
        """The part of a document's length in its scores."""
        return np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.docs // self.words for n in words], np.int64)


def measure(index: DataFrame) -> Corpus | None:
    """Totals and term weights from an index; None when it is empty."""
    total = index.agg(F.sum(F.size("ids")).alias("docs"), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")).first()
    if not total["docs"]:
        return None
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n"))
    weights = {bytes(row["terms"]): floor(1000 * log((2 * total["docs"] + 2) / (2 * row["n"] + 1))) for row in held.collect()}
    return Corpus(total["docs"], total["words"], weights)


def _gain(often: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * often // (1000 * often + SATURATION * length)


class Shard:
    """One index row, opened for a search; blocks are decompressed when first needed."""

    def __init__(self, row: dict, corpus: Corpus):
        self.ids = np.array(row["ids"], np.int64)
        self.length = corpus.lengths(row["words"])
        self.number = {term: i for i, term in enumerate(row["terms"])}
        self.starts = np.array(row["starts"])
        self.last, self.blocks = np.array(row["last"]), row["blocks"]
        self.weight = np.array([corpus.weights[term] for term in row["terms"]], np.int64)
        owner = np.repeat(np.arange(len(self.weight)), np.diff(self.starts))
        self.bound = self.weight[owner] * _gain(np.array(row["most"], np.int64), corpus.lengths(row["fewest"]))
        self.highest = np.maximum.reduceat(self.bound, self.starts[:-1]) if len(owner) else self.bound
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.joined: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, term: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if block not in self.opened:
            data = zlib.decompress(self.blocks[block])
            n = len(data) // 10
            where = np.frombuffer(data, np.uint16, n).astype(np.int64)
            often = np.frombuffer(data, np.int64, n, 2 * n)
            self.opened[block] = where, self.weight[term] * _gain(often, self.length[where])
        return self.opened[block]

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All blocks of a term together."""
        if term not in self.joined:
            parts = zip(*(self.block(term, block) for block in range(self.starts[term], self.starts[term + 1])))
            self.joined[term] = tuple(map(np.concatenate, parts))
        return self.joined[term]

    def search(self, query: dict[bytes, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of all documents that may be among the best ``k`` and reach ``least``."""
        lists = sorted((int(self.highest[t]) * n, t, n) for term, n in query.items() if (t := self.number.get(term)) is not None)
        reach = np.cumsum([0, *(bound for bound, _, _ in lists)])
        # The first lists together stay below the score that is needed.
        spare = max(int(np.searchsorted(reach[1:], least)), 0) if least else 0
        scores = np.zeros(len(self.ids), np.int64)
        for _, term, n in lists[spare:]:
            where, gain = self.whole(term)
            scores[where] += n * gain
        left = np.flatnonzero(scores)
        for i in range(spare - 1, -1, -1):
            if len(left) > k:
                least = max(least, int(np.partition(scores[left], -k)[-k]))
            left = left[scores[left] + reach[i + 1] >= least]
            _, term, n = lists[i]
            first, end = self.starts[term], self.starts[term + 1]
            block = first + np.searchsorted(self.last[first:end], left)
            inside = block < end
            most = np.where(inside, n * self.bound[np.minimum(block, end - 1)], 0)
            hopeful = scores[left] + most + reach[i] >= least
            left, block, inside = left[hopeful], block[hopeful], inside[hopeful]
            for one in np.unique(block[inside]):
                where, gain = self.block(term, int(one))
                asked = left[block == one]
                at = np.minimum(np.searchsorted(where, asked), len(where) - 1)
                scores[asked] += np.where(where[at] == asked, n * gain[at], 0)
        return scores[left], left


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_index(index: DataFrame, corpus: Corpus, queries: list[tuple[int | None, dict[bytes, int]]], k: int) -> DataFrame:
    """The best ``k`` documents of each query (``item_id`` and its terms with counts), with their ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, corpus)
                for i, (_, terms) in enumerate(queries):
                    scores, ids = best[i]
                    found, places = shard.search(terms, k, int(scores[-1]) if len(scores) == k else 0)
                    best[i] = _best(np.append(scores, found), np.append(ids, shard.ids[places]), k)
        for i, (scores, ids) in enumerate(best):
            n = len(ids)
            columns = [pa.array([i] * n, pa.int32()), pa.array([queries[i][0]] * n, pa.int64()), pa.array(ids), pa.array(scores)]
            yield pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])

    found = index.mapInArrow(run, _FOUND)
    return top_n(found, ["query"], [F.desc("score"), F.asc("doc_id")], k, "rank").select("item_id", "rank", "doc_id", "score")


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, dict[bytes, int]]]]:
    """The queries, as many at a time as one pass may ask for."""
    block, terms = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        query = Counter(chain.from_iterable(text_terms(row["text"])))
        if terms and terms + query.total() > TERMS_AT_ONCE:
            yield block
            block, terms = [], 0
        block.append((row["item_id"], query))
        terms += query.total()
    if terms:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best matching documents for every row of ``items``: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term's weight falls with the number of documents that hold it; its
    repeats count for less and less, and for less in long documents. Only scores
    above 0 are returned; equal ones are ordered by ``doc_id``. Queries and
    documents without terms (null and empty texts included) find nothing and are
    not found. Items that repeat both id and text count once; documents without
    a ``doc_id`` take no part. Each pass over the documents serves queries of up
    to ``TERMS_AT_ONCE`` terms.
    """
    parts = []
    for queries in _query_blocks(items):
        asked = frozenset(term for _, terms in queries for term in terms)
        index = staged(build_index(docs, asked), "search_index")
        corpus = measure(index)
        if corpus:
            parts.append(search_index(index, corpus, queries, k))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts, empty)
