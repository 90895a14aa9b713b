"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from adoptima.llm import ranked_search
from corpora import ODD_TEXTS, documents, prose


def terms(text: str | None) -> Counter:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low))


def plain_ranking(texts: dict, items: list, k: int = 10) -> set:
    docs = {i: found for i, text in texts.items() if (found := terms(text))}
    n, total = len(docs), sum(found.total() for found in docs.values())
    holders = Counter(term for found in docs.values() for term in found)
    rows = set()
    for item, text in set(items):
        scores = []
        for i, found in docs.items():
            length = 25 + 75 * found.total() * n // total
            score = sum(
                often * floor(1000 * log((2 * n + 2) / (2 * holders[term] + 1))) * (10**9 * found[term] // (1000 * found[term] + 8 * length))
                for term, often in terms(text).items() if term in found
            )
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("shard, block", [(1 << 14, 128), (16, 3)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 150)  # several passes
    monkeypatch.setattr(ranked_search, "PIECE", 50)
    texts = [prose(i, 5 + 7 * i % 90) for i in range(150)] + [prose(3, 26), prose(3, 26)] + ODD_TEXTS + ["river " * 20_000]
    items = [(i, prose(i + 5, 12)) for i in range(30)] + [(40, None), (41, ""), (42, "nowhere"), (43, "River river 中文字"), (43, "River river 中文字")]
    docs = documents(spark, texts).repartition(3)
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(dict(enumerate(texts)), items)


def test_ranking_with_empty_tables_and_other_columns(spark):
    docs = documents(spark, ["a b", "b c", None])
    items = spark.createDataFrame([(1, "b", 7)], "item_id long, text string, score long")
    assert ranked_search.ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_search.ranked_documents(docs, items.limit(0)).collect() == []
    assert [(row["rank"], row["doc_id"]) for row in ranked_search.ranked_documents(docs, items).collect()] == [(1, 0), (2, 1)]


def test_hopeless_blocks_stay_compressed():
    postings = {b"rare": ([5], [3]), b"common": ([*range(4000)], [1] * 4000)}
    row = {name: value[0] for name, value in ranked_search._shard([*range(4000)], [100] * 4000, postings).items()}
    shard = ranked_search.Shard(row, ranked_search.Corpus(4000, 400_000, {b"rare": 9000, b"common": 1}))
    scores, places = shard.search({b"rare": 1, b"common": 1}, 1, 1_000_000)
    assert places.tolist() == [5] and len(shard.opened) == 2 < len(shard.blocks)
