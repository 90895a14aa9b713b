from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from adoptima.llm.components import connected_components
from adoptima.llm.near_duplicates import (
    drop_near_duplicates, fingerprint_links, near_duplicate_groups, spanning_links,
)
from corpora import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks: list[int]) -> list[int]:
    """Smallest reachable place for each fingerprint, by comparing all pairs again and again."""
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def near_copies() -> list:
    texts = [prose(seed, 150) for seed in range(25)]
    for seed in range(12):  # chains of copies, each with one more word changed
        words = prose(seed, 150).split(" ")
        for i in range(1, 6):
            words[i * 17] = "changed"
            texts.append(" ".join(words))
    return texts + texts[:9]


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = ODD_TEXTS + near_copies()
    rows = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    marks = [plain_fingerprint(text) for text in texts]
    assert [int(row["fingerprint"], 16) for row in rows] == marks
    assert [row["component_id"] for row in rows] == plain_components(marks)


def test_every_difference_of_three_bits_is_found(spark):
    center = 0x0123456789ABCDEF
    for flips in ((0, 1, 2), (20, 21, 22), (0, 30, 63), (41, 42, 63), (61, 62, 63), (5, 6, 50)):
        other = center ^ sum(1 << bit for bit in flips)
        pair = sorted(x - (1 << 64) if x >> 63 else x for x in (center, other))
        frame = spark.createDataFrame([(x,) for x in pair], "fingerprint long")
        assert {tuple(row) for row in fingerprint_links(frame).collect()} == {tuple(pair)}, flips


def test_spanning_links_never_exceed_the_members():
    marks = np.array([0, 1, 3, 7, 15, 0xFFFF << 40], np.int64)
    links = spanning_links(marks)
    assert len(links) == 4 and all((a ^ b).bit_count() <= 3 for a, b in links)


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "low long, high long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, prose(2, 100), text, text, None, ""]).withColumn("component_id", F.lit("kept"))
    without_id = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    kept = drop_near_duplicates(docs.union(without_id))
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] is None, row["doc_id"] or 0) for row in kept.collect()) == [(False, 0), (False, 1), (False, 4), (True, 0)]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
