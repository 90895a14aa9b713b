"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two 64-bit fingerprints that differ in at most three bits are found without
comparing pairs: cut the bits into three blocks and leave one block out. If
the fingerprints differ at all, some choice leaves a difference of at most two
bits, and then one value lies within one bit (half the radius) of both. So
every fingerprint emits, for each block left out, its remaining bits and all
their one-bit variants; fingerprints that share a variant meet in one task,
where their whole distance is verified.

Equal fingerprints are merged first, so thousands of exact copies cost one
fingerprint, and a meeting returns a spanning tree of its links, never all of
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.llm.components import connected_components
from adoptima.llm.staging import shuffle_width, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: First and last bit (exclusive) of the blocks that are left out in turn.
BLOCKS = ((0, 21), (21, 42), (42, 64))
#: Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's three-word shingles, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of one or two words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        words = [b" ".join(words), b"", b""]
        shingles = iter(words[:1])
    else:
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
    ones = np.zeros(64, np.int64)
    total = len(words) - SHINGLE_WORDS + 1
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, islice(shingles, size), repeat(HASH_SEED))), np.uint8)
        # Each hash is eight rows of eight 0-or-1 bytes, added eight at a time; 255 of them never carry over.
        bits = np.unpackbits(hashes).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, size, 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block left out: the other bits and their one-bit variants, tagged with the block."""
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(marks), 4096):
            part = marks[start : start + 4096]
            keys = []
            for tag, (first, end) in enumerate(BLOCKS):
                width = end - first
                low = part & np.uint64((1 << first) - 1)
                high = (part >> np.uint64(end)) << np.uint64(first) if end < 64 else np.uint64(0)
                rest = (low | high) | np.uint64(tag << 62)
                flips = np.array([0, *(1 << i for i in range(64 - width))], np.uint64)
                keys.append(rest[:, None] ^ flips)
            keys = np.concatenate(keys, axis=1)
            owner = np.repeat(part, keys.shape[1])
            yield pa.record_batch(
                [pa.array(keys.ravel().view(np.int64)), pa.array(owner.view(np.int64))], ["variant", "fingerprint"]
            )


def spanning_links(marks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``MAX_BITS`` connect, one per fingerprint at most."""
    links: list[tuple[int, int]] = []
    rest = marks.view(np.uint64)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            mark = queue.pop()
            near = np.bitwise_count(rest ^ mark) <= MAX_BITS
            if near.any():
                found, rest = rest[near], rest[~near]
                here = int(mark.astype(np.int64))
                links += [(min(here, x), max(here, x)) for x in found.view(np.int64).tolist()]
                queue += list(found)
    return links


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the fingerprints that share a variant. Rows come sorted by variant."""
    seen: set[tuple[int, int]] = set()
    tail_key, tail = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, marks: np.ndarray) -> list[tuple[int, int]]:
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
        shared = ends - starts > 1
        fresh = []
        for a, b in zip(starts[shared], ends[shared]):
            found = [link for link in spanning_links(marks[a:b]) if link not in seen]
            seen.update(found)
            fresh += found
        return fresh

    def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["low", "high"])

    for batch in batches:
        keys = np.concatenate([tail_key, batch.column(0).to_numpy(zero_copy_only=False)])
        marks = np.concatenate([tail, batch.column(1).to_numpy(zero_copy_only=False)])
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        tail_key, tail = keys[cut:], marks[cut:]
        if cut:
            yield batch_of(links(keys[:cut], marks[:cut]))
        if len(seen) > 1_000_000:
            seen.clear()
    if len(tail):
        yield batch_of(links(tail_key, tail))


def fingerprint_links(marks: DataFrame) -> DataFrame:
    """Links (``low``, ``high``) that join all distinct fingerprints within ``MAX_BITS`` of each other."""
    width = shuffle_width(marks.sparkSession)
    return (
        marks.repartition(width).mapInArrow(_variants, "variant long, fingerprint long")
        .repartition(width, "variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_meetings, "low long, high long")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` that links of at
    most three differing bits reach, itself included. Null and empty texts
    have fingerprint zero and link like any other. A row without ``doc_id``
    links too but never names a component; a component of such rows only has
    a null ``component_id``. Other columns of ``docs`` are not read.
    """
    rows = staged(fingerprints(docs), "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    labels = connected_components(fingerprint_links(distinct.select("fingerprint")))
    grouped = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component: the one with the smallest ``doc_id``.

    Columns and rows that stay are unchanged. Rows that share a ``doc_id`` are
    one document and stay or go together; rows without one stay.
    """
    copies = (
        near_duplicate_groups(docs).groupBy("doc_id")
        .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
        .filter(~F.col("first")).select("doc_id")
    )
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")
