"""Packing documents into training sequences of a fixed length.

Long documents are cut into full sequences and a rest. Pieces are then placed
best-fit, longest first: each goes to the sequence with the least room that
still holds it, unless that sequence already has text of the same source or of
the same group of copies; then the next tightest one is tried. A sequence
remembers its sources and groups as bitmaps, so the test is two bit operations.
Groups hold near copies too: they are found over all documents beforehand.

Pieces are dealt at random into lots of a few thousand, fewer where they are
large (texts without spaces have few words but many bytes), each packed by one
task. A lot that size loses next to nothing against packing all at once, and
no task ever holds more than one lot.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.llm.components import connected_components
from adoptima.llm.near_duplicates import fingerprint, fingerprint_links
from adoptima.llm.staging import shuffle_width, staged

#: Words of a full sequence.
CAPACITY = 2048
#: Pieces that one task packs together, about.
LOT_PIECES = 4096
#: Bytes of text that one task packs together, about. Pieces of ordinary prose stay below it.
LOT_BYTES = 1 << 26
#: Characters of pieces that a task passes on together, about.
BATCH_CHARACTERS = 1 << 23
#: Bits of the bitmaps. Two sources that share a bit are kept apart like one; they never meet by mistake.
BITMAP_BITS = 1 << 12

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECE_SCHEMA = "doc_id long, piece int, start int, end int, n_words int, source_bit int, text_hash long, lot long, text string"
PACKED_SCHEMA = "sequence_id long, position int, doc_id long, piece int, start int, end int, n_words int, text string"


def cut_text(text: str, capacity: int) -> list[tuple[int, int, int]]:
    """Start, end and word count of a text's pieces, which together are the whole text.

    A piece begins where its first word begins, the first piece at 0. A text
    without words is one piece of no words.
    """
    n_words = _count_words(text.encode())
    if n_words <= capacity:
        return [(0, len(text), n_words)]
    starts = [match.start() for i, match in enumerate(WORD.finditer(text)) if i % capacity == 0]
    starts[0] = 0
    counts = [capacity] * (len(starts) - 1) + [n_words - capacity * (len(starts) - 1)]
    return list(zip(starts, [*starts[1:], len(text)], counts))


def _count_words(content: bytes) -> int:
    """Words of a text in UTF-8. Bytes are split at ASCII white space only, unlike ``str``."""
    return len(content.split())


def count_pieces(content: bytes, capacity: int) -> int:
    """How many pieces :func:`cut_text` makes. Words and the spaces between them fill a text, so short ones aren't split."""
    return 1 if len(content) < 2 * capacity else max(1, -(-_count_words(content) // capacity))


def best_fit(lengths: list[int], sources: list[int], copies: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and position in it for each piece; ``sources`` and ``copies`` are bit numbers.

    Bins are kept in the order of the room they have left. The search for a
    piece starts at the first bin with enough room and moves on to its
    successors until one has neither the piece's source nor its copies.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    rooms: list[tuple[int, int]] = []  # (room left, bin), sorted
    taken: list[list[int]] = []  # per bin: bitmap of sources, bitmap of copies, pieces
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, copy = 1 << sources[i], 1 << copies[i]
        at = bisect_left(rooms, (lengths[i], -1))
        while at < len(rooms) and (taken[rooms[at][1]][0] & source or taken[rooms[at][1]][1] & copy):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(taken)
            taken.append([0, 0, 0])
        bitmaps = taken[chosen]
        placed[i] = (chosen, bitmaps[2])
        bitmaps[0] |= source
        bitmaps[1] |= copy
        bitmaps[2] += 1
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], chosen))
    return placed


def _text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _place(doc_id: int | None, piece: int, text_hash: int) -> int:
    """A random number of a piece, which says in which lot it is."""
    return xxhash.xxh64_intdigest(f"{doc_id}:{piece}:{text_hash}") >> 1


def _marks(docs: DataFrame, capacity: int) -> DataFrame:
    """``place``, ``text_hash``, the text's ``fingerprint`` and the average size in bytes for every piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                text_hash, mark, content = _text_hash(text or ""), fingerprint(text), (text or "").encode()
                pieces = count_pieces(content, capacity)
                rows += [(_place(doc_id, piece, text_hash), text_hash, mark, len(content) // pieces) for piece in range(pieces)]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    names = ["place", "text_hash", "fingerprint", "n_bytes"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _copy_bits(marks: DataFrame, lots: int) -> DataFrame:
    """For every piece its ``lot``, ``text_hash`` and ``copy_bit``, which near copies share."""
    groups = connected_components(fingerprint_links(marks.select("fingerprint").distinct()))
    group = F.xxhash64(F.coalesce("component", "fingerprint"))
    return marks.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        (F.col("place") % lots).alias("lot"), "text_hash", F.pmod(group, F.lit(BITMAP_BITS)).alias("copy_bit")
    )


def _pieces(docs: DataFrame, capacity: int, lots: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, source in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                source_bit = xxhash.xxh32_intdigest(source or "") % BITMAP_BITS
                text_hash = _text_hash(text)
                for piece, (start, end, n_words) in enumerate(cut_text(text, capacity)):
                    lot = _place(doc_id, piece, text_hash) % lots
                    rows.append((doc_id, piece, start, end, n_words, source_bit, text_hash, lot, text[start:end]))
                    held += end - start
                    if len(rows) == 2000 or held > BATCH_CHARACTERS:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema({
        "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int32(), "end": pa.int32(), "n_words": pa.int32(),
        "source_bit": pa.int32(), "text_hash": pa.int64(), "lot": pa.int64(), "text": pa.string(),
    })
    return docs.select(F.col("doc_id").cast("long"), "text", "source").mapInArrow(run, PIECE_SCHEMA)


def packed_sequences(
    docs: DataFrame, capacity: int = CAPACITY, lot_pieces: int = LOT_PIECES, lot_bytes: int = LOT_BYTES
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``capacity`` words.

    Returns one row per piece: ``sequence_id``, ``position`` in the sequence,
    ``doc_id``, ``piece`` (from 0), ``start`` and ``end`` in the document (code
    points, end exclusive), ``n_words`` and the piece's ``text``. No sequence has
    two pieces of one source or of one group of near copies (texts that
    :mod:`near_duplicates` links). A null text counts as empty and is a piece of no words; rows
    without a source share one; null and repeated ids pass through. Other
    columns are not read.
    """
    marks = staged(_marks(docs, capacity), "pieces")
    total = marks.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("bytes")).first()
    lots = max(total["pieces"] // lot_pieces, total["bytes"] // lot_bytes) + 1

    def pack(lot: pd.DataFrame, copies: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["doc_id", "piece"], ignore_index=True)
        bits = dict(zip(copies["text_hash"].tolist(), copies["copy_bit"].tolist()))
        copy_bits = [bits[text_hash] for text_hash in lot["text_hash"].tolist()]
        placed = best_fit(lot["n_words"].tolist(), lot["source_bit"].tolist(), copy_bits, capacity)
        lot["sequence_id"] = [int(lot["lot"].iat[0]) * (1 << 24) + chosen for chosen, _ in placed]
        lot["position"] = [position for _, position in placed]
        return lot[["sequence_id", "position", "doc_id", "piece", "start", "end", "n_words", "text"]]

    tasks = min(lots, max(shuffle_width(docs.sparkSession), lots // 4 + 1))
    pieces = _pieces(docs, capacity, lots).repartition(tasks, "lot").groupBy("lot")
    copies = _copy_bits(marks, lots).repartition(tasks, "lot").groupBy("lot")
    return pieces.cogroup(copies).applyInPandas(pack, PACKED_SCHEMA)
