"""Finding license notices in documents, also misspelled or slightly reworded ones.

A text is reduced to its lower-case words. Exact phrases are counted where
their words stand in a row. Longer notices may differ by a few characters: a
notice with at most k edits, cut into k + 1 pieces, has one piece unchanged, so
plain substring search for the pieces finds every candidate, and the ``regex``
library's bounded-error matching decides around each one.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Exact phrases and the license each one names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices that may contain errors, and their licenses.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "released under the bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "released under the isc license": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
    " labels string, score double, spans array<struct<label:string,first_word:int,end_word:int,edits:int>>"
)
#: Anything in ASCII but digits and letters becomes a space, and A-Z become a-z.
_TO_WORDS = bytes(
    c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)
)


class Notice(NamedTuple):
    label: str
    text: bytes
    edits: int
    #: The pieces, each with its place in the notice.
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern


class Span(NamedTuple):
    """A notice found: its words (end exclusive) and the number of edits."""

    label: str
    first_word: int
    end_word: int
    edits: int


def compile_notice(text: str, label: str) -> Notice:
    raw = text.encode()
    edits = len(raw) // CHARS_PER_EDIT
    cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
    seeds = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rb"(?e)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(raw, literal_spaces=True), edits))
    return Notice(label, raw, edits, seeds, pattern)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def fuzzy_matches(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of each place in ``words`` that is the notice up to its edits.

    ``words`` has one space before, between and after words.
    """
    windows: list[list[int]] = []
    reach = len(notice.text) + 2 * notice.edits + 1
    for at in sorted({at - offset for offset, seed in notice.seeds for at in _places(words, seed)}):
        start, end = max(0, at - notice.edits - 1), at + reach
        if windows and start < windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    found = []
    for start, end in windows:
        for match in notice.pattern.finditer(words, start, min(end, len(words))):
            found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
    return found


def scan_text(text: str | None, notices: list[Notice], phrases: dict[bytes, str]) -> tuple:
    """One row of :data:`SCHEMA`, without its ``doc_id``."""
    parts = (text or "").encode().translate(_TO_WORDS).split()
    words = b" ".join([b"", *parts, b""])
    exact_at = [(at, label) for phrase, label in phrases.items() for at in _places(words, phrase)]
    near = [(a, b, edits, notice) for notice in notices for a, b, edits in fuzzy_matches(words, notice)]
    near.sort(key=lambda m: (m[2] / len(m[3].text), m[0]))
    kept: list[tuple] = []
    for match in near:  # where notices overlap, the closest one counts
        i = bisect(kept, match[:2])
        if (not i or kept[i - 1][1] <= match[0]) and (i == len(kept) or kept[i][0] >= match[1]):
            kept.insert(i, match)
    # Places in the text become numbers of words: the spaces before them.
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20) if exact_at or kept else np.zeros(0, int)
    base = [(int(np.searchsorted(spaces, at)), label) for at, label in exact_at]
    spans = [
        Span(notice.label, int(np.searchsorted(spaces, a)) - 1, int(np.searchsorted(spaces, b)), edits)
        for a, b, edits, notice in kept
    ]
    closeness = [1 - edits / len(notice.text) for _, _, edits, notice in kept]
    starts = [at for at, _ in base]
    exact = {label for _, label in base}
    return (
        len(parts), len(base), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(exact)), ",".join(sorted(exact | {span.label for span in spans})),
        1.0 if base else max(closeness, default=0.0),
        [span._asdict() for span in spans],
    )


def license_notices(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """License notices in every document; one row per row of ``docs`` (``doc_id``, ``text``).

    ``n_words`` counts the words, ``n_base`` the places of exact phrases, and
    ``first_word`` and ``last_word`` are the first and last such place (null
    without one). ``base_labels`` names the licenses of exact phrases,
    ``labels`` those of near matches too. ``score`` is 1 for an exact phrase,
    the best notice's share of unchanged characters otherwise, 0 without any.
    ``spans`` has the near matches. A null text counts as empty; null and
    repeated ids pass through; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [compile_notice(text, label) for text, label in notices.items()]
        exact = {b" %b " % phrase.encode(): label for phrase, label in phrases.items()}
        for batch in batches:
            rows = [scan_text(text.as_py(), compiled, exact) for text in batch.column(1)]
            columns = list(zip(*rows)) or [()] * len(out.types[1:])
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, out.types[1:]))], schema=out
            )

    span = pa.struct({"label": pa.string(), "first_word": pa.int32(), "end_word": pa.int32(), "edits": pa.int32()})
    out = pa.schema({
        "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
        "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
        "spans": pa.list_(span),
    })
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
