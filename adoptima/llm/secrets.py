"""Finding secrets in documents, and judging how hard a value is to guess.

Three patterns find assigned credentials, access keys and long hex strings.
Beyond them, every value in a credential context ("pwd: ...", "passphrase =
...") is priced by the cheapest way to put it together from common words,
dates, repeats, keyboard walks and brute force. Values that cost many guesses
are reported as secrets; "password: changeme" is not hard to guess.

Which words are common is counted over the whole corpus, outside of such
contexts, so that a leaked password does not become a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.llm.word_table import frequent_from, is_shared, word_counts

#: The patterns, in the order in which spans with the same start are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")
MIN_VALUE = 6

#: Words that announce a credential, with its value behind a colon or an equals sign.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|api[_-]?key|private[_-]?key|auth[_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{6,})""",
    re.I | re.A,
)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key")
#: Values that take at least 10 to this power guesses are secrets.
MIN_GUESSES_LOG10 = 8.0
#: From this power on a value is past guessing, and its cost is no longer told exactly.
PAST_GUESSING_LOG10 = 20.0

#: Words that are tried first in passwords, the most common ones in front.
COMMON_WORDS = (
    "password pass admin welcome login letmein monkey dragon master secret hello sunshine princess "
    "football baseball shadow super michael love test user root guest default change changeme me my "
    "your token key example sample dummy none null true false the and summer winter spring autumn "
    "company server database system public private service account"
).split()
#: Rows of a keyboard along which fingers walk.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|"
    r"(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d"
)
#: Guesses, as a power of ten, for a date, and for where a walk starts and which way it goes.
DATE_COST, WALK_COST = log10(365 * 120), log10(2 * 62)
#: Runs of letters in a text that count as its words. Two letters are as cheap by brute force.
LETTERS = re.compile(r"[^\W\d_]{3,24}")
LONGEST_WORD = 24
#: Most words of the corpus that are tried, and how often each must occur.
MOST_WORDS, LEAST_COUNT = 1 << 16, 5

_ONCE = {word: log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
_NEXT = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}


def _brute_force(char: str) -> float:
    """Guesses for one character, as a power of ten, from the size of its kind's alphabet."""
    if char.isdigit():
        return 1.0
    return log10(26) if char.isascii() and char.isalpha() else log10(33 if char.isascii() else 1000)


def _plain_words(text: str) -> list[str]:
    """Lower-case words of a text, but for those in credential contexts."""
    low = text.lower()
    if any(word in low for word in CONTEXT_WORDS):
        low = CONTEXT.sub(" ", low)
    return LETTERS.findall(low)


def word_costs(docs: DataFrame) -> dict[str, float]:
    """Guesses, as a power of ten, for each common word of ``docs`` (``text``): its rank by frequency.

    At most ``MOST_WORDS`` words of up to 64 bytes, those that occur
    ``LEAST_COUNT`` times or more; built-in ``COMMON_WORDS`` come with them.
    """
    counts = word_counts(docs.select("text"), _plain_words).filter(F.col("n") >= LEAST_COUNT).persist()
    rows = counts.filter(is_shared(frequent_from(counts, MOST_WORDS))).collect()
    counts.unpersist()
    ranked = sorted(rows, key=lambda row: (-row["n"], bytes(row["word"])))
    costs = {bytes(row["word"]).decode(): log10(rank + 1) for rank, row in enumerate(ranked, 1)}
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in _ONCE.items()}


def _walk_end(low: str, start: int) -> int:
    end = start + 1
    while end < len(low) and (low[end - 1], low[end]) in _NEXT:
        end += 1
    return end


def _goes_on(low: str, start: int, unit: int) -> int:
    """How many characters from ``start`` on equal those ``unit`` places earlier."""
    at, step = start, 1 << 16
    while step:
        if at + step <= len(low) and low[at : at + step] == low[at - unit : at - unit + step]:
            at += step
        else:
            step //= 2
    return at - start


def _repeats(low: str, start: int) -> Iterator[tuple[int, int]]:
    """End and number of copies of each repeat of what stands right before ``start``, as long as it goes on."""
    size = len(low)
    unit_end = min(start, size - start)  # longest unit that stands before and fits behind
    place = low.rfind(low[start : start + 1], start - unit_end, start)
    while place >= 0:
        unit = start - place
        if low[start - 1] == low[start + unit - 1] and low.startswith(low[place:start], start):
            copies = _goes_on(low, start, unit) // unit
            yield start + copies * unit, copies
        place = low.rfind(low[start], start - unit_end, place)


def guess_cost(value: str, words: Mapping[str, float] = _ONCE, enough: float = PAST_GUESSING_LOG10) -> float:
    """Power of ten of the guesses that the cheapest way to build ``value`` takes.

    Every segment that starts where another ends (a word, a date, a keyboard
    walk, copies of what stands right before, or one character by brute force)
    offers a cost for the place where it ends. Walks and copies go on as far as
    they can. Places are taken from left to right, and only those that are
    reached for less than ``enough`` are kept, so a long random value is settled
    after a few characters. If no way is cheaper than ``enough``, that is the result.
    """
    low, size = value.lower(), len(value)
    if len(low) != size:  # a few letters become two in lower case
        low = value
    best, ahead = {0: 0.0}, [0]

    def offer(end: int, cost: float) -> None:
        if cost < best.get(end, enough):
            if end not in best:
                heappush(ahead, end)
            best[end] = cost

    while ahead:
        i = heappop(ahead)
        here = best.pop(i)
        if i == size:
            return here
        offer(i + 1, here + _brute_force(value[i]))
        for end in range(i + 2, min(size, i + LONGEST_WORD) + 1):
            cost = words.get(low[i:end])
            if cost is not None:
                offer(end, here + cost + (0.0 if value[i:end] == low[i:end] else log10(2)))
        if date := DATE.match(value, i):
            offer(date.end(), here + DATE_COST)
        end = _walk_end(low, i)
        if end - i > 2:
            offer(end, here + WALK_COST + log10(end - i))
        for end, copies in _repeats(low, i):
            offer(end, here + log10(copies + 1))
    return enough


def find_spans(text: str, words: Mapping[str, float] = _ONCE) -> list[tuple[int, int, int, float | None]]:
    """All secrets of a text: start, end, kind (an index into ``KINDS``) and guess cost, in order."""
    found: list[tuple[int, int, int, float | None]] = []
    low = text.lower()
    if any(word in low for word in CONTEXT_WORDS):
        found += [(*m.span(), 0, None) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
        for match in CONTEXT.finditer(text):
            cost = guess_cost(match[1], words)
            if cost >= MIN_GUESSES_LOG10:
                found.append((*match.span(1), 3, cost))
    if "AKIA" in text:
        found += [(*m.span(), 1, None) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2, None) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every document: ``doc_id`` and ``secrets``, an array of spans.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and,
    for kind ``guess``, ``guesses_log10`` (at most ``PAST_GUESSING_LOG10``). One row
    per row of ``docs``; a null text counts as empty, null and repeated ids pass
    through, and other columns are not read.
    """
    words = word_costs(docs)
    span = pa.struct({
        "kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "guesses_log10": pa.float64()
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [
                    {"kind": KINDS[kind], "start": start, "end": end, "guesses_log10": cost}
                    for start, end, kind, cost in find_spans(text.as_py() or "", words)
                ]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:int,end:int,guesses_log10:double>>"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<secret>``; other columns and all rows stay.

    Spans that touch or overlap become one placeholder. A null text stays null;
    repeated rows are treated alike.
    """
    words = word_costs(docs)
    place = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        spans = find_spans(text, words) if text else []
        parts, done = [], 0
        for start, end, _, _ in spans:
            if start > done or not parts:
                parts += [text[done:start], "<secret>"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(text.as_py()) for text in batch.column(place)], batch.column(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)
