"""Quality rules for documents: a table of thresholds, compiled into one projection.

Every rule bounds a ratio of two measures of the text (words, symbols, lines,
stop words). All of it is built-in Spark functions, so rules run inside the
scan's stage, without a shuffle, and a rule can be added as a line of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent words of running text in the languages below. Texts in others are not judged by them.
STOP_WORDS = (
    "the be to of and that have with is in "
    "der die und das den ist mit zu "
    "le la les de et est que dans "
    "el los en que por con una del"
).split()
LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high``; a text with a zero denominator passes."""

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None


#: Which texts are kept. Measures are the columns of :func:`measures`.
RULES = (
    Rule("length", "n_words", "1", 50, None),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
    Rule("word_length", "word_chars", "n_words", 2.5, 12),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("wordlike", "n_letter_words", "n_words", 0.8, None),
    Rule("stop_words", "n_stop_words", "n_known_language", 0.02, None),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", None, 0.3),
    Rule("shouting", "n_exclaimed", "n_words", None, 0.3),
)
#: A text that breaks one of these fails whatever the other rules say.
BASE_RULES = ("length", "repeated_words")


def _words(text: Column) -> Column:
    """Words of a text, in order."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * (len(SPACES) - 1)), " "), "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


#: Hash of two values; a window of three words takes it twice.
_hash = F.xxhash64


def _window_keys(words: Column, size: Column) -> Column:
    """A hash of every window of three words, with the window's place in its low bits, sorted.

    ``bits`` bits hold the place, so equal windows become neighbours and the
    array sorts as plain numbers.
    """
    windows = F.greatest(size - 2, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, windows), F.slice(words, 2, windows), lambda a, b: _hash(a, b))
    hashes = F.zip_with(pairs, F.slice(words, 3, windows), lambda ab, c: _hash(ab, c))
    return F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, F.col("bits")) + i))


def _equal_neighbours(windows: Column, key: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
    """Pairs of places of neighbours in ``windows`` that have the same key."""
    after = F.slice(windows, 2, F.greatest(F.size(windows) - 1, F.lit(1)))
    pairs = F.zip_with(windows, after, lambda a, b: F.when(key(a) == key(b), F.array(place(a), place(b))))
    return F.filter(pairs, lambda pair: pair.isNotNull())


def _places(pairs: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(pairs)))


def _window(place: Column) -> Column:
    """The three words from a place on."""
    return F.struct(*[F.get("words", (place + i).cast("int")).alias(f"word{i}") for i in range(3)])


def _repeated_starts(pairs: Column) -> Column:
    """Places of the windows that occur twice or more, in order, from ``pairs`` with equal hashes.

    Where the words of a pair differ, different windows share a hash, which
    happens in texts of millions of words. The windows in question are then
    sorted by their words instead.
    """
    by_words = F.sort_array(F.transform(_places(pairs), lambda i: F.struct(_window(i).alias("window"), i.alias("place"))))
    exact = F.transform(  # names the sorted array, so that it is made once
        F.array(by_words), lambda w: _places(_equal_neighbours(w, lambda x: x["window"], lambda x: x["place"]))
    )[0]
    mixed = F.exists(pairs, lambda pair: _window(pair[0]) != _window(pair[1]))
    return F.when(mixed, exact).otherwise(_places(pairs))


def _covered(starts: Column) -> Column:
    """Number of words in the windows of three that begin at ``starts``."""
    after = F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(1)))
    return _total(F.zip_with(starts, after, lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))))


def measures(docs: DataFrame, *carried: Column) -> DataFrame:
    """What the rules measure, one row per row of ``docs`` (``doc_id``, ``text``).

    A null text has no words. Windows of three words count as repeated when
    they occur twice or more in the same text; ``n_repeat_words`` are the words
    inside them. ``n_dup_lines`` are lines with a word that equal an earlier one.
    ``n_known_language`` is the number of words if the column ``lang`` names one
    of ``LANGUAGES``, else 0, also where it is null or missing.
    ``carried`` columns pass through.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.coalesce(F.col("lang").isin(*LANGUAGES), F.lit(False)) if "lang" in docs.columns else F.lit(False)
    stop_words = F.array(*[F.lit(word) for word in dict.fromkeys(STOP_WORDS)])
    bare = F.translate(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = docs.select(
        *carried, F.col("doc_id").cast("long"), _words(text).alias("words"), lines.alias("lines"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"), known.alias("known"),
    ).select(
        "*", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _total(F.transform("words", lambda w: F.array_contains(stop_words, F.lower(w)).cast("long"))).alias("n_stop_words"),
        _total(F.transform("words", lambda w: (F.lower(w) != F.upper(w)).cast("long"))).alias("n_letter_words"),
        _total(F.transform("words", lambda w: w.endswith("!").cast("long"))).alias("n_exclaimed"),
        F.when(F.col("known"), F.size("words")).otherwise(0).cast("long").alias("n_known_language"),
        F.length(F.bin(F.size("words").cast("long"))).alias("bits"),
    ).withColumn("span", F.expr("shiftleft(1L, bits)"))
    keyed = counted.withColumn("keys", _window_keys(F.col("words"), F.size("words")))
    alike = _equal_neighbours(
        F.col("keys"), lambda key: F.call_function("shiftright", key, F.col("bits")), lambda key: F.pmod(key, F.col("span"))
    )
    starts = keyed.withColumn("pairs", alike).withColumn("starts", _repeated_starts(F.col("pairs")))
    return starts.withColumn("n_repeat_words", _covered(F.col("starts"))).drop(
        "words", "lines", "keys", "pairs", "starts", "bits", "span", "known"
    )


def _holds(rule: Rule) -> Column:
    top, base = F.expr(rule.numerator), F.expr(rule.denominator)
    low = F.lit(True) if rule.low is None else top >= base * rule.low
    high = F.lit(True) if rule.high is None else top <= base * rule.high
    return low & high


def rule_verdicts(docs: DataFrame, *carried: Column, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Adds to :func:`measures`: ``base_failed`` (too short, or half repeated),
    ``broken`` (names of the rules broken, in the table's order) and ``kept``
    (none broken). An empty or null text is too short and so not kept.
    """
    broken = F.filter(
        F.array(*[F.when(~_holds(rule), F.lit(rule.name)) for rule in rules]), lambda name: name.isNotNull()
    )
    failed = F.lit(False)
    for rule in rules:
        failed = failed | ~_holds(rule) if rule.name in BASE_RULES else failed
    return measures(docs, *carried).withColumns({"broken": broken, "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)
    )


def drop_rule_breakers(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text breaks no rule.

    The row number keeps the filter above the measures: moved below them, it
    would work them out again for every word.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    judged = rule_verdicts(docs, whole, rules=rules).withColumn("row", F.monotonically_increasing_id())
    return judged.filter("kept AND row >= 0").select("document.*")
