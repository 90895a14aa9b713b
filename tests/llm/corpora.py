"""Small tables for the tests of the training-data operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Texts that are easy to get wrong: nothing, white space of all kinds, separators inside words, many languages.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "a  b   c", " lead and trail ", "tab\tand\x0bfeed\x0cend\r\n",
    "\x1cinner\x1fseparator\x85 next line", "don't we'll I'M", "ÄÖ ß 中文字 текст  é", "<|endoftext|> a<|endoftext|>",
    "x" * 3000, "same same same same " * 40, "line one\nline one\nline two\n\nline one", "a\n b \nc\t d", "9 99 999　 12,5%",
]


def documents(spark: SparkSession, texts: list, **extra) -> DataFrame:
    """A documents table; ids are places in ``texts``, sources repeat."""
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int) -> str:
    """Random text over a small vocabulary with punctuation and lines."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "River", "stone", "quick", "ran", "über", "is", "Two", "house,", "sky.", "cold", "seen"]
    vocabulary += [f"{a}{b}" for a in ("lo", "mi", "ta", "ne") for b in ("rest", "ding", "mor", "", "lin")]
    return "".join(rng.choice(vocabulary) + (" " if rng.random() < 0.93 else "\n") for _ in range(words))
