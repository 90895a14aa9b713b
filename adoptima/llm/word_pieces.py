"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding.

Most of a corpus repeats a small part of its vocabulary. Words (here: what
stands between two spaces) are counted over all documents, the frequent ones
are encoded once, and documents look their ids up by position. The table has a
fixed size limit, so it can be sent to every task; a word too rare for it is
encoded where it stands, once per task. Decoding joins ids with the pieces of
the vocabulary.

Cutting at a space that a visible character follows never changes the ids: the
tokenizer itself starts a new piece there.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from adoptima.llm.staging import staged
from adoptima.llm.word_table import frequent_from, is_shared, word_counts

_SPACE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space that white space or the end of the text follows, where a text must not be cut.
_NO_CUT = re.compile(rf" (?:[{_SPACE}]|\Z)")
_CUT = re.compile(rf" (?=[^{_SPACE}])")
#: Where byte-level tokenizers start a new piece.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rare words that a task remembers.
REMEMBERED = 100_000


def words_between_spaces(text: str) -> list[str]:
    """The text cut at its spaces; joined by spaces, the parts are the text again."""
    return _CUT.split(text) if _NO_CUT.search(text) else text.split(" ")


def _later_words(text: str) -> list[str]:
    """All words but the first, which no space precedes."""
    return words_between_spaces(text)[1:]


def vocabulary_pieces(spec: str) -> list[bytes]:
    """The bytes that each id stands for, by id.

    A byte-level vocabulary writes printable Latin-1 bytes as themselves and
    the other 68 as the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    tokenizer = Tokenizer.from_str(spec)
    special = tokenizer.get_added_tokens_decoder()
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = piece.encode() if i in special else bytes(map(byte_of.__getitem__, piece))
    return pieces


def word_encoder(spec: str) -> Callable[[str], bytes]:
    """Encodes short texts into ids, packed as 32-bit numbers.

    The vocabulary's ids follow the order of its merges, as those of byte-level
    vocabularies do, so they serve as ranks for the faster encoder.
    """
    special = {token.content: i for i, token in Tokenizer.from_str(spec).get_added_tokens_decoder().items()}
    ranks = {piece: i for i, piece in enumerate(vocabulary_pieces(spec)) if i not in special.values()}
    encoding = Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        marked = any(token in text for token in special)
        ids = encoding.encode(text, allowed_special="all") if marked else encoding.encode_ordinary(text)
        return array("i", ids).tobytes()

    return encode


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def shared_words(texts: DataFrame, spec: str) -> dict[str, bytes]:
    """Ids of the corpus's frequent words, each preceded by a space."""
    counts = staged(word_counts(texts, _later_words), "words")
    frequent = counts.filter(is_shared(max(2, frequent_from(counts))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = word_encoder(spec)
        for batch in batches:
            words = [word.as_py().decode() for word in batch.column(0)]
            ids = [encoded(f" {word}") for word in words]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(ids, pa.binary())], ["word", "ids"])

    table = frequent.select("word").mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist()))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs`` (``doc_id``, ``text``).

    Ids are those that the tokenizers library gives for the whole text with
    this tokenizer file, without added special tokens. A null text counts as
    empty and has no ids; null and repeated ids of documents pass through, and
    other columns are not read.
    """
    spec = read_tokenizer(tokenizer_path)
    table = docs.sparkSession.sparkContext.broadcast(shared_words(docs.select("text"), spec))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = word_encoder(spec)
        shared, own = table.value, {}

        def encode(text: str) -> bytes:
            first, *words = words_between_spaces(text)
            found = list(map(shared.get, words))
            if len(own) > REMEMBERED:
                own.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    if word not in own:
                        own[word] = encoded(f" {word}")
                    found[i] = own[word]
            return b"".join([encoded(first), *found])

        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                packed = [encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32))
                )
                yield pa.record_batch([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; null ids give an empty text."""
    pieces = vocabulary_pieces(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = pa.array(pieces, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = part.column(1)
                parts = pc.take(by_id, ids.flatten())
                ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, parts.offset * 4)
                data = parts.buffers()[2]
                texts = [
                    (data[int(ends[a]) : int(ends[b])].to_pybytes() if b > a else b"").decode("utf-8", "replace")
                    for a, b in zip(*_list_bounds(ids))
                ]
                yield pa.record_batch([part.column(0), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def _list_bounds(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list begins and ends in the flattened array."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    return ends - sizes, ends
