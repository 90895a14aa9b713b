"""Encoding, packing, preference formatting and neighbours against plain versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adoptima.llm.neighbours import chi_square_quantile, nearest_neighbours
from adoptima.llm.near_duplicates import fingerprint
from adoptima.llm.packing import best_fit, count_pieces, cut_text, packed_sequences
from adoptima.llm.preferences import conversation_turns, preference_examples
from adoptima.llm.word_pieces import decode_documents, encode_documents
from corpora import ODD_TEXTS, documents, prose


def test_encoding_equals_the_tokenizer_and_decodes_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + [prose(i, 200) for i in range(10)] + [" ".join(map(str, ODD_TEXTS)), "a \n\n b   c \x1c d"]
    tokenizer = Tokenizer.from_file(path)
    encoded = encode_documents(documents(spark, texts), path)
    for row in decode_documents(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert row["text"] == text == tokenizer.decode(row["ids"], skip_special_tokens=False)


def test_packing_keeps_whole_texts_and_conflicts_apart(spark):
    texts = ODD_TEXTS + [prose(i, 30 + 41 * i % 500) for i in range(60)] + [prose(3, 153)]
    rows = packed_sequences(documents(spark, texts), capacity=200, lot_pieces=40).collect()
    whole, sequences = {}, {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        whole[row["doc_id"]] = whole.get(row["doc_id"], "") + row["text"]
        sequences.setdefault(row["sequence_id"], []).append(row)
    assert whole == {i: text or "" for i, text in enumerate(texts)}
    for pieces in sequences.values():
        assert sum(row["n_words"] for row in pieces) <= 200
        assert sorted(row["position"] for row in pieces) == list(range(len(pieces)))
        assert len({row["doc_id"] % 3 for row in pieces}) == len(pieces)


def test_packing_keeps_near_copies_apart(spark):
    words = prose(1, 600).split()
    texts = [" ".join([*words[:300], f"changed{i}", *words[301:]]) for i in range(12)]
    rows = [(i, text, f"source {i}") for i, text in enumerate(texts)]
    packed = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    marks = np.array([fingerprint(text) for text in texts]).view(np.uint64)
    near = [(i, j) for i in range(12) for j in range(i) if np.bitwise_count(marks[i] ^ marks[j]) <= 3]
    sequence = {row["doc_id"]: row["sequence_id"] for row in packed}
    assert near and all(sequence[i] != sequence[j] for i, j in near)


def test_a_long_text_is_dealt_into_several_lots(spark):
    rows = packed_sequences(documents(spark, [prose(1, 1000)]), capacity=10, lot_pieces=20).collect()
    assert len(rows) == 100 and len({row["sequence_id"] >> 24 for row in rows}) > 1


@given(st.text("ab \t\n\x1c\x85\u00e9\u2003", max_size=40), st.integers(1, 6))
def test_pieces_are_counted_without_cutting(text, capacity):
    pieces = cut_text(text, capacity)
    assert count_pieces(text.encode(), capacity) == len(pieces)
    assert sum(n_words for _, _, n_words in pieces) == len(re.findall(r"[^\x20\x09-\x0D]+", text))


def test_texts_without_spaces_are_packed_in_lots_of_few_bytes(spark):
    texts = [chr(0x4E00 + i) * 20_000 for i in range(40)] + [prose(1, 50), None]
    small = packed_sequences(documents(spark, texts), lot_bytes=200_000).collect()
    assert {row["doc_id"]: row["text"] for row in small} == {i: text or "" for i, text in enumerate(texts)}
    held = {}
    for row in small:
        held[row["sequence_id"] >> 24] = held.get(row["sequence_id"] >> 24, 0) + len(row["text"].encode())
    assert len(held) > 5 and max(held.values()) < sum(held.values()) / 2


def test_nothing_to_encode_pack_or_pair(spark):
    none = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert decode_documents(encode_documents(none, path), path).count() == 0
    assert packed_sequences(none).count() == 0
    kind = "array<struct<role:string,text:string>>"
    assert preference_examples(spark.createDataFrame([], f"pair_id int, chosen {kind}, rejected {kind}")).count() == 0


@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 4), st.integers(0, 6)), max_size=25))
def test_best_fit_equals_looking_at_every_bin(pieces):
    bins, expected = [], {}
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, copy = pieces[i]
        open_bins = [
            (room, b) for b, (room, held) in enumerate(bins)
            if room >= length and room and all(s != source and c != copy for s, c in held)
        ]
        if open_bins:
            room, b = min(open_bins)
        else:
            room, b = 12, len(bins)
            bins.append((12, []))
        bins[b] = room - length, [*bins[b][1], (source, copy)]
        expected[i] = b
    placed = best_fit(*([piece[i] for piece in pieces] for i in range(3)), 12)
    assert [b for b, _ in placed] == [expected[i] for i in range(len(pieces))]


def test_best_fit_takes_the_tightest_bin_without_conflict():
    # Bins after the first three pieces have 3, 4 and 5 words left; the last piece fits all.
    placed = best_fit([7, 6, 5, 3], [0, 1, 2, 0], [0, 1, 2, 3], 10)
    assert [chosen for chosen, _ in placed] == [0, 1, 2, 1]


def test_shared_turns_become_the_prompt(spark):
    # The turns are made up for the test.
    kind = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(
        [
            (1, [("user", "Hi"), ("assistant", "Yes?"), ("user", "2+2")], [("user", "Hi"), ("assistant", "No")]),
            (2, [("user", "same")], [("user", "same")]), (3, None, [("assistant", "x")]), (4, [("user", None)], []),
        ],
        f"pair_id int, chosen {kind}, rejected {kind}",
    )
    rows = {row["pair_id"]: row for row in preference_examples(pairs).collect()}
    first = rows[1]
    assert (first["n_common"], first["prompt"]) == (1, "<|user|>\nHi\n")
    assert first["chosen"] == "<|assistant|>\nYes?\n<|user|>\n2+2\n"
    assert [first["chosen"][s["start"] : s["end"]] for s in first["chosen_mask"]] == ["Yes?"]
    assert [first["rejected"][s["start"] : s["end"]] for s in first["rejected_mask"]] == ["No"]
    assert (rows[2]["n_common"], rows[2]["chosen"], rows[2]["rejected"]) == (1, "", "")
    assert (rows[3]["prompt"], rows[3]["chosen"]) == ("", "")
    assert rows[4]["chosen"] == "<|user|>\n\n"


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, None, "a"), (1, 0, None, "a"), (None, 0, "user", "lost"), (2, 0, "user", None)]
    found = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {row["conv_id"]: [tuple(turn) for turn in row["turns"]] for row in found.collect()}
    assert turns == {1: [("user", "a"), ("assistant", "b")], 2: [("user", "")]}


def test_queries_need_not_be_among_the_vectors(spark, monkeypatch):
    monkeypatch.setattr("adoptima.llm.neighbours.BLOCK_VECTORS", 100)
    vectors = np.random.default_rng(2).normal(size=(600, 8)).round(4)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = np.array([vectors[7] + 0.001, np.full(8, 50.0)])
    queries = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(asked)], frame.schema)
    found = nearest_neighbours(frame, queries, k=3).orderBy("query_id", "rank").collect()
    exact = [np.argsort(((vectors - query) ** 2).sum(1))[0] for query in asked]
    assert len(found) == 6 and [found[0]["vec_id"], found[3]["vec_id"]] == exact


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(row)[:3] for row in nearest_neighbours(frame, frame.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
