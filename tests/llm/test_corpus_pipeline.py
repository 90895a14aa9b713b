"""The stages from raw documents to training sequences, on a small made-up corpus."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpora import DOCUMENTS, documents, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Clean texts with odd ids, runs of one word with even ones, a near copy, a made-up password and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i, 300) if i % 2 else f"{prose(i, 2).split()[0]} " * 300 for i in range(200)]
    rows = [(i, text, "en", f"source {i}", len(text)) for i, text in enumerate(texts)]
    rows.append((201, texts[7] + " seen", "en", "copy", None))
    secret = f"{prose(901, 200)} password = xK9vQ2mWz7Lp4RtY {prose(902, 200)}"
    rows += [(203, secret, None, None, None), (None, None, None, None, None), (204, "", "en", "empty", 0)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_clean_documents_are_packed_whole_and_the_others_go(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    texts = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        texts[row["doc_id"]] = texts.get(row["doc_id"], "") + row["text"]
    clean = set(range(1, 200, 2))
    assert len(clean - texts.keys()) <= 1 and texts.keys() - clean <= {201, 203}
    assert len({7, 201} & texts.keys()) == 1
    assert all(texts[i] == prose(i, 300) for i in clean & texts.keys())
    assert "xK9vQ2mWz7Lp4RtY" not in texts[203] and "<secret>" in texts[203]


def test_stages_pass_on_the_columns_of_documents(spark, corpus):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == documents(spark, []).columns and docs.count() == 0
