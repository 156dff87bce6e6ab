"""The columns that the corpus jobs derive from their operators, on a folder of small made-up tables."""

import hashlib
import zlib

import numpy as np
import pytest

from questlog.llm import queries
from questlog.llm.packing import tokenizer_for

SHARED = " ".join(f"shared{i}" for i in range(25))
TEXTS = {1: "a  few\nwords", 2: None, 3: f"first {SHARED} end", 4: f"second {SHARED}", 5: "", **{i: f"text {i} é" for i in range(6, 40)}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, i % 3 // 2) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_checksums_of_packed_pieces(spark, folder):
    encode = tokenizer_for(queries.tokenizer_path()).encode
    held = dict.fromkeys(TEXTS, 0)
    for piece in queries.packed_sequences(spark, folder).collect():
        ids = np.array([*encode(TEXTS[piece.doc_id] or ""), 0], "<u4")
        own = ids[piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(own.tobytes()) and piece.doc_tokens == len(ids)
        held[piece.doc_id] += len(own)
    assert all(n == len(encode(TEXTS[i] or "")) + 1 for i, n in held.items())


def test_fingerprints_of_what_is_kept(spark, folder):
    kept = {i: " ".join((text or "").split()) for i, text in TEXTS.items()} | {4: "second"}
    for row in queries.texts_without_repeated_passages(spark, folder).collect():
        assert row.kept_sha256 == hashlib.sha256(kept[row.doc_id].encode()).hexdigest()
        assert row.n_removed == (25 if row.doc_id == 4 else 0)


@pytest.mark.parametrize("query, folds, held_out", [("quality_scores", 5, 0), ("toxicity_scores", 4, 2)])
def test_folds_and_predictions(spark, folder, query, folds, held_out):
    rows = getattr(queries, query)(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(TEXTS)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        assert row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
