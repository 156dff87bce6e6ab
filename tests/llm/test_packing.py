"""Packed sequences read back against the tokenizer's own ids."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from questlog.llm.packing import ByteTokenizer, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a \n b", "a\n ", "x \ny", "tab\t b", " lead", "trail ", "a  b",
    "é ü 漢字 🙂 don't I'll 12 3.4", "a\r\n\r\n b", "one   two    three", "<|endoftext|> end", "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_are_those_of_the_tokenizer(tokenizer):
    own = ByteTokenizer(PATH)
    for text in filter(None, ODD_TEXTS):
        assert own.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def check(rows, pieces, tokenizer, size):
    """Every id lies in one piece, sequences have no gaps; returns the share of padding."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        docs[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(docs) == {i for i, _ in rows}
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(docs[i])
        assert [x for _, part, _ in found for x in part] == ids
        assert all(total == len(ids) for _, _, total in found)
    used = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
        used += at
    return 1 - used / (len(sequences) * size)


def test_round_trip_with_odd_texts(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(100 + i, "some words here " * (i * 7)) for i in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(7)
    assert check(rows, pack_documents(docs, PATH, size=64).collect(), tokenizer, 64) < 0.05


def test_little_padding(spark, data_root, tokenizer):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert check(rows, pack_documents(docs, PATH).collect(), tokenizer, 1024) < 0.01


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
