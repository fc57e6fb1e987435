from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deskflow.llm import bpe, token_files
from corpus import ODD_TEXTS, SCHEMA, documents, prose

TEXTS = ODD_TEXTS + ["a<|endoftext|>b <|startoftext|>", "</w> a</w>b", "don't WE'VE 123 4,5", "é é ẛ̣ ﬁ", "thethethetheing inginging andandtheand",
                     "\x00 null \x00", prose(1, 400), "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa bbbbbb", "Ünïcödé wörds ÀÉÎ"]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip_equals_the_library(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs = documents(spark, TEXTS + TEXTS[:3]).withColumnRenamed("lang", "tokens")
    rows = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_path), tokenizer_path).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS + TEXTS[:3], strict=True):
        ids = library_ids(tokenizer, text)
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)
    assert list(map(tuple, bpe.round_trip_documents(docs, tokenizer_path).orderBy("doc_id").collect())) == list(map(tuple, rows))
    assert bpe.encode_documents(docs.filter("false"), tokenizer_path).count() == 0


def test_batches_hold_few_bytes_and_every_row():
    schema = pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary())])
    found = list(bpe.batches(((1 << 16, (i, bytes(1 << 16))) for i in range(100)), schema))
    assert [i for batch in found for i in batch["doc_id"].to_pylist()] == list(range(100))
    assert max(batch.nbytes for batch in found) < 2 << 20


def test_random_texts_are_encoded_as_the_library_does(tokenizer_path):
    tokenizer, rng = Tokenizer.from_file(tokenizer_path), random.Random(8)
    letters = "aaaabbeeettsss ''nrlidm  \t\n\u2000\xa0éǅİßΣσ12.,!?<|> 日本\U0001f600"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(4000)] + ["the" * 100_000, "word " * 200_000]
    encoder = bpe._TextEncoder(bpe.read_tokenizer(tokenizer_path))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(tokenizer, text), text[:80]


def test_token_files_read_back_in_order(spark, tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs = documents(spark, TEXTS).union(spark.createDataFrame([(None, "no id", "en", "s", 5), (None, None, "en", "s", 0)], SCHEMA)).repartition(6)
    token_files.write_token_files(docs, str(tmp_path / "corpus"), tokenizer_path, end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "corpus")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, *range(len(TEXTS))]
    at = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (at, len(row.tokens) // 4)
        at += row.n_tokens
        if row.doc_id is not None:
            assert np.frombuffer(row.tokens, "<u4").tolist() == [*library_ids(tokenizer, TEXTS[row.doc_id]), 2]
    flat = sum(os.path.getsize(tmp_path / "corpus" / f) for f in os.listdir(tmp_path / "corpus") if f.endswith(".ids"))
    assert flat == 2 * at


def test_small_pieces_and_an_empty_corpus(spark, tokenizer_path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "READ_DOCUMENTS", 3)
    docs = documents(spark, [prose(i, 9) for i in range(40)])
    token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_path, end_id=2)
    ids = [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()]
    assert ids == list(range(40))
    token_files.write_token_files(docs.filter("false"), str(tmp_path / "b"), tokenizer_path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_digest_of_no_ids(spark, tokenizer_path):
    row = bpe.encode_documents(documents(spark, [None]), tokenizer_path).first()
    assert row.n_tokens == 0 and hashlib.sha256(row.tokens).hexdigest() == hashlib.sha256(b"").hexdigest()
