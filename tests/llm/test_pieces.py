"""Tests for subword tokenization: parity with SentencePiece and lossless round trips."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from loanloom.llm import pieces
from loanloom.llm.pieces import (
    DEFAULT_MODEL_NAME,
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def texts(samples):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("  aaeinstr=-\n\té漢😀<s>1", k=rng.randrange(120)))
        for _ in range(200)
    ]
    edge_case_texts = ["a" * 3001, " " * 777 + "x", "=" * 49, "inter" * 200, "", " "]
    sample_texts = pq.read_table(samples / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()[:40]
    return random_texts + edge_case_texts + sample_texts


def encode_texts(vocabulary, texts, dropout):
    return vocabulary.encode(
        pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout
    ).to_pylist()


def test_token_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts, 0.0) == library.encode(texts)


def test_higher_dropout_increases_token_count_and_stays_lossless(
    vocabulary, library, texts
):
    results = [
        encode_texts(vocabulary, texts, dropout) for dropout in (0.0, 0.1, 0.5, 1.0)
    ]
    token_counts = [sum(map(len, batch)) for batch in results]
    assert token_counts == sorted(set(token_counts))
    for batch in results:
        assert [library.decode(token_ids) for token_ids in batch] == texts
    assert library.id_to_piece(encode_texts(vocabulary, ["the"], 1.0)[0]) == [
        "▁",
        "t",
        "h",
        "e",
    ]


def test_merge_skip_rate_matches_dropout(vocabulary):
    (token_ids,) = encode_texts(vocabulary, [" ".join("a" * 20_000)], 0.25)
    assert (len(token_ids) - 20_000) / 20_000 == pytest.approx(0.25, abs=0.01)


def test_matrix_and_heap_encoders_skip_same_merges(vocabulary, texts, monkeypatch):
    matrix_ids = encode_texts(vocabulary, texts, 0.3)
    monkeypatch.setattr(pieces, "_MATRIX_WIDTHS", (2,))
    assert encode_texts(vocabulary, texts, 0.3) == matrix_ids


def test_edge_cases_and_long_texts_round_trip(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (1, "a long text. " * 200_000)])
    tokens_df = encode_pieces(docs_df, dropout=0.3).cache()
    assert row_multiset(decode_pieces(tokens_df), "doc_id", "text") == row_multiset(
        docs_df, "doc_id", "text"
    )
    assert row_multiset(tokens_df, "round_trip") == {(True,): len(EDGE_CASE_ROWS) + 1}
    empty_rows = (
        tokens_df.filter("doc_id IN (9001, 9002)")
        .orderBy("doc_id")
        .select("token_ids", "n_tokens")
        .collect()
    )
    assert [tuple(row) for row in empty_rows] == [(None, 0), ([], 0)]
    assert decode_pieces(encode_pieces(make_documents(spark, []))).collect() == []
    tokens_df.unpersist()


def test_tokens_depend_on_seed_and_doc_id_but_not_partitioning(spark):
    docs_df = make_documents(
        spark, [(doc_id, "international understanding " * 20) for doc_id in range(6)]
    )

    def collect_token_ids(df, seed):
        return [
            tuple(row.token_ids)
            for row in encode_pieces(df, seed=seed).orderBy("doc_id").collect()
        ]

    baseline = collect_token_ids(docs_df, 1)
    assert baseline == collect_token_ids(docs_df.coalesce(1), 1)
    assert len({*baseline, *collect_token_ids(docs_df, 2)}) == 12


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(spark, library):
    rows = [
        (1, [1, *library.encode("ok"), None, -3, 10**6, 2]),
        (2, [library.piece_to_id("<0xFF>")]),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert row_multiset(decode_pieces(tokens_df), "doc_id", "text") == {
        (1, "ok"): 1,
        (2, "�"): 1,
    }
