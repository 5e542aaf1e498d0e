"""Tests that encoding is lossless and matches SentencePiece without dropout and a reference BPE encoder with it."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from outskirts.llm import jobs
from outskirts.llm.piece_merging import SPACE_MARK, Vocabulary
from outskirts.llm.tokenization import DEFAULT_MODEL, PieceTokenizer
from outskirts.models.tiles import splitmix64
from outskirts.runtime import create_local_df
from tests.llm import corpora

texts = st.lists(
    st.text() | st.text("the inrao .\n\r;=", max_size=80), min_size=1, max_size=4
)
LONG_RUNS = ["there" * 70, " " * 300 + "in", "=" * 299, "<s> <0x41> <unk>"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary(library):
    return Vocabulary(library)


def reference_bpe_encode(library, text, key, dropout):
    """Encode text by repeatedly applying the highest-scoring merge that dropout does not skip."""
    symbols = list(enumerate((" " + text).replace(" ", SPACE_MARK) if text else ""))
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = library.piece_to_id(left + right)
            if (
                piece_id
                and splitmix64(
                    np.array([key + position + (piece_id << 32)], np.uint64)
                )[0]
                / 2**64
                >= dropout
            ):
                candidates.append(
                    (-library.get_score(piece_id), i, (position, left + right))
                )
        if not candidates:
            break
        _, i, merged = min(candidates)
        symbols[i : i + 2] = [merged]
    symbol_pieces = [
        [s] if library.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    ]
    return [library.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces]


@settings(max_examples=150, deadline=None)
@given(texts)
@example(LONG_RUNS)
def test_encode_without_dropout_matches_sentencepiece(library, vocabulary, batch):
    batch = [text.replace(SPACE_MARK, "") for text in batch]
    assert vocabulary.encode(
        pa.array(batch), np.zeros(len(batch), int), 0
    ).to_pylist() == library.encode(batch)


@settings(max_examples=60, deadline=None)
@given(texts, st.sampled_from([0.1, 0.5, 1.0]))
@example(LONG_RUNS, 0.1)
def test_encode_with_dropout_matches_reference(library, vocabulary, batch, dropout):
    batch = [text.replace(SPACE_MARK, "") for text in batch]
    keys = np.arange(len(batch)) << 50
    expected = [
        reference_bpe_encode(library, text, int(key), dropout)
        for text, key in zip(batch, keys)
    ]
    assert vocabulary.encode(pa.array(batch), keys, dropout).to_pylist() == expected


@settings(max_examples=100, deadline=None)
@given(texts, st.floats(0, 1))
@example([f"{SPACE_MARK} a{SPACE_MARK}", " ", ""], 0.3)
def test_encode_decode_round_trip(vocabulary, batch, dropout):
    ids = vocabulary.encode(pa.array(batch), np.arange(len(batch)), dropout)
    assert vocabulary.decode(ids).to_pylist() == batch


def test_segmentations_vary_by_seed_and_key_but_not_by_partitioning(spark):
    tokenizer = PieceTokenizer(spark)
    documents = corpora.make_documents_from_texts(
        spark, ["the interesting segmentation " * 30] * 4
    )

    def collect_token_ids(df, seed):
        return [
            tuple(row.token_ids)
            for row in tokenizer.encode(df, seed=seed).sort("doc_id").collect()
        ]

    baseline = collect_token_ids(documents, 1)
    assert baseline == collect_token_ids(documents.coalesce(1), 1)
    assert len({*baseline, *collect_token_ids(documents, 2)}) == 8


def test_edge_case_texts_round_trip_and_invalid_ids_are_ignored(spark):
    tokenizer = PieceTokenizer(spark)
    for row in tokenizer.decode(
        tokenizer.encode(
            corpora.make_documents_from_texts(spark, corpora.EDGE_CASE_TEXTS)
        )
    ).collect():
        assert (row.decoded_text, row.lossless, row.n_tokens) == (
            row.text or "",
            True,
            len(row.token_ids),
        )
    token_ids_df = create_local_df(
        spark,
        [(None,), ([],), ([1, -1, None, 272, 99_999, 2],), ([258],)],
        "token_ids array<int>",
    )
    assert [row.decoded_text for row in tokenizer.decode(token_ids_df).collect()] == [
        "",
        "",
        "the",
        "\ufffd",
    ]


def test_sentencepiece_decodes_job_output(spark, library):
    rows = corpora.read_sample_rows()
    actual = corpora.collect_by_id(jobs.encode_pieces(spark, corpora.sample_data_dir()))
    assert library.decode([actual[row["doc_id"]]["token_ids"] for row in rows]) == [
        row["text"] for row in rows
    ]
    n_tokens_without_dropout = sum(
        map(len, library.encode([row["text"] for row in rows]))
    )
    assert (
        1.03
        < sum(row["n_tokens"] for row in actual.values()) / n_tokens_without_dropout
        < 1.4
    )
