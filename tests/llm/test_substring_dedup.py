"""Tests that substring deduplication and its FM-index match brute-force sliding-window searches."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import jobs
from outskirts.llm.fm_index import BitVector, FMIndex
from outskirts.llm.substring_dedup import SubstringDedup
from tests.llm import brute_force, corpora

passages = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=6)


def concat_with_separators(sequences):
    return np.array([symbol for sequence in sequences for symbol in [*sequence, 0]])


def test_bit_vector_rank_and_next_one_handle_long_gaps():
    bits = np.zeros(1000, bool)
    bits[[0, 63, 64, 500, 999]] = True
    vector = BitVector(bits)
    positions = np.arange(1000)
    assert vector.rank(np.arange(1001)).tolist() == [0, *np.cumsum(bits)]
    assert vector.next_one(positions).tolist() == [
        start + bits[start:].argmax() for start in positions
    ]


@settings(max_examples=200, deadline=None)
@given(
    passages,
    st.lists(st.lists(st.integers(1, 5), max_size=20), min_size=1),
    st.integers(1, 7),
    st.integers(1, 2),
)
def test_matching_statistics_returns_longest_matches(
    indexed_passages, query_passages, depth, min_count
):
    text = concat_with_separators(indexed_passages)
    query = concat_with_separators(query_passages)

    def longest_match_length(start):
        patterns = [
            tuple(query[start : start + length]) for length in range(1, depth + 1)
        ]
        return sum(
            0 not in p and brute_force.windows(text, len(p)).count(p) >= min_count
            for p in patterns
        )

    lengths, _ = FMIndex(text, depth).matching_statistics(query, min_count)
    assert lengths.tolist() == [
        longest_match_length(start) for start in range(len(query))
    ]


@settings(max_examples=100, deadline=None)
@given(passages, st.integers(1, 7))
def test_locates_first_occurrence_of_repeats(indexed_passages, depth):
    text = concat_with_separators(indexed_passages)
    index = FMIndex(text, depth)
    windows = brute_force.windows(text, depth)
    lengths, rows = index.matching_statistics(text, min_count=2)
    repeat_starts = np.flatnonzero(lengths == depth)
    assert index.first_occurrence(rows[repeat_starts]).tolist() == [
        windows.index(windows[i]) for i in repeat_starts
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(window=6, anchor_words=2, shard_words=300, hot_anchor=4),
    ],
    ids=["default", "many shards and hot anchors"],
)
def test_removes_duplicate_windows_after_first_occurrence(spark, dedup):
    rng = random.Random(1)
    shared_words = corpora.words(0, 60)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *(
            f"{corpora.random_text(n, n)} {' '.join(shared_words[n % 9 : 19 + n])}\n{corpora.random_text(99 + n, 5)}"
            for n in range(30)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(20)),
        *[corpora.random_text(500, 19)] * 2,
        *[corpora.random_text(501, 20)] * 40,
        "\t".join(corpora.words(502, 25) * 3),
        "tick tock " * 10 + "tick",
        "echo " * 21,
    ]
    actual = corpora.collect_by_id(
        dedup.remove_repeats(corpora.make_documents_from_texts(spark, texts))
    )
    for doc_id, expected_words in enumerate(
        brute_force.remove_repeated_substrings(texts, dedup.window)
    ):
        row = actual[doc_id]
        assert brute_force.words(row["kept_text"]) == expected_words
        assert (
            row["n_words"]
            == len(brute_force.words(texts[doc_id]))
            == row["n_removed"] + len(expected_words)
        )


def test_preserves_whitespace_and_keeps_passage_in_lowest_doc_id(spark):
    rows = [
        (7, " Title\n\nx a b\tc y\n"),
        (-3, "a b c"),
        (-3, "a b c"),
        (None, "p q r"),
        (-9, "p q r s"),
    ]
    result = SubstringDedup(window=3, anchor_words=2).remove_repeats(
        corpora.documents(spark, rows)
    )
    assert result.sort("doc_id").select("kept_text", "removed_spans").collect() == [
        ("p q r", []),
        ("s", [(0, 3)]),
        ("a b c", []),
        ("a b c", []),
        (" Title\n\nx y\n", [(2, 5)]),
    ]


def test_job_hashes_deduplicated_words(spark):
    rows = sorted(corpora.read_sample_rows(), key=lambda row: row["doc_id"])
    actual = corpora.collect_by_id(
        jobs.remove_repeated_substrings(spark, corpora.sample_data_dir())
    )
    expected = brute_force.remove_repeated_substrings([row["text"] for row in rows], 20)
    assert [actual[row["doc_id"]]["kept_sha256"] for row in rows] == [
        brute_force.sha256(" ".join(words)) for words in expected
    ]
    assert sum(row["n_removed"] for row in actual.values()) > 10_000
