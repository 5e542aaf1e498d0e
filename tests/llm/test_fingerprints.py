"""Test that fingerprint anchors are closed syncmers, independent of a passage's offset."""

import pytest
from pyspark.sql import functions as F

from outskirts.llm import fingerprints
from outskirts.llm.fingerprints import CHARACTER_PATTERN, SyncmerSampler
from outskirts.runtime import create_local_df
from tests.llm import brute_force, corpora


def compare_fingerprints(spark, pairs, syncmers=SyncmerSampler()):
    texts = create_local_df(spark, pairs, "left string, right string")
    anchors = texts.select(
        *(syncmers.anchors(F.col(side)).alias(side) for side in texts.columns)
    )
    left, right = F.col("left"), F.col("right")
    return anchors.select(
        fingerprints.anchor_similarity(left, right),
        fingerprints.matching_positions(left, right),
    ).collect()


@pytest.mark.parametrize(
    "syncmers",
    [SyncmerSampler(), SyncmerSampler(k=6, s=2, token=CHARACTER_PATTERN)],
    ids=["words", "characters"],
)
def test_anchors_are_closed_syncmers(spark, syncmers):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *(corpora.random_text(n, n) for n in (7, 8, 9, 12, 300)),
    ]
    tokenized = [
        (
            list(text or "")
            if syncmers.token == CHARACTER_PATTERN
            else brute_force.words(text)
        )
        for text in texts
    ]
    smers = {
        smer for tokens in tokenized for smer in brute_force.windows(tokens, syncmers.s)
    }
    smers_df = create_local_df(
        spark, [(list(smer),) for smer in smers], "smer array<string>"
    )
    hashed_df = smers_df.select(
        "smer", F.xxhash64(F.transform("smer", lambda token: F.xxhash64(token)))
    )
    hash_by_smer = {tuple(smer): value for smer, value in hashed_df.collect()}

    rows_by_id = corpora.collect_by_id(
        syncmers.fingerprint(corpora.make_documents_from_texts(spark, texts))
    )
    for doc_id, tokens in enumerate(tokenized):
        hashes = [
            hash_by_smer[smer] for smer in brute_force.windows(tokens, syncmers.s)
        ]
        kmers = brute_force.windows(hashes, syncmers.k - syncmers.s + 1)
        expected = [
            pos
            for pos, values in enumerate(kmers)
            if min(values) in (values[0], values[-1])
        ]
        assert [anchor["position"] for anchor in rows_by_id[doc_id]["anchors"]] == (
            expected or [0]
        )
        assert all(
            next_pos - pos <= syncmers.k - syncmers.s
            for pos, next_pos in zip(expected, expected[1:])
        )


def test_fingerprints_match_only_for_equal_texts(spark):
    long_text = corpora.random_text(1, 5000)
    texts = [
        long_text,
        long_text,
        f"{long_text} {corpora.random_text(2, 6)}",
        None,
        "",
        "short",
        "other",
    ]
    rows_by_id = corpora.collect_by_id(
        SyncmerSampler().fingerprint(corpora.make_documents_from_texts(spark, texts))
    )
    doc_fingerprints = [
        rows_by_id[doc_id]["fingerprint"] for doc_id in range(len(texts))
    ]
    assert [doc_fingerprints.index(value) for value in doc_fingerprints] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
    ]


def test_anchor_similarity_estimates_kmer_jaccard_similarity(spark):
    first, second, third = (corpora.random_text(seed, 1000) for seed in range(3))
    pairs = [
        (first, first),
        (first, second),
        (f"{first} {second}", f"{third} {first}"),
        (None, ""),
        ("a", "b"),
    ]
    assert [row[0] for row in compare_fingerprints(spark, pairs)] == [
        1,
        0,
        pytest.approx(1 / 3, abs=0.03),
        1,
        0,
    ]


def test_short_shared_passage_is_matched_at_correct_offset(spark):
    pairs = [
        (
            f"{corpora.random_text(100 + n, 30)} {corpora.random_text(n, 12)}",
            f"start {corpora.random_text(n, 12)} and so on",
        )
        for n in range(30)
    ]
    for _, matches in compare_fingerprints(spark, pairs):
        assert {left - right for left, right in matches} == {29}


def test_ambiguous_anchors_are_not_matched(spark):
    passage = corpora.random_text(1, 40)
    [(similarity, matches)] = compare_fingerprints(
        spark, [(f"{passage} between {passage}", passage)]
    )
    assert similarity > 0.5 and matches == []
