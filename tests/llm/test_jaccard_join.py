"""Tests that the LSH Jaccard join matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest

from outskirts.llm import jobs
from outskirts.llm.jaccard_join import JaccardJoin
from tests.llm import brute_force, corpora


def make_near_duplicate_texts():
    """Build a near-duplicate cluster, an overlap chain, exact duplicates, and pairs at and just below the threshold."""
    rng = random.Random(2)
    base_words = corpora.words(1, 120)
    chain_words = corpora.words(2, 400)
    cluster = [
        " ".join(word if rng.random() > 0.012 else f"edit{n}" for word in base_words)
        for n in range(60)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    borderline = [
        corpora.random_text(3, 104),
        corpora.random_text(3, 84),
        corpora.random_text(4, 104),
        corpora.random_text(4, 83),
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "two words",
        *cluster,
        *chain,
        *borderline,
        *[cluster[0]] * 30,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def assert_classes_match(actual, texts):
    pairs = brute_force.similar_pairs(texts)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    assert {
        doc_id: row["class_id"] for doc_id, row in actual.items()
    } == brute_force.connected_components(texts, pairs)
    assert {doc_id: row["n_links"] for doc_id, row in actual.items()} == {
        doc_id: link_counts[doc_id] for doc_id in texts
    }


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_meets_recall_with_minimum_bands(threshold, recall):
    bands, rows = JaccardJoin(threshold=threshold, recall=recall).banding()
    assert bands * rows <= JaccardJoin.max_hashes
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(block_texts=4)],
    ids=["default", "split buckets"],
)
def test_classes_and_link_counts_match_brute_force(spark, join):
    texts = make_near_duplicate_texts()
    assert_classes_match(
        corpora.collect_by_id(join.classes(corpora.documents(spark, texts.items()))),
        texts,
    )


def test_each_pair_of_distinct_texts_is_reported_once(spark):
    texts = make_near_duplicate_texts()
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(texts.items())}
    expected = brute_force.similar_pairs(
        {doc_id: text for text, doc_id in first_id_by_text.items()}
    )
    actual = (
        JaccardJoin(block_texts=7)
        .pairs(corpora.documents(spark, texts.items()))
        .collect()
    )
    assert sorted(actual) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    assert 0.8 in expected.values()


def test_texts_sharing_a_pivot_are_linked_only_if_similar(spark):
    """Variants of a template have one to six edits. The most heavily edited ones are too dissimilar to be linked."""
    rng = random.Random(3)
    template = corpora.words(5, 200)
    texts = {0: " ".join(template)}
    for doc_id in range(1, 73):
        edit_positions = set(rng.sample(range(200), doc_id % 6 + 1))
        texts[doc_id] = " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(template)
        )
    texts |= {100: texts[6], 101: texts[6], 102: texts[3]}
    join = JaccardJoin(block_texts=6)
    documents = corpora.documents(spark, texts.items())

    actual = corpora.collect_by_id(join.classes(documents))
    assert_classes_match(actual, texts)
    class_ids = {row["class_id"] for row in actual.values()}
    assert set(corpora.collect_by_id(join.keep_one(documents))) == class_ids != {0}


@pytest.fixture
def large_joins(spark, many_partitions):
    """Simulate large joins by disabling auto-broadcast and lowering the AQE skew threshold to 1 KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_large_exact_and_near_duplicate_groups_use_skew_joins(spark, large_joins):
    template = corpora.random_text(1, 60)
    duplicate_text = corpora.random_text(2, 20)
    texts = [f"{template} edit{n}" for n in range(400)] + [duplicate_text] * 4000
    classes_df = JaccardJoin().classes(corpora.make_documents_from_texts(spark, texts))
    assert Counter((row.class_id, row.n_links) for row in classes_df.collect()) == {
        (0, 399): 400,
        (400, 3999): 4000,
    }

    plan = classes_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan)) >= {
        "component",
        "digest",
    }


def test_keeps_one_row_per_class(spark):
    text, second_text, third_text = (
        corpora.random_text(seed, 100) for seed in range(3)
    )
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (5, second_text),
        (None, third_text),
        (1, None),
        (2, " "),
    ]
    deduplicated = (
        JaccardJoin()
        .keep_one(corpora.documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(deduplicated) == Counter(
        [(5, text), (5, second_text), (None, third_text), (1, None)]
    )


def test_job_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in corpora.read_sample_rows()}
    assert_classes_match(
        corpora.collect_by_id(
            jobs.join_near_duplicates(spark, corpora.sample_data_dir())
        ),
        texts,
    )
