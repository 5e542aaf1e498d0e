"""Tests that apportionment matches sequential Sainte-Lague allocation and that mixes meet per-source targets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outskirts.llm import jobs
from outskirts.llm.mixing import CorpusMixer, apportion
from outskirts.runtime import create_local_df
from tests.llm import brute_force, corpora


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    sources = (
        ["big"] * 150
        + ["Small"] * 3
        + ["é"] * 40
        + ["😀"] * 30
        + ["\uffff"] * 20
        + [None] * 25
        + [""] * 30
    )
    rows = [
        (n, corpora.random_text(n, rng.randint(0, 60)), source)
        for n, source in enumerate(sources)
    ]
    return corpora.documents(
        spark, [*rows, (900, None, "no words"), (901, " ", "no words")]
    )


def totals(rows, column):
    total_by_source = Counter()
    for row in rows:
        total_by_source[row["source"]] += row[column]
    return total_by_source


def cycled_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source or ""))
    return {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}


def test_apportion_matches_sainte_lague_reference(spark):
    rng = random.Random(5)
    cases = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([0, 9], 2),
        ([3, 1], 0),
        ([1], 50),
        ([3, 1], 2),
    ]
    cases += [
        (rng.choices([0, 0, 1, 3, 900, *range(5, 99, 17)], k=n % 20 + 1), n * 3)
        for n in range(80)
    ]
    rows = [
        (n, item_id, weight, total)
        for n, (weights, total) in enumerate(cases)
        for item_id, weight in enumerate(weights)
    ]
    weights_df = create_local_df(
        spark, rows, "contest int, party int, votes long, total long"
    )
    actual = (
        apportion(weights_df, ["contest"], "party", "votes", F.col("total"))
        .sort("contest", "party")
        .collect()
    )
    assert [row.seats for row in actual] == [
        count for case in cases for count in brute_force.sainte_lague(*case)
    ]
    assert [row.seats for row in actual[:3]] == [3, 2, 2]


@pytest.mark.parametrize(
    "mixer",
    [
        CorpusMixer(
            (3, 1, 2), budget=1.5, max_epochs=2, block_words=4, shard_documents=40
        ),
        CorpusMixer(
            (3, 1, 2),
            budget=1.5,
            max_epochs=2,
            block_words=2,
            shard_documents=20,
            district_shards=3,
        ),
        CorpusMixer({"big": 1, None: 5, "é": 0.5}, budget=0.4, block_words=4),
        CorpusMixer((3, 1, 2), budget=9.0, max_epochs=3, block_words=4),
    ],
    ids=["in turn, sharded", "several districts", "by name", "more than there is"],
)
def test_plan_meets_source_targets(corpus, mixer):
    rows = corpora.collect_by_id(mixer.plan(corpus)).values()
    sizes = totals(rows, "size")
    allocated = totals(rows, "taken")
    weights = (
        Counter(mixer.weights)
        if isinstance(mixer.weights, dict)
        else cycled_weights(sizes)
    )
    targets = brute_force.allocate_budget(
        sizes, weights, mixer.budget, mixer.max_epochs
    )
    for row in rows:
        assert row["size"] == len(brute_force.words(row["text"]))
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= mixer.max_epochs * row["size"]
        assert abs(row["copies"] * row["size"] - row["taken"]) <= row["size"] / 2
    assert all(
        abs(allocated[source] - target) <= 2 * mixer.block_words
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    "setting", ["max_epochs", "block_words", "shard_documents", "district_shards"]
)
def test_rejects_settings_below_one(setting):
    with pytest.raises(ValueError, match="at least 1"):
        CorpusMixer((1,), **{setting: 0})


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def count_copies(df, seed):
        return Counter(
            row.doc_id
            for row in CorpusMixer((1,), 0.9, 2, shard_documents=40, seed=seed)
            .mix(df)
            .collect()
        )

    plan_df = (
        CorpusMixer((1,), 0.9, 2, shard_documents=40)
        .plan(corpus)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    assert (
        dict(plan_df.collect())
        == count_copies(corpus.repartition(7, "text"), 1)
        != count_copies(corpus, 2)
    )


def test_job_mixes_all_documents(spark):
    actual = corpora.collect_by_id(jobs.mix_sources(spark, corpora.sample_data_dir()))
    rows = [row | actual[row["doc_id"]] for row in corpora.read_sample_rows()]
    sizes = totals(rows, "size")
    allocated = totals(rows, "taken")
    targets = brute_force.allocate_budget(sizes, cycled_weights(sizes), 1.5, 2)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert dict(allocated) == pytest.approx(targets, abs=jobs.MIXER.block_words)
