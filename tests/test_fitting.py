"""Tests for distributed model fitting: synthetic clusters, degenerate input and large-scale code paths."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector

from outskirts import runtime
from outskirts.models.centers import Centers
from outskirts.operators import blocks, grouped, recipes
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.encoding import FeatureSpace, with_features
from outskirts.operators.grouped import GroupDetectors
from outskirts.operators.kmeans import summarize
from outskirts.operators.recipes import RECIPES, train, train_recipes
from outskirts.sources.model_files import load_detector, save_detector
from outskirts.sources.tables import Tables
from tests import brute_force as brute
from tests.results import (
    assert_cluster_stats_match,
    collect_sorted_clusters,
    extract_centers,
)

SPACE_2D = FeatureSpace(["x", "y"])
COLUMNS = {"numerics": ["x", "y"], "categories": ["kind"]}


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(3)
    labels = rng.choice(4, 1200, p=[0.6, 0.3, 0.08, 0.02])
    x, y = (
        np.array([[0, 0], [100, 0], [0, 100], [100, 100]])[labels]
        + rng.normal(size=(len(labels), 2))
    ).T
    return pd.DataFrame(
        {"x": x, "y": y, "kind": np.where(labels == 0, "a", "b"), "label": labels}
    )


@pytest.mark.parametrize("recipe", RECIPES, ids=lambda recipe: recipe.name)
def test_detector_recovers_blobs_after_save_and_load(spark, blobs, folder, recipe):
    df = spark.createDataFrame(blobs)
    save_detector(
        train(df, recipe, [4], **COLUMNS).detector(), folder / "detector.json"
    )
    detector = load_detector(folder / "detector.json")

    scored = detector.judge(df.repartition(5)).toPandas()
    assert (
        scored.cluster_no.nunique()
        == scored.groupby(["label", "cluster_no"]).ngroups
        == 4
    )
    assert scored.anomaly.sum() == 0
    test_df = spark.createDataFrame(
        [(0.1, 0.1, "a"), (40.0, 40.0, "a")], "x double, y double, kind string"
    )
    assert [row.x for row in detector.anomalies(test_df).collect()] == [40.0]


def test_fits_are_deterministic_and_ignore_labels(spark, blobs):
    first_fits = train_recipes(spark.createDataFrame(blobs), ks=[6], **COLUMNS)
    second_fits = train_recipes(
        spark.createDataFrame(blobs.assign(label=0)), ks=[6], **COLUMNS
    )
    for first, second in zip(first_fits, second_fits, strict=True):
        assert_array_equal(
            first.clustering.models[6].centers, second.clustering.models[6].centers
        )


def test_fit_is_unchanged_after_cache_and_shuffle_output_loss(
    spark, blobs, monkeypatch
):
    df = spark.createDataFrame(blobs)
    baseline = train(df, recipes.KMEANS_ONE_HOT_SCALED, [6], **COLUMNS)
    spark_env = spark.sparkContext._jsc.sc().env()
    original_map = VectorBlocks.map

    def evict_then_map(*args):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_map(*args)

    monkeypatch.setattr(VectorBlocks, "map", evict_then_map)
    recovered = train(df, recipes.KMEANS_ONE_HOT_SCALED, [6], **COLUMNS)
    assert_array_equal(
        recovered.clustering.models[6].centers, baseline.clustering.models[6].centers
    )
    assert recovered.by_k("n_used") == {6: len(blobs)}


@pytest.mark.parametrize("n_different", [0, 1, 3])
def test_fewer_distinct_vectors_than_k_yields_null_centers(spark, n_different):
    df = spark.range(30 * n_different).selectExpr(
        "id DIV 30 * 0.1D AS x", "0.7D AS y", "'a' AS kind"
    )
    for training in train_recipes(df, ks=[1, 5], **COLUMNS):
        clusters = collect_sorted_clusters(training.clusters().where("k = 5"))
        assert clusters.n_rows.tolist() == [30] * n_different + [0] * (5 - n_different)
        assert clusters.center.notna().sum() == n_different
        assert training.scores()[5] == pytest.approx(0, abs=1e-12)
        assert training.detector().anomalies(df).count() == 0


def test_shuffle_merge_matches_direct_collect(spark, blobs, monkeypatch):
    model = Centers([[0, 0], [90, 10], [1e6, 0]])
    with VectorBlocks.cached(spark.createDataFrame(blobs), SPACE_2D) as vectors:
        direct = vectors.cluster_totals([model])[0].matrix, *vectors.draw(
            7, [1, 2], model
        )
        monkeypatch.setattr(blocks, "DIRECT_RESULT_BYTES", 0)
        monkeypatch.setattr(blocks, "FAN_IN", 3)
        shuffled = vectors.cluster_totals([model])[0].matrix, *vectors.draw(
            7, [1, 2], model
        )
    assert_array_equal(direct[0][:, 0], shuffled[0][:, 0])
    for direct_result, shuffled_result in zip(direct, shuffled, strict=True):
        assert_allclose(direct_result, shuffled_result, rtol=1e-12)


def test_initialization_is_partition_invariant_and_task_count_is_capped(spark, blobs):
    init_samples = []
    max_tasks = blocks.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for n_partitions in (1, max_tasks + 9):
        df = runtime.checkpoint(
            spark.createDataFrame(blobs.round()).repartition(n_partitions)
        )
        with VectorBlocks.cached(df, SPACE_2D) as vectors:
            init_samples.append(
                np.vstack([summarize(vectors, 6).records, *vectors.draw(5, [1, 2])])
            )
            assert vectors.map(iter, "unused int").rdd.getNumPartitions() <= max_tasks
    assert_array_equal(*init_samples)


def test_sampling_weights_vectors_by_frequency(spark):
    df = spark.range(400).selectExpr("double(if(id < 300, 0, id)) AS x", "0D AS y")
    with VectorBlocks.cached(df, SPACE_2D) as vectors:
        samples = np.vstack(vectors.draw(1, range(400)))
    assert (samples[:, 0] == 0).mean() == pytest.approx(0.75, abs=0.08)


@pytest.mark.parametrize(
    ("recipe", "estimator"),
    [
        (recipes.KMEANS_SIMPLE, KMeans),
        (recipes.KMEANS_ONE_HOT_SCALED, KMeans),
        (recipes.BISECTING_ONE_HOT_SCALED, BisectingKMeans),
    ],
)
def test_training_cost_is_comparable_to_mllib(spark, data_dir, recipe, estimator):
    df = Tables(spark, data_dir).train
    training = train(df, recipe)
    features_df = with_features(df, training.clustering.space).select(
        array_to_vector("features").alias("features")
    )
    mllib_cost = estimator(k=20, seed=1).fit(features_df).summary.trainingCost
    assert training.statistics.toPandas().sum_sq_dist.sum() <= 1.02 * mllib_cost


@pytest.mark.parametrize("as_on_a_large_cluster", [False, True])
def test_per_group_models_converge_with_skewed_group_sizes(
    spark, blobs, monkeypatch, as_on_a_large_cluster
):
    if as_on_a_large_cluster:
        monkeypatch.setattr(grouped, "FAN_IN", 2)
        monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", 1)
    edge_case_rows = [
        (1.0, 1.0, "alone"),
        (0.0, 0.0, "pair"),
        (0.0, 1e-9, "pair"),
        (1.0, 1.0, None),
    ]
    edge_case_rows += [(0.1, 0.7, "equal")] * 50
    records = pd.concat(
        [
            blobs.drop(columns="label"),
            pd.DataFrame(edge_case_rows, columns=["x", "y", "kind"]),
        ]
    )
    df = spark.createDataFrame(records.sample(frac=1, random_state=0))
    detectors = GroupDetectors.fit(df, SPACE_2D, "kind", 3)

    result = collect_sorted_clusters(detectors.clusters())
    assert result.kind.value_counts().to_dict() == {
        "a": 3,
        "b": 3,
        "equal": 1,
        "alone": 1,
        "pair": 2,
    }
    for kind, clusters in result.groupby("kind"):
        vectors = records[records.kind == kind][["x", "y"]].to_numpy()
        brute.assert_converged(vectors, extract_centers(clusters), 1)
        assert_cluster_stats_match(clusters, vectors)
    assert detectors.judge(df).groupBy("anomaly").count().collect() == [
        (0, len(records) - 1)
    ]
