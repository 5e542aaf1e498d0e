"""Tests that passes over large datasets skip unnecessary work and still return exact results."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from outskirts.models.centers import Centers, assign_all
from outskirts.models.mixture import Mixture, MixtureStack, compute_posteriors
from outskirts.models.tiles import TIGHT_TILE_ROWS, VectorLayout, Tile
from outskirts.models.tree import CenterTree
from outskirts.operators import blocks
from outskirts.operators.assignment import Clustering
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.encoding import FeatureSpace
from outskirts.operators.scoring import cluster_statistics
from outskirts.plans import live, training, tuning
from outskirts.schema import FEATURES
from outskirts.sources.tables import Tables
from tests import brute_force as brute


def test_distant_components_are_evaluated_only_when_needed():
    centers = np.arange(40)[:, None] * np.array([30.0, 0.0])
    mixtures = [Mixture.around(centers), Mixture.around(centers[::2])]
    near_origin = np.random.default_rng(0).normal(size=(200, 2))
    # The second component has little variance across its diagonal, so the outlier goes to the distant but wide first one.
    correlated = Mixture(
        [0.5, 0.5],
        [[40.0, 0.0], [0.0, 0.0]],
        [np.eye(2), [[1, 0.9999], [0.9999, 1]]],
        [0, 1],
    )
    for models, vectors, expected_ids in (
        (mixtures, near_origin, [[0], [40]]),
        ([correlated], np.array([[0, 0], [1, -1.0]]), [[0, 1]]),
    ):
        [(*_, actual)] = MixtureStack(models).log_densities(Tile.of(vectors))
        assert [component_ids.tolist() for component_ids, _ in actual] == expected_ids
        for mixture, (_, densities) in zip(models, actual, strict=True):
            component, _, log_density = mixture.density(Tile.of(vectors))
            assert_allclose(compute_posteriors(densities)[2], log_density)
            assert_array_equal(mixture.assign(Tile.of(vectors))[0], component)


@pytest.mark.parametrize("n_rows", [1, 2, 256, 257, 2000])
def test_tile_serialization_is_compact_and_lossless(n_rows):
    rng = np.random.default_rng(n_rows)
    rates = rng.integers(0, 11, (n_rows, 30)) / 10
    zeros = rng.choice([0.0, -0.0], n_rows)
    values = np.column_stack(
        [
            rates,
            zeros,
            np.full(n_rows, 7.0),
            np.arange(n_rows) % 256,
            rng.normal(size=n_rows),
        ]
    )
    tile = Tile.of(values, rng.integers(1, 4, n_rows).astype(float))
    for restored, original in zip(Tile.from_row(tile.to_row(), 0), tile, strict=True):
        assert restored.tobytes() == original.tobytes()
    assert tile.to_row().nbytes < 2000 + values.nbytes / 4


def test_thresholds_are_exact_with_few_full_distance_computations(spark):
    class RowLimitedCenters(Centers):
        def assign(self, tile):
            if len(tile.values) > 200:
                raise RuntimeError("a whole tile was measured slot by slot")
            return super().assign(tile)

    df = spark.range(0, 6000, 1, 2).selectExpr("sin(id) * 9 AS x", "cos(id * 3) AS y")
    feature_space = FeatureSpace(["x", "y"])
    centers = [[-5.0, 0.1], [0.3, 0.0], [6.0, -0.2]]
    actual = (
        cluster_statistics(
            Clustering(feature_space, {3: RowLimitedCenters(centers)}), df
        )
        .toPandas()
        .sort_values("cluster_no")
    )
    expected = (
        Clustering(feature_space, {3: Centers(centers)})
        .assign(df)
        .toPandas()
        .groupby("cluster_no")
        .dist
    )
    assert_array_equal(actual[["n_rows", "threshold"]], expected.agg(["size", "max"]))
    assert_allclose(actual.mean_dist, expected.mean(), rtol=1e-12)


def test_tree_traversal_skips_nodes_without_rows():
    levels = [(np.arange(2**depth) + 0.5) * 2 ** (8 - depth) for depth in range(9)]
    tree = CenterTree(np.concatenate(levels)[:, None], range(255))
    tile = Tile.of(np.array([[10.2], [11.0], [11.7]]))
    assert len(dict(tree._descend(tile))) == 10
    assert_array_equal(
        tree.assign(tile), brute.assign_nearest_center(tile.values, tree.centers)
    )


@pytest.mark.parametrize("offset", [0.0, 2.0**31, -1e12])
@pytest.mark.parametrize("stretch", [1.0, 1e8])
def test_assign_all_matches_single_model_tie_breaking_and_distances(offset, stretch):
    rng = np.random.default_rng(1)
    shift = np.array([offset, 0, 0, 0])
    vectors = rng.integers(-3, 4, (600, 4)) * [stretch, 0, 1, 1]
    center_sets = [
        rng.integers(-3, 4, (k, 4)) * [stretch, 1, 1, 1] for k in (1, 7, 300)
    ]
    actual = assign_all(
        Tile.of(vectors + shift).compact(),
        [Centers(centers + shift) for centers in center_sets],
    )
    for centers, (cluster, dist) in zip(center_sets, actual, strict=True):
        expected = Centers(centers).assign(Tile.of(vectors))
        assert_array_equal(cluster, expected[0])
        assert_allclose(dist, expected[1], rtol=1e-12)


def test_task_count_scales_with_cache_size(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TASK_BYTES", 16_000, raising=False)
    base_task_count = blocks.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    task_counts = []
    for rows_per_split in (10, 2000):
        df = spark.range(
            0, 2 * base_task_count * rows_per_split, 1, 2 * base_task_count
        ).selectExpr("sqrt(id) AS x")
        with VectorBlocks.cached(df, FeatureSpace(["x"])) as vectors:
            task_counts.append(vectors.map(iter, "unused int").rdd.getNumPartitions())
            assert vectors.cluster_totals([Centers([[0.0]])])[0].counts.tolist() == [
                df.count()
            ]
    assert task_counts == [base_task_count, 2 * base_task_count]


def test_extreme_values_are_isolated_in_one_tile():
    rng = np.random.default_rng(2)
    packed = rng.uniform(1, 100, (20_000, 3))
    packed[::100, 1] *= 1e7
    tiles = list(
        VectorLayout(np.ones(3)).tight_tiles(np.vstack([packed, packed[:500]]))
    )
    assert sum(tile.values.max() > 100 for tile in tiles) == 1
    assert (
        sum(len(tile.values) for tile in tiles) == 20_000
        and sum(tile.weights.sum() for tile in tiles) == 20_500
    )


def test_task_count_is_a_multiple_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 5000, 1, cores + 1).selectExpr("double(id) AS x")
    with VectorBlocks.cached(df, FeatureSpace(["x"])) as vectors:
        assert vectors.map(iter, "unused int").rdd.getNumPartitions() % cores == 0
        assert vectors.cluster_totals([Centers([[0.0]])])[0].counts.tolist() == [5000]


@pytest.mark.parametrize("n_waves", [2, 5])
def test_task_size_is_bounded_for_large_input_split(spark, monkeypatch, n_waves):
    rows_per_task = 2 * TIGHT_TILE_ROWS
    monkeypatch.setattr(blocks, "TASK_BYTES", 16 * rows_per_task)
    n_rows = n_waves * spark.sparkContext.defaultParallelism * rows_per_task
    df = spark.range(0, n_rows, 1, 1).selectExpr("double(id) AS x", "sqrt(id) AS y")

    def count_bytes_read(tiles):
        yield pa.record_batch({"n_bytes": [sum(tile.values.nbytes for tile in tiles)]})

    with VectorBlocks.cached(df, FeatureSpace(["x", "y"])) as vectors:
        assert (
            max(
                task.n_bytes
                for task in vectors.map(count_bytes_read, "n_bytes long").collect()
            )
            <= blocks.TASK_BYTES
        )
        [totals] = vectors.cluster_totals([Centers([[0.0, 0.0]])])
    assert (totals.counts[0], totals.sums[0, 0]) == (n_rows, sum(range(n_rows)))


@pytest.mark.parametrize(
    "job",
    [
        training.detector_save_reload,
        live.stream_refit_detector,
        tuning.bisecting_tree,
        tuning.kmeans_random_starts,
        training.bisecting_one_hot_scaled,
        training.fitted_model_verdicts,
    ],
)
def test_jobs_use_two_task_waves_when_table_exceeds_one(
    spark, awkward_dir, monkeypatch, job
):
    cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_map = VectorBlocks.map
    table_bytes = 8 * len(FEATURES) * Tables(spark, awkward_dir).train.count()
    monkeypatch.setattr(blocks, "TASK_BYTES", table_bytes // cores - 1)

    def spy_map(vectors, *args):
        partials = original_map(vectors, *args)
        if not task_counts:
            task_counts.append(partials.rdd.getNumPartitions())
        return partials

    monkeypatch.setattr(VectorBlocks, "map", spy_map)
    assert job(spark, awkward_dir).count() > 0
    assert task_counts == [2 * cores]
