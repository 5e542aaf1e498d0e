"""Tests that skew-handling operators return exact results when they split large groups."""

import math
import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import Window
from pyspark.sql import functions as F

from outskirts import runtime
from outskirts.models.kd_tree import knn_search
from outskirts.operators import cells, neighbors
from outskirts.operators.neighbors import nearest_neighbors
from outskirts.operators.ranking import (
    order_statistics,
    per_mille_rank,
    with_running_totals,
)
from outskirts.operators.run_history import find_collapsed_runs
from outskirts.operators.sharding import ShardPlan
from tests import brute_force as brute

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    columns = [
        "if(id % 3 > 0, 0, id % 7) AS key",
        "double(if(id % 2 = 0, 5, id % 401)) AS x",
    ]
    return spark.range(3000).selectExpr("id", *columns)


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum("id").over(window.orderBy(F.desc("x"))), F.sum("id").over(window)
    )
    assert sorted(
        with_running_totals(skewed, ["key"], [F.desc("x")], ["id"]).collect()
    ) == sorted(expected.collect())


def test_order_statistics_match_full_sort(skewed):
    per_milles = (1, 300, 990, 1000)
    actual = order_statistics(
        skewed,
        ["key"],
        "x",
        **{f"p{per_mille}": per_mille_rank(per_mille) for per_mille in per_milles},
    )
    expected = [
        (
            key,
            *(
                sorted(group.x)[-(-len(group) * per_mille // 1000) - 1]
                for per_mille in per_milles
            ),
        )
        for key, group in skewed.toPandas().groupby("key")
    ]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("lookup_rows", [1000, 1])
def test_sharding_bounds_shard_size_and_preserves_rows(
    skewed, monkeypatch, lookup_rows
):
    monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", lookup_rows)
    shard_plan = ShardPlan(skewed, "key", 200)
    sizes = shard_plan.split(skewed, "id").groupBy("key", "shard").count().toPandas()
    assert sizes["count"].sum() == 3000 and sizes["count"].max() < 260
    assert shard_plan.replicate(skewed.select("key").distinct()).count() == len(sizes)


def test_match_counts_are_exact_at_tolerance_boundary(spark):
    boundaries = [
        boundary + ulps * math.ulp(boundary)
        for boundary in (3 - 3e-9, 3.0, 3 + 3e-9)
        for ulps in range(-2, 3)
    ]
    boundaries += [-boundary for boundary in boundaries]
    runs = [
        ("s", "t", 2**power, product / 2**power)
        for power, product in enumerate(boundaries)
    ]
    actual = find_collapsed_runs(
        spark.createDataFrame(
            runs, "series string, technique string, k int, score double"
        )
    )
    expected = {
        a: sum(abs(a - b) <= 1e-9 * max(abs(a), abs(b)) for b in boundaries) - 1
        for a in boundaries
    }
    assert dict(actual.select("score_times_k", "n_matches").collect()) == expected


@pytest.fixture(params=["one cell", "many cells"])
def strategy(request, monkeypatch):
    if request.param == "many cells":
        monkeypatch.setattr(neighbors, "CELL_ROWS", 100)
        limits = {
            "MIN_SAMPLE": 300,
            "SAMPLE_PER_CELL": 8,
            "POINT_SHARD_ROWS": 60,
            "VISITOR_SHARD_ROWS": 40,
        }
        for name, value in limits.items():
            monkeypatch.setattr(cells, name, value)


def make_vectors_df(spark, vectors):
    rows = [(record_id, vector) for record_id, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(
        rows, "record_id bigint, features array<double>"
    ).selectExpr("*", "-record_id AS twin")


@pytest.mark.parametrize(("n", "slack"), [(3, 1.0), (1, 1.5)])
def test_neighbor_join_with_many_duplicates_and_outliers(spark, strategy, n, slack):
    rng = np.random.default_rng(5)
    points = np.vstack(
        [np.round(rng.lognormal(2, 3, size=(2000, 4))), np.ones((1000, 4))]
    )
    queries = np.vstack(
        [
            np.round(rng.lognormal(2, 3, size=(200, 4))),
            np.ones((100, 4)),
            [[2e9, 0, -2e9, 0]],
        ]
    )
    actual = nearest_neighbors(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, points),
        n,
        slack,
        ["twin"],
    ).toPandas()
    assert (
        len(actual) == n * len(queries) and (actual.twin == -actual.neighbor_id).all()
    )
    for record_id, matches in actual.sort_values("place").groupby("record_id"):
        all_distances = brute.distances(points, queries[record_id])
        assert matches.neighbor_id.is_unique
        assert_allclose(matches.dist, all_distances[matches.neighbor_id])
        assert (matches.dist <= slack * np.sort(all_distances)[:n] * (1 + 1e-12)).all()


@pytest.mark.parametrize(("n_queries", "n_points"), [(0, 5), (4, 0), (4, 2)])
def test_neighbor_join_with_too_few_rows(spark, strategy, n_queries, n_points):
    actual = nearest_neighbors(
        make_vectors_df(spark, np.zeros((n_queries, 5))),
        make_vectors_df(spark, np.eye(5)[:n_points]),
        3,
    )
    assert actual.count() == n_queries * n_points


def test_neighbors_are_independent_of_other_queries_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "CELL_ROWS", 600)
    rng = np.random.default_rng(8)
    points, queries = (
        make_vectors_df(spark, np.round(rng.normal(0, 3, size=(n, 6))))
        for n in (3000, 600)
    )
    expected = nearest_neighbors(queries, points, 1, 1.5).where("record_id < 60")
    actual = nearest_neighbors(
        queries.where("record_id < 60"), points.repartition(3), 1, 1.5
    )
    assert sorted(expected.collect()) == sorted(actual.collect())


def test_oversized_cells_are_spatially_subdivided(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_SAMPLE", 16)
    points = make_vectors_df(spark, np.random.default_rng(9).lognormal(size=(3000, 3)))
    sizes = (
        cells.SpatialPartitioning(runtime.checkpoint(points), cell_rows=70)
        .points.groupBy("cell")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 3000 and sizes.max() <= 140


def test_filtering_by_cell_uses_one_python_worker_per_task(spark):
    points = runtime.checkpoint(make_vectors_df(spark, np.eye(3)))
    assigned_df = (
        cells.SpatialPartitioning(points, cell_rows=70)
        .locate(points)
        .where("cell >= 0")
    )
    assert (
        assigned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_knn_search_memory_is_bounded_when_visiting_every_leaf():
    rng = np.random.default_rng(4)
    points, queries = rng.normal(size=(2, 12_000, 16))
    tracemalloc.start()
    try:
        neighbor_indices, _ = knn_search(
            queries, points, np.full(len(queries), np.inf), 1, 1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6
    assert neighbor_indices[:50, 0].tolist() == [
        brute.distances(points, query).argmin() for query in queries[:50]
    ]
