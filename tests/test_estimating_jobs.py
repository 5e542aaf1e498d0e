"""Tests that check silhouette scores and nearest neighbors against brute force, and sketches against error bounds."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from outskirts.models.centers import Centers
from outskirts.operators import cluster_profiles
from outskirts.operators.assignment import Clustering
from outskirts.operators.encoding import FeatureSpace
from outskirts.operators.recipes import SWEEP_KS
from outskirts.plans import clusters, detection
from outskirts.schema import NUMERICS
from tests import brute_force as brute
from tests.comparing import run_sql


def assert_within_rank_error(values, estimate, quantile, relative_error):
    epsilon = abs(estimate) * 1e-14
    n_below = (values < estimate - epsilon).sum()
    n_at_most = (values <= estimate + epsilon).sum()
    rank_tolerance = relative_error * len(values) + 1
    assert (
        n_below < n_at_most
        and n_below + 1 - rank_tolerance
        <= quantile * len(values)
        <= n_at_most + rank_tolerance
    )


def test_silhouette_matches_brute_force(spark, data_dir):
    result = clusters.silhouette_by_k(spark, data_dir).toPandas().set_index("k")
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    clusterings = {
        k: brute.assign_nearest_center(vectors, encoder.supplied_centers(data_dir, k))[
            0
        ]
        for k in SWEEP_KS
    }
    clusterings = {
        k: np.unique(ids, return_inverse=True, return_counts=True)[1:]
        for k, ids in clusterings.items()
    }
    silhouette_sums = dict.fromkeys(SWEEP_KS, 0.0)
    for i, vector in enumerate(vectors):
        sq_dist = brute.distances(vectors, vector) ** 2
        for k, (assignments, sizes) in clusterings.items():
            sums = np.bincount(assignments, sq_dist)
            cluster = assignments[i]
            if sizes[cluster] > 1:
                intra_dist = sums[cluster] / (sizes[cluster] - 1)
                inter_dist = np.delete(sums / sizes, cluster).min()
                silhouette_sums[k] += (inter_dist - intra_dist) / max(
                    intra_dist, inter_dist
                )
    for k, (_, sizes) in clusterings.items():
        assert_allclose(
            result.loc[k], [len(sizes), silhouette_sums[k] / len(vectors)], rtol=1e-9
        )


def test_distance_quantiles_are_within_error_bounds(spark, data_dir):
    result = clusters.approx_distance_quantiles(spark, data_dir).toPandas()
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    for k in SWEEP_KS:
        assignments, dist = brute.assign_nearest_center(
            vectors, encoder.supplied_centers(data_dir, k)
        )
        estimates = result[result.k == k]
        assert len(estimates) == 4 * len(set(assignments))
        for row in estimates.itertuples():
            assert row.n_rows == (assignments == row.cluster_no).sum()
            assert_within_rank_error(
                dist[assignments == row.cluster_no],
                row.dist,
                row.per_mille / 1000,
                0.0005,
            )


def test_feature_quantiles_are_within_error_bounds(spark, data_dir):
    result = clusters.approx_feature_quantiles(spark, data_dir).toPandas()
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    assignments, _ = brute.assign_nearest_center(
        vectors, encoder.supplied_centers(data_dir, 20)
    )
    assert len(result) == len(NUMERICS) * len(set(assignments))
    for row in result.itertuples():
        values = vectors[assignments == row.cluster_no, NUMERICS.index(row.feature)]
        assert row.n_rows == len(values) and row.p05 <= row.p50 <= row.p95
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_within_rank_error(values, estimate, quantile, 0.005)


def test_distinct_vector_counts_are_within_error_bounds(spark, data_dir):
    result = clusters.approx_distinct_vectors(spark, data_dir).toPandas()
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    assignments, _ = brute.assign_nearest_center(
        vectors, encoder.supplied_centers(data_dir, 20)
    )
    assert sorted(result.cluster_no) == list(range(20))
    for row in result.itertuples():
        members = vectors[assignments == row.cluster_no]
        assert row.n_rows == len(members) >= row.n_distinct
        assert row.n_distinct == pytest.approx(len(set(map(tuple, members))), rel=0.02)


def test_sketches_stay_within_error_bounds_in_estimation_mode(spark):
    df = spark.range(0, 450_000, 1, 8).selectExpr(
        "exp(if(id % 3 = 0, 7, id * 7919 % 450001) / 4e4) AS x"
    )
    values = df.toArrow()["x"].to_numpy()
    clustering = Clustering(FeatureSpace(["x"]), {1: Centers([[0.0]])})
    for row in cluster_profiles.distance_quantiles(
        clustering.assign(df), (500, 900, 990, 999)
    ).collect():
        assert_within_rank_error(values, row.dist, row.per_mille / 1000, 0.0005)
    [row] = cluster_profiles.feature_quantiles(clustering.assign(df), ["x"]).collect()
    for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
        assert_within_rank_error(values, estimate, quantile, 0.005)
    [row] = cluster_profiles.distinct_vectors(clustering, df).collect()
    assert (
        row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.02)
        and row.n_distinct > 290_000
    )


def test_anomaly_neighbors_match_brute_force(spark, data_dir):
    result = (
        detection.anomaly_neighbors(spark, data_dir).toPandas().sort_values("place")
    )
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    train, test = (
        brute.table(data_dir, f"{name}_connections").set_index("record_id")
        for name in ("train", "test")
    )
    assert set(result.record_id) == set(
        run_sql(detection.DETECT_ANOMALIES_SQL, data_dir)["record_id"].to_pylist()
    )
    for record_id, neighbors in result.groupby("record_id"):
        [anomaly], neighbor_rows = (
            encoder.vectors(test.loc[[record_id]]),
            train.loc[neighbors.neighbor_id],
        )
        assert neighbors.place.tolist() == [1, 2, 3] and neighbors.neighbor_id.is_unique
        assert_allclose(
            neighbors.neighbor_dist,
            np.sort(brute.distances(vectors, anomaly))[:3],
            rtol=1e-12,
        )
        assert_allclose(
            neighbors.neighbor_dist,
            brute.distances(encoder.vectors(neighbor_rows), anomaly),
            rtol=1e-12,
        )
        assert neighbors.neighbor_label.tolist() == neighbor_rows.label.tolist()


def test_neighbor_distances_are_within_approximation_factor(spark, data_dir):
    result = detection.approx_neighbor_distance(spark, data_dir).toPandas()
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=True)
    train, test = (
        brute.table(data_dir, f"{name}_connections").set_index("record_id")
        for name in ("train", "test")
    )
    assert sorted(result.record_id) == sorted(encoder.usable(test).index)
    queries = encoder.vectors(test.loc[result.record_id])
    assert_allclose(
        result.dist,
        brute.distances(queries, encoder.vectors(train.loc[result.neighbor_id])),
        1e-8,
        1e-12,
    )
    min_dist = np.array([brute.distances(vectors, query).min() for query in queries])
    assert (result.dist <= 1.5 * min_dist + 1e-9).all()
