"""Tests that tuning jobs match reference implementations and apply their model selection criteria."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from outskirts.operators.recipes import SWEEP_KS
from outskirts.plans import tuning
from outskirts.sources.model_files import load_detector
from tests import brute_force as brute
from tests.results import (
    collect_sorted_clusters,
    extract_centers,
    load_json_lines,
    extract_mixture_params,
)


def test_refined_centers_match_reference_kmeans(spark, data_dir, folder):
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    centers = encoder.supplied_centers(data_dir, 20)
    n_iterations = 0
    max_shift = math.inf
    while n_iterations < 20 and max_shift > 1e-4:
        new_centers = brute.recompute_centers(
            vectors, brute.assign_nearest_center(vectors, centers)[0], centers
        )
        centers, n_iterations, max_shift = (
            new_centers,
            n_iterations + 1,
            brute.distances(new_centers, centers).max(),
        )

    result = collect_sorted_clusters(
        tuning.refine_centers(spark, data_dir, folder.path)
    )
    assert_allclose(extract_centers(result), centers, rtol=1e-9, atol=1e-12)
    assert_array_equal(
        result.n_rows,
        np.bincount(brute.assign_nearest_center(vectors, centers)[0], minlength=20),
    )
    assert set(result.n_rounds) == {n_iterations}
    assert_array_equal(
        load_detector(folder / "detector.json").clustering.models[20].centers,
        extract_centers(result),
    )


def test_convergence_trace_matches_reference_kmeans(spark, data_dir):
    result = (
        tuning.refine_all_k(spark, data_dir).toPandas().set_index(["k", "round_no"])
    )
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    assert len(result) == 20 * len(SWEEP_KS)
    for k in SWEEP_KS:
        centers = None
        new_centers = encoder.supplied_centers(data_dir, k)
        for iteration in range(1, 21):
            if not np.array_equal(centers, new_centers):
                centers = new_centers
                cluster_ids, distances = brute.assign_nearest_center(vectors, centers)
                new_centers = brute.recompute_centers(vectors, cluster_ids, centers)
            expected = [
                (distances**2).sum(),
                brute.aggregate_by_cluster(cluster_ids, distances, k, np.mean).sum()
                / k,
                len(set(cluster_ids)),
            ]
            assert_allclose(result.loc[k, iteration], expected, rtol=1e-9)


def test_refined_gmm_matches_reference_em(spark, data_dir, folder):
    encoder, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=True)
    initial_centers = encoder.supplied_centers(data_dir, 20)
    component_ids = np.sort(np.unique(initial_centers, axis=0, return_index=True)[1])
    mixture_params = (
        np.full(len(component_ids), 1 / len(component_ids)),
        initial_centers[component_ids],
        [np.eye(38)] * len(component_ids),
    )
    for _ in range(10):
        retained_components, mixture_params = brute.em_step(vectors, *mixture_params)
        component_ids = component_ids[retained_components]

    result = collect_sorted_clusters(
        tuning.refine_mixture(spark, data_dir, folder.path)
    )
    weights, means, covariances = mixture_params
    assert_array_equal(result.cluster_no, component_ids)
    assert_allclose(result.weight, weights, rtol=1e-8)
    assert_allclose(result.center_norm, np.linalg.norm(means, axis=1), rtol=1e-8)
    assert_allclose(
        result.spread, [np.trace(covariance) for covariance in covariances], rtol=1e-8
    )
    assignments = brute.log_densities(vectors, *mixture_params).argmax(axis=0)
    assert_array_equal(
        result.n_rows, np.bincount(assignments, minlength=len(component_ids))
    )
    assert_allclose(
        load_detector(folder / "detector.json").clustering.models[20].covariances,
        covariances,
        1e-6,
        1e-7,
    )


def test_select_k_saves_smallest_k_within_tolerance_of_best_test_distance(
    spark, data_dir, folder
):
    result = tuning.select_k(spark, data_dir, folder.path).toPandas().sort_values("k")
    _, vectors, test_vectors = brute.encode_train_test(
        data_dir, one_hot=True, scaled=True
    )
    assert tuple(result.k) == SWEEP_KS
    for run in result.itertuples():
        cluster_ids, distances = brute.assign_nearest_center(
            vectors, np.stack(run.centers)
        )
        brute.assert_converged(vectors, np.stack(run.centers), 0.9, cluster_ids)
        assert run.train_mean_dist == pytest.approx(distances.mean())
        assert run.test_mean_dist == pytest.approx(
            brute.assign_nearest_center(test_vectors, np.stack(run.centers))[1].mean()
        )
    expected_k = result.k[
        result.test_mean_dist <= 1.05 * result.test_mean_dist.min()
    ].min()
    assert (
        result.k[result.chosen].tolist()
        == [expected_k]
        == list(load_detector(folder / "detector.json").thresholds)
    )


def test_random_start_with_lowest_sum_of_squares_is_marked_best(spark, data_dir):
    result = (
        tuning.kmeans_random_starts(spark, data_dir)
        .toPandas()
        .set_index("start_seed")
        .sort_index()
    )
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    for run in result.itertuples():
        cluster_ids, distances = brute.assign_nearest_center(
            vectors, np.stack(run.centers)
        )
        brute.assert_converged(vectors, np.stack(run.centers), 0.9, cluster_ids)
        assert run.sum_sq_dist == pytest.approx((distances**2).sum())
        assert run.score == pytest.approx(
            brute.aggregate_by_cluster(cluster_ids, distances, 20, np.mean).sum() / 20
        )
    assert (
        result.index.tolist() == [1, 2, 3, 4, 5] and result.sum_sq_dist.nunique() == 5
    )
    assert result.index[result.is_best].tolist() == [result.sum_sq_dist.idxmin()]


def test_bisecting_tree_node_stats_match_reference_traversal(spark, data_dir):
    nodes = (
        tuning.bisecting_tree(spark, data_dir)
        .toPandas()
        .set_index("node_no")
        .sort_index()
    )
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    assert_allclose(nodes.center[1], vectors.mean(axis=0), rtol=1e-9, atol=1e-12)
    assignments = np.ones(len(vectors), int)
    for node_id, node in nodes.iterrows():
        node_vectors = vectors[assignments == node_id]
        assert node.n_rows == len(node_vectors) > 0
        assert node.sum_sq_dist == pytest.approx(
            ((node_vectors - node.center) ** 2).sum(), rel=1e-12, abs=1e-9
        )
        assert node.is_leaf == (2 * node_id not in nodes.index)
        if not node.is_leaf:
            assignments[assignments == node_id] = (
                2 * node_id
                + brute.assign_nearest_center(
                    node_vectors, nodes.center[[2 * node_id, 2 * node_id + 1]]
                )[0]
            )
    leaves = nodes[nodes.is_leaf]
    assert len(leaves) == 20
    brute.assert_converged(
        vectors,
        np.stack(leaves.center),
        0.9,
        np.searchsorted(leaves.index, assignments),
    )


def test_gmm_fitted_on_sample_scores_all_records(spark, data_dir):
    result = collect_sorted_clusters(tuning.gmm_sample_fit(spark, data_dir))
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    assert (
        abs(result.n_sampled[0] - 0.01 * len(vectors))
        <= 5 * math.sqrt(0.01 * len(vectors)) + 3
    )
    assert result.weight.sum() == pytest.approx(1) and (result.n_rows > 0).sum() >= 2
    cluster_ids = brute.log_densities(vectors, *extract_mixture_params(result)).argmax(
        axis=0
    )
    distances = brute.distances(vectors, extract_centers(result)[cluster_ids])
    mean_distances = brute.aggregate_by_cluster(
        cluster_ids, distances, len(result), np.mean
    )
    assert_array_equal(result.n_rows, np.bincount(cluster_ids, minlength=len(result)))
    assert_allclose(result.mean_dist, mean_distances, rtol=1e-9, atol=1e-9)
    assert_allclose(result.score, mean_distances.sum() / 20)


def test_records_below_density_cutoff_are_written_as_anomalies(
    spark, data_dir, tmp_path
):
    result = collect_sorted_clusters(
        tuning.gmm_density_anomalies(spark, data_dir, str(tmp_path))
    )
    _, vectors, test_vectors = brute.encode_train_test(
        data_dir, one_hot=False, scaled=True
    )
    train_log_densities = np.logaddexp.reduce(
        brute.log_densities(vectors, *extract_mixture_params(result)), axis=0
    )
    baseline_log_densities = brute.log_densities(
        vectors, [1], [vectors.mean(axis=0)], [np.cov(vectors.T) + 0.01 * np.eye(38)]
    )
    cutoff = np.sort(train_log_densities)[
        math.ceil(len(train_log_densities) / 1000) - 1
    ]
    assert (
        result.weight.sum() == pytest.approx(1)
        and train_log_densities.mean() > baseline_log_densities.mean()
    )
    assert_allclose(result.cutoff, cutoff, rtol=1e-9)

    joint_log_densities = brute.log_densities(
        test_vectors, *extract_mixture_params(result)
    )
    assignments = joint_log_densities.argmax(axis=0)
    is_anomaly = np.logaddexp.reduce(joint_log_densities, axis=0) < cutoff - 1e-9
    assert_array_equal(result.n_test, np.bincount(assignments, minlength=len(result)))
    assert_array_equal(
        result.n_anomalies, np.bincount(assignments[is_anomaly], minlength=len(result))
    )
    anomalies = load_json_lines(tmp_path, "anomalies")
    assert len(anomalies) == is_anomaly.sum()
    for record in anomalies:
        assert (
            record["log_density"] < cutoff
            and 0 < record["probability"] <= 1
            and "label" not in record
        )
