"""Helpers for reading and validating the results and output files of the fitting jobs."""

import json
import re

import numpy as np
from numpy.testing import assert_allclose

from tests import brute_force as brute


def extract_centers(clusters):
    return np.stack(clusters.center.dropna())


def extract_mixture_params(clusters):
    active = clusters[clusters.weight > 0]
    return (
        active.weight.to_numpy(),
        np.stack(active.center),
        [np.stack(matrix) for matrix in active.covariance],
    )


def assert_cluster_stats_match(clusters, vectors, assignments=None, test_vectors=None):
    """Assert that the statistics in a cluster table match a brute-force recomputation."""
    k = len(clusters)
    centers = extract_centers(clusters)
    assert clusters.cluster_no.tolist() == list(range(k))
    assignments = (
        brute.assign_nearest_center(vectors, centers)[0]
        if assignments is None
        else assignments
    )
    dist = brute.distances(vectors, centers[assignments])
    expected = {
        "n_rows": np.bincount(assignments, minlength=k),
        "mean_dist": brute.aggregate_by_cluster(assignments, dist, k, np.mean),
        "sum_sq_dist": brute.aggregate_by_cluster(assignments, dist**2, k, np.sum),
        "threshold": brute.aggregate_by_cluster(assignments, dist, k, np.max),
    }
    expected["score"] = expected["mean_dist"].sum() / k
    if test_vectors is not None:
        test_assignments, test_dist = brute.assign_nearest_center(test_vectors, centers)
        expected["n_test"] = np.bincount(test_assignments, minlength=k)
        is_anomaly = test_dist > expected["threshold"][test_assignments]
        expected["n_anomalies"] = np.bincount(test_assignments[is_anomaly], minlength=k)
    for column in expected.keys() & set(clusters.columns):
        assert_allclose(
            clusters[column], expected[column], rtol=1e-9, atol=1e-7, err_msg=column
        )


def collect_sorted_clusters(clusters_df):
    return clusters_df.toPandas().sort_values("cluster_no", ignore_index=True)


def read_report_scores(report_dir):
    """Validate each report's file name and format, and return the scores keyed by title."""
    scores = {}
    for file in report_dir.glob("results*.txt"):
        title, score, duration = re.fullmatch(
            r"(.*)\nScore=(.*)\nDuration=(.*)\n", file.read_text()
        ).groups()
        assert re.fullmatch(
            rf"results\d{{12}}_{re.escape(title.replace(' ', '_'))}\.txt", file.name
        )
        assert float(duration) > 0
        scores[title] = float(score)
    return scores


def load_json_lines(base_dir, pattern):
    return [
        json.loads(line)
        for file in base_dir.glob(f"{pattern}/part-*")
        for line in file.read_bytes().splitlines()
    ]
