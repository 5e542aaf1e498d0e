"""Single-machine reference implementations of the jobs, written for clarity rather than speed."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd

from outskirts.plans.loading import READ_CONNECTIONS_SQL
from outskirts.schema import CATEGORIES, NUMERICS
from tests.comparing import run_sql


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def load_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    records = run_sql(READ_CONNECTIONS_SQL, data_dir).to_pandas()
    return records[records.data_set == "train"], records[records.data_set == "test"]


class Encoder:
    """Feature encoder fitted on training records, with optional one-hot encoding and scaling."""

    def __init__(self, train: pd.DataFrame, *, one_hot: bool, scaled: bool):
        self.categories = list(CATEGORIES) if one_hot else []
        self.slots = []
        for name in self.categories:
            counts = Counter(self.usable(train)[name])
            self.slots += [
                (name, value)
                for value, _ in sorted(
                    counts.items(), key=lambda item: (-item[1], item[0])
                )
            ]
        self.divisors = 1.0
        if scaled:
            unscaled = self.vectors(train)
            self.divisors = np.where(
                np.ptp(unscaled, axis=0) > 0, unscaled.std(axis=0, ddof=1), np.inf
            )

    def usable(self, records: pd.DataFrame) -> pd.DataFrame:
        is_finite = np.isfinite(records[list(NUMERICS)].to_numpy(float)).all(axis=1)
        return records[is_finite & records[self.categories].notna().all(axis=1)]

    def vectors(self, records: pd.DataFrame) -> np.ndarray:
        records = self.usable(records)
        one_hot_cols = [records[name].to_numpy() == value for name, value in self.slots]
        return (
            np.column_stack([records[list(NUMERICS)].to_numpy(float), *one_hot_cols])
            / self.divisors
        )

    def supplied_centers(self, data_dir: str, k: int) -> np.ndarray:
        centers_df = (
            table(data_dir, "supplied_centers")
            .query("k == @k")
            .sort_values("cluster_no", ignore_index=True)
        )
        return self.vectors(
            centers_df.join(pd.DataFrame(np.stack(centers_df.center), columns=NUMERICS))
        )


def encode_train_test(
    data_dir: str, *, one_hot: bool, scaled: bool
) -> tuple[Encoder, np.ndarray, np.ndarray]:
    train = table(data_dir, "train_connections")
    test = table(data_dir, "test_connections")
    encoder = Encoder(train, one_hot=one_hot, scaled=scaled)
    return encoder, encoder.vectors(train), encoder.vectors(test)


def distances(vectors: np.ndarray, center: np.ndarray) -> np.ndarray:
    diffs = np.ascontiguousarray(vectors - center)
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def assign_nearest_center(
    vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distance_matrix = np.array([distances(vectors, center) for center in centers])
    return distance_matrix.argmin(axis=0), distance_matrix.min(axis=0)


def aggregate_by_cluster(
    labels: np.ndarray, values: np.ndarray, k: int, agg_func
) -> np.ndarray:
    return np.array(
        [
            agg_func(values[labels == label]) if (labels == label).any() else 0
            for label in range(k)
        ]
    )


def recompute_centers(
    vectors: np.ndarray, labels: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    groups = [vectors[labels == label] for label in range(len(centers))]
    return np.array(
        [
            group.mean(axis=0) if len(group) else prev
            for group, prev in zip(groups, centers, strict=True)
        ]
    )


def total_sum_of_squares(vectors: np.ndarray) -> float:
    return float(((vectors - vectors.mean(axis=0)) ** 2).sum())


def assert_converged(
    vectors: np.ndarray,
    centers: np.ndarray,
    ratio: float,
    labels: np.ndarray | None = None,
) -> None:
    """Assert that the cost is at most ``ratio`` of the total sum of squares and another update barely reduces it."""
    labels = assign_nearest_center(vectors, centers)[0] if labels is None else labels
    cost = ((vectors - centers[labels]) ** 2).sum()
    assert cost <= ratio * total_sum_of_squares(vectors) + 1e-9
    assert (
        (vectors - recompute_centers(vectors, labels, centers)[labels]) ** 2
    ).sum() >= 0.98 * cost - 1e-9


def log_densities(vectors: np.ndarray, weights, means, covariances) -> np.ndarray:
    """Return the weighted log density of every vector (columns) under every component (rows)."""
    rows = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        assert eigenvalues.min() > 0
        mahalanobis_sq = (((vectors - mean) @ eigenvectors) ** 2 / eigenvalues).sum(
            axis=1
        )
        rows.append(
            np.log(weight)
            - (mahalanobis_sq + np.log(2 * np.pi * eigenvalues).sum()) / 2
        )
    return np.array(rows)


def em_step(
    vectors: np.ndarray, weights, means, covariances
) -> tuple[np.ndarray, tuple]:
    """Run one EM step and return a mask of active components with their new weights, means and covariances."""
    log_joint = log_densities(vectors, weights, means, covariances)
    posteriors = np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=0))
    active = posteriors.sum(axis=1) >= 1e-6
    ridge = 0.01 * np.eye(vectors.shape[1])
    return active, (
        posteriors[active].sum(axis=1) / len(vectors),
        [
            np.average(vectors, axis=0, weights=posterior)
            for posterior in posteriors[active]
        ],
        [
            np.cov(vectors.T, aweights=posterior, ddof=0) + ridge
            for posterior in posteriors[active]
        ],
    )


def components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(n_nodes)
    for src, dst in edges:
        if labels[src] != labels[dst]:
            labels[labels == max(labels[src], labels[dst])] = min(
                labels[src], labels[dst]
            )
    return labels.tolist()
