"""Tests for scores, thresholds and anomaly flags against a small hand-computed example."""

import math

import pytest

from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import FeatureSpace
from outskirts.operators.scoring import cluster_statistics, model_scores

SCHEMA = "id int, x double, y double"
CENTERS_SCHEMA = "k int, cluster_no int, center array<double>"
SPACE_2D = FeatureSpace(["x", "y"])


@pytest.fixture
def clustering(spark):
    centers = [(3, 2, [100.0, 100.0]), (3, 0, [0.0, 0.0]), (3, 1, [10.0, 10.0])]
    return Clustering.from_centers(
        spark.createDataFrame(centers, CENTERS_SCHEMA), SPACE_2D
    )


@pytest.fixture
def train(spark):
    points = [
        (1, 3.0, 4.0),
        (2, 0.0, 1.0),
        (3, 0.0, 0.0),
        (4, 10.0, 12.0),
        (5, 16.0, 18.0),
    ]
    return spark.createDataFrame(points, SCHEMA)


def test_score_is_unweighted_mean_with_empty_clusters_as_zero(clustering, train):
    stats_df = cluster_statistics(clustering, train)
    cluster_stats = sorted(
        stats_df.select("cluster_no", "n_rows", "mean_dist", "threshold").collect()
    )
    assert cluster_stats == [(0, 3, 2, 5), (1, 2, 6, 10), (2, 0, 0, 0)]
    assert model_scores(stats_df).collect() == [(3, 8 / 3, 2, 5, 18, 130)]


def test_score_uses_requested_k_when_fit_finds_fewer_centers(clustering, train):
    partial_clustering = Clustering(SPACE_2D, {8: clustering.models[3]})
    assert (
        model_scores(cluster_statistics(partial_clustering, train)).first().score == 1
    )


@pytest.mark.parametrize(
    ("point", "verdict"),
    [
        pytest.param((4.0, 3.0), (0, 5, 5, 0), id="on the threshold"),
        pytest.param(
            (-6.0, -8.0), (0, 10, 5, 1), id="within another cluster's threshold only"
        ),
        pytest.param((15.0, 22.0), (1, 13, 10, 1), id="beyond"),
        pytest.param((100.0, 100.0), (2, 0, 0, 0), id="on an empty cluster's center"),
        pytest.param(
            (100.0, 101.0), (2, 1, 0, 1), id="beside an empty cluster's center"
        ),
        pytest.param((5.0, 5.0), (0, math.sqrt(50), 5, 1), id="tie"),
        pytest.param((None, 5.0), (None,) * 4, id="null"),
        pytest.param((math.nan, 5.0), (None,) * 4, id="not a number"),
    ],
)
def test_flags_anomalies_by_cluster_threshold(spark, clustering, train, point, verdict):
    scored_df = Detector.learn(clustering, train).judge(
        spark.createDataFrame([(0, *point)], SCHEMA), keep_unusable=True
    )
    assert scored_df.select("cluster_no", "dist", "threshold", "anomaly").collect() == [
        verdict
    ]


def test_quantile_thresholds_round_rank_up(clustering, train):
    assert Detector.learn_quantile(clustering, train, 500).thresholds == {3: [1, 2, 0]}


@pytest.mark.parametrize("numbers", [[], [0, 2], [0, 0], [0, 1, 2, 3]])
def test_rejects_centers_with_invalid_cluster_numbers(spark, numbers):
    with pytest.raises(ValueError, match="centers"):
        Clustering.from_centers(
            spark.createDataFrame(
                [(3, n, [0.0, 0.0]) for n in numbers], CENTERS_SCHEMA
            ),
            SPACE_2D,
        )


@pytest.mark.parametrize(
    "center", [[1.0], [1.0, 2.0, 3.0], [1.0, None], [1.0, math.nan], None]
)
def test_rejects_malformed_center_vectors(spark, center):
    with pytest.raises(ValueError, match="2 finite numbers"):
        Clustering.from_centers(
            spark.createDataFrame([(1, 0, center)], CENTERS_SCHEMA), SPACE_2D
        )
