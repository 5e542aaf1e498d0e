"""Tests against hand-computed results on small datasets, each with a tie and an empty group.

Center n has duration 100 * n and 0 for every other numeric feature, so most clusters are empty. The exception
is k = 30, whose centers are 1000 apart.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from outskirts.operators.recipes import SWEEP_KS
from outskirts.plans import clusters, detection, features, history, live
from tests import made_up

NORMAL, FLOOD, SCAN = "normal.", "flood.", "scan."
# (duration, label). Cluster 0 has distances 10, 10 and 20, and cluster 1 has 0 and 30.
TRAIN = [
    (10, NORMAL),
    (10, NORMAL),
    (20, FLOOD),
    (100, SCAN),
    (130, FLOOD),
    (None, FLOOD),
]
# Record 3 is equidistant from centers 0 and 1. Record 5 falls in a cluster with no training records.
TEST = [
    (10, NORMAL),
    (20, NORMAL),
    (20, FLOOD),
    (50, FLOOD),
    (101, SCAN),
    (205, NORMAL),
    (40, None),
    (None, SCAN),
]
MIDNIGHT = datetime(2025, 3, 3)
# (record_id, sensor_id, minutes after MIDNIGHT, delay in minutes, duration). Record 1 is duplicated.
FEED = [
    (0, 7, 0, 60, 20),
    (1, 7, 59, 61, 21),
    (1, 7, 59, 61, 21),
    (2, None, 360, 0, 100),
    (3, 7, 7 * 1440, 0, 21),
    (4, 7, 8 * 1440, 0, 101),
    (5, 7, 0, 0, None),
]
# (series, technique, k, score, seconds)
RUNS = [
    *(("s", "a", *run) for run in [(10, 9, 30), (20, 4, 50), (30, 2, 70), (40, 3, 90)]),
    *(("s", "line", *run) for run in [(10, 1, 5), (20, 1, 5), (30, 1, 20)]),
    ("s", "lone", 10, 5, 2),
    ("t", "lone", 10, 6, 4),
]


def make_feed_record(record_id, sensor_id, offset_minutes, delay_minutes, duration):
    captured_at = MIDNIGHT + timedelta(minutes=offset_minutes)
    timestamps = {
        "captured_at": captured_at,
        "received_at": captured_at + timedelta(minutes=delay_minutes),
    }
    return made_up.make_record(
        record_id, duration=duration, sensor_id=sensor_id, **timestamps
    )


def center(k, cluster_no):
    return made_up.make_record(
        k=k,
        cluster_no=cluster_no,
        center=[cluster_no * (1000.0 if k == 30 else 100.0)] + [0.0] * 37,
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    train, test = (
        [
            made_up.make_record(i, duration=duration, label=label)
            for i, (duration, label) in enumerate(rows)
        ]
        for rows in (TRAIN, TEST)
    )
    test[6] |= {"src_bytes": 20, "land": 20, "hot": 20}
    tables = {
        "train_connections": train,
        "test_connections": test,
        "connection_feed": [make_feed_record(*row) for row in FEED],
        "supplied_centers": [
            center(k, cluster_no) for k in SWEEP_KS for cluster_no in range(k)
        ],
        "label_families": [
            {"label": NORMAL, "family": "normal"},
            {"label": FLOOD, "family": "flood"},
        ],
        "run_reports": [
            made_up.make_report(series, f"{name} ({k})", score, seconds=secs)
            for series, name, k, score, secs in RUNS
        ],
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("by-hand"), tables)
    return lambda job, *sort_cols: [
        tuple(row) for row in job(spark, data_dir).sort(*sort_cols).collect()
    ]


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_clustering_agreement(run):
    # For k = 30 all five records share a cluster, so agreement with any other clustering is exactly at chance level.
    assert run(clusters.clustering_agreement, "k_low", "k_high")[:2] == approx_rows(
        (20, 30, 2, 0.0), (20, 40, 2, 1.0)
    )


def test_feature_drift(run):
    drift = {
        feature: stats for feature, *stats in run(features.feature_drift, "feature")
    }
    # 2 of 5 training values and 1 of 7 test values have duration <= 10.
    assert drift["duration"] == [5, 7, pytest.approx(2 / 5 - 1 / 7)]
    assert (drift["hot"], drift["urgent"]) == ([6, 8, 1 / 8], [6, 8, 0])


def test_normal_baseline(run):
    assert run(detection.detect_normal_baseline, "record_id") == approx_rows(
        (1, 0, 20.0, 10.0, True),
        (2, 0, 20.0, 10.0, True),
        (3, 0, 50.0, 10.0, False),
        (4, 1, 1.0, 0.0, True),
        (5, 2, 5.0, 0.0, False),
        (6, 0, math.sqrt(2800), 10.0, False),
    )


def test_explain_anomalies(run):
    assert run(detection.explain_anomalies, "record_id", "place") == approx_rows(
        (3, 1, "duration", 50.0, 0.0, 1.0),
        (5, 1, "duration", 205.0, 200.0, 1.0),
        (6, 1, "duration", 40.0, 0.0, 4 / 7),
        (6, 2, "src_bytes", 20.0, 0.0, 1 / 7),
        (6, 3, "land", 20.0, 0.0, 1 / 7),
    )


def test_rolling_backtest(run):
    # The first day is still in the lookback window seven days later, but not eight days later.
    assert run(detection.rolling_threshold_backtest, "capture_date", "cluster_no") == [
        (date(2025, 3, 3), 0, 2, 0, 0, 2),
        (date(2025, 3, 3), 1, 1, 0, 0, 0),
        (date(2025, 3, 10), 0, 1, 2, 21, 0),
        (date(2025, 3, 11), 1, 1, 0, 0, 1),
    ]


def test_elbow_k(run):
    # Both interior points are 3 below the line from (10, 9) to (40, 3).
    assert run(history.elbow_k, "series", "technique") == [
        ("s", "a", 4, 30, 2, 20),
        ("s", "line", 3, 10, 1, None),
        ("s", "lone", 1, 10, 5, None),
        ("t", "lone", 1, 10, 6, None),
    ]


def test_run_times(run):
    assert run(history.run_time_by_k, "technique") == approx_rows(
        ("a", 4, 240.0, 60.0, 2.0, 10.0),
        ("line", 3, 30.0, 5.0, 0.75, -5.0),
        ("lone", 2, 6.0, 3.0, None, None),
    )


def test_hourly_anomaly_rates(run):
    assert run(live.stream_anomaly_rates, "hour_start") == [
        (7, MIDNIGHT, 2, 1, 21, 1),
        (None, datetime(2025, 3, 3, 6), 1, 0, 0, 0),
        (7, datetime(2025, 3, 10), 1, 1, 21, 0),
        (7, datetime(2025, 3, 11), 1, 0, 1, 0),
    ]


def test_drift_windows(run):
    # The training cluster proportions are 0.6 and 0.4. Windows are start-inclusive and end-exclusive.
    windows = {
        -18: (2, 0.4),
        -12: (3, 1 / 15),
        -6: (3, 1 / 15),
        0: (3, 1 / 15),
        6: (1, 0.6),
    }
    windows |= dict.fromkeys(range(150, 169, 6), (1, 0.4)) | dict.fromkeys(
        range(174, 193, 6), (1, 0.6)
    )
    expected = [
        (MIDNIGHT + timedelta(hours=hours), *stats) for hours, stats in windows.items()
    ]
    assert run(live.stream_cluster_drift, "window_start") == approx_rows(*expected)
