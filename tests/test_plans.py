"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from outskirts import runtime
from outskirts.operators import encoding
from outskirts.operators.recipes import KMEANS_SIMPLE, SWEEP_KS, train
from outskirts.plans import clusters, detection, features
from outskirts.sources.tables import Tables
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain_job(job, mode="formatted"):
        job(spark, awkward_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain_job


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        detection.detect_anomalies,
        detection.detect_anomalies_scaled,
        detection.explain_anomalies,
    ],
)
def test_detection_uses_one_scan_one_python_udf_and_no_shuffle(plan, job):
    plan_text = plan(job)
    assert (
        parse_plan_operators(plan_text).count("Scan"),
        parse_plan_operators(plan_text).count("ArrowEvalPython"),
        parse_plan_operators(plan_text).count("Exchange"),
    ) == (1, 1, 0)
    assert "label" not in re.search("ReadSchema.*", plan_text).group()
    assert "IsNotNull(duration)" in re.search("PushedFilters.*", plan_text).group()


def test_all_models_are_scored_in_one_scan_and_one_shuffle(plan):
    operators = parse_plan_operators(plan(clusters.cluster_thresholds))
    assert (
        operators.count("Scan"),
        operators.count("MapInArrow"),
        operators.count("Exchange"),
    ) == (1, 1, 1)


@pytest.mark.parametrize("job", [clusters.threshold_setters, detection.top_anomalies])
def test_top_n_limit_is_applied_before_shuffle(plan, job):
    operators = parse_plan_operators(plan(job))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [features.scale_features, features.one_hot_encode, clusters.euclidean_distance],
)
def test_vector_expressions_avoid_python_and_fit_jit_method_limit(plan, job):
    assert "Python" not in plan(job)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(job, "codegen"))))
        < 8000
    )


def test_k_sweep_stays_within_single_fit_pass_limit(spark, awkward_dir):
    spark.sparkContext.setJobGroup("sweep", "counted")
    try:
        train(Tables(spark, awkward_dir).train, KMEANS_SIMPLE, SWEEP_KS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("sweep")) <= 32


def test_encoding_blind_spots_does_not_collect_categories(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 1)
    actual = features.encoding_blind_spots(spark, awkward_dir)
    assert_same_rows(
        actual.toArrow(), run_sql(features.ENCODING_BLIND_SPOTS_SQL, awkward_dir)
    )


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(runtime.TooLargeError):
        runtime.share(spark, list(range(100)))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or runtime.shared_folder(
        spark
    )
    assert runtime.new_scratch_folder(spark, "any") != runtime.new_scratch_folder(
        spark, "any"
    )
    assert base_dir.rstrip("/") in runtime.new_scratch_folder(spark, "any")
