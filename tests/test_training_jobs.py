"""Tests that training jobs produce well-fitted models and report metrics consistent with their centers."""

import json

import numpy as np
import pytest
from numpy.testing import assert_allclose

from outskirts.operators.recipes import (
    BISECTING_ONE_HOT_SCALED,
    RECIPES,
    SWEEP_KS,
    train_recipes,
)
from outskirts.plans import training
from outskirts.schema import FEATURES
from outskirts.sources.tables import Tables
from tests import brute_force as brute
from tests.results import (
    assert_cluster_stats_match,
    collect_sorted_clusters,
    extract_centers,
    load_json_lines,
    extract_mixture_params,
    read_report_scores,
)


def test_simple_kmeans_end_to_end(spark, data_dir, tmp_path):
    clusters = collect_sorted_clusters(
        training.kmeans_simple(spark, data_dir, str(tmp_path))
    )
    train, test = brute.load_train_test(data_dir)
    encoder = brute.Encoder(train, one_hot=False, scaled=False)
    brute.assert_converged(encoder.vectors(train), extract_centers(clusters), 0.5)
    assert_cluster_stats_match(
        clusters, encoder.vectors(train), test_vectors=encoder.vectors(test)
    )

    assert read_report_scores(tmp_path) == {"K-means (20) simple": clusters.score[0]}
    anomalies = load_json_lines(tmp_path, "anomalies_*_20.json")
    assert len(anomalies) == clusters.n_anomalies.sum() > 0
    assert set().union(*anomalies) == {
        *FEATURES,
        "features",
        "prediction",
        "dist",
        "anomaly",
    }
    [counts_path] = tmp_path.glob("skipped_*/counts.json")
    assert json.loads(counts_path.read_text()) == {
        "n_sampled": len(train),
        "n_total": len(train),
        "n_skipped_train_numeric": len(train) - len(encoder.usable(train)),
        "n_skipped_test_numeric": len(test) - len(encoder.usable(test)),
    }


@pytest.mark.parametrize(
    ("job", "title", "scaled", "share"),
    [
        (training.kmeans_one_hot, "K-means (20) with one-hot encoder", False, 0.5),
        (
            training.kmeans_one_hot_scaled,
            "K-means (20) with one-hot encoder with normalization",
            True,
            0.9,
        ),
    ],
)
def test_one_hot_kmeans(spark, data_dir, tmp_path, job, title, scaled, share):
    clusters = collect_sorted_clusters(job(spark, data_dir, str(tmp_path)))
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=scaled)
    brute.assert_converged(vectors, extract_centers(clusters), share)
    assert_cluster_stats_match(clusters, vectors)
    assert read_report_scores(tmp_path) == {title: clusters.score[0]}
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_*/train_one_hot")
    assert skipped_df.count() == len(brute.table(data_dir, "train_connections")) - len(
        vectors
    )


@pytest.mark.parametrize(
    ("job", "one_hot"),
    [(training.bisecting_one_hot_scaled, True), (training.fit_bisecting_kmeans, False)],
)
def test_bisecting_kmeans_sum_of_squares_decomposition(spark, data_dir, job, one_hot):
    clusters = collect_sorted_clusters(job(spark, data_dir))
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=one_hot, scaled=True)
    between_ss = (
        clusters.n_rows
        @ brute.distances(extract_centers(clusters), vectors.mean(axis=0)) ** 2
    )
    assert clusters.n_rows.sum() == len(vectors)
    assert clusters.sum_sq_dist.sum() <= 0.9 * brute.total_sum_of_squares(vectors)
    assert clusters.sum_sq_dist.sum() + between_ss == pytest.approx(
        brute.total_sum_of_squares(vectors), rel=0.01
    )
    assert_allclose(clusters.score, clusters.mean_dist.sum() / 20)


def test_bisecting_sweep_sum_of_squares_decomposition_for_every_k(spark, data_dir):
    [fitted] = train_recipes(Tables(spark, data_dir).train, [BISECTING_ONE_HOT_SCALED])
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    runs = fitted.clusters().toPandas().groupby("k")
    assert list(runs.groups) == list(SWEEP_KS)
    for _, run in runs:
        between_ss = (
            run.n_rows
            @ brute.distances(extract_centers(run), vectors.mean(axis=0)) ** 2
        )
        assert run.sum_sq_dist.sum() <= 0.9 * brute.total_sum_of_squares(vectors)
        assert run.sum_sq_dist.sum() + between_ss == pytest.approx(
            brute.total_sum_of_squares(vectors), rel=0.01
        )


def test_gmm_assigns_records_to_most_probable_component(spark, data_dir, tmp_path):
    clusters = collect_sorted_clusters(
        training.gmm_one_hot_scaled(spark, data_dir, str(tmp_path))
    )
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=True, scaled=True)
    weights, means, covariances = extract_mixture_params(clusters)
    assert weights.sum() == pytest.approx(1)
    assert_allclose(weights @ means, vectors.mean(axis=0), atol=1e-7)
    assert (clusters.n_rows > 0).sum() >= 10
    assert_cluster_stats_match(
        clusters,
        vectors,
        brute.log_densities(vectors, weights, means, covariances).argmax(axis=0),
    )
    assert list(read_report_scores(tmp_path)) == [
        "GaussianMixture (20) with one-hot encoder with normalization"
    ]


def test_sweep_runs_every_recipe_for_every_k(spark, data_dir, tmp_path):
    result = (
        training.sweep_k(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("cluster_no")
    )
    train, test = brute.load_train_test(data_dir)
    report_scores = read_report_scores(tmp_path)
    assert len(report_scores) == 45 and len(result) == 5 * sum(SWEEP_KS)
    for recipe in RECIPES:
        encoder = brute.Encoder(train, one_hot=recipe.one_hot, scaled=recipe.scaled)
        vectors = encoder.vectors(train)
        for k in SWEEP_KS:
            run = result[(result.recipe == recipe.name) & (result.k == k)]
            assert set(run.n_used) == {len(vectors)} == {run.n_rows.sum()}
            assert set(run.width) == {vectors.shape[1]}
            assert set(run.score) == {report_scores[recipe.title.format(k=k)]}
            assert_allclose(run.score, run.mean_dist.sum() / k)
            weighted_centers = (
                run.n_rows[run.center.notna()] @ extract_centers(run) / len(vectors)
            )
            assert_allclose(weighted_centers, vectors.mean(axis=0), rtol=0.1, atol=0.1)
            if recipe.name.startswith("kmeans"):
                brute.assert_converged(
                    vectors, extract_centers(run), 0.9 if recipe.scaled else 0.5
                )
                assert_cluster_stats_match(
                    run,
                    vectors,
                    test_vectors=None if recipe.one_hot else encoder.vectors(test),
                )
            if recipe.name.startswith("bisecting"):
                # The within-cluster sum of squares (total minus between-cluster) is at least sum(n_rows * mean_dist**2).
                between_ss = (
                    run.n_rows
                    @ brute.distances(extract_centers(run), vectors.mean(axis=0)) ** 2
                )
                assert (run.n_rows > 0).sum() == k
                assert (
                    run.n_rows @ run.mean_dist**2
                    <= brute.total_sum_of_squares(vectors) - between_ss
                )
            if recipe.one_hot:
                assert run.n_anomalies.isna().all()
            else:
                assert (
                    len(load_json_lines(tmp_path, f"anomalies_*_{k}.json"))
                    == run.n_anomalies.sum()
                )


def test_resumed_sweep_records_each_k_once(spark, data_dir):
    runs = training.sweep_resume(spark, data_dir).toPandas().sort_values("k")
    _, vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=False)
    assert dict(zip(runs.k, runs.attempt, strict=True)) == {
        k: 1 if k <= 50 else 2 for k in SWEEP_KS
    }
    for run in runs.itertuples():
        cluster_ids, distances = brute.assign_nearest_center(
            vectors, np.stack(run.centers)
        )
        brute.assert_converged(vectors, np.stack(run.centers), 0.5, cluster_ids)
        assert run.n_used == len(vectors)
        assert run.score == pytest.approx(
            brute.aggregate_by_cluster(cluster_ids, distances, run.k, np.mean).sum()
            / run.k
        )


def test_models_fit_on_numeric_features_only(spark, data_dir):
    _, scaled_vectors, _ = brute.encode_train_test(data_dir, one_hot=False, scaled=True)
    clusters = collect_sorted_clusters(training.fit_kmeans(spark, data_dir))
    brute.assert_converged(scaled_vectors, extract_centers(clusters), 0.9)
    assert_cluster_stats_match(clusters, scaled_vectors)

    components = collect_sorted_clusters(training.fit_gaussian_mixture(spark, data_dir))
    assert_cluster_stats_match(
        components,
        scaled_vectors,
        brute.log_densities(scaled_vectors, *extract_mixture_params(components)).argmax(
            axis=0
        ),
    )

    _, unscaled_vectors, _ = brute.encode_train_test(
        data_dir, one_hot=False, scaled=False
    )
    brute.assert_converged(
        unscaled_vectors,
        extract_centers(
            collect_sorted_clusters(training.cluster_centers(spark, data_dir))
        ),
        0.5,
    )


def test_kmeans_clusters_embeddings_with_most_common_dimension(spark, data_dir):
    embeddings = [
        np.array(vector, float)
        for vector in brute.table(data_dir, "embeddings").embedding.dropna()
    ]
    valid_embeddings = [
        vector for vector in embeddings if len(vector) and np.isfinite(vector).all()
    ]
    dims = [len(vector) for vector in valid_embeddings]
    most_common_dim = max(set(dims), key=lambda dim: (dims.count(dim), dim))
    vectors = np.stack(
        [vector for vector in valid_embeddings if len(vector) == most_common_dim]
    )

    clusters = collect_sorted_clusters(training.fit_kmeans_vectors(spark, data_dir))
    brute.assert_converged(vectors, extract_centers(clusters), 0.98)
    assert_cluster_stats_match(clusters, vectors)


def test_reloaded_detector_scores_test_set(spark, data_dir, tmp_path):
    clusters = collect_sorted_clusters(
        training.detector_save_reload(spark, data_dir, str(tmp_path))
    )
    _, vectors, test_vectors = brute.encode_train_test(
        data_dir, one_hot=True, scaled=True
    )
    brute.assert_converged(vectors, extract_centers(clusters), 0.9)
    assert_cluster_stats_match(clusters, vectors, test_vectors=test_vectors)
    assert len(load_json_lines(tmp_path, "anomalies_*")) == clusters.n_anomalies.sum()


def test_each_service_is_scored_by_its_own_model(spark, data_dir, tmp_path):
    result = collect_sorted_clusters(
        training.per_service_detectors(spark, data_dir, str(tmp_path))
    )
    train, test = (
        brute.table(data_dir, f"{split}_connections").dropna(subset="service")
        for split in ("train", "test")
    )
    encoder = brute.Encoder(train, one_hot=False, scaled=False)
    assert set(result.service) == set(encoder.usable(train).service)
    for service, clusters in result.groupby("service"):
        vectors = encoder.vectors(train[train.service == service])
        assert len(clusters) == min(5, len(np.unique(vectors, axis=0)))
        brute.assert_converged(vectors, extract_centers(clusters), 1)
        assert_cluster_stats_match(
            clusters,
            vectors,
            test_vectors=encoder.vectors(test[test.service == service]),
        )

    assert len(load_json_lines(tmp_path, "anomalies")) == result.n_anomalies.sum()
    records_without_model = encoder.usable(test[~test.service.isin(result.service)])
    assert sorted(
        spark.read.parquet(f"{tmp_path}/no_model").toPandas().record_id
    ) == sorted(records_without_model.record_id)


def reference_assignment(model, vectors):
    """Return the expected cluster IDs and distances, applying the model's assignment rule from its parameters only."""
    parameters = model.parameters()
    if "covariances" in parameters:
        cluster_ids = brute.log_densities(
            vectors, model.weights, model.centers, model.covariances
        ).argmax(axis=0)
    elif "parents" in parameters:
        node_ids = np.zeros(len(vectors), int)
        for parent, left, right in model.splits():
            node_ids[node_ids == parent] = (
                left
                + brute.assign_nearest_center(
                    vectors[node_ids == parent], model.nodes[[left, right]]
                )[0]
            )
        cluster_ids = np.searchsorted(model.leaves, node_ids)
    else:
        cluster_ids, _ = brute.assign_nearest_center(vectors, model.centers)
    return cluster_ids, brute.distances(vectors, model.centers[cluster_ids])
