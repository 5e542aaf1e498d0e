"""Jobs for refining supplied models, selecting models, and inspecting cluster trees and mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.models.mixture import Mixture
from outskirts.operators import bisecting, selection
from outskirts.operators.assignment import Clustering
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.density import DensityDetector, describe_components
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import NUMERIC_SPACE, FeatureSpace, learn_space
from outskirts.operators.kmeans import StoppingCriteria, refine, summarize
from outskirts.operators.mixtures import fit_gaussian_mixture, refine_mixtures
from outskirts.operators.recipes import (
    DEFAULT_K,
    KMEANS_ONE_HOT_SCALED,
    SWEEP_KS,
    train,
)
from outskirts.operators.sampling import sample
from outskirts.operators.scoring import CLUSTER_KEY, describe_fit
from outskirts.plans.context import (
    ALL_K,
    resolve_output_folder,
    load_supplied_clustering,
)
from outskirts.runtime import cached, create_local_df, snapshot
from outskirts.sources.exports import write_json_lines
from outskirts.sources.model_files import save_detector
from outskirts.sources.tables import Tables


def refine_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run K-means from the supplied centers until convergence, preserving cluster IDs, and save the result."""
    tables = Tables(spark, data_dir)
    with VectorBlocks.cached(tables.train, NUMERIC_SPACE) as blocks:
        fit = refine(blocks, load_supplied_clustering(tables).models)[DEFAULT_K]
        clustering = Clustering(NUMERIC_SPACE, {DEFAULT_K: fit.model})
        stats_df = describe_fit(clustering, blocks)
    save_detector(
        Detector.from_table(clustering, stats_df),
        resolve_output_folder(spark, output, "refined") / "detector.json",
    )
    clusters_df = clustering.centers(spark).join(stats_df, CLUSTER_KEY)
    return clusters_df.select(
        "cluster_no", "center", "n_rows", F.lit(len(fit.history)).alias("n_rounds")
    )


def refine_all_k(
    spark: SparkSession, data_dir: str, n_iterations: int = 20
) -> DataFrame:
    """Return per-iteration metrics for every supplied model, refined in the scaled feature space.

    A model that converges early repeats its final metrics for the remaining iterations.
    """
    tables = Tables(spark, data_dir)
    supplied_clustering = load_supplied_clustering(
        tables, ALL_K, learn_space(tables.train, scaled=True)
    )
    with VectorBlocks.cached(tables.train, supplied_clustering.space) as blocks:
        fits = refine(
            blocks,
            supplied_clustering.models,
            StoppingCriteria(n_iterations, tolerance=0),
        )
    rows = [
        (k, iteration, *fit.history[min(iteration, len(fit.history)) - 1])
        for k, fit in fits.items()
        for iteration in range(1, n_iterations + 1)
    ]
    return create_local_df(
        spark,
        rows,
        "k int, round_no int, sum_sq_dist double, score double, n_nonempty int",
    )


def refine_mixture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_iterations: int = 10,
) -> DataFrame:
    """Fit and save a Gaussian mixture on scaled numeric features.

    The mixture is initialized deterministically from the supplied centers.
    """
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, categories=(), scaled=True)
    initial_mixture = Mixture.around(
        load_supplied_clustering(tables, space=space).models[DEFAULT_K].centers
    )
    with VectorBlocks.cached(tables.train, space) as blocks:
        clustering = Clustering(
            space,
            refine_mixtures(
                blocks, {DEFAULT_K: initial_mixture}, n_iterations, tolerance=0
            ),
        )
        stats_df = describe_fit(clustering, blocks)
    save_detector(
        Detector.from_table(clustering, stats_df),
        resolve_output_folder(spark, output, "mixture") / "detector.json",
    )

    center_norm = F.sqrt(F.aggregate("center", F.lit(0.0), lambda acc, x: acc + x * x))
    variances = F.transform("covariance", lambda row, i: row[i])
    total_variance = F.aggregate(
        variances, F.lit(0.0), lambda acc, variance: acc + variance
    )
    return (
        describe_components(spark, clustering.models[DEFAULT_K])
        .join(stats_df, "cluster_no")
        .withColumns(
            {
                "cluster_no": F.col("origin"),
                "center_norm": center_norm,
                "spread": total_variance,
            }
        )
        .select("cluster_no", "weight", "center_norm", "spread", "n_rows")
    )


def select_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the smallest k with near-best coverage of held-out traffic, and save its detector."""
    tables = Tables(spark, data_dir)
    training = train(tables.train, KMEANS_ONE_HOT_SCALED, SWEEP_KS)
    selected_k, metrics_df = selection.choose_k(training, tables.test)
    save_detector(
        training.detector().only(selected_k),
        resolve_output_folder(spark, output, "selected") / "detector.json",
    )
    return metrics_df


def kmeans_random_starts(
    spark: SparkSession, data_dir: str, n_starts: int = 5
) -> DataFrame:
    """Fit K-means from several sets of random records to measure the score's sensitivity to initialization."""
    train_df = Tables(spark, data_dir).train
    with VectorBlocks.cached(train_df, learn_space(train_df, scaled=True)) as blocks:
        return selection.compare_random_starts(
            blocks, DEFAULT_K, range(1, n_starts + 1)
        )


def bisecting_tree(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return every node of a bisecting K-means tree, so that it can be cut at any smaller k."""
    train_df = Tables(spark, data_dir).train
    with VectorBlocks.cached(train_df, learn_space(train_df, scaled=True)) as blocks:
        return bisecting.describe_hierarchy(
            blocks, bisecting.fit_tree(blocks, summarize(blocks, k), k)
        )


def _fit_mixture(df: DataFrame, space: FeatureSpace) -> tuple[Mixture, int]:
    """Fit a Gaussian mixture without scoring it, and return it with the training row count."""
    with VectorBlocks.cached(df, space) as blocks:
        summary = summarize(blocks, DEFAULT_K)
        return fit_gaussian_mixture(blocks, summary, [DEFAULT_K])[DEFAULT_K], int(
            summary.counts.sum()
        )


def gmm_sample_fit(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Fit a Gaussian mixture on a sample to reduce cost, then assign and score the full training set."""
    train_df = Tables(spark, data_dir).train
    space = learn_space(train_df, scaled=True)
    mixture, n_sampled = _fit_mixture(
        sample(train_df, fraction, key="record_id"), space
    )
    stats_df = describe_fit(Clustering(space, {DEFAULT_K: mixture}), train_df)
    return (
        describe_components(spark, mixture)
        .join(stats_df, "cluster_no")
        .select(
            "cluster_no",
            "weight",
            "center",
            "covariance",
            "n_rows",
            "mean_dist",
            "score",
        )
        .withColumn("n_sampled", F.lit(n_sampled).cast("bigint"))
    )


def gmm_density_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the test records whose mixture likelihood is below the 0.1% quantile of the training set."""
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, categories=(), scaled=True)
    mixture, _ = _fit_mixture(tables.train, space)
    detector = DensityDetector.learn(space, mixture, tables.train)

    with cached(detector.judge(tables.test)) as predictions_df:
        write_json_lines(
            predictions_df.filter(F.col("anomaly") == 1),
            resolve_output_folder(spark, output, "density") / "anomalies",
        )
        counts_df = predictions_df.groupBy("cluster_no").agg(
            F.count("*").alias("n_test"), F.sum("anomaly").alias("n_anomalies")
        )
        counts_df = snapshot(counts_df, DEFAULT_K, "components")
    return (
        describe_components(spark, mixture)
        .select(
            "cluster_no",
            "weight",
            "center",
            "covariance",
            F.lit(detector.cutoff).cast("double").alias("cutoff"),
        )
        .join(counts_df, "cluster_no", "left")
        .fillna(0, ["n_test", "n_anomalies"])
    )
