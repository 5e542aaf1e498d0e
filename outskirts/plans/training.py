"""Jobs that fit the five recipes individually, in a full sweep, or in a resumable sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators import recipes
from outskirts.operators.density import describe_components
from outskirts.operators.encoding import NUMERIC_SPACE, ReadyVectors
from outskirts.operators.grouped import GroupDetectors
from outskirts.operators.recipes import DEFAULT_K, Recipe, TrainingResult
from outskirts.operators.scoring import CLUSTER_KEY
from outskirts.operators.verdicts import serialize_model, classify_records
from outskirts.plans.context import resolve_output_folder, restore_captures
from outskirts.runtime import broadcast_if_small, run_concurrently
from outskirts.sources.exports import (
    export_anomalies,
    quarantine_records,
    write_json_lines,
)
from outskirts.sources.model_files import load_detector, save_detector
from outskirts.sources.reports import current_utc_minute
from outskirts.sources.tables import Tables
from outskirts.sweep import ResumableSweep, Sweep, run_sweep, sweep_records

_CLUSTER_COLUMNS = ("cluster_no", "center", "n_rows", "mean_dist")
_FIT_COLUMNS = (*_CLUSTER_COLUMNS, "sum_sq_dist", "threshold", "score")


def _run_capture_sweep(
    spark: SparkSession, data_dir: str, output: str | None, **choices
) -> Sweep:
    captures_folder = restore_captures(Tables(spark, data_dir))
    train_path = (captures_folder / "data_set=train").path
    test_path = (captures_folder / "data_set=test").path
    return run_sweep(
        spark,
        train_path,
        test_path,
        resolve_output_folder(spark, output, "sweep").path,
        **choices,
    )


def _run_single_recipe(
    spark: SparkSession, data_dir: str, output: str | None, recipe: Recipe
) -> Sweep:
    folder = resolve_output_folder(spark, output, recipe.name)
    return sweep_records(
        Tables(spark, data_dir).train, None, folder, recipes=[recipe], ks=[DEFAULT_K]
    )


def sweep_k(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 1.0
) -> DataFrame:
    """Fit all five recipes on capture files for k = 20, 30, ..., 100, and write reports and anomalies."""
    clusters_df = _run_capture_sweep(
        spark, data_dir, output, fraction=fraction
    ).clusters
    return clusters_df.select(
        "recipe",
        *CLUSTER_KEY,
        "n_used",
        "width",
        "center",
        "n_rows",
        "mean_dist",
        "score",
        "n_anomalies",
    )


def kmeans_simple(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit K-means on numeric features from capture files, and write the run report and test anomalies."""
    clusters_df = _run_capture_sweep(
        spark, data_dir, output, recipes=[recipes.KMEANS_SIMPLE], ks=[DEFAULT_K]
    ).clusters
    return clusters_df.select(*_CLUSTER_COLUMNS, "threshold", "n_anomalies", "score")


def kmeans_one_hot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit K-means on unscaled numeric and one-hot encoded features and write the run report."""
    return _run_single_recipe(
        spark, data_dir, output, recipes.KMEANS_ONE_HOT
    ).clusters.select(*_CLUSTER_COLUMNS, "score")


def kmeans_one_hot_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit K-means on encoded, scaled features and write the run report."""
    run = _run_single_recipe(spark, data_dir, output, recipes.KMEANS_ONE_HOT_SCALED)
    return run.clusters.select(*_CLUSTER_COLUMNS, "score")


def bisecting_one_hot_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit bisecting K-means on encoded, scaled features and write the run report."""
    run = _run_single_recipe(spark, data_dir, output, recipes.BISECTING_ONE_HOT_SCALED)
    return run.clusters.select(*_CLUSTER_COLUMNS, "sum_sq_dist", "score")


def gmm_one_hot_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Gaussian mixture on encoded, scaled features, score it by distance and write the run report."""
    return _build_mixture_table(
        spark,
        *_run_single_recipe(
            spark, data_dir, output, recipes.GMM_ONE_HOT_SCALED
        ).trainings,
    )


def _build_mixture_table(spark: SparkSession, training: TrainingResult) -> DataFrame:
    components_df = describe_components(
        spark, *training.clustering.models.values()
    ).drop("center")
    clusters_df = (
        training.clusters()
        .join(F.broadcast(components_df), "cluster_no", "left")
        .fillna({"weight": 0.0})
    )
    return clusters_df.select(
        "cluster_no", "weight", "center", "covariance", "n_rows", "mean_dist", "score"
    )


def sweep_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, first_runs: int = 4
) -> DataFrame:
    """Run the simple K-means sweep in two attempts; the second skips the runs saved by the first."""
    train_df = Tables(spark, data_dir).train
    folder = resolve_output_folder(spark, output, "resumable-sweep")
    ResumableSweep(folder).attempt(train_df, max_runs=first_runs)
    resumed_sweep = ResumableSweep(folder)
    resumed_sweep.attempt(train_df)
    return resumed_sweep.runs()


def _fit_numerics(
    spark: SparkSession, data_dir: str, recipe: Recipe, k: int
) -> TrainingResult:
    return recipes.train(Tables(spark, data_dir).train, recipe, [k], categories=())


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit K-means on scaled numeric features only, so that clusters reflect behavior rather than service names."""
    return (
        _fit_numerics(spark, data_dir, recipes.KMEANS_ONE_HOT_SCALED, k)
        .clusters()
        .select(*_FIT_COLUMNS)
    )


def fit_bisecting_kmeans(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit bisecting K-means on the same features as :func:`fit_kmeans`."""
    return (
        _fit_numerics(spark, data_dir, recipes.BISECTING_ONE_HOT_SCALED, k)
        .clusters()
        .select(*_FIT_COLUMNS)
    )


def fit_gaussian_mixture(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit a Gaussian mixture on the same features as :func:`fit_kmeans`, using component means as centers."""
    return _build_mixture_table(
        spark, _fit_numerics(spark, data_dir, recipes.GMM_ONE_HOT_SCALED, k)
    )


def cluster_centers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit simple K-means and return its centers for use as supplied centers in the numeric feature space.

    The centers have no categorical features, so they are incompatible with jobs that use one-hot encoding.
    """
    return recipes.train(
        Tables(spark, data_dir).train, recipes.KMEANS_SIMPLE, [k]
    ).clustering.centers(spark)


def fit_kmeans_vectors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit K-means on precomputed vectors and return the centers, thresholds and score."""
    embeddings_df = Tables(spark, data_dir).embeddings
    space = ReadyVectors.commonest_length(embeddings_df, "embedding")
    [training] = recipes.train_in_space(
        embeddings_df, space, [recipes.KMEANS_SIMPLE], [k]
    )
    return training.clusters().select(*_CLUSTER_COLUMNS, "threshold", "score")


def detector_save_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a scaled K-means detector, then reload it and classify the test set."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "detector")
    save_detector(
        recipes.train(tables.train, recipes.KMEANS_ONE_HOT_SCALED).detector(),
        folder / "detector.json",
    )

    detector = load_detector(folder / "detector.json")
    n_train_anomalies, _ = run_concurrently(
        spark,
        detector.anomalies(tables.train).count,
        lambda: export_anomalies(detector, tables.test, folder, current_utc_minute()),
    )
    if n_train_anomalies:
        raise RuntimeError(
            f"the loaded detector flags {n_train_anomalies} of its own training records"
        )
    return (
        detector.clustering.centers(spark)
        .join(detector.table(spark), CLUSTER_KEY)
        .join(
            F.broadcast(_count_anomalies(detector.judge(tables.test), *CLUSTER_KEY)),
            CLUSTER_KEY,
            "left",
        )
        .fillna(0, ["n_test", "n_anomalies"])
        .drop("k")
    )


def fitted_model_verdicts(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit bisecting K-means and Gaussian mixture detectors, and classify every test record with each.

    Each recipe has one additional row with a null ``record_id`` that holds the serialized model.
    """
    tables, recipe_dfs = Tables(spark, data_dir), []
    for training in recipes.train_recipes(
        tables.train,
        [recipes.BISECTING_ONE_HOT_SCALED, recipes.GMM_ONE_HOT_SCALED],
        [k],
    ):
        predictions_df = classify_records(training.detector(), tables.test)
        model_df = serialize_model(spark, training.clustering.models[k])
        combined_df = predictions_df.unionByName(model_df, allowMissingColumns=True)
        recipe_dfs.append(
            combined_df.select(F.lit(training.recipe.name).alias("recipe"), "*")
        )
    return DataFrame.unionByName(*recipe_dfs)


def per_service_detectors(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Train one small detector per service, so that each record is scored against its own service's traffic.

    Writes the anomalies and quarantines test records whose service was not seen in training.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "per-service")
    detectors = GroupDetectors.fit(tables.train, NUMERIC_SPACE, "service", k)
    predictions_df = detectors.judge(tables.test)
    counts_df, *_ = run_concurrently(
        spark,
        lambda: broadcast_if_small(
            _count_anomalies(predictions_df, "service", "cluster_no")
        ),
        lambda: write_json_lines(
            predictions_df.filter(F.col("anomaly") == 1), folder / "anomalies"
        ),
        lambda: quarantine_records(
            detectors.without_model(tables.test), folder / "no_model"
        ),
    )
    return (
        detectors.clusters()
        .join(counts_df, ["service", "cluster_no"], "left")
        .fillna(0, ["n_test", "n_anomalies"])
    )


def _count_anomalies(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    return predictions_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"), F.sum("anomaly").alias("n_anomalies")
    )
