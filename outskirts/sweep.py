"""The main job: run a hyperparameter sweep over k for each recipe, report the scores and export anomalies."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.reports import TIMESTAMP_FORMAT
from outskirts.operators.recipes import (
    KMEANS_SIMPLE,
    RECIPES,
    SWEEP_KS,
    Recipe,
    TrainingResult,
    train,
    train_recipes,
)
from outskirts.operators.sampling import SAMPLE_SEED, sample, count_sampled_rows
from outskirts.operators.scoring import CLUSTER_KEY
from outskirts.runtime import run_concurrently, create_local_df, materialize
from outskirts.schema import FEATURES, FIELDS, NUMERICS
from outskirts.sources.captures import read_connections
from outskirts.sources.exports import (
    export_anomalies,
    read_anomalies,
    set_aside_incomplete,
)
from outskirts.sources.files import Location
from outskirts.sources.reports import Run, record_runs, current_utc_minute
from outskirts.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sweep:
    """The output of a sweep: training results, per-cluster statistics and record counts."""

    trainings: list[TrainingResult]
    clusters: DataFrame
    counts: dict[str, int]


def run_sweep(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
    recipes: Sequence[Recipe] = RECIPES,
    ks: Sequence[int] = SWEEP_KS,
    **options: Any,
) -> Sweep:
    """Run :func:`sweep_records` on capture files.

    The training files are parsed once and materialized as Parquet in the shared directory, which keeps
    executor memory free for the feature vectors.
    """
    train_df, test_df = (
        read_connections(spark, path).select(*FIELDS)
        for path in (train_path, test_path)
    )
    parsed_df = materialize(train_df, "parsed")
    return sweep_records(
        parsed_df,
        test_df,
        Location(spark, output),
        fraction,
        seed,
        recipes,
        ks,
        **options,
    )


def sweep_records(
    train_df: DataFrame,
    test_df: DataFrame | None,
    output: Location,
    fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
    recipes: Sequence[Recipe] = RECIPES,
    ks: Sequence[int] = SWEEP_KS,
    **options: Any,
) -> Sweep:
    """Fit each recipe for each k on a sample of the training records, and write to ``output``:

    - a report per run, and a row for it in the ``runs`` table;
    - the anomalies among the test records, if given, for each simple K-means run;
    - the quarantined records and ``counts.json``, under ``skipped_<time>_<id>``.

    Each run is written as soon as it is scored, so a failed fit does not affect the other reports.
    ``options`` are forwarded to :class:`outskirts.operators.recipes.Trainer`.
    """
    sampled_df = sample(train_df, fraction, seed)
    should_detect = test_df is not None and KMEANS_SIMPLE in recipes
    exported_at = current_utc_minute()

    def write_result(result: TrainingResult) -> None:
        title = result.recipe.title
        seconds = result.seconds
        runs = [
            Run(k, title.format(k=k), score, seconds[k])
            for k, score in result.scores().items()
        ]
        record_runs(output, runs, current_utc_minute())
        if should_detect and result.recipe == KMEANS_SIMPLE:
            export_anomalies(result.detector(), test_df, output, exported_at)

    counts = _quarantine_and_count_records(
        train_df, sampled_df, test_df if should_detect else None, recipes, output
    )
    results = train_recipes(
        sampled_df, recipes, ks, on_finished=write_result, **options
    )
    cluster_dfs = []
    for result in results:
        if should_detect and result.recipe == KMEANS_SIMPLE:
            clusters = _with_anomaly_counts(result, output, exported_at)
        else:
            clusters = result.clusters().withColumn(
                "n_anomalies", F.lit(None).cast("bigint")
            )
        run_columns = {
            "recipe": F.lit(result.recipe.name),
            "width": F.lit(result.clustering.space.width),
        }
        cluster_dfs.append(clusters.withColumns(run_columns))
    return Sweep(results, reduce(DataFrame.unionByName, cluster_dfs), counts)


def _quarantine_and_count_records(
    train_df: DataFrame,
    sampled_df: DataFrame,
    test_df: DataFrame | None,
    recipes: Sequence[Recipe],
    output: Location,
) -> dict[str, int]:
    """Quarantine the records that are invalid for each recipe type, and return sampled and skipped row counts."""
    checks = {}
    if any(not recipe.one_hot for recipe in recipes):
        checks["train_numeric"] = sampled_df, NUMERICS
    if any(recipe.one_hot for recipe in recipes):
        checks["train_one_hot"] = sampled_df, FEATURES
    if test_df is not None:
        checks["test_numeric"] = test_df, NUMERICS

    folder = (
        output
        / f"skipped_{current_utc_minute():{TIMESTAMP_FORMAT}}_{uuid.uuid4().hex[:8]}"
    )
    writes = (
        partial(set_aside_incomplete, df, required, folder / name)
        for name, (df, required) in checks.items()
    )
    sample_counts, *n_skipped = run_concurrently(
        output.spark, count_sampled_rows(sampled_df, train_df).first, *writes
    )
    counts = sample_counts.asDict() | {
        f"n_skipped_{name}": n for name, n in zip(checks, n_skipped, strict=True)
    }
    (folder / "counts.json").write_text(json.dumps(counts))
    log.info("sampled %d out of %d training records", *sample_counts)
    return counts


def _with_anomaly_counts(
    result: TrainingResult, output: Location, exported_at: datetime
) -> DataFrame:
    """Return the fitted clusters with the number of anomalies exported for each."""
    anomalies_df = read_anomalies(output, exported_at).withColumnRenamed(
        "prediction", "cluster_no"
    )
    counts = anomalies_df.groupBy(*CLUSTER_KEY).agg(F.count("*").alias("n_anomalies"))
    return (
        result.clusters()
        .join(F.broadcast(counts), CLUSTER_KEY, "left")
        .fillna({"n_anomalies": 0})
    )


class ResumableSweep:
    """A single-recipe sweep over k that persists completed runs so that later attempts skip them."""

    SCHEMA = (
        "k int, attempt int, n_used bigint, centers array<array<double>>, score double"
    )

    def __init__(
        self,
        folder: Location,
        recipe: Recipe = KMEANS_SIMPLE,
        ks: Sequence[int] = SWEEP_KS,
    ):
        self.recipe, self.ks = recipe, ks
        self.table = VersionedTable(folder, self.SCHEMA, F.col("k"))

    def pending(self) -> list[int]:
        """Return the values of k without a committed run. Partially written runs count as pending."""
        completed_ks = self.table.partitions()
        return [k for k in self.ks if k not in completed_ks]

    def attempt(
        self, train_df: DataFrame, max_runs: int | None = None, runs_per_fit: int = 5
    ) -> list[int]:
        """Fit and store up to ``max_runs`` pending runs, and return their values of k.

        Runs are fitted in batches of ``runs_per_fit`` that share data scans; an interruption loses at most one batch.
        """
        pending_ks = self.pending()[:max_runs]
        if not pending_ks:
            return pending_ks
        attempt = (self.runs().agg(F.max("attempt")).first()[0] or 0) + 1
        for start in range(0, len(pending_ks), runs_per_fit):
            result = train(
                train_df, self.recipe, pending_ks[start : start + runs_per_fit]
            )
            n_used, models = result.by_k("n_used"), result.clustering.models
            runs = [
                (k, attempt, n_used[k], list(models[k].centers), score)
                for k, score in result.scores().items()
            ]
            self.table.append(create_local_df(train_df.sparkSession, runs, self.SCHEMA))
        return pending_ks

    def runs(self) -> DataFrame:
        """Return the stored runs."""
        return self.table.read()
