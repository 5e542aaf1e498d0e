"""K-means model selection by number of clusters or by random initialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.centers import Centers
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.kmeans import refine
from outskirts.operators.recipes import TrainingResult
from outskirts.operators.scoring import cluster_statistics, model_scores
from outskirts.runtime import collect_bounded, create_local_df


def choose_k(
    training: TrainingResult, holdout_df: DataFrame, margin: float = 1.05
) -> tuple[int, DataFrame]:
    """Select the smallest k whose mean holdout distance is at most ``margin`` times the minimum.

    Also returns one row per k with its centers and mean distances. If the holdout set is empty, the
    smallest k is selected.
    """
    clustering = training.clustering

    def collect_mean_distances(stats_df: DataFrame) -> dict[int, float | None]:
        means_df = model_scores(stats_df).select(
            "k", F.try_divide("sum_dist", "n_rows")
        )
        return dict(collect_bounded(means_df, len(clustering.models), "models"))

    train_means = collect_mean_distances(training.statistics)
    test_means = collect_mean_distances(cluster_statistics(clustering, holdout_df))
    min_mean = min(mean or 0.0 for mean in test_means.values())
    best_k = min(
        k for k, mean in test_means.items() if (mean or 0.0) <= margin * min_mean
    )
    rows = [
        (k, list(model.centers), train_means[k], test_means[k], k == best_k)
        for k, model in clustering.models.items()
    ]
    schema = "k int, centers array<array<double>>, train_mean_dist double, test_mean_dist double, chosen boolean"
    return best_k, create_local_df(holdout_df.sparkSession, rows, schema)


def compare_random_starts(
    blocks: VectorBlocks, k: int, seeds: Sequence[int]
) -> DataFrame:
    """Fit K-means from ``k`` random records per seed and flag the fit with the lowest sum of squared distances.

    All fits share the same passes over the data.
    """
    initial_centers = dict(zip(seeds, map(Centers, blocks.draw(k, seeds)), strict=True))
    models = {seed: fit.model for seed, fit in refine(blocks, initial_centers).items()}
    totals = dict(
        zip(models, blocks.cluster_totals(list(models.values())), strict=True)
    )
    costs = {
        seed: seed_totals.sum_sq_dist.sum() for seed, seed_totals in totals.items()
    }
    best_seed = min(sorted(costs), key=costs.get)
    rows = [
        (
            seed,
            list(models[seed].centers),
            costs[seed],
            totals[seed].score(k),
            seed == best_seed,
        )
        for seed in seeds
    ]
    schema = "start_seed int, centers array<array<double>>, sum_sq_dist double, score double, is_best boolean"
    return create_local_df(blocks.spark, rows, schema)
