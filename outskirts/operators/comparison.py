"""Unsupervised model comparison: silhouette score, adjusted Rand index and feature space comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.vectors import literal_array
from outskirts.models.centers import (
    Centers,
    ClusterTotals,
    ClusterModel,
    distances_to_centers,
    squared_norms,
)
from outskirts.models.tiles import Tile
from outskirts.operators.assignment import Clustering
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.encoding import FeatureSpace, filter_valid_rows
from outskirts.operators.scoring import left_join_aggregates
from outskirts.runtime import run_concurrently, create_local_df, snapshot


def silhouette_scores(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Return each model's exact mean silhouette score using squared Euclidean distance.

    A record's mean squared distance to a cluster is its squared distance to that cluster's mean plus
    the cluster's variance, so the score takes two passes and needs no pairwise distances.
    """
    models = list(clustering.models.values())

    def accumulate(
        sums: np.ndarray,
        tile: Tile,
        model_totals: Sequence[tuple[ClusterModel, np.ndarray]],
    ) -> None:
        for total, (model, matrix) in zip(sums, model_totals, strict=True):
            total += (
                _silhouette_values(tile, model, ClusterTotals(matrix)) @ tile.weights
            )

    with VectorBlocks.cached(df, clustering.space) as blocks:
        totals = blocks.cluster_totals(models)
        sums = blocks.total(
            accumulate,
            list(zip(models, (stats.matrix for stats in totals), strict=True)),
            (len(models), 1),
        )

    results = []
    for k, stats, [total] in zip(clustering.models, totals, sums, strict=True):
        n_nonempty = np.count_nonzero(stats.counts)
        results.append(
            (k, n_nonempty, total / stats.counts.sum() if n_nonempty > 1 else None)
        )
    return create_local_df(
        df.sparkSession, results, "k int, n_nonempty int, silhouette double"
    )


def _silhouette_values(
    tile: Tile, model: ClusterModel, totals: ClusterTotals
) -> np.ndarray:
    counts = totals.counts
    means = totals.means(model.centers)
    if np.count_nonzero(counts) < 2:
        return np.zeros(len(tile.values))
    variances = np.maximum(
        totals.sum_sq_dist / np.maximum(counts, 1)
        - squared_norms(means - model.centers),
        0,
    )
    clusters, _ = model.assign(tile)
    intra_dist = (
        (distances_to_centers(tile, means, clusters) ** 2 + variances[clusters])
        * counts[clusters]
        / np.maximum(counts[clusters] - 1, 1)
    )

    # Adding sqrt(variance) as an extra dimension turns finding the next-best cluster into a nearest-center search.
    nonempty = np.flatnonzero(counts)
    augmented_centers = Centers(np.column_stack([means, np.sqrt(variances)])[nonempty])
    inter_dist = (
        augmented_centers.nearest_other(tile, np.searchsorted(nonempty, clusters))[1]
        ** 2
    )
    return np.divide(
        inter_dist - intra_dist,
        np.maximum(intra_dist, inter_dist),
        out=np.zeros(len(clusters)),
        where=counts[clusters] > 1,
    )


def adjusted_rand_scores(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Return the adjusted Rand index for each pair of models, computed from their contingency table.

    Records are pre-aggregated by their cluster assignments across all models, so only those few
    combinations are exploded into model pairs, rather than every record.
    """
    spark = df.sparkSession
    k_pairs = list(combinations(sorted(clustering.models), 2))
    pair_key = ["k_low", "k_high"]
    cluster_by_k = F.map_from_arrays(
        literal_array(clustering.models, "int"), "clusters"
    )
    contingency_df = (
        filter_valid_rows(df, clustering.space)
        .select(clustering.placements(spark)["cluster_no"].alias("clusters"))
        .groupBy("clusters")
        .agg(F.count("*").alias("n"))
        .select(
            cluster_by_k.alias("by_k"),
            "n",
            F.explode(literal_array(k_pairs, "array<int>")).alias("ks"),
        )
        .selectExpr(
            "ks[0] AS k_low",
            "ks[1] AS k_high",
            "by_k[ks[0]] AS low",
            "by_k[ks[1]] AS high",
            "n",
        )
    )
    grouping_sets = [
        [*pair_key, "low", "high"],
        [*pair_key, "low"],
        [*pair_key, "high"],
        pair_key,
    ]
    counts_df = contingency_df.groupingSets(
        grouping_sets, *pair_key, "low", "high"
    ).agg(F.sum("n").cast("double").alias("n"))

    def count_record_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n") * (F.col("n") - 1) / 2))

    by_low = F.col("low").isNotNull()
    by_high = F.col("high").isNotNull()
    pairs_both = count_record_pairs(by_low & by_high)
    pairs_total = count_record_pairs(~by_low & ~by_high)
    pairs_low = count_record_pairs(by_low & ~by_high)
    pairs_high = count_record_pairs(~by_low & by_high)
    ari = F.try_divide(
        2 * (pairs_both * pairs_total - pairs_low * pairs_high),
        pairs_low * (pairs_total - pairs_high) + pairs_high * (pairs_total - pairs_low),
    )
    scores_df = counts_df.groupBy(*pair_key).agg(
        F.count_if(by_low & by_high).alias("n_cells"), ari.alias("adjusted_rand")
    )
    k_pairs_df = create_local_df(spark, k_pairs, "k_low int, k_high int")
    return left_join_aggregates(k_pairs_df, scores_df).fillna(
        {"n_cells": 0, "adjusted_rand": 1.0}
    )


def compare_spaces(
    centers_df: DataFrame,
    spaces: Mapping[str, FeatureSpace],
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    """Score the same centers and count anomalies in several feature spaces, scanning each dataset once.

    Only records that are valid in every feature space are included.
    """
    spark = train_df.sparkSession
    clusterings = run_concurrently(
        spark,
        *(
            partial(Clustering.from_centers, centers_df, space)
            for space in spaces.values()
        ),
    )
    model_key = ["feature_space", "k"]
    cluster_key = ["feature_space", "k", "cluster_no"]

    def assign_clusters(df: DataFrame) -> DataFrame:
        for space in spaces.values():
            df = filter_valid_rows(df, space)
        by_space = zip(
            map(F.lit, spaces),
            (clustering.placements(spark) for clustering in clusterings),
            strict=True,
        )
        assigned_df = df.select(
            F.explode(F.create_map(*chain(*by_space))).alias(
                "feature_space", "placements"
            )
        )
        return assigned_df.select("feature_space", F.inline("placements"))

    train_stats_df = (
        assign_clusters(train_df)
        .groupBy(*cluster_key)
        .agg(F.avg("dist").alias("mean_dist"), F.max("dist").alias("threshold"))
    )
    train_stats_df = snapshot(
        train_stats_df,
        sum(clustering.n_clusters for clustering in clusterings),
        "clusters",
    )
    scores_df = train_stats_df.groupBy(*model_key).agg(
        F.count("*").cast("int").alias("n_nonempty"),
        (F.sum("mean_dist") / F.col("k")).alias("score"),
    )
    anomaly_counts_df = (
        assign_clusters(test_df)
        .join(F.broadcast(train_stats_df), cluster_key, "left")
        .groupBy(*model_key)
        .agg(F.count_if(F.col("dist") > F.zeroifnull("threshold")).alias("n_anomalies"))
    )
    model_rows = [
        (name, k, space.width)
        for name, space in spaces.items()
        for k in clusterings[0].models
    ]
    return (
        create_local_df(spark, model_rows, "feature_space string, k int, width int")
        .join(F.broadcast(scores_df), model_key, "left")
        .join(F.broadcast(anomaly_counts_df), model_key, "left")
        .fillna(0)
    )
