"""Per-cluster statistics and scores for model comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.models.centers import assign_all, distances_to_centers
from outskirts.models.tiles import Tile
from outskirts.operators.assignment import Clustering
from outskirts.operators.blocks import VectorBlocks
from outskirts.runtime import snapshot

CLUSTER_KEY = ["k", "cluster_no"]
_METRIC_COLUMNS = ["n_rows", "sum_dist", "sum_sq_dist", "threshold"]
# Distances within this relative tolerance of their cluster's maximum are recomputed exactly.
_MAX_DISTANCE_TOLERANCE = 1e-8


def cluster_statistics(
    clustering: Clustering, records: DataFrame | VectorBlocks
) -> DataFrame:
    """Return each cluster's size and the mean, sum, sum of squares and maximum of its records' distances.

    The maximum is the cluster's ``threshold``. Empty clusters are included with all metrics set to 0.
    All models are evaluated in a single pass, and only partial aggregates are shuffled.
    """
    blocks = (
        records
        if isinstance(records, VectorBlocks)
        else VectorBlocks(records, clustering.space)
    )
    broadcast_models = clustering.broadcast(blocks.spark)
    width = blocks.width

    def aggregate_partition(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        metrics = {k: np.zeros((4, k)) for k in broadcast_models.value}
        for tile in tiles:
            assignments = assign_all(tile, list(broadcast_models.value.values()))
            for (k, model), (cluster, dist) in zip(
                broadcast_models.value.items(), assignments, strict=True
            ):
                metrics[k][:3] += [
                    np.bincount(cluster, tile.weights * dist**power, k)
                    for power in range(3)
                ]
                max_dist = metrics[k][3].copy()
                np.maximum.at(max_dist, cluster, dist)
                if len(
                    near_max := np.flatnonzero(
                        ~(dist <= max_dist[cluster] * (1 - _MAX_DISTANCE_TOLERANCE))
                        | np.isinf(dist)
                    )
                ):
                    # Use full-width vectors so that distances match those computed at inference bit for bit.
                    exact_dist = distances_to_centers(
                        tile.take(near_max).whole(width),
                        model.centers,
                        cluster[near_max],
                    )
                    np.maximum.at(metrics[k][3], cluster[near_max], exact_dist)
        for k, columns in metrics.items():
            keys = np.full(k, k, np.int32), np.arange(k, dtype=np.int32)
            yield pa.record_batch([*keys, *columns], [*CLUSTER_KEY, *_METRIC_COLUMNS])

    partials = blocks.map(
        aggregate_partition,
        f"k int, cluster_no int, {', '.join(f'{name} double' for name in _METRIC_COLUMNS)}",
    )
    zeros = clustering.cluster_numbers(blocks.spark).withColumns(
        dict.fromkeys(_METRIC_COLUMNS, F.lit(0.0))
    )
    return (
        partials.unionByName(zeros.coalesce(1))
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.zeroifnull(F.try_divide(F.sum("sum_dist"), F.sum("n_rows"))).alias(
                "mean_dist"
            ),
            F.sum("sum_dist").alias("sum_dist"),
            F.sum("sum_sq_dist").alias("sum_sq_dist"),
            F.max("threshold").alias("threshold"),
        )
    )


def model_scores(statistics: DataFrame) -> DataFrame:
    """Score each model as the sum of its per-cluster mean distances divided by ``k``. Lower is better.

    Clusters are weighted equally regardless of size, and an empty cluster adds 0 but still counts toward ``k``.
    A model can therefore improve its score by leaving clusters empty; check ``n_nonempty`` to detect this.
    """
    return statistics.groupBy("k").agg(
        (F.sum("mean_dist") / F.col("k")).alias("score"),
        F.count_if(F.col("n_rows") > 0).cast("int").alias("n_nonempty"),
        *(F.sum(name).alias(name) for name in ("n_rows", "sum_dist", "sum_sq_dist")),
    )


def describe_fit(
    clustering: Clustering, records: DataFrame | VectorBlocks
) -> DataFrame:
    """Eagerly compute :func:`cluster_statistics`, adding each model's ``score`` and ``n_used`` to its rows."""
    model_window = Window.partitionBy("k")
    statistics = cluster_statistics(clustering, records).withColumns(
        {
            "score": F.sum("mean_dist").over(model_window) / F.col("k"),
            "n_used": F.sum("n_rows").over(model_window),
        }
    )
    return snapshot(statistics, clustering.n_clusters, "clusters")


def left_join_aggregates(keys: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left join aggregates onto a small key table, leaving nulls for unmatched keys.

    ``aggregates`` must be grouped by those keys, which bounds the size of the broadcast.
    """
    return keys.join(F.broadcast(aggregates), keys.columns, "left")
