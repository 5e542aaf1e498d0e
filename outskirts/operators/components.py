"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.sharding import aggregate_for_join
from outskirts.runtime import materialize


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest reachable node ID), given ``node``/``neighbor`` edges.

    The smallest node of each component is omitted. ``adjacency_df`` is scanned several times, so it should be
    persisted. No task collects a node's adjacency list, and losing an executor costs at most one iteration.
    """
    edges_df = _canonicalize_edges(adjacency_df, "node", "neighbor")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star_step(_large_star_step(edges_df)), "edges")
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find within a task. On input and output, ``roots`` maps each node to its component's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _canonicalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented_df.filter("high != low").distinct()


def _least_neighbors(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_join(edges_df, "high", F.min("low").alias("least"))


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors_df = _least_neighbors(edges_df).withColumnRenamed("high", "low")
    return _canonicalize_edges(
        edges_df.join(min_neighbors_df, "low", "left").withColumn(
            "low", F.coalesce("least", "low")
        ),
        "high",
        "low",
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to its smallest neighbor."""
    new_src = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(
        edges_df.join(_least_neighbors(edges_df), "high").withColumn("moved", new_src),
        "moved",
        "least",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("side") == "high").alias("leaf")
    )
    return degrees_df.filter("leaf and degree > 1").isEmpty()
