"""Single-linkage clustering: connected components of the graph that links vectors within a given radius.

To avoid an all-pairs comparison within dense groups, edges are found in three steps:

1. Compute the local connected components within each cell.
2. Compare one representative of each local component against nearby cells. This merges most of a dense group.
3. Compare every vector against the cells in range that contain a larger group than its own. One of any two
   linked groups is the smaller, so no link is missed, and few rows of a large group are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.centers import rounding_error_bound, squared_norms
from outskirts.models.tiles import to_matrix
from outskirts.operators.cells import SpatialPartitioning
from outskirts.operators.components import connected_components, union_components
from outskirts.operators.sharding import aggregate_for_join
from outskirts.runtime import checkpoint, collect_bounded, materialize

CELL_ROWS = 4096
MAX_COMPARED_PAIRS = 1 << 21
# A cell whose bounding box is exactly one radius away, up to rounding error, can still contain a neighbor.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def cluster_by_radius(df: DataFrame, radius: float) -> DataFrame:
    """Add ``group_id`` (the group's minimum ``record_id``) and ``group_size``, and drop ``features``.

    Two rows are linked if their ``features`` are at most ``radius`` apart. Identical vectors are
    deduplicated for clustering and joined back at the end. An unlinked row forms a singleton group.
    """
    digest = F.struct(
        F.xxhash64("features").alias("hash"),
        F.xxhash64(F.lit(1), "features").alias("rehash"),
    )
    df = materialize(df.withColumn("digest", digest), "linkage")
    points = df.groupBy("digest").agg(
        F.min("record_id").alias("record_id"),
        F.first("features").alias("features"),
        F.count("*").alias("copies"),
    )
    points = materialize(points, "points")
    groups = points.select(
        "digest",
        F.col("record_id").alias("group_id"),
        F.col("copies").alias("group_size"),
    )
    if radius > 0 and not points.isEmpty():
        groups = _assign_groups(points, _links(points, radius)).drop("record_id")
    return df.join(groups, "digest").drop("digest", "features")


def _links(points: DataFrame, radius: float) -> DataFrame:
    """Return an edge list with the same connected components as the full radius graph."""
    partitioning = SpatialPartitioning(
        points.select("record_id", "features"), CELL_ROWS
    )
    cell_points = partitioning.points.withColumn("radius", F.lit(float(radius)))
    find_edges = partial(
        partitioning.meet,
        compare=partial(_spanning_edges, radius),
        schema="node bigint, neighbor bigint",
    )
    local_edges = checkpoint(find_edges(cell_points))
    if len(partitioning.tree.children) == 1:
        return local_edges

    local_roots = cell_points.join(
        local_edges.select(F.col("node").alias("record_id")), "record_id", "anti"
    )
    groups = _assign_groups(
        points,
        local_edges.unionByName(
            find_edges(partitioning.travel(local_roots, RADIUS_TOLERANCE_FACTOR))
        ),
    ).drop("digest")
    members = cell_points.join(groups, "record_id")
    largest_group = np.zeros((len(partitioning.tree.children), 2), np.int64)
    max_by_cell = members.groupBy("cell").agg(F.max(F.struct("group_size", "group_id")))
    for cell, group in collect_bounded(max_by_cell, len(largest_group), "cells"):
        largest_group[cell] = group

    def has_larger_group(
        batch: pa.RecordBatch, row_indices: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        size, group_id = (
            batch[name].to_numpy()[row_indices] for name in ("group_size", "group_id")
        )
        return (largest_group[cell, 0] > size) | (largest_group[cell, 0] == size) & (
            largest_group[cell, 1] > group_id
        )

    known_edges = groups.selectExpr("record_id AS node", "group_id AS neighbor")
    return known_edges.unionByName(
        find_edges(
            partitioning.travel(members, RADIUS_TOLERANCE_FACTOR, has_larger_group)
        )
    )


def _assign_groups(points: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(checkpoint(edges)).withColumnRenamed(
        "node", "record_id"
    )
    members = points.drop("features").join(components, "record_id", "left")
    members = members.withColumn("group_id", F.coalesce("component", "record_id"))
    sizes = aggregate_for_join(members, "group_id", F.sum("copies").alias("group_size"))
    return materialize(
        members.join(sizes, "group_id").drop("component", "copies"), "groups"
    )


def _spanning_edges(radius: float, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Link query points (``visitors``) to a cell's points (``residents``) within ``radius``.

    Returns an edge from each non-root point to its component's root, which is its minimum ID.
    """
    ids = np.concatenate(
        [table["record_id"].to_numpy() for table in (visitors, residents)]
    )
    ids, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids))
    if len(visitors) and len(residents):
        query_vectors = to_matrix(visitors["features"])
        cell_vectors = to_matrix(residents["features"])
        batch_size = MAX_COMPARED_PAIRS // len(cell_vectors) + 1
        for start in range(0, len(query_vectors), batch_size):
            query_idx, point_idx = np.nonzero(
                _within_radius(
                    query_vectors[start : start + batch_size], cell_vectors, radius
                )
            )
            roots = union_components(
                roots,
                node_indices[start + query_idx],
                node_indices[len(query_vectors) + point_idx],
            )
    return pa.table({"node": ids, "neighbor": ids[roots]}).filter(ids != ids[roots])


def _within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of pairs within ``radius`` using one matrix product, rechecking borderline pairs exactly."""
    left_norms = squared_norms(left)[:, None]
    right_norms = squared_norms(right)
    excess = left_norms + right_norms - 2 * left @ right.T - radius**2
    borderline = np.abs(excess) <= rounding_error_bound(left.shape[1]) * (
        left_norms + right_norms
    )
    for row in np.flatnonzero(borderline.any(axis=1)):
        excess[row, borderline[row]] = (
            np.sqrt(squared_norms(right[borderline[row]] - left[row])) - radius
        )
    return excess <= 0
