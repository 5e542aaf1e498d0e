"""Distributed k-nearest-neighbor join between two DataFrames of any size.

Points are spatially partitioned into cells. Each query first searches its own cell to get a search
radius, then searches only the other cells whose bounding box is within that radius. There is no cap on
the search: a cell is pruned only if it provably contains no closer neighbor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.models.kd_tree import knn_search
from outskirts.models.tiles import to_matrix
from outskirts.operators.cells import SpatialPartitioning
from outskirts.operators.ranking import top_n_per_group
from outskirts.runtime import checkpoint, create_local_df

CELL_ROWS = 32_768


def nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    n: int,
    approx_factor: float = 1.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find each query's ``n`` nearest points. Both inputs need ``features`` and a unique ``record_id``.

    The result has ``record_id``, ``neighbor_id``, the exact ``dist``, the neighbor's ``carry`` columns
    and its 1-based rank in ``place``. The search is exact by default. An ``approx_factor`` above 1 prunes
    more aggressively, while keeping every distance at most ``approx_factor`` times that of the exact
    result. In both modes, each query's result is independent of the other queries.
    """
    base_schema = StructType.fromDDL(
        "record_id bigint, neighbor_id bigint, dist double"
    )
    schema = StructType([*base_schema, *points.select(*carry).schema]).toNullable()
    points = _limit_duplicate_points(points.select("record_id", "features", *carry), n)
    if points.isEmpty():
        return create_local_df(points.sparkSession, [], schema).withColumn(
            "place", F.lit(1)
        )

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        indices = np.full((len(cell_queries), 1), -1)
        dists = np.zeros((len(cell_queries), 1))
        if len(cell_queries) and len(cell_points):
            vectors = to_matrix(cell_queries["features"]), to_matrix(
                cell_points["features"]
            )
            indices, dists = knn_search(
                *vectors, cell_queries["radius"].to_numpy(), n, approx_factor
            )
        rows, ranks = np.nonzero(indices >= 0)
        neighbor_id, *passthrough_cols = (
            cell_points.select(["record_id", *carry]).take(indices[rows, ranks]).columns
        )
        return pa.table(
            [
                cell_queries["record_id"].take(rows),
                neighbor_id,
                dists[rows, ranks],
                *passthrough_cols,
            ],
            schema.names,
        )

    def select_nearest(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["record_id"], ["dist", "neighbor_id"], n)

    partitioning = SpatialPartitioning(points, CELL_ROWS, n)
    assigned_queries = checkpoint(
        partitioning.locate(queries.select("record_id", "features"))
    )
    local_knn = checkpoint(
        select_nearest(
            partitioning.meet(
                assigned_queries.withColumn("radius", F.lit(np.inf)),
                search_cell,
                schema,
            )
        )
    )
    radii = local_knn.filter(F.col("place") == n).select(
        "record_id", F.col("dist").alias("radius")
    )
    pending_queries = (
        assigned_queries.join(radii, "record_id", "left")
        .fillna({"radius": np.inf})
        .filter(F.col("radius") > 0)
    )
    return select_nearest(
        local_knn.drop("place").unionByName(
            partitioning.meet(
                partitioning.travel(pending_queries, 1 / approx_factor),
                search_cell,
                schema,
            )
        )
    )


def _limit_duplicate_points(points: DataFrame, n: int) -> DataFrame:
    """Keep at most ``n`` rows per distinct vector, applying the limit in each task before the shuffle."""
    hashed = points.withColumns(
        {"hash": F.xxhash64("features"), "rehash": F.xxhash64(F.lit(1), "features")}
    )
    return checkpoint(
        top_n_per_group(hashed, ["hash", "rehash"], ["record_id"], n).select(
            points.columns
        )
    )
