"""Cutting a table of vectors into cells of bounded size, so that only nearby vectors have to meet.

A k-d tree is grown in steps: all points are counted by cell, and the crowded cells are split again on a
sample of their own points. The cells depend on the points alone, not on the cluster or on who visits them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.functions.vectors import aggregate_elementwise
from outskirts.models.kd_tree import KdTree
from outskirts.models.tiles import group_indices_by_key, to_matrix
from outskirts.operators.sampling import sample
from outskirts.operators.sharding import ShardPlan
from outskirts.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    create_local_df,
    share,
)

# These bound each sample that cells are split on.
SAMPLE_PER_CELL = 32
MIN_SAMPLE = 20_000
MAX_SAMPLE = 200_000
# Cells grow beyond the size that was asked for rather than let their boxes take more than about this.
BOX_BYTES = 256 << 20

# A cell that space cannot split any further, or that has very many visitors, is sharded by hash.
POINT_SHARD_ROWS = 262_144
VISITOR_SHARD_ROWS = 65_536


class SpatialPartitioning:
    """The ``points`` of a table with a unique ``record_id`` and ``features``, each with its ``cell``."""

    def __init__(self, points: DataFrame, cell_rows: int, min_rows: int = 1):
        """``points`` is read several times, so it should be stored, and it must not be empty."""
        n_points, width = points.agg(F.count("*"), F.max(F.size("features"))).first()
        box_bytes_per_cell = 2 * 2 * 8 * width
        cell_rows = max(cell_rows, n_points * box_bytes_per_cell // BOX_BYTES)
        self.tree = KdTree(np.empty((0, width)), cell_rows, min_rows)
        crowded = [(0, n_points)] if n_points > cell_rows else []
        while crowded:
            first_new = len(self.tree.children)
            cells_per_sample = MAX_SAMPLE // SAMPLE_PER_CELL + 1
            for start in range(0, len(crowded), cells_per_sample):
                self._split(
                    points,
                    dict(crowded[start : start + cells_per_sample]),
                    cell_rows,
                    min_rows,
                )
            sizes = (
                self.locate(points)
                .filter(F.col("cell") >= first_new)
                .groupBy("cell")
                .count()
            )
            too_large = sizes.filter(F.col("count") > 2 * cell_rows).sort(
                "count", "cell"
            )
            crowded = collect_bounded(too_large, len(self.tree.children), "cells")

        self.points = checkpoint(self.locate(points))
        self._shards, _ = run_concurrently(
            points.sparkSession,
            lambda: ShardPlan(self.points, "cell", POINT_SHARD_ROWS, "point_shard"),
            self._measure_boxes,
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the ``cell`` that each row's ``features`` lie in."""
        shared = share(rows.sparkSession, self.tree)

        @F.arrow_udf("bigint")
        def locate(features: pa.Array) -> pa.Array:
            return pa.array(shared.value.locate(to_matrix(features)))

        # Otherwise a filter on the cell gets its own copy of the function, and every task a second Python worker.
        return rows.withColumn("cell", locate.asNondeterministic()("features"))

    def travel(
        self,
        rows: DataFrame,
        reach: float = 1.0,
        worthwhile: (
            Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
    ) -> DataFrame:
        """Copy located rows to the other cells whose box is nearer than ``reach`` times their ``radius``.

        ``worthwhile(batch, positions, cells)`` can rule out more of these trips.
        """
        shared = share(rows.sparkSession, self.tree)
        cell_column = rows.columns.index("cell")

        def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                radii = batch["radius"].to_numpy() * reach
                for positions, cells in shared.value.reach(
                    to_matrix(batch["features"]), radii
                ):
                    going = cells != batch["cell"].to_numpy()[positions]
                    if worthwhile:
                        going &= worthwhile(batch, positions, cells)
                    yield batch.take(positions[going]).set_column(
                        cell_column, "cell", pa.array(cells[going])
                    )

        return checkpoint(rows.mapInArrow(travel, rows.schema.toNullable()))

    def meet(
        self,
        visitors: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``compare(visitors, points)`` on bounded parts, so that each visitor meets all points of its cell."""
        # Fresh column identities let the points themselves be the visitors.
        visitors = visitors.toDF(*visitors.columns)
        visitor_shards = ShardPlan(
            visitors, "cell", VISITOR_SHARD_ROWS, "visitor_shard"
        )
        keys = ["cell", "point_shard", "visitor_shard"]
        left = self._shards.replicate(
            visitor_shards.split(visitors, "record_id")
        ).groupBy(*keys)
        right = visitor_shards.replicate(
            self._shards.split(self.points, "record_id")
        ).groupBy(*keys)

        def compare_part(some: pa.Table, points: pa.Table) -> pa.Table:
            result = compare(some, points.sort_by("record_id"))
            # Workers are reused, and each would hold on to the memory of the largest part that it has met.
            pa.default_memory_pool().release_unused()
            return result

        return left.cogroup(right).applyInArrow(compare_part, schema)

    def _split(
        self, points: DataFrame, crowded: dict[int, int], cell_rows: int, min_rows: int
    ) -> None:
        n_rows = sum(crowded.values())
        fraction = min(
            1.0,
            min(max(n_rows // cell_rows * SAMPLE_PER_CELL, MIN_SAMPLE), MAX_SAMPLE)
            / n_rows,
        )
        wanted = F.broadcast(
            create_local_df(points.sparkSession, zip(crowded), "cell bigint")
        )
        sampled = self.locate(
            sample(points, fraction, key="record_id").select("features")
        )
        drawn = sampled.join(wanted, "cell", "semi").toArrow()
        vectors = to_matrix(drawn["features"])
        self.tree.graft(
            {
                cell: KdTree(
                    np.unique(vectors[own], axis=0), int(cell_rows * fraction), min_rows
                )
                for cell, own in group_indices_by_key(drawn["cell"].to_numpy())
            }
        )

    def _measure_boxes(self) -> None:
        """Give the tree the true extent of every cell. The result fetched here has one row per cell."""
        corners = (
            aggregate_elementwise(extreme, "features", self.tree.lows.shape[1]).alias(
                extreme
            )
            for extreme in ("min", "max")
        )
        boxes = self.points.groupBy("cell").agg(*corners).toArrow()
        self.tree.set_boxes(
            boxes["cell"].to_numpy(), to_matrix(boxes["min"]), to_matrix(boxes["max"])
        )
