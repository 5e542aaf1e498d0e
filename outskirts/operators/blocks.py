"""Distributed passes over a table's vectors, used by all model fitting and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from outskirts.functions.vectors import literal_array
from outskirts.models.centers import ClusterTotals, ClusterModel, assign_all
from outskirts.models.tiles import (
    TILE_SCHEMA,
    VectorLayout,
    Tile,
    FeatureView,
    iter_chunks,
    row_keys,
    splitmix64,
    to_lists,
    to_matrix,
)
from outskirts.operators.encoding import VectorSpace, filter_valid_rows
from outskirts.operators.ranking import top_n_per_group
from outskirts.runtime import cached, collect_bounded, share

# Partial results up to this total size are collected directly; larger ones are first reduced with a shuffle.
DIRECT_RESULT_BYTES = 320 << 20
# Each task returns a partial result as large as the models, so limit the number of tasks per core.
TASKS_PER_CORE = 3
# Approximate input size limit per task, before compaction into tiles. Takes precedence over TASKS_PER_CORE.
TASK_BYTES = 256 << 20
# Maximum number of task results merged in one tree-reduce step.
FAN_IN = 256
# Sort buffer size per task. A larger buffer makes the records within each tile more similar.
SORTED_BYTES = 64 << 20


class VectorBlocks:
    """A table's vectors, exposed to tasks as tiles.

    One pass can evaluate any number of models, and the size of its result depends only on those models.
    """

    def __init__(self, df: DataFrame, space: VectorSpace):
        """Prepare a single pass that reads directly from ``df``. For multiple passes, use :meth:`cached`."""
        self.spark = df.sparkSession
        self.width = space.width
        self._source = filter_valid_rows(df, space).select(
            space.packed().alias("packed")
        )
        self._to_tiles = partial(_decode_records, space.layout())

    @classmethod
    @contextmanager
    def cached(cls, df: DataFrame, space: VectorSpace) -> Iterator[VectorBlocks]:
        """Cache the tiles within a ``with`` block, in bounded-size partitions balanced across all cores.

        Records are serialized from the JVM value by value only once; each pass then transfers whole tiles
        as bytes. Duplicate records within a task are stored once with a weight, so they add almost no
        cost. Lost tiles are recomputed from ``df``, which must therefore have a deterministic row order,
        as file sources do. Checkpoint ``df`` first if it is the output of a shuffle.
        """
        blocks, layout = cls(df, space), space.layout()
        cores = blocks.spark.sparkContext.defaultParallelism
        # Estimate size from the row count: a few well-compressed input splits can hold any number of records.
        min_waves = math.ceil(df.count() * layout.packed_bytes / (cores * TASK_BYTES))
        # Use equal-sized tasks in a multiple of the core count to avoid stragglers.
        blocks._n_tasks = cores * max(
            1, min(blocks._n_tasks // cores, TASKS_PER_CORE), min_waves
        )
        tiles = blocks._source.mapInArrow(
            partial(_serialize_tiles, layout), TILE_SCHEMA
        ).repartition(blocks._n_tasks)
        with cached(tiles):
            blocks._source, blocks._to_tiles = tiles, _deserialize_tiles
            yield blocks

    @cached_property
    def _n_tasks(self) -> int:
        return self._source.rdd.getNumPartitions()

    def through(self, view: FeatureView) -> VectorBlocks:
        """Return the vectors projected through ``view``, backed by the same cache."""
        projected, to_tiles = copy(self), self._to_tiles
        projected.width, projected._to_tiles = view.width, lambda batches: view.tiles(
            to_tiles(batches)
        )
        return projected

    def map(
        self, task: Callable[[Iterator[Tile]], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``task`` to the tiles of each partition."""
        to_tiles = self._to_tiles
        return self._source.mapInArrow(lambda batches: task(to_tiles(batches)), schema)

    def total(
        self,
        accumulate: Callable[[np.ndarray, Tile, Any], None],
        model: Any,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Call ``accumulate(matrix, tile, model)`` on every tile and return the sum of the per-partition matrices."""
        broadcast_model = share(self.spark, model)

        def aggregate_partition(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
            matrix = np.zeros(shape)
            for tile in tiles:
                accumulate(matrix, tile, broadcast_model.value)
            nonzero_rows = np.flatnonzero(matrix.any(axis=1))
            yield pa.record_batch(
                {"line": nonzero_rows, "values": to_lists(matrix[nonzero_rows])}
            )

        partials = self.map(aggregate_partition, "line long, values array<double>")
        if self._too_large_to_fetch(shape):
            partials = _tree_reduce_partials(partials, self._n_tasks)
        collected = partials.toArrow()
        broadcast_model.destroy()

        total = np.zeros(shape)
        for batch in collected.to_batches():
            for row_index, values in zip(
                batch["line"].to_numpy(), to_matrix(batch["values"]), strict=True
            ):
                total[row_index] += values
        return total

    def cluster_totals(self, models: Sequence[ClusterModel]) -> list[ClusterTotals]:
        """Assign every record under each model and aggregate per-cluster totals in a single pass."""
        *offsets, n_clusters = np.cumsum([0, *(len(model.centers) for model in models)])

        def accumulate(
            matrix: np.ndarray, tile: Tile, broadcast_models: Sequence[ClusterModel]
        ) -> None:
            by_model = zip(offsets, assign_all(tile, broadcast_models), strict=True)
            ClusterTotals(matrix).add_assigned(
                tile, [(offset + cluster, dist) for offset, (cluster, dist) in by_model]
            )

        total = self.total(
            accumulate, list(models), (n_clusters, ClusterTotals.N_SCALARS + self.width)
        )
        return [ClusterTotals(part) for part in np.split(total, offsets[1:])]

    def cluster_totals_through(
        self, views: Sequence[FeatureView], models: Sequence[ClusterModel]
    ) -> list[ClusterTotals]:
        """Like :meth:`cluster_totals`, but with a separate feature view for each model."""
        ends = np.cumsum([len(model.centers) for model in models])

        def split_by_model(matrix: np.ndarray) -> list[ClusterTotals]:
            parts = zip(np.split(matrix, ends[:-1]), views, strict=True)
            return [
                ClusterTotals(part[:, : ClusterTotals.N_SCALARS + view.width])
                for part, view in parts
            ]

        def accumulate(
            matrix: np.ndarray, tile: Tile, broadcast_models: Sequence[ClusterModel]
        ) -> None:
            for totals, view, model in zip(
                split_by_model(matrix), views, broadcast_models, strict=True
            ):
                for projected in view.tiles([tile]):
                    totals.add_assigned(projected, assign_all(projected, [model]))

        return split_by_model(
            self.total(
                accumulate,
                list(models),
                (ends[-1], ClusterTotals.N_SCALARS + self.width),
            )
        )

    def draw(
        self,
        size: int,
        seeds: Sequence[int],
        reference_model: ClusterModel | None = None,
    ) -> list[np.ndarray]:
        """Sample up to ``size`` distinct vectors for each seed.

        Each vector is weighted by its frequency or, if ``reference_model`` is given, by its squared
        distance to its assigned center in that model.
        """
        if reference_model:
            return self.draw_at(
                lambda tile: assign_all(tile, [reference_model])[0][1] ** 2, size, seeds
            )
        sampled_rows = self._draw_digests(size, seeds)
        vector_by_digest = self._vectors_with([row.digest for row in sampled_rows])
        samples = (
            [vector_by_digest[row.digest] for row in sampled_rows if row.seed == seed]
            for seed in seeds
        )
        return [
            np.array(vectors).reshape(len(vectors), self.width) for vectors in samples
        ]

    def draw_at(
        self, weight_fn: Callable[[Tile], np.ndarray], size: int, seeds: Sequence[int]
    ) -> list[np.ndarray]:
        """Sample up to ``size`` distinct vectors for each seed in one pass, weighted by ``weight_fn(tile)``.

        Uses weighted reservoir sampling: each vector gets an exponentially distributed key (``wait``) whose
        rate is its weight, and the smallest keys are kept. The key is derived from a hash of the seed and
        the vector, so the sample does not depend on partitioning or on the size of the Spark cluster.
        """
        broadcast_weight_fn = share(self.spark, weight_fn)
        width = self.width

        def sample_partition(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
            reservoirs = {seed: (np.empty(0), np.empty((0, width))) for seed in seeds}
            for tile in tiles:
                weights = broadcast_weight_fn.value(tile)
                eligible = tile.take(np.flatnonzero(weights))
                weights = weights[weights > 0]
                digests = eligible.digests()
                for seed, (keys, vectors) in reservoirs.items():
                    new_keys = (
                        -np.log((splitmix64(digests + np.uint64(seed)) + 0.5) / 2.0**64)
                        / weights
                    )
                    candidates = np.flatnonzero(
                        new_keys < (keys[-1] if len(keys) == size else np.inf)
                    )
                    if len(candidates):
                        vectors = np.vstack(
                            [vectors, eligible.take(candidates).vectors(width)]
                        )
                        reservoirs[seed] = _select_bottom_k(
                            np.append(keys, new_keys[candidates]), vectors, size
                        )
            for seed, (keys, vectors) in reservoirs.items():
                yield pa.record_batch(
                    {
                        "seed": np.full(len(keys), seed),
                        "wait": keys,
                        "vector": to_lists(vectors),
                    }
                )

        partials = self.map(
            sample_partition, "seed long, wait double, vector array<double>"
        )
        if self._too_large_to_fetch((size * len(seeds), width)):
            deduplicated_df = partials.groupBy("seed", "vector").agg(
                F.min("wait").alias("wait")
            )
            partials = top_n_per_group(deduplicated_df, ["seed"], ["wait"], size)
        collected = partials.toArrow()
        broadcast_weight_fn.destroy()

        row_seeds = collected["seed"].to_numpy()
        keys = collected["wait"].to_numpy()
        vectors = to_matrix(collected["vector"]).reshape(len(keys), width)
        return [
            _select_bottom_k(keys[row_seeds == seed], vectors[row_seeds == seed], size)[
                1
            ]
            for seed in seeds
        ]

    def _draw_digests(self, size: int, seeds: Sequence[int]) -> list[Row]:
        """Return ``seed``, ``wait`` and ``digest`` for a frequency-weighted sample. Shuffles digests, not vectors."""

        def compute_digests(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
            for tile in tiles:
                yield pa.record_batch(
                    {"digest": tile.digests().view(np.int64), "copies": tile.weights}
                )

        uniform = (
            F.xxhash64("seed", "digest").cast("double") + 2.0**63 + 0.5
        ) / 2.0**64
        keys_df = (
            self.map(compute_digests, "digest long, copies double")
            .groupBy("digest")
            .agg(F.sum("copies").alias("copies"))
            .withColumn("seed", F.explode(literal_array(list(seeds), "bigint")))
            .select("seed", (-F.ln(uniform) / F.col("copies")).alias("wait"), "digest")
        )
        sampled_df = top_n_per_group(
            keys_df, ["seed"], ["wait", "digest"], size
        ).select(keys_df.columns)
        return sorted(collect_bounded(sampled_df, size * len(seeds), "drawn vectors"))

    def _vectors_with(self, digests: Sequence[int]) -> dict[int, list[float]]:
        target_digests = np.array(digests, np.int64)
        width = self.width

        def lookup_vectors(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
            for tile in tiles:
                matched, rows, _ = np.intersect1d(
                    tile.digests().view(np.int64), target_digests, return_indices=True
                )
                yield pa.record_batch(
                    {
                        "digest": matched,
                        "vector": to_lists(tile.take(rows).vectors(width)),
                    }
                )

        vectors = (
            self.map(lookup_vectors, "digest long, vector array<double>")
            .groupBy("digest")
            .agg(F.min("vector"))
        )
        return dict(collect_bounded(vectors, len(digests), "drawn vectors"))

    def _too_large_to_fetch(self, shape: tuple[int, int]) -> bool:
        return self._n_tasks * shape[0] * shape[1] * 8 > DIRECT_RESULT_BYTES


def _tree_reduce_partials(partials: DataFrame, n_tasks: int) -> DataFrame:
    """Sum the tasks' partial results with a tree reduction, merging at most ``FAN_IN`` rows per group."""
    partials = partials.withColumn("bundle", F.spark_partition_id().cast("bigint"))
    while n_tasks > 1:
        grouped = partials.withColumn(
            "bundle", F.floor(F.col("bundle") / FAN_IN)
        ).groupBy("line", "bundle")
        partials = grouped.applyInArrow(_sum_partials, partials.schema.toNullable())
        n_tasks = -(-n_tasks // FAN_IN)
    return partials


def _sum_partials(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        to_matrix(batch["values"]).sum(axis=0, keepdims=True) for batch in batches
    )
    yield pa.record_batch(
        {
            "line": pa.repeat(key[0], 1),
            "values": to_lists(total),
            "bundle": pa.repeat(key[1], 1),
        }
    )


def _select_bottom_k(
    keys: np.ndarray, vectors: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``size`` distinct vectors with the smallest sampling keys."""
    order = np.argsort(keys)
    selected = (
        order[np.sort(np.unique(row_keys(vectors[order]), return_index=True)[1])[:size]]
        if len(order)
        else order
    )
    return keys[selected], vectors[selected]


def _decode_records(
    layout: VectorLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[Tile]:
    return (
        tile for batch in batches for tile in layout.tiles(to_matrix(batch["packed"]))
    )


def _serialize_tiles(
    layout: VectorLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, SORTED_BYTES):
        yield from map(Tile.to_row, layout.tight_tiles(to_matrix(chunk["packed"])))


def _deserialize_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    return (Tile.from_row(batch, row) for batch in batches for row in range(len(batch)))
