"""Fit one small K-means detector per group (e.g. per service), for any number and size of groups.

The models are stored in a DataFrame that is joined to the data, so records are not shuffled as long as
it is small enough to broadcast. Each task pre-aggregates its rows for a group into a few vectors, which
are merged by tree aggregation, so a skewed group with a third of all records does not cause a bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.centers import (
    Centers,
    ClusterTotals,
    cluster_points,
    build_coreset,
)
from outskirts.models.tiles import (
    TILE_SCHEMA,
    Tile,
    iter_chunks,
    group_indices_by_key,
    to_matrix,
)
from outskirts.operators.blocks import FAN_IN
from outskirts.operators.encoding import VectorSpace, filter_valid_rows
from outskirts.operators.kmeans import SEED, StoppingCriteria
from outskirts.runtime import broadcast_if_small, cached

SUMMARY_PER_CLUSTER = 16


@dataclass(frozen=True)
class GroupDetectors:
    """One detector per value of the ``group`` column, each stored as a row of ``table``."""

    space: VectorSpace
    group: str
    table: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        space: VectorSpace,
        group: str,
        k: int,
        seed: int = SEED,
        stopping: StoppingCriteria = StoppingCriteria(),
    ) -> GroupDetectors:
        """Fit up to ``k`` centers and their thresholds per group. Rows with a null group key are dropped."""
        packed_df = filter_valid_rows(df.dropna(subset=group), space).select(
            F.col(group).alias("key"), space.packed()
        )
        fitter = _GroupFitter(
            space.width,
            packed_df.schema["key"].dataType.simpleString(),
            packed_df.rdd.getNumPartitions(),
        )
        with cached(fitter.tiles(packed_df, space)) as tiles_df:
            models_df = broadcast_if_small(fitter.start(tiles_df, k, seed))
            for _ in range(stopping.max_iterations):
                unconverged_df = models_df.filter(~F.col("settled"))
                if unconverged_df.isEmpty():
                    break
                updated_df = fitter.move(tiles_df.join(unconverged_df, "key"), stopping)
                models_df = broadcast_if_small(
                    models_df.filter("settled").unionByName(updated_df)
                )
            return cls(
                space,
                group,
                broadcast_if_small(fitter.measure(tiles_df.join(models_df, "key"))),
            )

    def clusters(self) -> DataFrame:
        """Return one row per group and center, with its training record count and maximum distance."""
        zipped = F.arrays_zip("center", "n_rows", "threshold")
        exploded_df = self.table.select(
            F.col("key").alias(self.group),
            F.posexplode(zipped).alias("cluster_no", "own"),
        )
        return exploded_df.select(self.group, "cluster_no", "own.*")

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``dist``, ``threshold`` and ``anomaly`` to the valid records whose group has a model."""
        layout = self.space.layout()
        width = self.space.width

        @F.arrow_udf("array<struct<cluster_no: int, dist: double>>")
        def assign_clusters(vectors: pa.Array, models: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            models = models.dictionary_encode()
            clusters = np.empty(len(matrix), np.int32)
            dists = np.empty(len(matrix))
            for model_index, row_indices in group_indices_by_key(
                models.indices.to_numpy()
            ):
                tile_results = map(
                    _deserialize_centers(models.dictionary[model_index], width).assign,
                    layout.tiles(matrix[row_indices]),
                )
                clusters[row_indices], dists[row_indices] = map(
                    np.concatenate, zip(*tile_results, strict=True)
                )
            assignments = pa.StructArray.from_arrays(
                [clusters, dists], ["cluster_no", "dist"]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(assignments) + 1), assignments
            )

        models_df = self.table.select(
            F.col("key").alias(self.group),
            "model",
            F.col("threshold").alias("thresholds"),
        )
        return (
            filter_valid_rows(df, self.space)
            .join(models_df, self.group)
            .select(
                *df.columns,
                "thresholds",
                F.inline(assign_clusters(self.space.packed(), "model")),
            )
            .withColumn("threshold", F.col("thresholds")[F.col("cluster_no")])
            .withColumn("anomaly", (F.col("dist") > F.col("threshold")).cast("int"))
            .drop("thresholds")
        )

    def without_model(self, df: DataFrame) -> DataFrame:
        """Return the valid records whose group was not seen during training."""
        known_groups_df = self.table.select(F.col("key").alias(self.group))
        return filter_valid_rows(df.dropna(subset=self.group), self.space).join(
            known_groups_df, self.group, "left_anti"
        )


def _deserialize_centers(model: pa.BinaryScalar, width: int) -> Centers:
    return Centers(np.frombuffer(model.as_buffer()).reshape(-1, width))


@dataclass(frozen=True)
class _GroupFitter:
    """Per-group fitting steps that aggregate tiles with a ``key`` and optional ``model`` into one row per key."""

    width: int
    key_type: str
    n_tasks: int

    def tiles(self, packed_df: DataFrame, space: VectorSpace) -> DataFrame:
        """Pack each partition's records into tiles that each contain a single group."""
        layout = space.layout()

        def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                keys = chunk[0].combine_chunks().dictionary_encode()
                matrix = to_matrix(chunk[1])
                for key_index, row_indices in group_indices_by_key(
                    keys.indices.to_numpy()
                ):
                    for tile in layout.folded_tiles(matrix[row_indices]):
                        yield tile.to_row().append_column(
                            "key", keys.dictionary.take([key_index])
                        )

        return packed_df.mapInArrow(build_tiles, f"{TILE_SCHEMA}, key {self.key_type}")

    def start(self, tiles_df: DataFrame, k: int, seed: int) -> DataFrame:
        """Initialize each group's centers by clustering a coreset of ``[weight, *vector]`` rows."""

        def map_tile(tile: Tile, _: None) -> np.ndarray:
            return np.column_stack([tile.weights, tile.vectors(self.width)])

        def merge(partials: Sequence[np.ndarray]) -> np.ndarray:
            stacked = np.vstack(partials)
            points = Tile.of(stacked[:, 1:], stacked[:, 0])
            return map_tile(
                build_coreset(
                    points, SUMMARY_PER_CLUSTER * k, np.random.default_rng(seed)
                ),
                None,
            )

        def finalize(coreset: np.ndarray) -> dict[str, Any]:
            model = cluster_points(
                Tile.of(coreset[:, 1:], coreset[:, 0]), k, np.random.default_rng(seed)
            )
            return {"model": model.centers.tobytes(), "settled": False}

        return self._reduce(
            tiles_df, map_tile, merge, finalize, "model binary, settled boolean"
        )

    def move(self, tiles_df: DataFrame, stopping: StoppingCriteria) -> DataFrame:
        """Run one K-means iteration by aggregating ``[*center, *cluster_totals]`` rows."""
        width = self.width

        def map_tile(tile: Tile, model: Centers) -> np.ndarray:
            return np.hstack(
                [
                    model.centers,
                    ClusterTotals.zeros(*model.centers.shape).add(tile, model).matrix,
                ]
            )

        def merge(partials: Sequence[np.ndarray]) -> np.ndarray:
            return np.hstack(
                [
                    partials[0][:, :width],
                    sum(partial[:, width:] for partial in partials),
                ]
            )

        def finalize(merged: np.ndarray) -> dict[str, Any]:
            old_centers = merged[:, :width]
            totals = ClusterTotals(merged[:, width:])
            new_centers = totals.means(old_centers)
            converged = stopping.settled(
                old_centers, new_centers, totals.counts, totals.sum_sq_dist.sum()
            )
            return {"model": new_centers.tobytes(), "settled": converged}

        return self._reduce(
            tiles_df, map_tile, merge, finalize, "model binary, settled boolean"
        )

    def measure(self, tiles_df: DataFrame) -> DataFrame:
        """Compute cluster sizes and thresholds by aggregating ``[count, max_dist, *center]`` rows."""

        def map_tile(tile: Tile, model: Centers) -> np.ndarray:
            clusters, dists = model.assign(tile.whole(self.width))
            max_dists = np.zeros(len(model.centers))
            np.maximum.at(max_dists, clusters, dists)
            return np.column_stack(
                [
                    np.bincount(clusters, tile.weights, len(max_dists)),
                    max_dists,
                    model.centers,
                ]
            )

        def merge(partials: Sequence[np.ndarray]) -> np.ndarray:
            return np.column_stack(
                [np.sum(partials, axis=0)[:, 0], np.max(partials, axis=0)[:, 1:]]
            )

        def finalize(merged: np.ndarray) -> dict[str, Any]:
            counts = merged[:, 0].astype(np.int64)
            max_dists = merged[:, 1]
            centers = merged[:, 2:]
            return {
                "model": centers.tobytes(),
                "center": list(centers),
                "n_rows": counts,
                "threshold": max_dists,
            }

        schema = "model binary, center array<array<double>>, n_rows array<bigint>, threshold array<double>"
        return self._reduce(tiles_df, map_tile, merge, finalize, schema)

    def _reduce(
        self,
        tiles_df: DataFrame,
        map_tile: Callable[[Tile, Any], np.ndarray],
        merge: Callable[[Sequence[np.ndarray]], np.ndarray],
        finalize: Callable[[np.ndarray], dict[str, Any]],
        schema: str,
    ) -> DataFrame:
        """Map each tile to a matrix, merge by key within and then across partitions, and finalize one row per key."""

        def build_row(key: pa.Scalar, **values: Any) -> pa.Table:
            return pa.table(
                {
                    "key": pa.repeat(key, 1),
                    **{name: [value] for name, value in values.items()},
                }
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged: dict[pa.Scalar, list[np.ndarray]] = {}
            for batch in batches:
                for row_index, key in enumerate(batch["key"]):
                    model = (
                        _deserialize_centers(batch["model"][row_index], self.width)
                        if "model" in batch.column_names
                        else None
                    )
                    merged[key] = [
                        merge(
                            [
                                *merged.get(key, []),
                                map_tile(Tile.from_row(batch, row_index), model),
                            ]
                        )
                    ]
            for key, [matrix] in merged.items():
                yield from build_row(key, matrix=list(matrix)).to_batches()

        def merge_partials(partials: pa.Table) -> np.ndarray:
            return merge(
                [
                    to_matrix(matrix.values)
                    for matrix in partials.sort_by("task")["matrix"]
                ]
            )

        def merge_intermediate(key: tuple, partials: pa.Table) -> pa.Table:
            return build_row(
                key[0], matrix=list(merge_partials(partials)), task=key[1].as_py()
            )

        def merge_final(key: tuple, partials: pa.Table) -> pa.Table:
            return build_row(key[0], **finalize(merge_partials(partials)))

        partials_df = tiles_df.mapInArrow(
            aggregate_partition, f"key {self.key_type}, matrix array<array<double>>"
        )
        partials_df = partials_df.withColumn(
            "task", F.spark_partition_id().cast("bigint")
        )
        n_partials = self.n_tasks
        while n_partials > FAN_IN:
            grouped = partials_df.withColumn(
                "bundle", F.floor(F.col("task") / FAN_IN)
            ).groupBy("key", "bundle")
            partials_df = grouped.applyInArrow(
                merge_intermediate, partials_df.schema.toNullable()
            )
            n_partials = n_partials / FAN_IN
        return partials_df.groupBy("key").applyInArrow(
            merge_final, f"key {self.key_type}, {schema}"
        )
