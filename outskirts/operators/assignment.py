"""Cluster assignment: apply fitted models to get each record's cluster and distance to its center."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.vectors import quote_identifier
from outskirts.models.centers import Centers, ClusterModel
from outskirts.models.tiles import to_matrix
from outskirts.operators.encoding import (
    NUMERIC_SPACE,
    FeatureSpace,
    VectorSpace,
    filter_valid_rows,
)
from outskirts.runtime import collect_bounded, create_local_df, share

MAX_CENTERS = 100_000


@dataclass(frozen=True)
class Clustering:
    """Models over one vector space, keyed by the requested number of clusters ``k``.

    A model may have fewer than ``k`` centers; the remaining cluster numbers are treated as empty clusters.
    """

    space: VectorSpace
    models: Mapping[int, ClusterModel]
    _broadcasts: dict[str, Broadcast] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_centers(
        cls, centers: DataFrame, space: FeatureSpace = NUMERIC_SPACE
    ) -> Clustering:
        """Load models from a DataFrame with columns ``k``, ``cluster_no`` and ``center``.

        ``center`` holds the unscaled numeric features, and categorical features are separate columns.
        Each center is encoded into ``space`` the same way as a record.
        """
        numerics = [
            f"get(center, {slot}) AS {quote_identifier(name)}"
            for slot, name in enumerate(space.numerics)
        ]
        features_df = centers.selectExpr("*", *numerics)
        is_valid = space.is_usable(features_df) & (F.size("center") == len(numerics))
        encoded_df = features_df.select(
            "k", "cluster_no", F.when(is_valid, space.vector()).alias("vector")
        )
        center_rows = collect_bounded(encoded_df, MAX_CENTERS, "centers")
        if any(row.vector is None for row in center_rows):
            raise ValueError(
                f"every center needs {len(numerics)} finite numbers and all categories of the space"
            )

        models = {}
        for k, rows in groupby(sorted(center_rows), lambda row: row.k):
            _, cluster_numbers, vectors = zip(*rows, strict=True)
            if cluster_numbers != tuple(range(min(len(cluster_numbers), k))):
                raise ValueError(
                    f"the centers for k={k} must be numbered from 0, below k and without gaps"
                )
            models[k] = Centers(np.array(vectors))
        if not models:
            raise ValueError("no centers were given")
        return cls(space, models)

    @property
    def n_clusters(self) -> int:
        """The total number of clusters across all models, which bounds the size of every per-cluster table."""
        return sum(self.models)

    def only(self, k: int) -> Clustering:
        """Return a clustering containing only the model for ``k``."""
        return Clustering(self.space, {k: self.models[k]})

    def ks(self, spark: SparkSession) -> DataFrame:
        """Return a row with ``k`` for each model."""
        return create_local_df(spark, [(k,) for k in self.models], "k int")

    def cluster_numbers(self, spark: SparkSession) -> DataFrame:
        """Return a row with ``k`` and ``cluster_no`` for each cluster."""
        return create_local_df(
            spark,
            [(k, cluster_no) for k in self.models for cluster_no in range(k)],
            "k int, cluster_no int",
        )

    def centers(self, spark: SparkSession) -> DataFrame:
        """Return a row with ``k``, ``cluster_no`` and ``center`` for each fitted center."""
        rows = [
            (k, *indexed_center)
            for k, model in self.models.items()
            for indexed_center in enumerate(model.centers)
        ]
        return create_local_df(
            spark, rows, "k int, cluster_no int, center array<double>"
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the models that have at least one center.

        The broadcast is created once per application and reused across query plans and micro-batches.
        """
        app_id = spark.sparkContext.applicationId
        if app_id not in self._broadcasts:
            non_empty_models = {
                k: model for k, model in self.models.items() if len(model.centers)
            }
            self._broadcasts[app_id] = share(spark, non_empty_models)
        return self._broadcasts[app_id]

    def placements(self, spark: SparkSession, packed: Column | None = None) -> Column:
        """Return an array column with one ``(k, cluster_no, dist)`` assignment per model, for valid rows.

        Distances from a batch to all centers take a single NumPy matrix product, which is more than ten
        times as fast as the equivalent column expressions.
        """
        layout = self.space.layout()
        broadcast_models = self.broadcast(spark)

        @F.arrow_udf("array<struct<k: int, cluster_no: int, dist: double>>")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            models = broadcast_models.value
            matrix = to_matrix(vectors)
            clusters = np.empty((len(matrix), len(models)), dtype=np.int32)
            dists = np.empty(clusters.shape)
            end = 0
            for tile in layout.tiles(matrix):
                start, end = end, end + len(tile.values)
                for model_index, model in enumerate(models.values()):
                    clusters[start:end, model_index], dists[start:end, model_index] = (
                        model.assign(tile)
                    )
            ks = np.tile(np.fromiter(models, np.int32), len(matrix))
            structs = pa.StructArray.from_arrays(
                [ks, clusters.ravel(), dists.ravel()], ["k", "cluster_no", "dist"]
            )
            lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * len(models)
            return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), structs)

        return assign_clusters(self.space.packed() if packed is None else packed)

    def assign(self, df: DataFrame, *, keep_unusable: bool = False) -> DataFrame:
        """Add ``k``, ``cluster_no`` and ``dist``, producing one row per record and model without a shuffle.

        Records without a valid vector are dropped, or kept as one row with null assignments if ``keep_unusable``.
        """
        spark = df.sparkSession
        if keep_unusable:
            packed = F.when(self.space.is_usable(df), self.space.packed())
            return df.select("*", F.inline_outer(self.placements(spark, packed)))
        return filter_valid_rows(df, self.space).select(
            "*", F.inline(self.placements(spark))
        )
