"""Per-record predictions and model serialization for a fitted detector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.models.centers import ClusterModel
from outskirts.models.mixture import Mixture
from outskirts.models.tiles import to_matrix
from outskirts.models.tree import CenterTree
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import VectorSpace
from outskirts.runtime import create_local_df, share

MODEL_SCHEMA = "centers array<array<double>>, paths array<string>, weights array<double>, covariances array<array<array<double>>>"


def classify_records(detector: Detector, df: DataFrame) -> DataFrame:
    """Classify every record with a single-model detector, adding the component ``probability`` for a mixture.

    Each record is assigned to the cluster the model predicts, even if another center is nearer. Records
    without a valid feature vector are retained with null results.
    """
    [model], space = detector.clustering.models.values(), detector.clustering.space
    scored_df = detector.judge(df, keep_unusable=True).withColumnRenamed(
        "cluster_no", "prediction"
    )
    probability = F.lit(None).cast("double")
    if isinstance(model, Mixture):
        packed_vector = F.when(F.col("prediction").isNotNull(), space.packed())
        probability = _max_posterior(df.sparkSession, model, space, packed_vector)
    return scored_df.select(
        "record_id",
        "prediction",
        "dist",
        "threshold",
        "anomaly",
        probability.alias("probability"),
    )


def serialize_model(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Serialize the parameters needed for cluster assignment as a single row of ``MODEL_SCHEMA``.

    ``centers`` lists the cluster centers in order, followed by the internal nodes for a tree model. ``paths``
    encodes the path from the root to each node, with 0 for the first child and 1 for the second.
    """
    centers = model.centers
    paths = None
    weights = None
    covariances = None
    if isinstance(model, CenterTree):
        nodes = np.append(model.leaves, model.parents)
        heap_indices = model.heap_numbers()
        centers = model.nodes[nodes]
        paths = [f"{heap_indices[node]:b}"[1:] for node in nodes]
    if isinstance(model, Mixture):
        weights = model.weights
        covariances = [list(covariance) for covariance in model.covariances]
    return create_local_df(
        spark, [(list(centers), paths, weights, covariances)], MODEL_SCHEMA
    )


def _max_posterior(
    spark: SparkSession, mixture: Mixture, space: VectorSpace, packed_vector: Column
) -> Column:
    layout = space.layout()
    broadcast_mixture = share(spark, mixture)

    @F.arrow_udf("double")
    def compute_posterior(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        posteriors = np.zeros(len(vectors))
        tile_posteriors = [
            broadcast_mixture.value.density(tile)[1]
            for tile in layout.tiles(to_matrix(vectors))
        ]
        posteriors[valid_mask] = np.concatenate([[], *tile_posteriors])
        return pa.array(posteriors, mask=~valid_mask)

    return compute_posterior(packed_vector)
