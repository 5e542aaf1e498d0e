"""PCA projection of traffic records onto a two-dimensional density map."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.tiles import Tile, to_lists, to_matrix
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.detection import Detector
from outskirts.operators.profiling import both_sets
from outskirts.runtime import MAX_BROADCAST_BYTES, TooLargeError


def principal_axes(
    blocks: VectorBlocks, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the top ``n_components`` principal axes as unit row vectors.

    Each axis is oriented so that its entries have a non-negative sum. Moments are computed in a single pass.
    """
    width = blocks.width
    if 8 * width**2 > MAX_BROADCAST_BYTES:
        raise TooLargeError(f"a covariance of width {width} is too large")

    def accumulate_moments(acc: np.ndarray, tile: Tile, _: None) -> None:
        indices = np.append(tile.slots, width)
        values = np.column_stack([tile.values, np.ones(len(tile.values))])
        acc[np.ix_(indices, indices)] += (values.T * tile.weights) @ values

    moments = blocks.total(accumulate_moments, None, (width + 1, width + 1))
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors.T[
        ::-1
    ][:n_components]
    return mean, axes * np.where(axes.sum(axis=1, keepdims=True) < 0, -1, 1)


def density_map(
    detector: Detector,
    train_df: DataFrame,
    test_df: DataFrame,
    cells_per_unit: int = 10,
) -> DataFrame:
    """Count records and anomalies by dataset, cluster and grid cell. PCA is fitted on the training set only."""
    space = detector.clustering.space
    layout, (mean, axes) = space.layout(), principal_axes(
        VectorBlocks(train_df, space), 2
    )

    @F.arrow_udf("array<double>")
    def project(packed: pa.Array) -> pa.Array:
        return to_lists(
            np.vstack(
                [
                    (tile.values - mean) @ axes.T
                    for tile in layout.tiles(to_matrix(packed))
                ]
            )
        )

    cell_x, cell_y = (
        F.floor(cells_per_unit * F.col("position")[axis]) for axis in range(2)
    )
    return (
        detector.judge(both_sets(train_df, test_df))
        .withColumn("position", project(space.packed()))
        .groupBy(
            "data_set",
            "k",
            "cluster_no",
            cell_x.alias("cell_x"),
            cell_y.alias("cell_y"),
        )
        .agg(F.count("*").alias("n_rows"), F.sum("anomaly").alias("n_anomalies"))
    )
