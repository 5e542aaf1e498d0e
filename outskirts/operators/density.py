"""Anomaly detection using mixture density, which accounts for cluster shape as well as distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.models.mixture import Mixture
from outskirts.models.tiles import to_matrix
from outskirts.operators.encoding import VectorSpace, filter_valid_rows
from outskirts.operators.ranking import order_statistics, per_mille_rank
from outskirts.runtime import create_local_df, share


def describe_components(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return one row per component with its current index, original index, weight, mean and covariance."""
    components = zip(
        mixture.origins.tolist(),
        mixture.weights,
        mixture.centers,
        map(list, mixture.covariances),
        strict=True,
    )
    return create_local_df(
        spark,
        [(cluster_no, *component) for cluster_no, component in enumerate(components)],
        "cluster_no int, origin int, weight double, center array<double>, covariance array<array<double>>",
    )


def with_density(df: DataFrame, space: VectorSpace, mixture: Mixture) -> DataFrame:
    """Return the valid records with their most probable component, its ``probability`` and the ``log_density``."""
    layout = space.layout()
    shared_mixture = share(df.sparkSession, mixture)

    # Return single-element arrays and unnest them with inline, so a downstream filter cannot re-evaluate the UDF.
    @F.arrow_udf(
        "array<struct<cluster_no: int, probability: double, log_density: double>>"
    )
    def compute_density(vectors: pa.Array) -> pa.Array:
        tile_results = map(
            shared_mixture.value.density, layout.tiles(to_matrix(vectors))
        )
        component, probability, log_density = map(
            np.concatenate, zip(*tile_results, strict=True)
        )
        results = pa.StructArray.from_arrays(
            [component.astype(np.int32), probability, log_density],
            ["cluster_no", "probability", "log_density"],
        )
        return pa.ListArray.from_arrays(np.arange(len(results) + 1), results)

    valid_df = filter_valid_rows(df, space).filter(F.lit(len(mixture.centers) > 0))
    return valid_df.select("*", F.inline(compute_density(space.packed())))


@dataclass(frozen=True)
class DensityDetector:
    """Flags the records whose log density under a mixture is strictly below ``cutoff``."""

    space: VectorSpace
    mixture: Mixture
    cutoff: float | None

    @classmethod
    def learn(
        cls,
        space: VectorSpace,
        mixture: Mixture,
        train_df: DataFrame,
        per_mille: int = 1,
    ) -> DensityDetector:
        """Set the cutoff to the exact ``per_mille`` quantile of the training log densities."""
        densities_df = with_density(train_df, space, mixture).withColumn(
            "data_set", F.lit("train")
        )
        cutoff_row = order_statistics(
            densities_df, ["data_set"], "log_density", cutoff=per_mille_rank(per_mille)
        ).first()
        return cls(space, mixture, cutoff_row["cutoff"] if cutoff_row else None)

    def judge(self, df: DataFrame) -> DataFrame:
        """Add the :func:`with_density` columns and a 0/1 ``anomaly`` flag."""
        is_anomaly = F.col("log_density") < F.lit(self.cutoff)
        return with_density(df, self.space, self.mixture).withColumn(
            "anomaly", is_anomaly.cast("int")
        )
