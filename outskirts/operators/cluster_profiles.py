"""Per-cluster profiles: feature and distance quantiles, distinct counts, and train/test drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.vectors import literal_array, quote_identifier
from outskirts.operators.assignment import Clustering
from outskirts.operators.profiling import both_sets
from outskirts.operators.scoring import CLUSTER_KEY, left_join_aggregates
from outskirts.schema import NUMERICS

# Sketch sizes. The rank error within a cluster is at most 0.025% for distances and about 0.07%
# for features; distinct counts have a standard error of 0.4%.
DISTANCE_ACCURACY = 4000
FEATURE_SKETCH_SIZE = 4096
DISTINCT_SKETCH_BITS = 16


def cluster_drift(
    clustering: Clustering, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compare each cluster's row count, share of rows and mean distance between the train and test sets."""
    datasets = ("train", "test")
    dists = {
        name: F.when(F.col("data_set") == name, F.col("dist")) for name in datasets
    }
    stats_df = (
        clustering.assign(both_sets(train_df, test_df))
        .groupBy(*CLUSTER_KEY)
        .agg(
            *(F.count(dists[name]).alias(f"n_{name}") for name in datasets),
            *(F.avg(dists[name]).alias(f"{name}_mean_dist") for name in datasets),
        )
    )
    model_window = Window.partitionBy("k")
    shares = {
        f"{name}_share": F.try_divide(
            f"n_{name}", F.sum(f"n_{name}").over(model_window)
        )
        for name in datasets
    }
    return (
        left_join_aggregates(
            clustering.cluster_numbers(train_df.sparkSession), stats_df
        )
        .fillna(0)
        .withColumns(shares)
    )


def distance_quantiles(assigned_df: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of each non-empty cluster's distances from one mergeable sketch."""
    estimates = F.percentile_approx(
        "dist", [per_mille / 1000 for per_mille in per_milles], DISTANCE_ACCURACY
    )
    return (
        assigned_df.groupBy(*CLUSTER_KEY)
        .agg(F.count("*").alias("n_rows"), estimates.alias("dist"))
        .withColumn("per_mille", literal_array(per_milles, "int"))
        .select(*CLUSTER_KEY, "n_rows", F.inline(F.arrays_zip("per_mille", "dist")))
    )


def feature_quantiles(
    assigned_df: DataFrame, numeric_cols: Sequence[str] = NUMERICS
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of every numeric feature in each non-empty cluster."""
    sketches = ", ".join(
        f"kll_sketch_agg_double(double({quote_identifier(name)}), {FEATURE_SKETCH_SIZE})"
        for name in numeric_cols
    )
    quantiles = F.expr(
        "kll_sketch_get_quantile_double(sketch, array(0.05D, 0.5D, 0.95D))"
    )
    return (
        assigned_df.groupBy(*CLUSTER_KEY)
        .agg(F.count("*").alias("n_rows"), F.expr(f"array({sketches})").alias("sketch"))
        .withColumn("feature", literal_array(numeric_cols, "string"))
        .select(*CLUSTER_KEY, "n_rows", F.inline(F.arrays_zip("feature", "sketch")))
        .select(*CLUSTER_KEY, "feature", "n_rows", quantiles.alias("at"))
        .selectExpr(
            *CLUSTER_KEY,
            "feature",
            "n_rows",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )


def distinct_vectors(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Estimate the number of distinct vectors in each cluster, including empty clusters."""
    sketch = F.hll_sketch_agg(
        F.xxhash64(clustering.space.packed()), DISTINCT_SKETCH_BITS
    )
    stats_df = (
        clustering.assign(df)
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("n_distinct"),
        )
    )
    return left_join_aggregates(
        clustering.cluster_numbers(df.sparkSession), stats_df
    ).fillna(0)
