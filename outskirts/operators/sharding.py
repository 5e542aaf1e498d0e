"""Helpers for mitigating data skew in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.runtime import broadcast_if_small


def aggregate_for_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a join back to data that may be skewed on that key.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. Wrapping the
    grouping key in a struct forces a separate shuffle of the aggregated side before the join.
    """
    return (
        df.groupBy(F.struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, F.col(key)[key])
    )


class ShardPlan:
    """Shard counts for salting each ``key``, sized so that a shard has at most roughly ``rows_per_shard`` rows.

    Grouping by the key and the salt column ``shard_col`` spreads a large group across multiple tasks.
    """

    def __init__(
        self, df: DataFrame, key: str, rows_per_shard: int, shard_col: str = "shard"
    ):
        self.key, self.name = key, shard_col
        n_shards = F.ceil(F.count("*") / rows_per_shard).alias("n_shards")
        self.counts = broadcast_if_small(df.groupBy(key).agg(n_shards))

    def split(self, df: DataFrame, unique_id_col: str) -> DataFrame:
        """Assign each row to one shard of its key by hash, so the assignment is stable across recomputation."""
        shard = F.pmod(F.xxhash64(unique_id_col), "n_shards")
        return (
            df.join(self.counts, self.key).withColumn(self.name, shard).drop("n_shards")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key. Keys missing from the sharded table are dropped."""
        shard = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        return (
            df.join(self.counts, self.key).withColumn(self.name, shard).drop("n_shards")
        )
