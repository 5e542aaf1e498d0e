"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_SEED = 42


def sample(
    df: DataFrame, fraction: float, seed: int = SAMPLE_SEED, key: str | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement.

    With a unique ``key``, sampling is hash-based and independent of storage layout and partitioning.
    Without one, the sample is reproducible only if the input files are split the same way.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return df
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.filter(
        F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") < fraction * 16**13
    )


def count_sampled_rows(sampled_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row with the counts ``n_sampled`` and ``n_total``."""
    flagged_df = sampled_df.select(F.lit(True).alias("sampled")).union(
        source_df.select(F.lit(False))
    )
    return flagged_df.agg(
        F.count_if("sampled").alias("n_sampled"),
        F.count_if(~F.col("sampled")).alias("n_total"),
    )
