"""Helpers for reading a corpus and materializing intermediate per-document results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.runtime import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_for_hash_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize per-document results that will be joined back to the document texts.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join is used instead, which
    avoids sorting the texts.
    """
    return materialize(df, label).hint("shuffle_hash")
