"""Parquet input tables for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outskirts.schema import CATEGORIES, FEATURES, FIELDS, ddl

CONNECTIONS_SCHEMA = f"record_id bigint, {ddl(FIELDS)}"
FEED_SCHEMA = f"record_id bigint, sensor_id bigint, captured_at timestamp_ntz, received_at timestamp_ntz, {ddl(FEATURES)}"

SCHEMAS = {
    "train_connections": CONNECTIONS_SCHEMA,
    "test_connections": CONNECTIONS_SCHEMA,
    "connection_feed": FEED_SCHEMA,
    "connection_lines": "line_id bigint, data_set string, file_name string, raw_line string",
    "run_reports": "file_path string, series string, content string",
    "supplied_centers": f"k int, cluster_no int, {ddl(CATEGORIES)}, center array<double>",
    "label_families": "label string, family string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@dataclass(frozen=True)
class Tables:
    """Reads tables stored under ``folder`` as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def train(self) -> DataFrame:
        """Labelled connections for training."""
        return self.read("train_connections")

    @property
    def test(self) -> DataFrame:
        """Labelled connections from a later period, for scoring."""
        return self.read("test_connections")

    @property
    def feed(self) -> DataFrame:
        """Unlabelled live traffic. Rows that share a ``record_id`` are duplicate deliveries of one record."""
        return self.read("connection_feed")

    @property
    def lines(self) -> DataFrame:
        """Archived capture files, one row per line."""
        return self.read("connection_lines")

    @property
    def reports(self) -> DataFrame:
        """Archived run reports, one row per file."""
        return self.read("run_reports")

    @property
    def centers(self) -> DataFrame:
        """Supplied cluster centers for each k, numbered 0 to k - 1, unscaled and with categorical columns."""
        return self.read("supplied_centers")

    @property
    def families(self) -> DataFrame:
        """Lookup table from label to attack family."""
        return self.read("label_families")

    @property
    def embeddings(self) -> DataFrame:
        """Precomputed vectors, unrelated to the connection data."""
        return self.read("embeddings")
