"""Shared setup for the predefined jobs: supplied models, capture files and output directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import NUMERIC_SPACE, FeatureSpace
from outskirts.operators.recipes import DEFAULT_K
from outskirts.runtime import new_scratch_folder
from outskirts.sources.captures import write_lines
from outskirts.sources.files import Location
from outskirts.sources.tables import Tables

ALL_K = None


def supplied_centers(tables: Tables, k: int | None = DEFAULT_K) -> DataFrame:
    """Return the supplied centers for one k, or for every k if ``k`` is ``ALL_K``."""
    return tables.centers if k is ALL_K else tables.centers.filter(F.col("k") == k)


def load_supplied_clustering(
    tables: Tables, k: int | None = DEFAULT_K, space: FeatureSpace = NUMERIC_SPACE
) -> Clustering:
    """Load the supplied centers as a ``Clustering``."""
    return Clustering.from_centers(supplied_centers(tables, k), space)


def build_supplied_detector(
    tables: Tables, k: int | None = DEFAULT_K, space: FeatureSpace = NUMERIC_SPACE
) -> Detector:
    """Build a ``Detector`` from the supplied centers, with thresholds fitted on the training set."""
    return Detector.learn(load_supplied_clustering(tables, k, space), tables.train)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Location:
    """Return the ``output`` location, defaulting to a new scratch directory on the cluster's shared storage."""
    return Location(spark, output or new_scratch_folder(spark, job_name))


def restore_captures(tables: Tables) -> Location:
    """Restore archived lines to capture files in a new directory, partitioned by ``data_set`` (train and test)."""
    captures_dir = Location(tables.spark, new_scratch_folder(tables.spark, "captures"))
    write_lines(tables.lines, captures_dir.path)
    for data_set in ("train", "test"):
        (captures_dir / f"data_set={data_set}").make_folder()
    return captures_dir
