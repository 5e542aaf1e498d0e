"""Detection job outputs: exported anomalies and quarantined records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.functions.reports import TIMESTAMP_FORMAT
from outskirts.functions.vectors import first_invalid_index
from outskirts.operators.detection import Detector
from outskirts.schema import FEATURES, LABEL, ddl
from outskirts.sources.files import Location

log = logging.getLogger(__name__)

ANOMALY_SCHEMA = f"record_id bigint, {ddl(FEATURES)}, features array<double>, prediction int, dist double, anomaly int"

# Spark's default format truncates timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_json_lines(rows: DataFrame, folder: Location) -> None:
    """Write scored records as JSON Lines, dropping the label and renaming ``cluster_no`` to ``prediction``.

    Fails if the directory already exists.
    """
    with folder.publishing() as staging:
        rows.drop(LABEL).withColumnRenamed("cluster_no", "prediction").write.options(
            **_JSON_OPTIONS
        ).json(staging.path)


def read_json_lines(folder: Location, schema: str | StructType) -> DataFrame:
    """Recursively read JSON Lines files from a directory or directory glob."""
    return (
        folder.spark.read.schema(schema)
        .options(**_JSON_OPTIONS)
        .json(folder.path, recursiveFileLookup=True)
    )


def anomaly_folder(output: Location, run_ts: datetime, k: int) -> Location:
    """Return the output directory for one model's anomalies."""
    return output / f"anomalies_{run_ts:{TIMESTAMP_FORMAT}}_{k}.json"


def export_anomalies(
    detector: Detector, rows: DataFrame, output: Location, run_ts: datetime
) -> None:
    """Write each model's anomalies to its own JSON Lines directory in a single pass over the records.

    Each line contains the record without its label, followed by ``features``, ``prediction``, ``dist``
    and ``anomaly``. Fails before writing if any target directory already exists.
    """
    targets = {k: anomaly_folder(output, run_ts, k) for k in detector.thresholds}
    for target in targets.values():
        target.require_absent()

    records = rows.drop(LABEL)
    features = detector.clustering.space.vector().alias("features")
    anomalies = detector.anomalies(records).select(
        *records.columns,
        features,
        F.col("cluster_no").alias("prediction"),
        "dist",
        "anomaly",
        "k",
    )
    staging = output.draft()
    anomalies.write.options(**_JSON_OPTIONS).partitionBy("k").json(staging.path)
    for k, target in targets.items():
        staged_partition = staging / f"k={k}"
        staged_partition.make_folder()
        staged_partition.move_to(target)


def read_anomalies(
    output: Location, run_ts: datetime, schema: str = ANOMALY_SCHEMA
) -> DataFrame:
    """Read the anomalies exported at ``run_ts``, parsing ``k`` from the directory names."""
    anomalies = read_json_lines(
        output / f"anomalies_{run_ts:{TIMESTAMP_FORMAT}}_*.json", schema
    )
    k = F.regexp_extract("_metadata.file_path", r"_([0-9]+)\.json/[^/]+\z", 1).cast(
        "int"
    )
    return anomalies.select(k.alias("k"), *anomalies.columns)


def quarantine_records(rows: DataFrame, folder: Location) -> int:
    """Append invalid records to a Parquet directory and return the number written."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("n")).write.mode("append").parquet(
        folder.path
    )
    log.info("set aside %d records in %s", observation.get["n"], folder.path)
    return observation.get["n"]


def set_aside_incomplete(
    rows: DataFrame, needed: Sequence[str], folder: Location
) -> int:
    """Quarantine records with a missing or invalid value in a required column and return their count."""
    return quarantine_records(
        rows.filter(first_invalid_index(rows, needed).isNotNull()), folder
    )
