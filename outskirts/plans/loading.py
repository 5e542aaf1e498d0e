"""Jobs that ingest, count and sample records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import profiling, sampling
from outskirts.plans import sql
from outskirts.plans.context import resolve_output_folder, restore_captures
from outskirts.schema import FEATURES
from outskirts.sources import captures
from outskirts.sources.tables import Tables

log = logging.getLogger(__name__)


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read capture files with the fixed schema. Malformed fields become null; other fields are unaffected."""
    return captures.read_connections(
        spark, restore_captures(Tables(spark, data_dir)).path
    )


READ_CONNECTIONS_SQL = f"""
SELECT * EXCLUDE (line_id, raw_line, pieces) FROM {sql.PARSED_LINES} WHERE trim(raw_line, ' ') <> ''
"""


def ingest_connections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid lines into a typed table, quarantine invalid lines, and return their rejection reasons."""
    store = captures.ConnectionStore(
        resolve_output_folder(spark, output, "connections")
    )
    store.load_new_files(Tables(spark, data_dir).lines)
    return store.quarantine().select(
        "line_id", "file_name", "n_fields", "reason", "column_name"
    )


_FAULTS = ", ".join(
    f"""CASE WHEN pieces[{position}] = '' THEN ['missing', '{name}']
             WHEN "{name}" IS NULL THEN ['bad_number', '{name}']
             WHEN typeof("{name}") = 'DOUBLE' AND NOT isfinite(try_cast("{name}" AS DOUBLE))
             THEN ['not_finite', '{name}'] END"""
    for position, name in enumerate(FEATURES, 1)
)
INGEST_CONNECTIONS_SQL = f"""
SELECT line_id, file_name, len(pieces)::INT AS n_fields, fault[1] AS reason, fault[2] AS column_name
FROM (
    SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN ['blank'] WHEN len(pieces) <> 42 THEN ['field_count']
                   ELSE coalesce({_FAULTS}) END AS fault
    FROM {sql.PARSED_LINES}
)
WHERE fault IS NOT NULL
"""


def sample_rows(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Draw a deterministic sample of the training set for expensive fits, and log its size."""
    log.info(
        "sampled %d out of %d records", *sample_size(spark, data_dir, fraction).first()
    )
    return sampling.sample(Tables(spark, data_dir).train, fraction, key="record_id")


SAMPLE_ROWS_SQL = """
SELECT * FROM train_connections WHERE ('0x' || md5('42:' || record_id)[:13])::BIGINT < 0.01 * pow(16, 13)
"""


def sample_size(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Return the number of training records selected by :func:`sample_rows` and the total count."""
    train_df = Tables(spark, data_dir).train
    return sampling.count_sampled_rows(
        sampling.sample(train_df, fraction, key="record_id"), train_df
    )


SAMPLE_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM ({SAMPLE_ROWS_SQL})) AS n_sampled, count(*) AS n_total FROM train_connections
"""


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test records by label, including how many the numeric and one-hot recipes can use."""
    tables = Tables(spark, data_dir)
    return profiling.usable_by_label(profiling.both_sets(tables.train, tables.test))


DATASET_SIZE_SQL = f"""
SELECT data_set, label, count(*) AS n_rows, count(*) FILTER ({sql.NUMERICS_VALID}) AS n_numeric_ok,
       count(*) FILTER ({sql.IS_COMPLETE}) AS n_complete, (sum(count(*)) OVER (PARTITION BY data_set))::BIGINT AS n_total
FROM {sql.TRAIN_TEST_UNION} GROUP BY data_set, label
"""
