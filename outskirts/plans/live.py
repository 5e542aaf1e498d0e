"""Jobs that backfill a streaming job from an archived table and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.recipes import DEFAULT_K
from outskirts.plans import sql
from outskirts.plans.context import (
    resolve_output_folder,
    load_supplied_clustering,
    build_supplied_detector,
)
from outskirts.sources.tables import Tables
from outskirts.streaming.alerts import AlertJob, BurstJob
from outskirts.streaming.ingest import LineIngest
from outskirts.streaming.jobs import FeedJob
from outskirts.streaming.learning import DecayingKMeans, RunningThresholds
from outskirts.streaming.monitors import ClusterDrift, HourlyRates
from outskirts.streaming.refitting import RefittingDetector
from outskirts.streaming.replay import (
    backfill,
    replay_feed,
    replay_lines,
    replay_records,
)

_ONE_MODEL = sql.supplied_models_cte(DEFAULT_K)


def _backfill_feed(job: FeedJob, tables: Tables) -> DataFrame:
    return backfill(job, replay_feed(tables.feed, job.folder / "inbox"))


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest capture files as they arrive, quarantine invalid lines, and maintain per-file totals."""
    job = LineIngest(resolve_output_folder(spark, output, "ingest"))
    return backfill(
        job, replay_lines(Tables(spark, data_dir).lines, job.folder / "inbox")
    )


STREAM_INGEST_LINES_SQL = f"""
SELECT file_name, data_set, count(*) AS n_lines, count(*) FILTER (sound) AS n_accepted,
       count(*) FILTER (NOT sound) AS n_rejected,
       sum(if(sound, src_bytes::BIGINT + dst_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT *, len(pieces) = 42 AND {sql.IS_COMPLETE} AS sound FROM {sql.PARSED_LINES}) GROUP BY ALL
"""


def stream_detect_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit exactly one alert for each streamed record that exceeds its cluster's training threshold."""
    tables = Tables(spark, data_dir)
    return _backfill_feed(
        AlertJob(
            resolve_output_folder(spark, output, "alerts"),
            build_supplied_detector(tables),
        ),
        tables,
    )


STREAM_DETECT_ANOMALIES_SQL = f"""{_ONE_MODEL}
SELECT record_id, sensor_id, captured_at, cluster_no AS prediction, dist, threshold FROM feed WHERE anomaly
"""


def stream_anomaly_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly record and anomaly counts per sensor, updating them as late records arrive."""
    tables = Tables(spark, data_dir)
    return _backfill_feed(
        HourlyRates(
            resolve_output_folder(spark, output, "rates"),
            build_supplied_detector(tables),
        ),
        tables,
    )


STREAM_ANOMALY_RATES_SQL = f"""{_ONE_MODEL}
SELECT sensor_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (anomaly) AS n_anomalies, max(dist) AS max_dist,
       count(*) FILTER (received_at > captured_at + INTERVAL 1 HOUR) AS n_late
FROM feed WHERE captured_at IS NOT NULL GROUP BY ALL
"""


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each sensor's anomalies into bursts, so that one attack is reported as one incident."""
    tables = Tables(spark, data_dir)
    return _backfill_feed(
        BurstJob(
            resolve_output_folder(spark, output, "bursts"),
            build_supplied_detector(tables),
        ),
        tables,
    )


STREAM_ANOMALY_BURSTS_SQL = f"""{_ONE_MODEL},
marked AS (
    SELECT sensor_id, captured_at, dist,
           captured_at - lag(captured_at) OVER (PARTITION BY sensor_id ORDER BY captured_at) > to_minutes(30) AS opens
    FROM feed WHERE anomaly AND sensor_id IS NOT NULL AND captured_at IS NOT NULL
)
SELECT sensor_id, min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS n_anomalies,
       max(dist) AS max_dist
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY captured_at) AS burst_no FROM marked)
GROUP BY sensor_id, burst_no
"""


def stream_cluster_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor drift between the cluster distributions of live traffic and the training set."""
    tables = Tables(spark, data_dir)
    job = ClusterDrift(
        resolve_output_folder(spark, output, "drift"),
        load_supplied_clustering(tables),
        tables.train,
    )
    return _backfill_feed(job, tables)


STREAM_CLUSTER_DRIFT_SQL = f"""{_ONE_MODEL},
counts AS (
    SELECT time_bucket(INTERVAL 6 HOURS, captured_at) - to_hours(back) AS window_start, cluster_no, count(*) AS n
    FROM feed, unnest([0, 6, 12, 18]) steps(back) WHERE captured_at IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT window_start, size, cluster_no, n_rows / nullif((SELECT count(*) FROM train), 0) AS usual
    FROM (SELECT window_start, sum(n)::BIGINT AS size FROM counts GROUP BY 1), clusters
)
SELECT window_start, size AS n_rows, sum(abs(coalesce(n, 0) / size - usual)) / 2 AS drift
FROM expected LEFT JOIN counts USING (window_start, cluster_no) GROUP BY ALL
"""


def stream_cluster_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each cluster's size, mean distance and threshold without rereading old training data."""
    tables = Tables(spark, data_dir)
    job = RunningThresholds(
        resolve_output_folder(spark, output, "thresholds"),
        load_supplied_clustering(tables),
    )
    return backfill(
        job, replay_records(tables.train, F.col("record_id"), job.folder / "inbox")
    ).drop("k")


STREAM_CLUSTER_THRESHOLDS_SQL = f"{_ONE_MODEL} SELECT * EXCLUDE (k) FROM clusters"


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the supplied centers daily from live traffic, with a decay factor of 0.5 per day."""
    tables = Tables(spark, data_dir)
    job = DecayingKMeans(
        resolve_output_folder(spark, output, "fading"),
        load_supplied_clustering(tables).models[DEFAULT_K],
    )
    return _backfill_feed(job, tables)


def stream_refit_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every streamed record while refitting the detector on recent traffic in the background.

    The initial detector is fitted on the training set. Refits run concurrently with inference and take
    effect once published; ``model_version`` identifies the detector that classified each record.
    """
    tables = Tables(spark, data_dir)
    job = RefittingDetector(resolve_output_folder(spark, output, "refitting"))
    if not job.registry.newest_version():
        job.publish_fit(tables.train)
    predictions_df = _backfill_feed(job, tables)
    job.await_refit()
    return predictions_df
