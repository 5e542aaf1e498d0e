"""Tests for streaming jobs with out-of-order records, duplicate deliveries and crashes between writes."""

import os
import random
import threading
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from outskirts.functions.times import epoch_day
from outskirts.models.centers import Centers
from outskirts.operators import assignment
from outskirts.operators.recipes import KMEANS_SIMPLE
from outskirts.plans import live
from outskirts.plans.context import load_supplied_clustering, build_supplied_detector
from outskirts.runtime import shared_folder
from outskirts.sources.captures import stream_lines
from outskirts.sources.files import Location
from outskirts.sources.model_files import DetectorRegistry
from outskirts.sources.tables import FEED_SCHEMA, Tables
from outskirts.streaming.alerts import AlertJob, BurstJob
from outskirts.streaming.ingest import LineIngest
from outskirts.streaming.journal import DeduplicationLog
from outskirts.streaming.learning import DecayingKMeans, RunningThresholds
from outskirts.streaming.monitors import ClusterDrift, HourlyRates
from outskirts.streaming.refitting import RefittingDetector
from outskirts.streaming.replay import backfill, replay_records
from tests import brute_force as brute
from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.results import collect_sorted_clusters, extract_centers
from tests.stopping import SimulatedCrash, stop_before_publishing

NOON = datetime(2025, 3, 5, 12)
NOON_DAY = (NOON - datetime(1970, 1, 1)).days


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def small_splits(spark):
    """Force small Parquet files into multiple input splits to simulate large files."""
    config_keys = ("spark.sql.files.maxPartitionBytes", "parquet.block.size")
    for key in config_keys:
        spark.conf.set(key, 32 << 10)
    yield
    for key in config_keys:
        spark.conf.unset(key)


def make_feed_record(record_id, minutes=0, **overrides):
    timestamp = NOON + timedelta(minutes=minutes)
    return {
        **made_up.make_record(record_id, **overrides),
        "sensor_id": 1,
        "captured_at": timestamp,
        "received_at": timestamp,
    }


FEED_JOBS = {
    "alerts": lambda folder, tables: AlertJob(folder, build_supplied_detector(tables)),
    "hours": lambda folder, tables: HourlyRates(
        folder, build_supplied_detector(tables)
    ),
    "incidents": lambda folder, tables: BurstJob(
        folder, build_supplied_detector(tables)
    ),
    "drift": lambda folder, tables: ClusterDrift(
        folder, load_supplied_clustering(tables), tables.train
    ),
}


@pytest.mark.parametrize(
    ("job", "second_write", "statement"),
    [
        ("alerts", "skipped/batch=1", live.STREAM_DETECT_ANOMALIES_SQL),
        ("hours", "rates/", live.STREAM_ANOMALY_RATES_SQL),
        ("incidents", "bursts/", live.STREAM_ANOMALY_BURSTS_SQL),
        ("drift", "counts/", live.STREAM_CLUSTER_DRIFT_SQL),
    ],
    ids=FEED_JOBS,
)
def test_results_are_unaffected_by_reordering_duplicates_and_crash(
    spark, tables, folder, tmp_path, job, second_write, statement
):
    make_job = FEED_JOBS[job]
    feed = made_up.make_edge_case_tables()["connection_feed"]
    random.Random(1).shuffle(feed)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def deliver_and_run(file_name, rows):
        pq.write_table(
            made_up.make_arrow_table(rows, FEED_SCHEMA), input_dir / file_name
        )
        make_job(folder, tables).catch_up(
            spark.readStream.schema(FEED_SCHEMA).parquet(str(input_dir))
        )

    deliver_and_run("first", feed[:300])
    with stop_before_publishing(second_write), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        deliver_and_run("second", feed[200:])
    deliver_and_run("only repeats", feed[::2])
    assert_same_rows(
        make_job(folder, tables).result().toArrow(), run_sql(statement, tables.folder)
    )


def test_duplicates_delivered_days_later_do_not_alert_again(spark, folder):
    source_tables = Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    delivery_log = spark.read.parquet(f"{source_tables.folder}/feed_deliveries.parquet")
    deliveries = replay_records(
        delivery_log, epoch_day("delivered_at"), folder / "inbox"
    )
    alerts = backfill(
        AlertJob(folder, build_supplied_detector(source_tables)), deliveries
    )
    assert_same_rows(
        alerts.toArrow(),
        run_sql(live.STREAM_DETECT_ANOMALIES_SQL, source_tables.folder),
    )


def test_dedup_log_completes_batch_after_crash_between_day_partitions(spark, folder):
    dedup_log = DeduplicationLog(folder, "hot int")
    batch_df = made_up.make_df(
        spark,
        [make_feed_record(1), make_feed_record(1), make_feed_record(2, 1440)],
        FEED_SCHEMA,
    )
    with stop_before_publishing(f"day={NOON_DAY + 1}"), pytest.raises(SimulatedCrash):
        dedup_log.add(batch_df, 0)
    assert not dedup_log.has_batch(0)
    dedup_log.add(batch_df, 0)
    dedup_log.add(batch_df, 1)
    assert (dedup_log.days_of(0), dedup_log.days_of(1)) == (
        [NOON_DAY, NOON_DAY + 1],
        [],
    )
    assert sorted(row.record_id for row in dedup_log.new_in(0).collect()) == [1, 2]
    assert dedup_log.read().count() == 2


def test_duplicate_lookup_does_not_shuffle_dedup_log(spark, folder):
    dedup_log = DeduplicationLog(folder, "hot int")
    dedup_log.add(
        made_up.make_df(spark, [make_feed_record(n) for n in range(50)], FEED_SCHEMA), 0
    )
    duplicates_df = dedup_log.seen_among(
        made_up.make_df(
            spark, [make_feed_record(7), make_feed_record(70)], FEED_SCHEMA
        ),
        [NOON_DAY],
    )
    plan = duplicates_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "hashpartitioning" not in plan
    assert duplicates_df.collect() == [(7,)]


def test_single_partition_batch_is_reread_in_small_splits(
    spark, folder, small_splits, monkeypatch
):
    dedup_log = DeduplicationLog(folder, "dist double")
    partition_sizes = []
    columns = (
        "id AS record_id",
        f"timestamp_ntz'{NOON}' AS received_at",
        "sqrt(id) AS dist",
    )
    batch_df = spark.range(0, 40_000, 1, 1).selectExpr(*columns)

    def spy_seen_among(deliveries, days):
        partition_sizes.extend(
            n_rows
            for _, n_rows in deliveries.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return DeduplicationLog.seen_among(dedup_log, deliveries, days)

    monkeypatch.setattr(dedup_log, "seen_among", spy_seen_among)
    dedup_log.add(batch_df.filter("record_id < 100"), 0)
    dedup_log.add(batch_df, 1)
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000
    assert (
        sorted(dedup_log.new_in(1).collect())
        == batch_df.filter("record_id >= 100").collect()
    )
    assert Location(spark, shared_folder(spark)).names("outskirts/batch-*") == []


def test_batch_rewrites_only_day_partitions_of_affected_bursts(spark, tables, folder):
    def process_batch(batch_no, *minutes):
        job.process(
            made_up.make_df(
                spark,
                [make_feed_record(minute, minute, hot=10**9) for minute in minutes],
                FEED_SCHEMA,
            ),
            batch_no,
        )

    # The second burst starts at noon and ends two days later.
    job = BurstJob(folder, build_supplied_detector(tables))
    process_batch(0, -1440, *range(0, 2881, 30), 5000)
    unaffected_files = sorted(job.table.read([NOON_DAY - 1, NOON_DAY + 3]).inputFiles())
    process_batch(1, -30, 9000)
    assert (
        sorted(job.table.read([NOON_DAY - 1, NOON_DAY + 3]).inputFiles())
        == unaffected_files
        != []
    )
    assert [row.n_anomalies for row in job.result().sort("first_at").collect()] == [
        1,
        98,
        1,
        1,
    ]


def test_records_without_feature_vector_are_recorded_as_skipped_once(
    spark, tables, folder
):
    job = AlertJob(folder, build_supplied_detector(tables))
    for batch_no in (0, 0, 1):
        job.process(
            made_up.make_df(spark, [make_feed_record(1, hot=None)] * 2, FEED_SCHEMA),
            batch_no,
        )
    assert job.skipped().select("record_id", "service").collect() == [(1, "web")]
    assert job.result().count() == 0


def test_late_anomaly_merges_two_bursts(spark, tables, folder):
    job = BurstJob(folder, build_supplied_detector(tables))
    job.process(
        made_up.make_df(
            spark,
            [make_feed_record(1, 0, hot=10**9), make_feed_record(2, 60, hot=10**9)],
            FEED_SCHEMA,
        ),
        0,
    )
    assert job.result().count() == 2
    job.process(
        made_up.make_df(spark, [make_feed_record(3, 30, hot=10**9)], FEED_SCHEMA), 1
    )
    assert job.result().select("first_at", "last_at", "n_anomalies").collect() == [
        (NOON, NOON + timedelta(hours=1), 3)
    ]


def test_landing_files_are_loaded_exactly_once_after_crash(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing" / "train"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_text(
        f"{made_up.make_line(src_bytes=2**31 - 1, dst_bytes=1)}\n\nbroken\n"
    )
    LineIngest(folder).catch_up(stream_lines(spark, str(landing_dir.parent)))
    (landing_dir / "b.csv").write_text(f"{made_up.make_line(label=None)}\n" * 2)
    with stop_before_publishing("load=1"), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        LineIngest(folder).catch_up(stream_lines(spark, str(landing_dir.parent)))

    job = LineIngest(folder)
    job.catch_up(stream_lines(spark, str(landing_dir.parent)))
    assert sorted(job.result().collect()) == [
        ("a.csv", "train", 3, 1, 2, 2**31),
        ("b.csv", "train", 2, 2, 0, 0),
    ]
    assert job.store.accepted().count() == 3
    assert sorted(row.raw_line for row in job.store.quarantine().collect()) == [
        "",
        "broken",
    ]


def test_thresholds_never_decrease_and_batch_replay_is_idempotent(tables, folder):
    job = RunningThresholds(folder, load_supplied_clustering(tables))
    before = collect_sorted_clusters(job.result())
    for batch_no in (0, 1, 1, 0, 2):
        job.process(tables.train.filter(f"record_id % 3 = {batch_no}"), batch_no)
        after = collect_sorted_clusters(job.result())
        assert (after.threshold >= before.threshold).all()
        before = after
    assert_same_rows(
        job.result().drop("k").toArrow(),
        run_sql(live.STREAM_CLUSTER_THRESHOLDS_SQL, tables.folder),
    )


def test_decaying_kmeans_matches_brute_force_daily_update(spark, data_dir, folder):
    feed = brute.table(data_dir, "connection_feed").drop_duplicates("record_id")
    encoder = brute.Encoder(feed, one_hot=False, scaled=False)
    centers = encoder.supplied_centers(data_dir, 20)
    weights = np.zeros(20)
    counts = np.zeros(20)
    daily_groups = encoder.usable(feed).groupby(feed.received_at.dt.date)
    for _, day_records in daily_groups:
        vectors = encoder.vectors(day_records)
        assignments, _ = brute.assign_nearest_center(vectors, centers)
        weights /= 2
        for cluster_no in set(assignments):
            members = vectors[assignments == cluster_no]
            centers[cluster_no] = (
                weights[cluster_no] * centers[cluster_no] + members.sum(axis=0)
            ) / (weights[cluster_no] + len(members))
            weights[cluster_no] += len(members)
            counts[cluster_no] += len(members)

    result = collect_sorted_clusters(
        live.stream_kmeans_update(spark, data_dir, folder.path)
    )
    assert_allclose(extract_centers(result), centers, rtol=1e-9, atol=1e-12)
    assert_array_equal(result[["weight", "n_rows"]].T, [weights, counts])
    assert len(list(Path(folder.path).glob("centers/*.json"))) >= daily_groups.ngroups


def test_decaying_kmeans_resumes_after_mid_batch_crash(spark, folder):
    job = DecayingKMeans(folder, Centers(np.zeros((1, 38))))
    deliveries = [
        make_feed_record(1, duration=4),
        make_feed_record(2, duration=8),
        make_feed_record(3, 1440, duration=12),
    ]
    two_day_batch = made_up.make_df(spark, deliveries, FEED_SCHEMA)
    with stop_before_publishing(f"centers/{NOON_DAY + 1}"), pytest.raises(
        SimulatedCrash
    ):
        job.process(two_day_batch, 0)
    job.process(two_day_batch, 0)
    assert job.result().selectExpr("center[0]", "weight", "n_rows").collect() == [
        (9, 2, 3)
    ]

    job.process(
        made_up.make_df(
            spark,
            [make_feed_record(1, duration=4), make_feed_record(4, duration=3)],
            FEED_SCHEMA,
        ),
        1,
    )
    assert job.result().selectExpr("center[0]", "weight", "n_rows").collect() == [
        (7, 3, 4)
    ]


def test_new_traffic_stops_alerting_after_refit_is_published(spark, folder):
    def make_batch(first_id):
        return made_up.make_df(
            spark,
            [make_feed_record(first_id + i, duration=1000 + i) for i in range(4)],
            FEED_SCHEMA,
        )

    job = RefittingDetector(folder, KMEANS_SIMPLE, k=2, refit_days=None)
    job.publish_fit(
        made_up.make_df(spark, [made_up.make_record(i, duration=i) for i in range(4)])
    )
    assert job.refit() is None
    job.process(make_batch(10), 0)
    with stop_before_publishing("detectors/2"), pytest.raises(SimulatedCrash):
        job.refit()
    job.process(make_batch(20), 1)
    assert job.refit() == 2
    job.process(make_batch(30).union(make_batch(10)), 2)
    predictions = (
        job.result()
        .selectExpr("record_id DIV 10", "model_version", "anomaly")
        .collect()
    )
    assert sorted(predictions) == [(1, 1, 1)] * 4 + [(2, 1, 1)] * 4 + [(3, 2, 0)] * 4


def test_scoring_continues_when_refit_stalls_or_fails(spark, folder, monkeypatch):
    job = RefittingDetector(folder, KMEANS_SIMPLE, k=1)
    job.publish_fit(made_up.make_df(spark, [made_up.make_record()]))
    refit_released = threading.Event()

    def stall_and_fail(detector, **metadata):
        refit_released.wait(60)
        raise SimulatedCrash

    with monkeypatch.context() as patched:
        patched.setattr(job.registry, "publish", stall_and_fail)
        for batch_no in range(3):
            job.process(
                made_up.make_df(spark, [make_feed_record(batch_no)], FEED_SCHEMA),
                batch_no,
            )
        assert job.result().count() == 3
        refit_released.set()
        with pytest.raises(SimulatedCrash):
            job.await_refit()
    job.process(made_up.make_df(spark, [make_feed_record(3)], FEED_SCHEMA), 3)
    job.await_refit()
    assert job.registry.newest_version() == 2


def test_backfill_resumes_after_crash_and_is_idempotent(spark, awkward_dir, folder):
    with stop_before_publishing("versions/2"), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        live.stream_cluster_thresholds(spark, awkward_dir, folder.path)
    for _ in range(2):
        result = live.stream_cluster_thresholds(spark, awkward_dir, folder.path)
        assert_same_rows(
            result.toArrow(), run_sql(live.STREAM_CLUSTER_THRESHOLDS_SQL, awkward_dir)
        )


def test_restarts_preserve_refit_schedule_and_batches_reuse_broadcast(
    spark, folder, monkeypatch
):
    def restart(batch_no, day):
        job = RefittingDetector(folder, KMEANS_SIMPLE, k=1)
        job.process(
            made_up.make_df(
                spark, [make_feed_record(batch_no, 1440 * day)], FEED_SCHEMA
            ),
            batch_no,
        )
        job.await_refit()
        return job.registry.newest_version()

    RefittingDetector(folder, KMEANS_SIMPLE, k=1).publish_fit(
        made_up.make_df(spark, [made_up.make_record()])
    )
    assert [restart(batch_no, day) for batch_no, day in enumerate([0, 6, 7, 7])] == [
        1,
        2,
        2,
        3,
    ]

    job = RefittingDetector(folder, refit_days=None)
    broadcast_spy = Mock(wraps=assignment.share)
    monkeypatch.setattr(assignment, "share", broadcast_spy)
    for _ in range(3):
        job.note(made_up.make_df(spark, [make_feed_record(9)], FEED_SCHEMA))
    assert broadcast_spy.call_count == 1


def test_backfill_scores_all_records_while_refit_is_stalled(
    spark, tables, folder, monkeypatch
):
    refit_released = threading.Event()
    mock_refit = Mock()
    original_await_refit = RefittingDetector.await_refit

    def check_and_release_refit(job):
        assert mock_refit.call_count == 1 and not job._refit.done()
        assert (
            job.result().count() == tables.feed.select("record_id").distinct().count()
        )
        refit_released.set()
        original_await_refit(job)

    mock_refit.side_effect = lambda *_: refit_released.wait(120)
    monkeypatch.setattr(RefittingDetector, "_refit_on", mock_refit)
    monkeypatch.setattr(RefittingDetector, "await_refit", check_and_release_refit)
    live.stream_refit_detector(spark, tables.folder, folder.path)
    assert refit_released.is_set()


def test_each_streamed_record_is_scored_by_its_recorded_model_version(
    spark, data_dir, folder, monkeypatch
):
    # In production, deliveries are days apart. Here each batch waits for the refit, so the last uses a new detector.
    monkeypatch.setattr(
        RefittingDetector, "take_in", lambda job, batch_no: job.await_refit()
    )
    predictions = live.stream_refit_detector(spark, data_dir, folder.path)
    feed = Tables(spark, data_dir).feed.dropDuplicates(["record_id"])
    assert (
        predictions.count()
        == predictions.select("record_id").distinct().count()
        == feed.count()
    )
    assert sorted(predictions.select("model_version").distinct().collect()) == [
        (1,),
        (2,),
    ]
    for version in (1, 2):
        version_df = predictions.filter(f"model_version = {version}").select(
            "record_id", "dist", "threshold", "anomaly"
        )
        rescored_df = (
            DetectorRegistry(folder / "detectors")
            .load(version)
            .judge(feed, keep_unusable=True)
        )
        assert version_df.exceptAll(rescored_df.select(version_df.columns)).isEmpty()
