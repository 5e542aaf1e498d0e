"""Tests for file sources and stored tables: round trips, reruns, and recovery from mid-write crashes."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outskirts.operators.run_history import get_latest_runs, parse_reports
from outskirts.operators.sampling import sample
from outskirts.plans import clusters, detection, history
from outskirts.plans.context import ALL_K, build_supplied_detector
from outskirts.schema import FIELDS
from outskirts.sources.captures import ConnectionStore, read_connections, read_lines
from outskirts.sources.exports import export_anomalies, read_anomalies
from outskirts.sources.files import Location
from outskirts.sources.model_files import load_detector
from outskirts.sources.reports import (
    Run,
    RunArchive,
    read_report_files,
    record_runs,
    read_runs,
)
from outskirts.sources.stored_table import VersionedTable
from outskirts.sources.tables import SCHEMAS, Tables
from outskirts.sweep import ResumableSweep
from tests import made_up
from tests.stopping import (
    SimulatedCrash,
    list_paths_recursively,
    stop_before_publishing,
)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_reads_plain_and_compressed_captures_with_source_metadata(spark, tmp_path):
    write_file(
        tmp_path / "train" / "day 1+2%.csv",
        f"{made_up.make_line(hot=1)}\r\n\n  \n{made_up.make_line(hot='x')}",
    )
    (tmp_path / "test").mkdir()
    (tmp_path / "test" / "später.gz").write_bytes(
        gzip.compress(made_up.make_line(hot=3).encode())
    )
    records = (
        read_connections(spark, str(tmp_path))
        .select("data_set", "file_name", "hot")
        .orderBy("hot")
    )
    plain = ("train", "day 1+2%.csv")
    compressed = ("test", "später.gz")
    assert records.collect() == [(*plain, None), (*plain, 1), (*compressed, 3)]


def test_load_new_files_is_idempotent(spark, tmp_path, folder):
    store = ConnectionStore(folder)
    landing_dir = tmp_path / "landing"
    assert store.accepted().count() == store.tallies().count() == 0
    write_file(
        landing_dir / "train" / "a.csv",
        f"{made_up.make_line()}\n{made_up.make_line()}\n broken \n",
    )
    store.load_new_files(read_lines(spark, str(landing_dir)))
    write_file(landing_dir / "test" / "b.csv", made_up.make_line(label=None))
    with stop_before_publishing("load=1"), pytest.raises(SimulatedCrash):
        store.load_new_files(read_lines(spark, str(landing_dir)))
    assert store.accepted().count() == 2

    for _ in range(2):
        store.load_new_files(read_lines(spark, str(landing_dir)))
    default_row = tuple(made_up.make_record()[name] for name in FIELDS)
    assert store.loads() == [0, 1]
    assert store.accepted().orderBy("data_set").select(*FIELDS).collect() == [
        (*default_row[:-1], None),
        default_row,
        default_row,
    ]
    [rejected] = store.quarantine().select("data_set", "raw_line", "reason").collect()
    assert rejected == ("train", " broken ", "field_count")


def test_same_named_files_in_different_folders_are_each_loaded_once(
    spark, tmp_path, folder
):
    store = ConnectionStore(folder)
    for subdir, n_lines in (
        ("monday/train", 3),
        ("monday/test", 5),
        ("tuesday/test", 7),
    ):
        write_file(
            tmp_path / "landing" / subdir / "capture.csv",
            f"{made_up.make_line()}\n" * n_lines,
        )
        store.load_new_files(read_lines(spark, str(tmp_path / "landing" / subdir)))
    store.load_new_files(read_lines(spark, str(tmp_path / "landing")))
    assert store.loads() == [0, 1, 2]
    assert sorted(store.accepted().groupBy("data_set").count().collect()) == [
        ("test", 12),
        ("train", 3),
    ]


def test_archived_lines_are_keyed_by_data_set_and_file_name(spark, folder):
    store = ConnectionStore(folder)
    for data_set in ("train", "test", "train"):
        line = {
            "line_id": 1,
            "data_set": data_set,
            "file_name": "capture.csv",
            "raw_line": made_up.make_line(),
        }
        store.load_new_files(
            made_up.make_df(spark, [line], SCHEMAS["connection_lines"])
        )
    assert store.accepted().count() == 2


def test_report_files_and_reports_table_give_same_results(spark, data_dir, tmp_path):
    for report in Tables(spark, data_dir).reports.collect():
        write_file(tmp_path / "all sweeps" / report.file_path, report.content or "")
    for job in (history.read_run_reports, history.score_by_k):
        from_files = job(spark, "", folders=f"{tmp_path}/all sweeps/*")
        assert sorted(from_files.collect()) == sorted(job(spark, data_dir).collect())


def test_recorded_runs_match_reports_and_append_on_rerun(spark, data_dir, folder):
    runs = history.write_runs(spark, data_dir, folder.path).orderBy("k").collect()
    scores = dict(
        clusters.clustering_score(spark, data_dir).select("k", "score").collect()
    )
    reports = (
        get_latest_runs(read_report_files(spark, folder.path)).orderBy("k").collect()
    )
    assert {run.k: run.score for run in runs} == pytest.approx(scores, rel=1e-12)
    for run, report in zip(runs, reports, strict=True):
        assert run.title == f"K-means ({run.k}) simple" and run.duration_s > 0
        assert (
            run.file_name
            == f"results{run.run_ts:%Y%m%d%H%M}_K-means_({run.k})_simple.txt"
        )
        assert report == (
            "out",
            "K-means simple",
            run.k,
            run.score,
            run.duration_s,
            run.run_ts,
            f"out/{run.file_name}",
        )
    assert history.write_runs(spark, data_dir, folder.path).count() == 2 * len(runs)


def test_rerun_in_same_minute_does_not_overwrite_reports(spark, folder):
    for score in (1.0, 2.0, 3.0):
        record_runs(
            folder,
            [Run(20, "K-means (20) simple", score, 10 * score)],
            datetime(2025, 5, 30, 10, 51),
        )
    with stop_before_publishing("results"), pytest.raises(SimulatedCrash):
        record_runs(
            folder,
            [Run(20, "K-means (20) simple", 4.0, 40.0)],
            datetime(2025, 5, 30, 10, 52),
        )
    runs = read_runs(folder).collect()
    assert len({run.file_name for run in runs}) == 3
    for run in runs:
        assert (
            folder / run.file_name
        ).read_text() == f"{run.title}\nScore={run.score}\nDuration={run.duration_s}\n"
    assert [
        run.score
        for run in get_latest_runs(read_report_files(spark, folder.path)).collect()
    ] == [3]


def test_merge_preserves_existing_files_until_compaction(spark, folder):
    def merge(series, timestamp):
        archive.merge(
            made_up.make_df(
                spark,
                [made_up.make_report(series, "a (1)", 1, timestamp)],
                SCHEMAS["run_reports"],
            )
        )
        return set(archive.table.read().inputFiles())

    archive = RunArchive(folder, max_batches=3)
    assert merge("s", "202501010000") < merge("t", "202501010000")
    merge("s", "202502020000")
    assert archive.table.n_folders() == 1
    assert sorted(
        archive.table.read().selectExpr("series", "month(run_ts)").collect()
    ) == [("s", 2), ("t", 1)]


def test_report_name_with_year_zero_is_invalid(spark):
    reports_df = made_up.make_df(
        spark,
        [made_up.make_report("s", "a (1)", 1, "000001010000")],
        SCHEMAS["run_reports"],
    )
    assert parse_reports(reports_df).first().problem == "name"


def test_archive_keeps_latest_valid_report_across_replays_and_crashes(spark, folder):
    def make_batch(score, timestamp):
        return made_up.make_df(
            spark,
            [made_up.make_report("s", "a (1)", score, timestamp)],
            SCHEMAS["run_reports"],
        )

    archive = RunArchive(folder)
    current = make_batch(2, "202502020000")
    older = make_batch(1, "202501010000")
    newer_invalid = make_batch("NaN", "202503030000")
    for reports_df in (current, older, newer_invalid, current):
        archive.merge(reports_df)
        assert [run.score for run in archive.runs().collect()] == [2]
    with stop_before_publishing("versions"), pytest.raises(SimulatedCrash):
        archive.merge(make_batch(4, "202504040000"))
    assert [run.score for run in archive.runs().collect()] == [2]
    archive.merge(make_batch(4, "202504040000"))
    assert [run.score for run in archive.runs().collect()] == [4]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = VersionedTable(folder, "day int, n bigint", F.col("day"))
    table.append(spark.createDataFrame([(-1, 1), (2, 1)], table.schema))
    unaffected_files = table.read([-1]).inputFiles()
    for _ in range(2):
        table.upsert(
            spark.createDataFrame([(2, 10), (3, 10)], table.schema),
            sum_by_day,
            batch_no=1,
        )
    assert sorted(table.read().collect()) == [(-1, 1), (2, 11), (3, 10)]
    assert table.read([-1]).inputFiles() == unaffected_files
    assert [Path(path).name for path in table.outdated_folders()] == ["part=2"]
    with pytest.raises(ValueError, match="lacks batch 2"):
        table.upsert(table.read(), sum_by_day, batch_no=3)


def test_rerun_overwrites_anomaly_flags(spark, awkward_dir, folder):
    first_result = sorted(
        detection.flag_anomalies(spark, awkward_dir, folder.path).collect()
    )
    assert (
        sorted(detection.flag_anomalies(spark, awkward_dir, folder.path).collect())
        == first_result
    )


def test_anomaly_export_writes_one_folder_per_model_and_refuses_to_overwrite(
    spark, awkward_dir, folder
):
    tables = Tables(spark, awkward_dir)
    run_ts = datetime(2025, 5, 30, 10, 51)
    detector = build_supplied_detector(tables, ALL_K)
    export_anomalies(detector, tables.train, folder, run_ts)
    assert set(folder.names("anomalies_*")) == {
        f"anomalies_202505301051_{k}.json" for k in detector.thresholds
    }
    with pytest.raises(FileExistsError):
        export_anomalies(detector.only(50), tables.test, folder, run_ts)
    assert read_anomalies(folder, run_ts).count() == 0


def test_resumed_sweep_retries_only_incomplete_runs(spark, awkward_dir, folder):
    train_df = Tables(spark, awkward_dir).train
    sweep = ResumableSweep(folder, ks=[2, 3, 4])
    with stop_before_publishing("versions/1"), pytest.raises(SimulatedCrash):
        sweep.attempt(train_df, runs_per_fit=1)
    assert sweep.attempt(train_df) == [3, 4]
    assert sorted(sweep.runs().select("k", "attempt").collect()) == [
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    paths_before = list_paths_recursively(folder)
    assert (
        sweep.attempt(train_df) == [] and list_paths_recursively(folder) == paths_before
    )


def test_load_detector_rejects_unrelated_file(spark, tmp_path):
    write_file(tmp_path / "other.json", "{}")
    with pytest.raises(ValueError, match="not a detector"):
        load_detector(Location(spark, str(tmp_path / "other.json")))


def test_keyed_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(200_000)
    sampled_ids = sorted(row.id for row in sample(df, 0.01, key="id").collect())
    assert sampled_ids == sorted(
        row.id for row in sample(df.repartition(3), 0.01, key="id").collect()
    )
    assert all(
        abs(sum(row_id // 20_000 == decile for row_id in sampled_ids) - 200) < 60
        for decile in range(10)
    )
    assert (sample(df, 1.0, key="id").count(), sample(df, 0.0, key="id").count()) == (
        200_000,
        0,
    )
    with pytest.raises(ValueError, match="fraction"):
        sample(df, 1.5)
