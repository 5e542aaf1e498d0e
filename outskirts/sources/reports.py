"""Write, read and archive run reports."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.reports import format_report_filename, format_report
from outskirts.operators.run_history import (
    RUNS_SCHEMA,
    deduplicate_runs,
    get_valid_runs,
)
from outskirts.runtime import create_local_df
from outskirts.sources.files import Location
from outskirts.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = "k int, title string, score double, duration_s double, run_ts timestamp_ntz, file_name string"
_SCHEME_AND_HOST = r"\A[^/]*(//[^/]*)?"


class Run(NamedTuple):
    """The evaluation result for one model."""

    k: int
    title: str
    score: float
    duration_s: float


def current_utc_minute() -> datetime:
    """Return the current UTC time truncated to the minute, as a naive datetime for use in file names."""
    return datetime.now(timezone.utc).replace(second=0, microsecond=0, tzinfo=None)


def record_runs(folder: Location, runs: Iterable[Run], run_ts: datetime) -> None:
    """Write a report for each run and append the runs to the ``runs`` table under ``folder``.

    Reports are never overwritten. Reruns within the same minute go to numbered subdirectories starting
    at ``run-0002``, which are included in ``file_name``.
    """
    rows = []
    for run in runs:
        name = format_report_filename(run.title, run_ts)
        candidate_paths = chain(
            [name], (f"run-{run_no:04}/{name}" for run_no in count(2))
        )
        report_path = next(
            path for path in candidate_paths if not (folder / path).exists()
        )
        (folder / report_path).publish_text(
            format_report(run.title, run.score, run.duration_s)
        )
        log.info("%s: score %s in %.1f s", run.title, run.score, run.duration_s)
        rows.append((*run, run_ts, report_path))
    create_local_df(folder.spark, rows, RUN_LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet((folder / "runs").path)


def read_runs(folder: Location) -> DataFrame:
    """Read the ``runs`` table written by :func:`record_runs`."""
    return folder.spark.read.schema(RUN_LOG_SCHEMA).parquet((folder / "runs").path)


def read_report_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read the reports under a directory or directory glob as ``file_path``, ``series`` and ``content``.

    Each matched directory is one series and provides its name. A single scan reads the non-empty files
    that match the report file name pattern.
    """
    files = spark.read.format("binaryFile").load(
        path_glob, recursiveFileLookup=True, pathGlobFilter="results*.txt"
    )
    uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    return files.select(
        *_parse_path_and_series(uri, Location(spark, path_glob)), content
    )


def read_all_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Like :func:`read_report_files`, but also include empty and non-report files, with null content.

    Spark's readers skip empty files, so the directories are listed directly on the executors. This
    requires a file system that PyArrow supports.
    """
    pattern = Location(spark, path_glob)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["folder"].to_pylist()):
            filesystem, root = fs.FileSystem.from_uri(quote(uri, safe=":/@"))
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            rel_paths = (
                entry.path.removeprefix(root) for entry in entries if entry.is_file
            )
            visible_paths = [
                _strip_scheme_and_host(uri) + path
                for path in rel_paths
                if not re.search("/[._]", path)
            ]
            yield pa.record_batch({"path": pa.array(visible_paths, pa.string())})

    roots_df = create_local_df(spark, zip(pattern.matching_folders()), "folder string")
    paths_df = roots_df.mapInArrow(list_files, "path string").select(
        *_parse_path_and_series(F.col("path"), pattern)
    )
    return paths_df.join(
        read_report_files(spark, path_glob), ["file_path", "series"], "full"
    )


def _strip_scheme_and_host(uri: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", uri)


def _parse_path_and_series(uri: Column, pattern: Location) -> tuple[Column, Column]:
    """Return columns for the file path, starting at its series directory, and the series name."""
    segments = F.split(F.regexp_replace(uri, _SCHEME_AND_HOST, ""), "/")
    rel_segments = F.slice(
        segments,
        _strip_scheme_and_host(pattern.absolute()).count("/") + 1,
        F.size(segments),
    )
    return F.array_join(rel_segments, "/").alias("file_path"), F.get(
        rel_segments, 0
    ).alias("series")


class RunArchive:
    """A merge-on-read table of the latest run for each series, technique and k.

    Each merge only appends a batch of runs; reads deduplicate them, keeping the latest. The table is
    compacted into one batch when it reaches ``max_batches``.
    """

    def __init__(self, folder: Location, max_batches: int = 64):
        self.table = VersionedTable(folder, RUNS_SCHEMA)
        self.max_batches = max_batches

    def merge(self, files: DataFrame) -> None:
        """Merge a batch of report files. Replays are idempotent: the latest report wins regardless of arrival order."""
        self.table.append(deduplicate_runs(get_valid_runs(files)))
        if self.table.n_folders() >= self.max_batches:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table without superseded runs."""
        self.table.overwrite(self.runs())

    def runs(self) -> DataFrame:
        """Return the latest run for each series, technique and k."""
        return deduplicate_runs(self.table.read())
