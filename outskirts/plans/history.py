"""Jobs that record runs and analyze the reports of previous sweeps.

The readers use the archived ``run_reports`` table, or the report files in ``folders`` if specified.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators import run_history
from outskirts.operators.recipes import KMEANS_SIMPLE, RECIPES, SWEEP_KS
from outskirts.operators.scoring import cluster_statistics, model_scores
from outskirts.plans import sql
from outskirts.plans.context import (
    ALL_K,
    resolve_output_folder,
    load_supplied_clustering,
)
from outskirts.runtime import collect_bounded
from outskirts.sources.reports import (
    Run,
    RunArchive,
    read_all_files,
    read_report_files,
    record_runs,
    read_runs,
    current_utc_minute,
)
from outskirts.sources.tables import Tables

_REPORTS = rf"""WITH
texts AS (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS lines,
           regexp_extract(file_path, '(?:^|/)results([0-9]{{12}})_[^/]*\.txt$', 1) AS stamp
    FROM run_reports
),
parts AS (
    SELECT file_path, series, len(lines) > 3 OR lines[3] <> '' AS complete,
           regexp_replace(lines[1], ' \([0-9]{{1,9}}\)', '') AS technique,
           try_cast(regexp_extract(lines[1], ' \(([0-9]{{1,9}})\)', 1) AS INT) AS k,
           try_cast(regexp_extract(lines[2], '^Score=({sql.NUMBER_PATTERN})$', 1) AS DOUBLE) AS score,
           try_cast(regexp_extract(lines[3], '^Duration=({sql.NUMBER_PATTERN})$', 1) AS DOUBLE) AS duration_s,
           try_strptime(stamp, '%Y%m%d%H%M') AS run_ts
    FROM texts
),
reports AS (
    SELECT *, CASE WHEN run_ts IS NULL THEN 'name'
                   WHEN complete IS NOT true THEN 'incomplete'
                   WHEN k IS NULL THEN 'title'
                   WHEN isfinite(score) IS NOT true THEN 'score'
                   WHEN isfinite(duration_s) IS NOT true THEN 'duration'
              END AS problem
    FROM parts
),
runs AS (
    SELECT series, technique, k, score, duration_s, run_ts, file_path FROM reports WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY series, technique, k ORDER BY run_ts DESC, file_path DESC) = 1
)"""
_TECHNIQUES = [recipe.technique for recipe in RECIPES]


def _load_report_files(
    spark: SparkSession, data_dir: str, folders: str | None
) -> DataFrame:
    return (
        read_report_files(spark, folders)
        if folders
        else Tables(spark, data_dir).reports
    )


def write_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the supplied models, write a report and a runs table row for each, and return the table.

    All models are scored in a single pass, so every run reports the duration of that pass.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "runs")
    start_time = time.perf_counter()
    clustering = load_supplied_clustering(tables, ALL_K)
    scores_df = model_scores(cluster_statistics(clustering, tables.train)).select(
        "k", "score"
    )
    scores = dict(collect_bounded(scores_df, len(clustering.models), "models"))
    duration_s = time.perf_counter() - start_time
    runs = [
        Run(k, KMEANS_SIMPLE.title.format(k=k), score, duration_s)
        for k, score in scores.items()
    ]
    record_runs(folder, runs, current_utc_minute())
    return read_runs(folder)


def read_run_reports(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Parse each file into a run record, or return the reason it failed validation."""
    return run_history.parse_reports(
        read_all_files(spark, folders) if folders else Tables(spark, data_dir).reports
    )


READ_RUN_REPORTS_SQL = f"""{_REPORTS}
SELECT file_path, series, technique, k, score, duration_s, run_ts, problem FROM reports WHERE problem IS NULL
UNION ALL BY NAME SELECT file_path, series, problem FROM reports WHERE problem IS NOT NULL
"""


def merge_run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folders: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert all reports into the run archive in batches, so that reruns replace older results."""
    files_df = _load_report_files(spark, data_dir, folders)
    archive = RunArchive(resolve_output_folder(spark, output, "run-archive"))
    batch_col = F.pmod(F.xxhash64("file_path"), F.lit(n_batches))
    for batch_id in range(n_batches):
        archive.merge(files_df.filter(batch_col == batch_id))
    archive.compact()
    return archive.table.read()


MERGE_RUN_REPORTS_SQL = f"{_REPORTS} SELECT * FROM runs"


def score_by_k(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Pivot scores to one row per sweep and k, with a column for each of the five recipes."""
    return run_history.pivot_scores(
        run_history.get_latest_runs(_load_report_files(spark, data_dir, folders))
    )


SCORE_BY_K_SQL = f"""{_REPORTS}
SELECT series, k, {", ".join(f"max(score) FILTER (technique = '{recipe.technique}') AS {recipe.name}" for recipe in RECIPES)}
FROM runs WHERE technique IN {_TECHNIQUES} GROUP BY series, k
"""


def pending_sweep_runs(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """List the runs missing from each sweep, so that an interrupted sweep can be resumed."""
    return run_history.find_pending_runs(_load_report_files(spark, data_dir, folders))


PENDING_SWEEP_RUNS_SQL = f"""{_REPORTS}
SELECT series, technique, k FROM run_reports, unnest({_TECHNIQUES}) a(technique), unnest({list(SWEEP_KS)}) b(k)
EXCEPT SELECT series, technique, k FROM runs
"""


def elbow_k(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Find the k with the lowest score and the k at the elbow of each recorded score curve."""
    return run_history.find_elbows(
        run_history.get_latest_runs(_load_report_files(spark, data_dir, folders))
    )


ELBOW_K_SQL = f"""{_REPORTS},
ends AS (
    SELECT series, technique, min(k) AS k0, max(k) AS k1, arg_min(score, k) AS s0, arg_max(score, k) AS s1
    FROM runs GROUP BY ALL
)
SELECT series, technique, count(*) AS n_points, first(k ORDER BY score, k) AS best_k, min(score) AS best_score,
       first(k ORDER BY depth DESC, k) FILTER (k > k0 AND k < k1 AND depth > 0) AS elbow_k
FROM (SELECT *, s0 + (s1 - s0) * (k - k0) / (k1 - k0) - score AS depth FROM runs JOIN ends USING (series, technique))
GROUP BY series, technique
"""


def collapsed_runs(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Find runs whose score decreased only because the additional clusters were empty."""
    return run_history.find_collapsed_runs(
        run_history.get_latest_runs(_load_report_files(spark, data_dir, folders))
    )


COLLAPSED_RUNS_SQL = f"""{_REPORTS}
SELECT series, technique, a.k, a.score, a.score * a.k AS score_times_k, count(*) AS n_matches
FROM runs a JOIN runs b USING (series, technique)
WHERE a.k <> b.k AND abs(a.score * a.k - b.score * b.k) <= 1e-9 * greatest(abs(a.score * a.k), abs(b.score * b.k))
GROUP BY ALL
"""


def run_time_by_k(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Summarize each technique's run time and its increase per additional cluster."""
    return run_history.summarize_durations(
        run_history.get_latest_runs(_load_report_files(spark, data_dir, folders))
    )


RUN_TIME_BY_K_SQL = f"""{_REPORTS}
SELECT technique, count(*) AS n_runs, sum(duration_s) AS total_s, median(duration_s) AS median_s,
       if(min(k) < max(k), regr_slope(duration_s, k), NULL) AS seconds_per_cluster,
       if(min(k) < max(k), regr_intercept(duration_s, k), NULL) AS base_s
FROM runs GROUP BY technique
"""
