"""Parse run reports into a table of runs and analyze their score curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.reports import (
    has_three_lines,
    parse_line_value,
    parse_report_timestamp,
    split_report_lines,
    extract_k,
    extract_technique,
)
from outskirts.functions.vectors import is_finite, literal_array
from outskirts.operators.ranking import order_statistics, with_running_totals
from outskirts.operators.recipes import RECIPES, SWEEP_KS, Recipe
from outskirts.runtime import broadcast_if_small, checkpoint

CURVE_KEY = ["series", "technique"]
RUN_KEY = [*CURVE_KEY, "k"]
RUNS_SCHEMA = "series string, technique string, k int, score double, duration_s double, run_ts timestamp_ntz, file_path string"


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of ``file_path``, ``series`` and ``content`` into one row per file.

    For an invalid file, ``problem`` names the first failed validation check and all parsed fields are null.
    """
    lines = F.col("lines")
    fields = {
        "technique": extract_technique(F.get(lines, 0)),
        "k": extract_k(F.get(lines, 0)),
        "score": parse_line_value(F.get(lines, 1), "Score"),
        "duration_s": parse_line_value(F.get(lines, 2), "Duration"),
        "run_ts": parse_report_timestamp(F.col("file_path")),
    }
    report = F.struct(
        *(value.alias(name) for name, value in fields.items()),
        has_three_lines(lines).alias("complete"),
    )
    problem = (
        F.when(F.isnull("run_ts"), "name")
        .when(~F.col("complete"), "incomplete")
        .when(F.isnull("k"), "title")
        .when(~is_finite(F.col("score")).eqNullSafe(True), "score")
        .when(~is_finite(F.col("duration_s")).eqNullSafe(True), "duration")
    )
    # The inline generator blocks predicate pushdown, so downstream filters do not re-evaluate the regexes.
    lines_df = files.withColumn("lines", split_report_lines(F.col("content")))
    validated = lines_df.select(
        "file_path", "series", F.inline(F.array(report))
    ).withColumn("problem", problem)
    fields_if_valid = (
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in fields
    )
    return validated.select("file_path", "series", *fields_if_valid, "problem")


def get_valid_runs(files: DataFrame) -> DataFrame:
    """Return the runs from all valid reports, including reruns and duplicates."""
    return (
        parse_reports(files)
        .filter(F.isnull("problem"))
        .select(*RUN_KEY, "score", "duration_s", "run_ts", "file_path")
    )


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the latest run per series, technique and k, breaking same-minute ties by greatest file path."""
    latest = F.max(F.struct("run_ts", "file_path", "score", "duration_s")).alias(
        "newest"
    )
    deduplicated = runs.groupBy(*RUN_KEY).agg(latest).select(*RUN_KEY, "newest.*")
    return deduplicated.select(*runs.columns)


def get_latest_runs(files: DataFrame) -> DataFrame:
    """Return the latest valid run for each series, technique and k."""
    return deduplicate_runs(get_valid_runs(files))


def pivot_scores(runs: DataFrame, recipes: Sequence[Recipe] = RECIPES) -> DataFrame:
    """Pivot the scores to one row per series and k, with one column per recipe."""
    technique = F.col("technique")
    scores = (
        F.max(F.when(technique == recipe.technique, F.col("score"))).alias(recipe.name)
        for recipe in recipes
    )
    return (
        runs.filter(technique.isin([recipe.technique for recipe in recipes]))
        .groupBy("series", "k")
        .agg(*scores)
    )


def find_pending_runs(
    files: DataFrame, recipes: Sequence[Recipe] = RECIPES, ks: Sequence[int] = SWEEP_KS
) -> DataFrame:
    """List the runs of a full sweep for which a series has no valid report."""
    planned = [
        {"technique": recipe.technique, "k": k} for recipe in recipes for k in ks
    ]
    plan = literal_array(planned, "struct<technique: string, k: int>")
    run = F.struct("technique", "k")
    # Collect only planned runs, so the set for each series is bounded by the size of the plan.
    planned_run = F.when(F.array_contains(plan, run), run)
    completed = (
        parse_reports(files)
        .groupBy("series")
        .agg(F.collect_set(planned_run).alias("done"))
    )
    return completed.select("series", F.inline(F.array_except(plan, "done")))


def find_elbows(runs: DataFrame) -> DataFrame:
    """Find each curve's lowest score and its elbow, the point farthest below the chord between its endpoints."""
    points = checkpoint(runs.select(*RUN_KEY, "score"))
    curves = points.groupBy(*CURVE_KEY).agg(
        F.count("*").alias("n_points"),
        F.min(F.struct("score", "k")).alias("best"),
        F.min(F.struct("k", "score")).alias("first"),
        F.max(F.struct("k", "score")).alias("last"),
    )
    k = F.col("k")
    first = F.col("first")
    last = F.col("last")
    chord = first.score + (last.score - first.score) * (k - first.k) / (
        last.k - first.k
    )
    residual = F.when((k > first.k) & (k < last.k), F.col("score") - chord)
    return (
        points.join(broadcast_if_small(curves), CURVE_KEY)
        .groupBy(
            *CURVE_KEY,
            "n_points",
            F.col("best.k").alias("best_k"),
            F.col("best.score").alias("best_score"),
        )
        .agg(F.min_by(k, F.when(residual < 0, F.struct(residual, k))).alias("elbow_k"))
    )


def find_collapsed_runs(runs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Find runs whose ``score * k`` matches another run on the same curve, within a relative ``tolerance``.

    The product is constant when additional clusters stay empty. Matches are counted with a sweep line
    to avoid a self-join: each run also emits a boundary event at both ends of its tolerance interval,
    and the difference in running count between the two gives the number of runs in that interval.
    """
    value = F.col("score_times_k")
    inner_bound = value - value * tolerance
    outer_bound = value + value * (tolerance / (1 - tolerance))

    def make_event(
        position: Column, tie_order: Column, is_run: int, sign: int
    ) -> Column:
        fields = {
            "at": position,
            "tie_order": tie_order,
            "runs": F.lit(is_run),
            "sign": F.lit(sign),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def make_boundary(bound: Column, sign: int) -> Column:
        # Rounding may put the bound just outside the tolerance; if so, order the event to exclude runs equal to it.
        is_inclusive = F.abs(bound - value) <= tolerance * F.greatest(
            F.abs(bound), F.abs(value)
        )
        return make_event(bound, F.when(is_inclusive, sign).otherwise(-sign), 0, sign)

    low = F.least(inner_bound, outer_bound)
    high = F.greatest(inner_bound, outer_bound)
    run_events = F.array(
        make_boundary(low, -1),
        make_event(value, F.lit(0), is_run=1, sign=0),
        make_boundary(high, 1),
    )
    events = (
        runs.select(
            *RUN_KEY, "score", (F.col("score") * F.col("k")).alias("score_times_k")
        )
        .filter(is_finite(value))
        .select("*", F.inline(run_events))
    )
    return (
        with_running_totals(events, CURVE_KEY, ["at", "tie_order", "k"], ["runs"])
        .groupBy(*RUN_KEY, "score", "score_times_k")
        .agg((F.sum(F.col("sign") * F.col("runs_so_far")) - 1).alias("n_matches"))
        .filter(F.col("n_matches") > 0)
    )


def summarize_durations(runs: DataFrame) -> DataFrame:
    """Return each technique's total and exact median duration, and a linear regression of duration on k."""
    durations = checkpoint(runs.select("technique", "k", "duration_s"))
    median_bounds = order_statistics(
        durations,
        ["technique"],
        "duration_s",
        lower=lambda n: F.ceil(n / 2),
        upper=lambda n: F.floor(n / 2) + 1,
    )
    k_varies = F.min("k") < F.max("k")
    trends = durations.groupBy("technique").agg(
        F.count("*").alias("n_runs"),
        F.sum("duration_s").alias("total_s"),
        F.when(k_varies, F.regr_slope("duration_s", "k")).alias("seconds_per_cluster"),
        F.when(k_varies, F.regr_intercept("duration_s", "k")).alias("base_s"),
    )
    return trends.join(median_bounds, "technique").selectExpr(
        "technique",
        "n_runs",
        "total_s",
        "(lower + upper) / 2 AS median_s",
        "seconds_per_cluster",
        "base_s",
    )
