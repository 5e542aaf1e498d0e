"""Tests that a sweep times its runs, writes each on completion, and fits high-dimensional mixtures in groups."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from outskirts.operators import mixtures, recipes
from outskirts.operators.recipes import (
    GMM_ONE_HOT_SCALED,
    KMEANS_ONE_HOT,
    KMEANS_ONE_HOT_SCALED,
    SWEEP_KS,
)
from outskirts.runtime import MAX_BROADCAST_BYTES
from outskirts.sources.reports import read_runs
from outskirts.sweep import sweep_records
from tests import made_up
from tests.results import read_report_scores
from tests.stopping import SimulatedCrash


@pytest.fixture
def rows(spark):
    return made_up.make_df(
        spark, [made_up.make_record(n, duration=10**n) for n in range(6)]
    )


@pytest.mark.parametrize(
    ("share_passes", "expected"), [(True, {2: 57, 3: 57}), (False, {2: 27, 3: 37})]
)
def test_run_duration_includes_preprocessing_and_own_passes(
    rows, folder, monkeypatch, share_passes, expected
):
    elapsed = [1000]
    original_summarize = recipes.summarize

    def slow_summarize(*args):
        elapsed.append(7)
        return original_summarize(*args)

    def slow_fit(blocks, summary, ks):
        elapsed.append(10 * sum(ks))
        return {k: summary.start(k) for k in ks}

    monkeypatch.setattr(recipes, "summarize", slow_summarize)
    timed_recipes = [
        replace(recipe, fit=slow_fit)
        for recipe in (KMEANS_ONE_HOT_SCALED, GMM_ONE_HOT_SCALED)
    ]
    sweep_records(
        rows,
        None,
        folder,
        recipes=timed_recipes,
        ks=[2, 3],
        share_passes=share_passes,
        clock=lambda: sum(elapsed),
    )
    assert sorted(read_runs(folder).select("k", "duration_s").collect()) == sorted(
        [*expected.items()] * 2
    )
    for report in Path(folder.path).glob("results*.txt"):
        k, seconds = re.search(
            r"(?s)\((\d+)\).*Duration=(.*)", report.read_text()
        ).groups()
        assert float(seconds) == expected[int(k)]


def test_failing_recipe_does_not_prevent_other_reports(rows, folder):
    def fail(*_):
        raise SimulatedCrash

    selected_recipes = [
        KMEANS_ONE_HOT,
        replace(GMM_ONE_HOT_SCALED, fit=fail),
        KMEANS_ONE_HOT_SCALED,
    ]
    with pytest.raises(SimulatedCrash):
        sweep_records(rows, None, folder, recipes=selected_recipes, ks=[2])
    assert set(read_report_scores(Path(folder.path))) == {
        recipe.title.format(k=2) for recipe in selected_recipes[::2]
    }


@pytest.mark.parametrize("width", [126, 423, 800])
def test_full_sweep_groups_stay_within_broadcast_limit(width):
    groups = mixtures.groups_within_budget(SWEEP_KS, width)
    assert [k for group in groups for k in group] == list(SWEEP_KS)
    assert all(8 * sum(group) * width**2 <= MAX_BROADCAST_BYTES for group in groups)
    assert (len(groups) == 1) == (width == 126)


def test_sweep_returns_all_mixtures_when_split_into_groups(rows, folder, monkeypatch):
    for limit_name in ("GROUP_BYTES", "MAX_BROADCAST_BYTES"):
        monkeypatch.setattr(mixtures, limit_name, 5 * 8 * 41**2)
    sweep = sweep_records(
        rows, None, folder, recipes=[GMM_ONE_HOT_SCALED], ks=[2, 3, 4]
    )
    assert sorted(sweep.clusters.groupBy("k", "width").sum("n_rows").collect()) == [
        (k, 41, 6) for k in (2, 3, 4)
    ]
    assert len(read_report_scores(Path(folder.path))) == 3
