"""Streaming jobs that incrementally update cluster thresholds and centers."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.centers import Centers
from outskirts.operators.assignment import Clustering
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.encoding import NUMERIC_SPACE, filter_valid_rows
from outskirts.operators.scoring import (
    CLUSTER_KEY,
    cluster_statistics,
    left_join_aggregates,
)
from outskirts.runtime import create_local_df
from outskirts.schema import NUMERICS, ddl
from outskirts.sources.files import Location
from outskirts.sources.stored_table import VersionedTable
from outskirts.streaming.jobs import FeedJob, StreamJob


class RunningThresholds(StreamJob):
    """Maintains each cluster's size, mean distance and threshold as training records arrive."""

    def __init__(self, folder: Location, clustering: Clustering):
        super().__init__(folder)
        self.clustering = clustering
        schema = (
            "k int, cluster_no int, n_rows bigint, sum_dist double, threshold double"
        )
        self.table = VersionedTable(folder / "clusters", schema)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Upsert the batch's counts, sums and maxima into the cluster statistics table."""
        batch_stats = cluster_statistics(self.clustering, batch).select(
            *self.table.schema.names
        )
        self.table.upsert(batch_stats, _aggregate_cluster_stats, batch_no)

    def result(self) -> DataFrame:
        """Return one row per cluster, with all statistics set to 0 for empty clusters."""
        mean_dist = F.try_divide("sum_dist", "n_rows").alias("mean_dist")
        stats_df = self.table.read().select(
            *CLUSTER_KEY, "n_rows", mean_dist, "threshold"
        )
        return left_join_aggregates(
            self.clustering.cluster_numbers(self.folder.spark), stats_df
        ).fillna(0)


def _aggregate_cluster_stats(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_rows", "sum_dist"))
    return rows.groupBy(*CLUSTER_KEY).agg(*sums, F.max("threshold").alias("threshold"))


class _Step(NamedTuple):
    """Identifies the model update for one day within one batch. Steps are ordered by day, then batch."""

    day: int
    batch_no: int


@dataclass(frozen=True)
class _DecayState:
    """Model state after a step. The start-of-day ``morning_centers`` are used to assign all of that day's records."""

    morning_centers: np.ndarray
    centers: np.ndarray
    weights: np.ndarray
    n_rows: np.ndarray


class DecayingKMeans(FeedJob):
    """Streaming K-means over the numeric features, with daily exponential decay.

    On each day with records, weights are multiplied by ``decay``, records are assigned to the start-of-day
    centers, and each center is updated to the weighted mean of itself and its assigned records. The feed
    should be ordered by day received; a late record from an earlier day counts toward the current day.
    """

    def __init__(self, folder: Location, start: Centers, decay: float = 0.5):
        super().__init__(folder, ddl(NUMERICS))
        self.start_centers = start.centers
        self.decay = decay
        self._states = folder / "centers"
        self._last = self._last_step()

    def note(self, batch: DataFrame) -> DataFrame:
        """Return the records that have a valid feature vector."""
        return filter_valid_rows(batch, NUMERIC_SPACE)

    def take_in(self, batch_no: int) -> None:
        """Update the model for each day in the batch, in order, checkpointing the state after each step."""
        last_step = self._last
        state = self._state_after(last_step)
        received_days = self.journal.days_of(batch_no)
        step_by_day = {
            day: _Step(max(day, last_step.day) if last_step else day, batch_no)
            for day in received_days
        }
        for step, days in groupby(received_days, step_by_day.get):
            if last_step and step <= last_step:
                continue
            if not last_step or step.day > last_step.day:
                state = replace(
                    state,
                    morning_centers=state.centers,
                    weights=state.weights * self.decay,
                )
            last_step, state = step, _update_centers(
                state, self.journal.new_in(batch_no, list(days))
            )
            self._file(step).publish_text(
                json.dumps(
                    {name: array.tolist() for name, array in vars(state).items()}
                )
            )
            self._last = step

    def result(self) -> DataFrame:
        """Return each center with its weight and cumulative record count."""
        state = self._state_after(self._last_step())
        rows = zip(
            range(len(state.centers)),
            state.centers,
            state.weights,
            map(int, state.n_rows),
            strict=True,
        )
        schema = "cluster_no int, center array<double>, weight double, n_rows bigint"
        return create_local_df(self.folder.spark, rows, schema)

    def _file(self, step: _Step) -> Location:
        return self._states / f"{step.day}_{step.batch_no}.json"

    def _last_step(self) -> _Step | None:
        stems = (name.removesuffix(".json") for name in self._states.names("*.json"))
        return max((_Step(*map(int, stem.split("_"))) for stem in stems), default=None)

    def _state_after(self, step: _Step | None) -> _DecayState:
        if step is None:
            zeros = np.zeros(len(self.start_centers))
            return _DecayState(self.start_centers, self.start_centers, zeros, zeros)
        checkpoint = json.loads(self._file(step).read_text())
        return _DecayState(
            **{name: np.array(values) for name, values in checkpoint.items()}
        )


def _update_centers(state: _DecayState, records: DataFrame) -> _DecayState:
    """Update each center to the weighted mean of itself and its assigned records."""
    [totals] = VectorBlocks(records, NUMERIC_SPACE).cluster_totals(
        [Centers(state.morning_centers)]
    )
    weights = state.weights + totals.counts
    centers = state.centers.copy()
    active = totals.counts > 0
    centers[active] = (
        state.weights[active, None] * centers[active] + totals.sums[active]
    ) / weights[active, None]
    return replace(
        state, centers=centers, weights=weights, n_rows=state.n_rows + totals.counts
    )
