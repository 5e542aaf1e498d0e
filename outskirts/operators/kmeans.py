"""Multi-model K-means: all models share a single pass over the data per iteration."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from outskirts.models.centers import Centers, cluster_points, squared_norms
from outskirts.models.tiles import Tile, FeatureView
from outskirts.operators.blocks import VectorBlocks

SEED = 1
DISTANCE_SAMPLING_ROUNDS = 2
MIN_SAMPLE_SIZE = 100


@dataclass(frozen=True)
class StoppingCriteria:
    """Stopping criteria for a K-means fit.

    A fit stops after ``max_iterations``, or once no center moves farther than ``tolerance``. Set
    ``min_gain`` to stop early when an update reduces the sum of squared distances by less than that fraction.
    """

    max_iterations: int = 20
    tolerance: float = 1e-4
    min_gain: float = 0.0

    def settled(
        self,
        old_centers: np.ndarray,
        new_centers: np.ndarray,
        counts: np.ndarray,
        cost: float,
    ) -> bool:
        """Return whether the center update is small enough to consider the fit converged."""
        sq_shifts = squared_norms(new_centers - old_centers)
        return bool(
            np.sqrt(sq_shifts.max(initial=0)) <= self.tolerance
            or counts @ sq_shifts < self.min_gain * cost
        )


class IterationMetrics(NamedTuple):
    """Fit metrics measured at the start of an iteration."""

    sum_sq_dist: float
    score: float
    n_nonempty: int


@dataclass
class FitResult:
    """A fitted model and its per-iteration metrics."""

    model: Centers
    history: list[IterationMetrics] = field(default_factory=list)


class DataSummary(NamedTuple):
    """A few hundred representative ``records``, with the count and mean of the rows nearest to each."""

    records: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    seed: int

    @classmethod
    def of(cls, blocks: VectorBlocks, records: np.ndarray, seed: int) -> DataSummary:
        """Aggregate all rows by their nearest representative record."""
        [totals] = blocks.cluster_totals([Centers(records)])
        return cls(records, totals.counts, totals.means(records), seed)

    def start(self, k: int) -> Centers:
        """Cluster the summary into ``k`` initial centers, or fewer if there are not enough distinct vectors."""
        return cluster_points(
            Tile.of(self.means, self.counts), k, np.random.default_rng([self.seed, k])
        )


def sample_size_for_k(k: int) -> int:
    """Return the number of records to sample per round when fitting ``k`` clusters."""
    return max(2 * k, MIN_SAMPLE_SIZE)


def summarize(blocks: VectorBlocks, k: int, seed: int = SEED) -> DataSummary:
    """Build a data summary large enough to initialize any fit with up to ``k`` clusters.

    Uses k-means|| sampling (Bahmani et al., 2012): one uniform round, followed by rounds that favor
    records far from those already sampled.
    """
    sample_size = sample_size_for_k(k)
    initial_seed, *round_seeds = (
        np.random.SeedSequence(seed)
        .generate_state(1 + DISTANCE_SAMPLING_ROUNDS)
        .tolist()
    )
    [records] = blocks.draw_at(
        lambda tile: np.ones(len(tile.values)), sample_size, [initial_seed]
    )
    for round_seed in round_seeds:
        records = np.vstack(
            [records, *blocks.draw(sample_size, [round_seed], Centers(records))]
        )
    return DataSummary.of(blocks, records, seed)


def refine(
    blocks: VectorBlocks,
    initial_models: Mapping[Hashable, Centers],
    stopping: StoppingCriteria = StoppingCriteria(),
    views: Mapping[Hashable, FeatureView] | None = None,
) -> dict[Hashable, FitResult]:
    """Run Lloyd's algorithm on each initial model until the stopping criteria are met.

    Cluster indices are preserved, and an empty cluster keeps its previous center. Converged models are
    excluded from later passes. If ``views`` is given, each model is fitted on its own feature view.
    """
    fits = {key: FitResult(model) for key, model in initial_models.items()}
    active_fits = dict(fits)
    for _ in range(stopping.max_iterations):
        if not active_fits:
            break
        unconverged = {}
        models = [fit.model for fit in active_fits.values()]
        if views:
            model_totals = blocks.cluster_totals_through(
                [views[key] for key in active_fits], models
            )
        else:
            model_totals = blocks.cluster_totals(models)
        for (key, fit), totals in zip(active_fits.items(), model_totals, strict=True):
            old_centers = fit.model.centers
            cost = float(totals.sum_sq_dist.sum())
            fit.model = Centers(totals.means(old_centers))
            fit.history.append(
                IterationMetrics(
                    cost,
                    totals.score(max(len(old_centers), 1)),
                    int((totals.counts > 0).sum()),
                )
            )
            if not stopping.settled(
                old_centers, fit.model.centers, totals.counts, cost
            ):
                unconverged[key] = fit
        active_fits = unconverged
    return fits


def fit_kmeans(
    blocks: VectorBlocks,
    summary: DataSummary,
    ks: Sequence[int],
    stopping: StoppingCriteria = StoppingCriteria(),
) -> dict[int, Centers]:
    """Fit K-means for each k."""
    fits = refine(blocks, {k: summary.start(k) for k in ks}, stopping)
    return {k: fit.model for k, fit in fits.items()}
