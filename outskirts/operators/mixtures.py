"""Expectation-maximization (EM) for fitting multiple Gaussian mixtures in shared passes over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from outskirts.models.mixture import Mixture, MixtureStack, compute_posteriors
from outskirts.models.tiles import Tile
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.kmeans import DataSummary
from outskirts.runtime import MAX_BROADCAST_BYTES, TooLargeError, run_concurrently

# Added to every variance. One-hot features sum to a constant, so without it all covariances are singular.
RIDGE = 0.01
# A component whose posteriors sum to less than this is permanently dropped.
MIN_MASS = 1e-6
MAX_ITERATIONS = 100
# A fit has converged once an iteration changes the mean log-likelihood per record by less than this.
TOLERANCE = 0.01
# Maximum combined covariance size for mixtures that share passes over the data.
GROUP_BYTES = 128 << 20


def refine_mixtures(
    blocks: VectorBlocks,
    initial_models: Mapping[int, Mixture],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    ridge: float = RIDGE,
) -> dict[int, Mixture]:
    """Run EM on each initial model. All unconverged models share one pass per iteration."""
    mixtures = dict(initial_models)
    prev_log_likelihoods = {
        key: -np.inf for key, model in initial_models.items() if len(model.centers)
    }
    for _ in range(max_iterations):
        if not prev_log_likelihoods:
            break
        keys = list(prev_log_likelihoods)
        for key, (moments, log_likelihood) in zip(
            keys,
            _expectation_step(blocks, [mixtures[key] for key in keys]),
            strict=True,
        ):
            mass = moments[:, -1]
            has_mass = mass >= MIN_MASS
            n_rows = round(mass.sum())
            mixtures[key] = Mixture.from_moments(
                moments[has_mass], n_rows, ridge, mixtures[key].origins[has_mass]
            )
            if (
                not n_rows
                or abs(log_likelihood - prev_log_likelihoods[key]) < tolerance * n_rows
            ):
                del prev_log_likelihoods[key]
            else:
                prev_log_likelihoods[key] = log_likelihood
    return mixtures


def fit_gaussian_mixture(
    blocks: VectorBlocks, summary: DataSummary, ks: Sequence[int]
) -> dict[int, Mixture]:
    """Fit a full-covariance mixture for each k, initialized by running K-means on the data summary."""
    if _covariance_bytes(sum(ks), blocks.width) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"{sum(ks)} covariances of width {blocks.width} are too large; fit fewer at once"
        )
    return refine_mixtures(
        blocks, {k: Mixture.around(summary.start(k).centers) for k in ks}
    )


def groups_within_budget(ks: Sequence[int], width: int) -> list[list[int]]:
    """Batch the k values so each group's covariances fit in ``GROUP_BYTES``. An oversized k gets its own group."""
    groups: list[list[int]] = []
    for k in ks:
        if groups and _covariance_bytes(sum(groups[-1]) + k, width) <= GROUP_BYTES:
            groups[-1].append(k)
        else:
            groups.append([k])
    return groups


def _covariance_bytes(n_components: int, width: int) -> int:
    return 8 * n_components * width**2


def _expectation_step(
    blocks: VectorBlocks, mixtures: Sequence[Mixture]
) -> list[tuple[np.ndarray, float]]:
    """Return the posterior-weighted component moments and the log-likelihood of each mixture."""

    def accumulate_moments(acc: np.ndarray, tile: Tile, stack: MixtureStack) -> None:
        # The accumulator has a column per component, a row per feature pair and a final row for log-likelihoods.
        for rows, pairs, products, by_mixture in stack.log_densities(tile):
            columns, weighted_posteriors = [], []
            for offset, (component_ids, component_log_densities) in zip(
                stack.firsts, by_mixture, strict=True
            ):
                active, posteriors, log_densities = compute_posteriors(
                    component_log_densities
                )
                acc[-1, offset] += log_densities @ tile.weights[rows]
                columns.append(component_ids[active])
                weighted_posteriors.append(posteriors * tile.weights[rows])
            acc.ravel()[stack.cells(pairs, np.concatenate(columns))] += (
                products @ np.vstack(weighted_posteriors).T
            )

    run_concurrently(blocks.spark, *(mixture.coefficients for mixture in mixtures))
    stacked = MixtureStack(mixtures)
    total = blocks.total(
        accumulate_moments, stacked, (len(stacked.coefficients) + 1, len(stacked.peaks))
    )
    return [
        (stats[:-1].T, stats[-1, 0])
        for stats in np.split(total, stacked.firsts[1:], axis=1)
    ]
