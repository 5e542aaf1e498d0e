"""The full-covariance Gaussian mixture model.

For a vector augmented with a constant 1, both the Gaussian log density and its sufficient statistics are
linear in the pairwise feature products. Connection vectors are sparse, so only a few hundred of the
thousands of products are nonzero in a tile, and only those are computed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from outskirts.models.centers import distances_to_centers, squared_norms
from outskirts.models.tiles import Tile

PRODUCT_ROWS = 256
DIRECT_INVERSE_WIDTH = 32
# A component whose log density is this far below the maximum contributes nothing in double precision.
NEGLIGIBLE_LOG_RATIO = -50.0
# Components whose upper bound is this far below the highest are evaluated only if the others fit a row poorly.
UNLIKELY_LOG_THRESHOLD = -150.0


def pairwise_feature_products(
    tile: Tile, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, co-occurring feature pairs and their products for each batch of rows.

    Pairs are indexed in lower-triangular order; the product matrix has one row per pair.
    """
    features = np.append(tile.slots, width)
    for start in range(0, len(tile.values), PRODUCT_ROWS):
        rows = slice(start, start + PRODUCT_ROWS)
        columns = np.ones((len(features), len(tile.weights[rows])))
        columns[:-1] = tile.values[rows].T
        nonzero = (columns != 0).astype(np.float32)
        i, j = np.nonzero(np.tril(nonzero @ nonzero.T))
        products = columns[i]
        products *= columns[j]
        yield rows, features[i] * (features[i] + 1) // 2 + features[j], products


def compute_posteriors(
    log_densities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the components that are non-negligible for at least one row, their posteriors, and each row's
    log mixture density, given weighted log densities of shape (components, rows).
    """
    max_log_density = log_densities.max(axis=0)
    active = np.flatnonzero(
        (log_densities >= max_log_density + NEGLIGIBLE_LOG_RATIO).any(axis=1)
    )
    # Clamp to keep denormal numbers, which are very slow, out of downstream products.
    ratios = np.exp(
        np.maximum(log_densities[active] - max_log_density, 2 * NEGLIGIBLE_LOG_RATIO)
    )
    total = ratios.sum(axis=0)
    return active, ratios / total, max_log_density + np.log(total)


def compute_whitening_matrices(covariances: np.ndarray) -> np.ndarray:
    """Return the inverse Cholesky factor of each covariance matrix.

    Large matrices are inverted blockwise. Direct inversion would call OpenBLAS's threaded LU routine,
    which can deadlock in a process that has forked, as PySpark does to start the JVM.
    """
    width = covariances.shape[-1]
    if width <= DIRECT_INVERSE_WIDTH:
        return np.linalg.inv(np.linalg.cholesky(covariances))
    head = slice(width // 2)
    tail = slice(width // 2, None)
    result = np.zeros_like(covariances)
    result[:, head, head] = l11_inv = compute_whitening_matrices(
        covariances[:, head, head]
    )
    l21 = covariances[:, tail, head] @ l11_inv.swapaxes(1, 2)
    result[:, tail, tail] = l22_inv = compute_whitening_matrices(
        covariances[:, tail, tail] - l21 @ l21.swapaxes(1, 2)
    )
    result[:, tail, head] = -l22_inv @ l21 @ l11_inv
    return result


class Mixture:
    """Assigns each vector to its most probable component, breaking ties by lowest component ID.

    ``origins`` holds each component's original ID from the start of the fit.
    """

    def __init__(
        self,
        weights: np.ndarray,
        centers: np.ndarray,
        covariances: np.ndarray,
        origins: np.ndarray,
    ):
        self.weights = np.asarray(weights, dtype=float)
        self.centers = np.asarray(centers, dtype=float)
        self.covariances = np.asarray(covariances, dtype=float)
        self.origins = np.asarray(origins, dtype=np.intp)
        self._coefficients: np.ndarray | None = None
        self._peaks: np.ndarray | None = None
        self._whiten: np.ndarray | None = None
        self._stack: MixtureStack | None = None

    @classmethod
    def around(cls, centers: np.ndarray) -> Mixture:
        """Initialize a mixture with an equally weighted, identity-covariance Gaussian at each distinct center."""
        origins = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        covariances = np.tile(np.eye(centers.shape[1]), (len(origins), 1, 1))
        return cls(
            np.ones(len(origins)) / len(origins), centers[origins], covariances, origins
        )

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, n_rows: float, ridge: float, origins: np.ndarray
    ) -> Mixture:
        """Estimate a mixture from posterior-weighted sums of feature products, one row per component."""
        width = int(np.sqrt(2 * moments.shape[1])) - 1
        i, j = np.tril_indices(width + 1)
        pair_index = np.empty((width + 1, width + 1), dtype=np.intp)
        pair_index[i, j] = pair_index[j, i] = np.arange(len(i))

        soft_counts = moments[:, -1]
        averages = moments / soft_counts[:, None]
        centers = averages.take(pair_index[width, :width], axis=1)
        covariances = averages.take(pair_index[:width, :width], axis=1)
        covariances -= centers[:, :, None] * centers[:, None, :]
        covariances += ridge * np.eye(width)
        return cls(soft_counts / n_rows, centers, covariances, origins)

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the constructor arguments that rebuild this model."""
        return {
            name: getattr(self, name)
            for name in ("weights", "centers", "covariances", "origins")
        }

    def coefficients(self) -> np.ndarray:
        """Return the (pairs, components) matrix that maps feature products to weighted log densities."""
        if self._coefficients is None:
            i, j = np.tril_indices(self.centers.shape[1])
            whitening = compute_whitening_matrices(self.covariances)
            precisions = whitening.swapaxes(1, 2) @ whitening
            quadratic = precisions[:, i, j] * np.where(i == j, -0.5, -1.0)
            linear = np.einsum("kij,kj->ki", precisions, self.centers)
            self._peaks = self._log_peaks(whitening)
            constant = self._peaks - np.einsum("ki,ki->k", linear, self.centers) / 2
            self._coefficients = np.ascontiguousarray(
                np.vstack([quadratic.T, linear.T, constant])
            )
        return self._coefficients

    def peaks(self) -> np.ndarray:
        """Return each component's maximum weighted log density."""
        self.coefficients()
        return self._peaks

    def _log_peaks(self, whitening: np.ndarray) -> np.ndarray:
        """Return each component's weighted log density at its own mean."""
        return np.log(self.weights) + np.log(
            np.diagonal(whitening, axis1=1, axis2=2) / np.sqrt(2 * np.pi)
        ).sum(axis=1)

    def _log_densities(self, tile: Tile) -> np.ndarray:
        batches = pairwise_feature_products(tile, self.centers.shape[1])
        return np.hstack(
            [self.coefficients()[pairs].T @ products for _, pairs, products in batches]
        )

    def assign(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most probable component and the distance to its mean."""
        self._stack = self._stack or MixtureStack([self])
        batches = self._stack.log_densities(tile.compact())
        component_ids = np.concatenate(
            [ids[densities.argmax(axis=0)] for *_, [(ids, densities)] in batches]
        )
        return component_ids, distances_to_centers(tile, self.centers, component_ids)

    def density(self, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's most probable component, its probability, and the log mixture density.

        Non-negligible components are re-evaluated independently for each row, so that identical
        vectors get bit-identical densities and fall on the same side of a threshold.
        """
        vectors = tile.vectors(self.centers.shape[1])
        approx = self._log_densities(tile)
        is_active = ~(approx - approx.max(axis=0) < NEGLIGIBLE_LOG_RATIO)
        if self._whiten is None:
            self._whiten = compute_whitening_matrices(self.covariances)
        exact = np.full(approx.shape, -np.inf)
        for idx, peak in enumerate(self._log_peaks(self._whiten)):
            whitened = np.einsum(
                "ij,kj->ik",
                vectors[is_active[idx]] - self.centers[idx],
                self._whiten[idx],
            )
            exact[idx, is_active[idx]] = peak - squared_norms(whitened) / 2
        log_density = np.logaddexp.reduce(exact, axis=0)
        return (
            exact.argmax(axis=0),
            np.exp(exact.max(axis=0) - log_density),
            log_density,
        )


class MixtureStack:
    """The components of several mixtures, concatenated with consecutive IDs for batch evaluation.

    A row's Mahalanobis distance to a component is at least its absolute z-score in any one feature. This gives
    an upper bound on the density over a batch of similar rows, so most components are pruned without evaluation.
    """

    def __init__(self, mixtures: Sequence[Mixture]):
        self.sizes = [len(mixture.centers) for mixture in mixtures]
        self.firsts = np.cumsum([0, *self.sizes[:-1]])
        self.coefficients = np.hstack([mixture.coefficients() for mixture in mixtures])
        self.peaks = np.concatenate([mixture.peaks() for mixture in mixtures])
        self.means = np.vstack([mixture.centers for mixture in mixtures]).T.copy()
        variances = np.vstack(
            [np.diagonal(mixture.covariances, axis1=1, axis2=2) for mixture in mixtures]
        )
        self.steepness = 0.5 / variances.T.copy()
        self.drops_at_zero = self.means**2 * self.steepness

    def log_densities(
        self, tile: Tile
    ) -> Iterator[
        tuple[slice, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]
    ]:
        """Yield each batch from :func:`pairwise_feature_products` with, per mixture, the candidate component
        IDs and their weighted log densities of shape (components, rows).
        """
        means = self.means[tile.slots]
        half_inv_var = self.steepness[tile.slots]
        zero_penalties = np.delete(self.drops_at_zero, tile.slots, axis=0).max(
            axis=0, initial=0
        )
        for rows, pairs, products in pairwise_feature_products(tile, len(self.means)):
            low = tile.values[rows].min(axis=0)
            high = tile.values[rows].max(axis=0)
            diffs = means - means.clip(low[:, None], high[:, None])
            bounds = self.peaks - np.maximum(
                (diffs * diffs * half_inv_var).max(axis=0, initial=0), zero_penalties
            )
            likely = ~(
                bounds
                < np.repeat(np.maximum.reduceat(bounds, self.firsts), self.sizes)
                + UNLIKELY_LOG_THRESHOLD
            )
            results = self._evaluate(likely, pairs, products)
            lower_bounds = np.repeat(
                [densities.max(axis=0).min() for _, densities in results], self.sizes
            )
            missed = ~likely & ~(bounds < lower_bounds + NEGLIGIBLE_LOG_RATIO)
            if missed.any():
                result_pairs = zip(
                    results, self._evaluate(missed, pairs, products), strict=True
                )
                results = [_merge_components(*parts) for parts in result_pairs]
            yield rows, pairs, products, results

    def cells(self, pairs: np.ndarray, component_ids: np.ndarray) -> np.ndarray:
        """Return the flat indices of the given pairs and components in the full (pairs, components) matrix."""
        return (pairs * len(self.peaks))[:, None] + component_ids

    def _evaluate(
        self, component_mask: np.ndarray, pairs: np.ndarray, products: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        component_ids = np.flatnonzero(component_mask)
        densities = (
            self.coefficients.take(self.cells(pairs, component_ids)).T @ products
        )
        offsets = [
            *component_ids.searchsorted(self.firsts).tolist(),
            len(component_ids),
        ]
        return [
            (component_ids[start:end], densities[start:end])
            for start, end in pairwise(offsets)
        ]


def _merge_components(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sets of components and their densities, ordered by component ID."""
    if not len(right[0]):
        return left
    component_ids, densities = map(np.concatenate, zip(left, right, strict=True))
    order = component_ids.argsort()
    return component_ids[order], densities[order]
