"""The model that sends each vector to its nearest center."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import numpy as np

from outskirts.models.tiles import Tile

CORESET_SAMPLING_ROUNDS = 4
# Outside of tasks, BLAS spreads larger products over threads, which is several times slower on a busy host.
SINGLE_THREAD_ROWS = 64
# A squared distance below this share of the terms that it is the difference of has lost too many digits.
CANCELLATION_THRESHOLD = 1e-3


class ClusterModel(Protocol):
    """A fitted clustering: a center per cluster, and a rule that picks a cluster for a vector."""

    centers: np.ndarray

    def assign(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's cluster number and its Euclidean distance to that cluster's center."""

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the constructor arguments that rebuild this model."""


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared length of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def rounding_error_bound(width: int) -> float:
    """Bound the error of a squared distance taken from a matrix product, relative to squared lengths."""
    return 8 * (width + 2) * np.finfo(float).eps


def distances_to_centers(
    tile: Tile, centers: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Return the distance from each row to its chosen center.

    For whole vectors, squared differences are added strictly in slot order. Equal vectors then get
    bit-equal distances wherever they stand, which a rule of "strictly beyond the largest" depends on.
    """
    gaps = centers.take(tile.slots, axis=1).take(chosen, axis=0)
    gaps -= tile.values
    if len(tile.slots) < centers.shape[1]:
        return np.sqrt(
            squared_norms(gaps)
            + squared_norms(np.delete(centers, tile.slots, axis=1))[chosen]
        )
    if 0 < len(gaps) < gaps.shape[1]:
        return np.sqrt(np.square(gaps).cumsum(axis=1)[:, -1])
    total = np.zeros(len(gaps))
    for squares in np.square(gaps, out=gaps).T:
        total += squares
    return np.sqrt(total)


class Centers:
    """Assigns a vector to its nearest center; of equally near ones, to the lowest-numbered."""

    def __init__(self, centers: np.ndarray):
        self.centers = np.asarray(centers, dtype=float)
        self._norms = squared_norms(self.centers)
        # A repeat of an earlier center can never win, so it is ruled out rather than tied every time.
        first_numbers: dict[bytes, int] = {}
        for number, center in enumerate(self.centers):
            first_numbers.setdefault(center.tobytes(), number)
        self.different = np.fromiter(first_numbers.values(), np.intp)

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the constructor arguments that rebuild this model."""
        return {"centers": self.centers}

    def assign(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of each row's nearest center and the distance to it."""
        # Compact tiles hold like records, for which most centers are out of the question.
        is_compact = len(tile.slots) < self.centers.shape[1]
        return self._nearest(
            tile, self._contenders(tile) if is_compact else self.different
        )

    def nearest_other(
        self, tile: Tile, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`assign`, but each row must not join its ``excluded`` center."""
        return self._nearest(tile, np.arange(len(self.centers)), excluded)

    def _contenders(self, tile: Tile) -> np.ndarray:
        """Rule out the centers that lose to one good center everywhere in the tile's bounding box."""
        present = self.centers.take(tile.slots, axis=1)[self.different]
        norms = self._norms[self.different]
        low = tile.values.min(axis=0)
        high = tile.values.max(axis=0)
        leader = (norms - 2 * present @ tile.values[len(tile.values) // 2]).argmin()
        towards = present - present[leader]
        least_deficit = (
            norms
            - norms[leader]
            - 2 * np.maximum(towards * low, towards * high).sum(axis=1)
        )
        slack = rounding_error_bound(self.centers.shape[1]) * (
            norms + norms[leader] + low @ low + high @ high
        )
        return self.different[~(least_deficit > slack)]

    def _nearest(
        self, tile: Tile, numbers: np.ndarray, excluded: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank some of the centers by one matrix product, and settle close calls by exact distance."""
        centers = self.centers[numbers]
        rows = np.arange(len(tile.values))
        ranking = tile.values @ (-2 * centers[:, tile.slots].T)
        ranking += self._norms[numbers]
        if excluded is not None:
            ranking[rows, excluded] = np.inf
        best = ranking.argmin(axis=1)
        dist = distances_to_centers(tile, centers, best)

        # A row is no longer than its best center plus its distance from it, which bounds the error.
        slack = (
            3
            * rounding_error_bound(centers.shape[1])
            * (self._norms[numbers][best] + dist * dist)
        )
        close = ranking <= (ranking[rows, best] + slack)[:, None]
        if np.count_nonzero(close) > len(rows):
            unsure = np.flatnonzero(close.sum(axis=1) > 1)
            among_unsure, rivals = np.nonzero(close[unsure])
            exact = np.full((len(unsure), len(centers)), np.inf)
            exact[among_unsure, rivals] = distances_to_centers(
                tile.take(unsure[among_unsure]), centers, rivals
            )
            best[unsure], dist[unsure] = exact.argmin(axis=1), exact.min(axis=1)
        return numbers[best], dist


def assign_all(
    tile: Tile, models: Sequence[ClusterModel]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per model, each row's cluster and its distance, which may be off in the last digits."""
    # Models may arrive in a task with a copy of their class, so they are known by what they have.
    if models and all(hasattr(model, "different") for model in models):
        return CenteredTile(tile, models[0].centers.shape[1]).assign(models)
    return [model.assign(tile) for model in models]


class CenteredTile:
    """A tile as seen from one of its own rows, which is worked out once for any number of models.

    Like records differ in few slots and lie in a small box. Most centers lose everywhere in that box, and
    one matrix product gives the distances to the rest. Rows for which rounding could matter are handed
    to the model as whole vectors, so every row joins the cluster that it would join on its own.
    """

    def __init__(self, tile: Tile, width: int):
        columns = tile.values.T
        middle = tile.values[len(tile.values) // 2]
        box = np.array([columns.min(axis=1), columns.max(axis=1)]) - middle
        varying = np.flatnonzero(box.any(axis=0))
        self.tile = tile
        self.slots = tile.slots[varying]
        self.box = box[:, varying]
        self.origin = np.zeros(width)
        self.origin[tile.slots] = middle
        # A last line of ones lets the product add the centers' squared norms.
        self.offsets = np.ones((len(varying) + 1, columns.shape[1]))
        for line, column in enumerate(varying):
            np.subtract(columns[column], middle[column], out=self.offsets[line])
        self.norms = squared_norms(self.offsets[:-1].T)
        self.reach = self.norms.max()
        self.bound = rounding_error_bound(width)

    def assign(self, models: Sequence[Centers]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per model, the number of each row's nearest center and the distance to it."""
        numbers, factors = zip(*map(self._contenders, models), strict=True)
        rankings = np.split(
            np.vstack(factors) @ self.offsets, np.cumsum([*map(len, numbers)])[:-1]
        )
        return [
            self._nearest(*each) for each in zip(models, numbers, rankings, strict=True)
        ]

    def _contenders(self, model: Centers) -> tuple[np.ndarray, np.ndarray]:
        """Return the centers that may beat the origin's nearest, and the factors that rank them."""
        shifted = model.centers[model.different] - self.origin
        norms = squared_norms(shifted)
        present = shifted.take(self.slots, axis=1)
        leader = norms.argmin()
        towards = present - present[leader]
        in_box = np.maximum(towards * self.box[0], towards * self.box[1]).sum(axis=1)
        least_deficit = (
            norms
            - norms[leader]
            - 2 * np.minimum(in_box, np.sqrt(self.reach * squared_norms(towards)))
        )
        kept = np.flatnonzero(~(least_deficit > 8 * self.bound * (norms + self.reach)))
        return model.different[kept], np.column_stack([-2 * present[kept], norms[kept]])

    def _nearest(
        self, model: Centers, numbers: np.ndarray, ranking: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lowest = ranking.min(axis=0)
        squares = lowest + self.norms
        close = ranking <= lowest + 8 * self.bound * (squares + self.norms)
        hit = np.flatnonzero(close.any(axis=1))
        close = close[hit].astype(float)
        cluster = (numbers[hit].astype(float) @ close).astype(np.intp)
        dist = np.sqrt(np.abs(squares))
        unsure = np.flatnonzero(
            (close.sum(axis=0) != 1) | (squares < CANCELLATION_THRESHOLD * self.norms)
        )
        if len(unsure):
            cluster[unsure], dist[unsure] = model.assign(
                self.tile.take(unsure).whole(len(self.origin))
            )
        return cluster, dist


class ClusterTotals:
    """Per cluster: its records' count, summed distance, summed squared distance and vector sum.

    They are the columns of one matrix, so that totals from different tiles simply add up.
    """

    N_SCALARS = 3

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.counts, self.sum_dist, self.sum_sq_dist = matrix[:, : self.N_SCALARS].T
        self.sums = matrix[:, self.N_SCALARS :]

    @classmethod
    def zeros(cls, n_clusters: int, width: int) -> ClusterTotals:
        """Return the totals of clusters without records."""
        return cls(np.zeros((n_clusters, cls.N_SCALARS + width)))

    def add(self, tile: Tile, model: ClusterModel) -> ClusterTotals:
        """Add a tile's rows to the clusters that ``model`` assigns them to."""
        return self.add_assigned(tile, [model.assign(tile)])

    def add_assigned(
        self, tile: Tile, assignments: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> ClusterTotals:
        """Add a tile's rows once for each assignment of clusters and distances. No two may share a cluster."""
        hits = [np.flatnonzero(np.bincount(cluster)) for cluster, _ in assignments]
        ends = np.cumsum([*map(len, hits)])
        membership = np.empty((ends[-1], len(tile.weights)))
        for (cluster, dist), hit, own in zip(
            assignments, hits, np.split(membership, ends[:-1]), strict=True
        ):
            np.multiply(cluster == hit[:, None], tile.weights, out=own)
            self.matrix[hit, : self.N_SCALARS] += np.array(
                [own.sum(axis=1), own @ dist, own @ (dist * dist)]
            ).T
        self.sums[np.concatenate(hits)[:, None], tile.slots] += membership @ tile.values
        return self

    def means(self, centers: np.ndarray) -> np.ndarray:
        """Move the ``centers`` that the distances were taken from to their clusters' means.

        One that has no records, or only copies of itself, stays exactly where it is.
        """
        return np.divide(
            self.sums,
            self.counts[:, None],
            out=centers.copy(),
            where=self.sum_sq_dist[:, None] > 0,
        )

    def score(self, k: int) -> float:
        """Return the clusters' mean distances, summed and divided by ``k``."""
        filled = self.counts > 0
        return float((self.sum_dist[filled] / self.counts[filled]).sum() / k)


def build_coreset(points: Tile, size: int, rng: np.random.Generator) -> Tile:
    """Replace weighted whole vectors by at most ``size`` weighted means that cover them, outliers included."""
    if len(points.values) <= size:
        return points
    picked = np.empty(0, dtype=np.intp)
    chances = points.weights
    for _ in range(CORESET_SAMPLING_ROUNDS):
        if chances.any():
            picked = np.union1d(
                picked,
                rng.choice(
                    len(chances),
                    size // CORESET_SAMPLING_ROUNDS,
                    p=chances / chances.sum(),
                ),
            )
            model = Centers(points.values[picked])
            chances = points.weights * model.assign(points)[1] ** 2
    totals = ClusterTotals.zeros(*model.centers.shape).add(points, model)
    return Tile.of(totals.means(model.centers), totals.counts).take(totals.counts > 0)


def kmeans_plus_plus(points: Tile, k: int, rng: np.random.Generator) -> np.ndarray:
    """Pick up to ``k`` different points of a small set by greedy k-means++."""
    vectors, weights = points.values, points.weights
    norms = squared_norms(vectors)
    picked: list[int] = []
    gaps = np.full(len(vectors), np.inf)
    chances = weights
    while len(picked) < k and chances.sum() > 0:
        trials = rng.choice(len(vectors), 2 + int(np.log(k)), p=chances / chances.sum())
        trial_gaps = (
            norms
            - 2 * np.einsum("tj,ij->ti", vectors[trials], vectors)
            + norms[trials, None]
        )
        picked.append(trials[(np.minimum(gaps, trial_gaps) @ weights).argmin()])
        gaps = np.minimum(gaps, squared_norms(vectors - vectors[picked[-1]]))
        chances = weights * gaps
    return vectors[picked]


def cluster_points(
    points: Tile, k: int, rng: np.random.Generator, max_iterations: int = 20
) -> Centers:
    """Cluster a small weighted set of whole vectors, such as the summary of a large table."""
    model = Centers(kmeans_plus_plus(points, k, rng))
    starts = range(0, len(points.values), SINGLE_THREAD_ROWS)
    parts = [points.take(slice(start, start + SINGLE_THREAD_ROWS)) for start in starts]
    for _ in range(max_iterations):
        totals = ClusterTotals.zeros(*model.centers.shape)
        for part in parts:
            totals.add(part, model)
        means = totals.means(model.centers)
        if np.array_equal(means, model.centers):
            break
        model = Centers(means)
    return model
