"""A k-d tree for partitioning a vector space, and nearest-neighbor search within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np

from outskirts.models.centers import rounding_error_bound, squared_norms
from outskirts.models.tiles import group_indices_by_key, row_keys

SPLIT_SAMPLE = 256
FRONTIER_ROWS = 4096
LEAF_ROWS = 256
VISIT_ROWS = 512
# Process (query, leaf) pairs once this many are buffered, rather than materializing them all first.
MAX_LEAF_VISITS = 1 << 17


class KdTree:
    """Node ``i`` routes vectors whose feature ``slots[i]`` exceeds ``cuts[i]`` to node ``children[i] + 1``, and
    others to ``children[i]``. Nodes whose ``children`` entry is 0 are the leaves (cells).
    """

    def __init__(self, points: np.ndarray, cell_rows: int, min_rows: int):
        """Split on the highest-variance feature until leaves hold ``cell_rows`` points, never under ``min_rows``."""
        node_rows, nodes = [np.arange(len(points))], []
        while len(nodes) < len(node_rows):
            rows = node_rows[len(nodes)]
            split = (
                _max_variance_split(points, rows, min_rows)
                if len(rows) > max(cell_rows, 2 * min_rows)
                else None
            )
            if split is None:
                nodes.append((0, 0.0, 0))
                continue
            is_above = points[rows, split[0]] > split[1]
            nodes.append((*split, len(node_rows)))
            node_rows += [rows[~is_above], rows[is_above]]
        self.slots, self.cuts, self.children = map(np.array, zip(*nodes, strict=True))
        self.lows = np.full((len(nodes), points.shape[1]), np.inf)
        self.highs = -self.lows

    def graft(self, subtrees: Mapping[int, KdTree]) -> None:
        """Replace the given leaves with subtrees. Other leaves keep their IDs; all bounding boxes are reset."""
        parts = [(self.slots, self.cuts, self.children)]
        n_nodes = len(self.children)
        for leaf, subtree in subtrees.items():
            children = np.where(subtree.children > 0, subtree.children + n_nodes - 1, 0)
            self.slots[leaf], self.cuts[leaf], self.children[leaf] = (
                subtree.slots[0],
                subtree.cuts[0],
                children[0],
            )
            parts.append((subtree.slots[1:], subtree.cuts[1:], children[1:]))
            n_nodes += len(children) - 1
        self.slots, self.cuts, self.children = map(
            np.concatenate, zip(*parts, strict=True)
        )
        self.lows = np.full((n_nodes, self.lows.shape[1]), np.inf)
        self.highs = -self.lows

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each vector."""
        nodes = np.zeros(len(vectors), dtype=np.int64)
        active = np.arange(len(vectors))
        while len(active := active[self.children[nodes[active]] > 0]):
            current = nodes[active]
            nodes[active] = self.children[current] + (
                vectors[active, self.slots[current]] > self.cuts[current]
            )
        return nodes

    def set_boxes(
        self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> None:
        """Set the bounding box of each leaf's points and propagate the bounds to the internal nodes."""
        self.lows[leaves], self.highs[leaves] = lows, highs
        for node in np.flatnonzero(self.children)[::-1]:
            children = slice(self.children[node], self.children[node] + 2)
            self.lows[node], self.highs[node] = self.lows[children].min(
                axis=0
            ), self.highs[children].max(axis=0)

    def reach(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (rows, leaves) where the leaf's bounding box is closer than the row's radius."""
        frontier = [(np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64))]
        while frontier:
            rows, nodes = frontier.pop()
            if len(rows) > FRONTIER_ROWS:
                frontier += zip(
                    np.array_split(rows, 2), np.array_split(nodes, 2), strict=True
                )
                continue
            queries = vectors[rows]
            closest_in_box = np.maximum(
                np.minimum(queries, self.highs[nodes]), self.lows[nodes]
            )
            in_radius = squared_norms(queries - closest_in_box) < radii[rows] ** 2
            rows, nodes = rows[in_radius], nodes[in_radius]
            left = self.children[nodes]
            yield rows[left == 0], nodes[left == 0]
            if left.any():
                is_internal = left > 0
                frontier.append(
                    (
                        np.tile(rows[is_internal], 2),
                        np.append(left[is_internal], left[is_internal] + 1),
                    )
                )


def _max_variance_split(
    points: np.ndarray, rows: np.ndarray, min_rows: int
) -> tuple[int, float] | None:
    """Split the highest-variance feature at its mean, which isolates outliers and separates binary flags."""
    sample = points[rows[:: max(1, len(rows) // max(SPLIT_SAMPLE, 2 * min_rows))]]
    if min_rows > 1:
        # Trim the extremes so that any threshold in the remaining range leaves enough points on both sides.
        sample = np.sort(sample, axis=0)[min_rows - 1 : 1 - min_rows]
    feature = int(sample.var(axis=0).argmax())
    threshold = sample[:, feature].mean()
    return (
        (feature, threshold)
        if sample[:, feature].min() <= threshold < sample[:, feature].max()
        else None
    )


def knn_search(
    queries: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    k: int,
    approx_factor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest neighbors within its radius, accurate to a factor of ``approx_factor``.

    Returns their indices and distances, nearest first. Missing neighbors are padded with -1 and the radius.
    """
    # Keep at most k duplicates of a vector: no query needs more, and a large group of them cannot be split.
    keys = row_keys(points)
    order = np.argsort(keys, kind="stable")
    candidates = np.append(order[:k], order[k:][keys[order[k:]] != keys[order[:-k]]])
    tree = KdTree(points[candidates], LEAF_ROWS, k)
    leaf_rows = {
        leaf: candidates[rows]
        for leaf, rows in group_indices_by_key(tree.locate(points[candidates]))
    }
    bounds = (
        [agg(points[rows], axis=0) for rows in leaf_rows.values()]
        for agg in (np.min, np.max)
    )
    tree.set_boxes(list(leaf_rows), *bounds)

    ids = np.full((len(queries), k), -1)
    dists = np.repeat(radii[:, None], k, axis=1)

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, indices in group_indices_by_key(leaves):
            for start in range(0, len(indices), VISIT_ROWS):
                batch = rows[indices[start : start + VISIT_ROWS]]
                cols, new_dists = _nearest_candidates(
                    queries[batch], points[leaf_rows[leaf]], k
                )
                all_dists = np.hstack([dists[batch], new_dists])
                all_ids = np.hstack([ids[batch], leaf_rows[leaf][cols]])
                top_k = (
                    np.arange(len(batch))[:, None],
                    np.lexsort((all_ids, all_dists))[:, :k],
                )
                dists[batch], ids[batch] = all_dists[top_k], all_ids[top_k]

    query_leaves = tree.locate(queries)
    search_leaves(np.arange(len(queries)), query_leaves)
    for rows, leaves in _batch_leaf_visits(
        tree.reach(queries, dists[:, -1] / approx_factor)
    ):
        search_leaves(
            rows[leaves != query_leaves[rows]], leaves[leaves != query_leaves[rows]]
        )
    return ids, dists


def _batch_leaf_visits(
    visits: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Coalesce small (rows, leaves) batches into batches of about ``MAX_LEAF_VISITS`` pairs."""
    pending, size = [], 0
    for batch in visits:
        pending.append(batch)
        size += len(batch[0])
        if size >= MAX_LEAF_VISITS:
            yield np.hstack(pending)
            pending, size = [], 0
    if pending:
        yield np.hstack(pending)


def _nearest_candidates(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of a small superset of each query's ``k`` nearest neighbors."""
    centered_queries = queries - points[0]
    centered_points = points - points[0]
    scores = centered_queries @ (-2 * centered_points.T)
    scores += squared_norms(centered_points)
    rows = np.arange(len(queries))
    candidates = []
    cutoff = np.inf
    while len(candidates) < len(points):
        best = scores.argmin(axis=1)
        minima = scores[rows, best]
        if not (minima <= cutoff).any():
            break
        candidates.append(best)
        scores[rows, best] = np.inf
        if len(candidates) == k:
            # Also include points that may have missed the top k only because of rounding error.
            cutoff = minima + rounding_error_bound(points.shape[1]) * (
                2 * squared_norms(centered_queries) + np.abs(minima)
            )
    return (
        np.transpose(candidates),
        np.sqrt([squared_norms(queries - points[indices]) for indices in candidates]).T,
    )
