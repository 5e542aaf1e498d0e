"""The bisecting K-means model: a binary tree of cluster centers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from outskirts.models.centers import (
    Centers,
    distances_to_centers,
    rounding_error_bound,
    squared_norms,
)
from outskirts.models.tiles import Tile

# Indexing rows before multiplying is only faster when fewer than one in this many rows of a tile are selected.
SMALL_BATCH_ROWS = 16


class CenterTree:
    """Binary tree that routes a vector to the nearer child at each split. Ties go to the left child.

    Node 0 is the root. Split ``s`` divides node ``parents[s]`` into ``2s + 1`` (left) and ``2s + 2`` (right),
    so the first ``k - 1`` splits are themselves a tree with ``k`` leaves. The leaves are the clusters.
    """

    def __init__(self, nodes: np.ndarray, parents: Sequence[int] = ()):
        self.nodes = np.asarray(nodes, dtype=float)
        self.parents = np.asarray(parents, dtype=np.intp)
        self.leaves = np.setdiff1d(np.arange(len(self.nodes)), self.parents)
        self.centers = self.nodes[self.leaves]
        self._norms = squared_norms(self.nodes)
        self._first_child = {parent: left for parent, left, _ in self.splits()}

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the constructor arguments that rebuild this model."""
        return {"nodes": self.nodes, "parents": self.parents}

    def splits(self) -> list[tuple[int, int, int]]:
        """Return ``(parent, left child, right child)`` for every split, in order."""
        return [
            (int(parent), 2 * split + 1, 2 * split + 2)
            for split, parent in enumerate(self.parents)
        ]

    def cut(self, k: int) -> CenterTree:
        """Return the tree truncated to at most ``k`` leaves."""
        return CenterTree(self.nodes[: 2 * k - 1], self.parents[: k - 1])

    def nodes_of(self, splits: Sequence[int]) -> list[int]:
        """Return the root index followed by the two child indices of each given split."""
        return [0, *(2 * split + offset for split in splits for offset in (1, 2))]

    def with_only(self, splits: Sequence[int]) -> CenterTree:
        """Return a tree with only the given splits, in that order. Each must come after its parent split."""
        index_map = {
            node: new_index for new_index, node in enumerate(self.nodes_of(splits))
        }
        return CenterTree(
            self.nodes[list(index_map)],
            [index_map[self.parents[split]] for split in splits],
        )

    def heap_numbers(self) -> list[int]:
        """Return each node's binary heap index: the root is 1 and the children of ``n`` are ``2n`` and ``2n + 1``."""
        indices = [1] * len(self.nodes)
        for parent, left, right in self.splits():
            indices[left], indices[right] = 2 * indices[parent], 2 * indices[parent] + 1
        return indices

    def pruned(self, non_empty: np.ndarray) -> CenterTree:
        """Remove each split that has an empty child, collapsing the other child into its parent."""
        retained_nodes = [0]
        parents = []
        index_map = {0: 0}
        for parent, left, right in self.splits():
            if non_empty[left] and non_empty[right]:
                parents.append(index_map[parent])
                index_map[left], index_map[right] = (
                    len(retained_nodes),
                    len(retained_nodes) + 1,
                )
                retained_nodes += [left, right]
            else:
                index_map[left] = index_map[right] = index_map[parent]
        return CenterTree(self.nodes[retained_nodes], parents)

    def members(self, tile: Tile) -> list[np.ndarray]:
        """Return, for every node, the indices of the tile rows routed to it."""
        rows_by_node = dict(self._descend(tile))
        empty = np.empty(0, np.intp)
        return [
            rows_by_node.get(node, empty) for node in range(max(len(self.nodes), 1))
        ]

    def assign(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf cluster index and its distance to that cluster's center."""
        cluster = np.empty(len(tile.values), dtype=np.intp)
        for node, rows in self._descend(tile):
            if node not in self._first_child:
                cluster[rows] = self.leaves.searchsorted(node)
        return cluster, distances_to_centers(tile, self.centers, cluster)

    def _descend(self, tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node, row indices)`` for each non-empty node. A tile of similar records skips most splits."""
        width = self.nodes.shape[1]
        row_norms = squared_norms(tile.values)
        tolerance = rounding_error_bound(width)
        max_norm = row_norms.max(initial=0)
        normals = 2 * (self.nodes[2::2, tile.slots] - self.nodes[1::2, tile.slots])
        offsets = self._norms[1::2] - self._norms[2::2]
        norm_sums = self._norms[1::2] + self._norms[2::2]
        stack = [(0, np.arange(len(tile.values)))] if len(tile.values) else []
        if stack:
            # Skip the per-row test when the tile's bounding box lies entirely on one side of a split.
            corners = normals * tile.values.min(axis=0), normals * tile.values.max(
                axis=0
            )
            all_left = np.maximum(*corners).sum(
                axis=1
            ) + offsets < -width * tolerance * (max_norm + norm_sums)
            all_right = np.minimum(*corners).sum(
                axis=1
            ) + offsets > width * tolerance * (max_norm + norm_sums)
        while stack:
            node, rows = stack.pop()
            yield node, rows
            if (left := self._first_child.get(node)) is None:
                continue
            split = left // 2
            if all_left[split] or all_right[split]:
                stack.append((left + int(all_right[split]), rows))
                continue
            is_small_batch = len(rows) * SMALL_BATCH_ROWS < len(row_norms)
            margin = (
                tile.values[rows] @ normals[split]
                if is_small_batch
                else (tile.values @ normals[split])[rows]
            )
            margin += offsets[split]
            is_right = margin > 0
            is_near_tie = np.abs(margin) <= tolerance * (
                row_norms[rows] + norm_sums[split]
            )
            if is_near_tie.any():
                children = Centers(self.nodes[left : left + 2])
                is_right[is_near_tie], _ = children.assign(
                    tile.take(rows[is_near_tie]).whole(width)
                )
            branches = (left, rows[~is_right]), (left + 1, rows[is_right])
            stack += [branch for branch in branches if len(branch[1])]
