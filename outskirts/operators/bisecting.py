"""Bisecting K-means: fit one tree of binary splits that can be cut at any k up to its leaf count."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from outskirts.models.centers import (
    Centers,
    ClusterTotals,
    cluster_points,
    distances_to_centers,
    squared_norms,
)
from outskirts.models.tiles import Tile
from outskirts.models.tree import CenterTree
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.kmeans import StoppingCriteria, DataSummary, sample_size_for_k
from outskirts.runtime import TooLargeError, create_local_df

MAX_NODE_NUMBER = (1 << 63) - 1


def fit_tree(
    blocks: VectorBlocks,
    summary: DataSummary,
    k: int,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> CenterTree:
    """Greedily split the highest-gain leaf until there are ``k`` leaves or none has two distinct vectors.

    One pass per split would take hundreds of passes, so candidate splits are evaluated speculatively.
    Each pass over the table updates every candidate node to the mean of its records and computes each
    split's gain (the reduction in sum of squared distances). The tree is selected from these totals.
    A selected leaf with no candidate split gets new candidates if its gain could exceed that of a
    selected split. The summary only provides their initial centers, and is extended by further sampling
    where it has too few records.

    Each split is updated until it meets ``stopping``. The result has no empty nodes.
    """
    if not len(summary.records):
        return CenterTree(summary.records)
    rng = np.random.default_rng(summary.seed)
    root = CenterTree(np.average(summary.means, axis=0, weights=summary.counts)[None])
    tree = _init_candidate_splits(root, [0], summary, k - 1, rng)
    n_updates = np.zeros(0, int)
    while True:
        totals = _node_totals(blocks, tree)
        means = totals.sums / np.maximum(totals.counts, 1)[:, None]
        non_empty = totals.counts > 0
        n_updates = np.pad(n_updates, (0, len(means) - len(n_updates))) + 1
        updated = CenterTree(
            np.where(
                (n_updates <= stopping.max_iterations)[:, None], means, tree.nodes
            ),
            tree.parents,
        )
        if not non_empty.all():
            tree = updated.pruned(non_empty)
            n_updates = n_updates[
                np.append(True, np.repeat(non_empty[1::2] & non_empty[2::2], 2))
            ]
            continue

        n_left = totals.counts[1::2]
        n_right = totals.counts[2::2]
        gains = (
            n_left
            * n_right
            / (n_left + n_right)
            * squared_norms(means[1::2] - means[2::2])
        )
        best_splits = _select_best_splits(tree, gains, k - 1)
        n_missing = k - 1 - len(best_splits)
        gain_threshold = 0.0 if n_missing else gains[best_splits].min(initial=np.inf)
        selected_leaves = np.intersect1d(tree.nodes_of(best_splits), tree.leaves)
        leaves_to_split = selected_leaves[
            totals.sum_sq_dist[selected_leaves] > gain_threshold
        ]

        summary = _extend_summary_for_leaves(
            leaves_to_split, updated, summary, blocks, sample_size_for_k(k)
        )
        expanded = _init_candidate_splits(
            updated, leaves_to_split, summary, n_missing + 2 * len(leaves_to_split), rng
        )
        converged = stopping.settled(
            tree.nodes, updated.nodes, totals.counts, totals.sum_sq_dist[0]
        )
        if converged and len(expanded.nodes) == len(tree.nodes):
            return tree.with_only(best_splits)
        tree = expanded


def fit_bisecting_kmeans(
    blocks: VectorBlocks, summary: DataSummary, ks: Sequence[int]
) -> dict[int, CenterTree]:
    """Fit one tree for the largest k and cut it at each of the others."""
    tree = fit_tree(blocks, summary, max(ks))
    return {k: tree.cut(k) for k in ks}


def describe_hierarchy(blocks: VectorBlocks, tree: CenterTree) -> DataFrame:
    """Return one row per node with its center, record count and sum of squared distances.

    Raises ``TooLargeError`` if the tree is so deep that a node number would overflow a bigint.
    """
    node_numbers = tree.heap_numbers()
    if max(node_numbers, default=0) > MAX_NODE_NUMBER:
        raise TooLargeError(
            f"a tree of {max(node_numbers).bit_length()} levels cannot be numbered; choose a smaller k"
        )

    def accumulate(matrix: np.ndarray, tile: Tile, broadcast_tree: CenterTree) -> None:
        for node, rows in enumerate(broadcast_tree.members(tile)):
            node_tile = tile.take(rows)
            dist = distances_to_centers(
                node_tile, broadcast_tree.nodes[[node]], np.zeros_like(rows)
            )
            matrix[node] += node_tile.weights.sum(), node_tile.weights @ dist**2

    counts, costs = blocks.total(accumulate, tree, (len(tree.nodes), 2)).T
    return create_local_df(
        blocks.spark,
        [
            (
                node_no,
                tree.nodes[node],
                int(counts[node]),
                costs[node],
                node in tree.leaves,
            )
            for node, node_no in enumerate(node_numbers)
        ],
        "node_no bigint, center array<double>, n_rows bigint, sum_sq_dist double, is_leaf boolean",
    )


def _node_totals(blocks: VectorBlocks, tree: CenterTree) -> ClusterTotals:
    """Aggregate the leaf totals in one pass, then roll them up to the root."""
    totals = ClusterTotals.zeros(*tree.nodes.shape)
    totals.matrix[tree.leaves] = blocks.cluster_totals([tree])[0].matrix
    for parent, left, right in reversed(tree.splits()):
        totals.matrix[parent] = totals.matrix[left] + totals.matrix[right]
    return totals


def _select_best_splits(
    tree: CenterTree, gains: np.ndarray, max_splits: int
) -> list[int]:
    """Select up to ``max_splits`` splits best-first from the root, always splitting the highest-gain leaf."""
    entry_by_node = {
        parent: (-gains[split], split) for split, parent in enumerate(tree.parents)
    }
    selected, heap, leaves = [], [], [0]
    while len(selected) < max_splits:
        for leaf in filter(entry_by_node.__contains__, leaves):
            heapq.heappush(heap, entry_by_node[leaf])
        if not heap:
            break
        selected.append(heapq.heappop(heap)[1])
        leaves = tree.nodes_of(selected[-1:])[1:]
    return selected


def _init_candidate_splits(
    tree: CenterTree,
    leaves: Sequence[int],
    summary: DataSummary,
    n_expansions: int,
    rng: np.random.Generator,
) -> CenterTree:
    """Add a candidate split to each of ``leaves`` and to both children of the ``n_expansions`` highest-gain splits."""
    points = Tile.of(summary.records, summary.counts)
    nodes = list(tree.nodes)
    parents = list(tree.parents)
    members = tree.members(points)
    heap = []
    for _ in range(n_expansions + 1):
        for leaf in leaves:
            leaf_points = points.take(members[leaf])
            children = cluster_points(leaf_points, 2, rng)
            if len(children.centers) < 2:
                continue
            labels, dist = children.assign(leaf_points)
            if labels.min() < labels.max():
                estimated_gain = leaf_points.weights @ (
                    squared_norms(leaf_points.values - nodes[leaf]) - dist**2
                )
                heapq.heappush(heap, (-estimated_gain, [len(nodes), len(nodes) + 1]))
                parents.append(leaf)
                nodes += list(children.centers)
                members += [members[leaf][labels == 0], members[leaf][labels == 1]]
        leaves = heapq.heappop(heap)[1] if heap else []
    return CenterTree(np.array(nodes), parents)


def _extend_summary_for_leaves(
    leaves: np.ndarray,
    tree: CenterTree,
    summary: DataSummary,
    blocks: VectorBlocks,
    sample_size: int,
) -> DataSummary:
    """Sample more records until the summary has at least two for each of ``leaves``, or no new ones remain."""
    while True:
        members = tree.members(Tile.of(summary.records))
        undersampled_leaves = [leaf for leaf in leaves if len(members[leaf]) < 2]
        if not undersampled_leaves:
            return summary
        weight_fn = partial(
            _leaf_sampling_weights, undersampled_leaves, tree, Centers(summary.records)
        )
        [sampled] = blocks.draw_at(
            weight_fn, sample_size, [summary.seed + len(summary.records)]
        )
        if not len(sampled):
            return summary
        summary = DataSummary.of(
            blocks, np.vstack([summary.records, sampled]), summary.seed
        )


def _leaf_sampling_weights(
    leaves: Sequence[int], tree: CenterTree, known: Centers, tile: Tile
) -> np.ndarray:
    return (
        np.isin(tree.leaves[tree.assign(tile)[0]], leaves) * known.assign(tile)[1] ** 2
    )
