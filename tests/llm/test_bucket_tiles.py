"""Test that tiles cover the pairs sharing a bucket and that comparisons scale linearly with pivot group size."""

import random
from collections import Counter
from itertools import combinations, product

from outskirts.llm import bucket_tiles
from outskirts.runtime import create_local_df, materialize


def candidates(spark, bands, block_size):
    rows = [
        (node, hashes, bucket_tiles.BLOCK_CAPACITY // block_size, node, node)
        for node, hashes in enumerate(bands)
    ]
    nodes = create_local_df(
        spark, rows, "node long, bands array<long>, load long, draw long, member long"
    )
    return materialize(
        nodes.join(bucket_tiles.find_shared_buckets(nodes), "node"), "candidates"
    )


def count_compared_pairs(tiles):
    groups = (
        combinations(*sides, 2) if len(sides) == 1 else product(*sides)
        for (sides,) in tiles
    )
    return Counter(tuple(sorted(pair)) for group in groups for pair in group)


def test_same_bucket_pairs_without_shared_pivot_are_compared_once(spark):
    rng = random.Random(1)
    bands = [
        [rng.randrange(2), 10 + rng.randrange(9), 100 + rng.randrange(60)]
        for _ in range(80)
    ]
    pivots = {node: node % 3 for node in range(50)}
    pivot_groups = create_local_df(spark, pivots.items(), "node long, pivot long")
    pair_counts = count_compared_pairs(
        bucket_tiles.tiles(candidates(spark, bands, 5), pivot_groups).collect()
    )

    cross_group_pairs = {
        (a, b)
        for a, b in combinations(range(80), 2)
        if pivots.get(a, -1) != pivots.get(b, -2)
    }
    assert (
        {(a, b) for a, b in cross_group_pairs if set(bands[a]) & set(bands[b])}
        <= set(pair_counts)
        <= cross_group_pairs
    )
    assert set(pair_counts.values()) == {1}


def test_group_members_are_compared_only_with_pivot_and_non_members(spark):
    candidates_df = candidates(spark, [[1], [2]] * 500 + [[1, 2]], 10)
    pivot_tiles = bucket_tiles.build_pivot_tiles(
        bucket_tiles.select_oversized_buckets(candidates_df)
    ).collect()
    assert count_compared_pairs(pivot_tiles) == Counter(
        (node, 1000) for node in range(1001)
    )
    assert max(len(sides[-1]) for (sides,) in pivot_tiles) <= 10

    pivot_groups = create_local_df(
        spark, [(node, 1000) for node in range(1, 1001)], "node long, pivot long"
    )
    pair_counts = count_compared_pairs(
        bucket_tiles.tiles(candidates_df, pivot_groups).collect()
    )
    assert pair_counts == Counter((0, node) for node in range(2, 1001, 2))
