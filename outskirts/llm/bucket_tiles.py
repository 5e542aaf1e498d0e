"""Split candidate buckets into tiles of bounded size, regardless of bucket skew.

A *block* is a bounded subset of a group of nodes. A *tile* is what one task compares: its ``sides`` are one
list of members to compare pairwise, or two lists to compare against each other.

The functions take ``candidates``, with one row per ``node``: its tile payload ``member``, its
``load``, a hash ``draw``, and its ``buckets`` as returned by :func:`find_shared_buckets`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.operators.sharding import aggregate_for_join
from outskirts.runtime import materialize

# Loads are integers on this scale, so their sum does not depend on summation order.
BLOCK_CAPACITY = 1_000_000


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with shared ``bands``, collected as ``buckets`` with each bucket's ``total`` load."""
    entries = nodes.select("node", "load", F.explode("bands").alias("bucket"))
    bucket_stats = aggregate_for_join(
        entries, "bucket", F.count("*").alias("size"), F.sum("load").alias("total")
    )
    shared_entries = entries.drop("load").join(
        bucket_stats.filter("size > 1"), "bucket"
    )
    return shared_entries.groupBy("node").agg(
        F.collect_list(F.struct("total", "bucket")).alias("buckets")
    )


def select_oversized_buckets(candidates: DataFrame) -> DataFrame:
    """Keep only the buckets that exceed ``BLOCK_CAPACITY``, and the candidates in those buckets."""
    oversized = F.filter("buckets", lambda bucket: bucket["total"] > BLOCK_CAPACITY)
    return candidates.withColumn("buckets", oversized).filter(F.size("buckets") > 0)


def build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Return tiles that compare one *pivot* with a block of the nodes assigned to it.

    A node's pivot has the highest total bucket load among itself and all nodes it shares a bucket with.
    That is the most representative text in a group of near duplicates, so nearly all of them get the same pivot.
    """
    total_load = F.aggregate(
        "buckets.total", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    entries = candidates.select(
        "node", F.struct(total_load, "draw", "node").alias("rank"), _explode_buckets()
    )
    best_per_bucket = aggregate_for_join(entries, "bucket", F.max("rank").alias("best"))
    node_pivots = (
        entries.join(best_per_bucket, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
    )
    assignments = _assign_blocks(candidates.join(node_pivots, "node"), F.col("pivot"))

    block_pivots = assignments.select("block", F.col("pivot").alias("node")).distinct()
    pivot_members = _join_to_texts(candidates, block_pivots, "node").select(
        "block", F.array("member").alias("first")
    )
    blocks = (
        _join_to_texts(candidates, assignments, "node")
        .groupBy("block")
        .agg(F.collect_list("member").alias("last"))
    )
    return _join_to_texts(blocks, pivot_members, "block").select(
        F.array("first", "last").alias("sides")
    )


def tiles(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return tiles that cover every pair sharing a bucket exactly once, excluding pairs within a *cluster*.

    ``clusters`` maps a ``node`` to the ``pivot`` that identifies its cluster. Other nodes are grouped by their largest
    bucket. Near duplicates match on most bands, so their texts are usually shuffled once instead of once per band.
    """
    group_key = F.when(F.isnull("pivot"), F.array_max("buckets")["bucket"]).otherwise(
        F.xxhash64("pivot")
    )
    assignments = _assign_blocks(
        candidates.join(clusters.select("node", "pivot"), "node", "left"), group_key
    )
    block_buckets = (
        _join_to_texts(candidates, assignments, "node")
        .select("block", "pivot", _explode_buckets())
        .distinct()
    )
    entries = F.collect_list(
        F.struct(F.col("buckets.bucket").alias("buckets"), "member")
    ).alias("entries")
    blocks = (
        _join_to_texts(candidates, assignments, "node").groupBy("block").agg(entries)
    )
    shared_entries = F.filter(
        "entries", lambda entry: F.arrays_overlap(entry["buckets"], F.col("shared"))
    )
    return (
        _join_to_texts(blocks, _find_block_pairs(block_buckets), "block")
        .select(
            F.sort_array(F.array("block", "partner")).alias("tile"),
            shared_entries["member"].alias("side"),
        )
        .repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("side").alias("sides"))
        .select("sides")
    )


def _find_block_pairs(block_buckets: DataFrame) -> DataFrame:
    """Return each ``block`` and ``partner`` pair to compare, in both directions, with their ``shared`` buckets.

    Each bucket's largest cluster is excluded from one side of the join, so its blocks never pair with each other.
    """
    clustered = block_buckets.filter("pivot IS NOT NULL")
    largest_clusters = clustered.groupBy("bucket").agg(
        F.mode("pivot", deterministic=True).alias("pivot")
    )
    partners = block_buckets.selectExpr(
        "bucket", "block AS partner", "pivot AS partner_pivot"
    )
    pairs = (
        block_buckets.join(largest_clusters, ["bucket", "pivot"], "anti")
        .join(partners, "bucket")
        .filter("pivot IS NULL OR pivot IS DISTINCT FROM partner_pivot")
    )
    symmetric_pairs = pairs.selectExpr(
        "bucket", "stack(2, block, partner, partner, block) AS (block, partner)"
    )
    return symmetric_pairs.groupBy("block", "partner").agg(
        F.collect_set("bucket").alias("shared")
    )


def _assign_blocks(candidates: DataFrame, group_key: Column) -> DataFrame:
    """Return ``node``, ``pivot`` and ``block``, hash-partitioning each group into as many blocks as its load needs."""
    keyed = candidates.select(
        "node", "pivot", "load", "draw", group_key.alias("family")
    )
    block_counts = aggregate_for_join(
        keyed, "family", F.ceil(F.sum("load") / BLOCK_CAPACITY).alias("parts")
    )
    block = F.xxhash64("family", F.pmod("draw", "parts")).alias("block")
    return materialize(
        keyed.join(block_counts, "family").select("node", "pivot", block), "blocks"
    )


def _explode_buckets() -> Column:
    return F.explode("buckets.bucket").alias("bucket")


def _join_to_texts(texts: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join without sorting or broadcasting the texts. Near duplicates are far larger in memory than on disk."""
    return texts.join(lookup.hint("shuffle_hash"), join_key)
