"""Similarity self-join of a corpus on word n-gram Jaccard similarity, using MinHash LSH banding.

1. Exact duplicate texts are collapsed into a single *node*.
2. Nodes are shuffled by band hash. A *bucket* is a band hash shared by multiple nodes.
3. In an oversized bucket, each node is compared with one *pivot*. Sufficiently similar nodes form its *pivot group*.
   Jaccard distance is a metric, so nodes within half the maximum distance of the pivot are all linked to
   each other. When only cluster membership is needed, a link to the pivot is sufficient.
4. Every remaining candidate pair is assigned to exactly one *tile* of bounded size. A task compares
   the full n-gram sets within a tile and emits one row per node rather than per pair.

A large group of near-duplicates therefore costs one comparison per text, without losing any links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches, bucket_tiles, columns
from outskirts.llm.batches import TokenizedBatch
from outskirts.llm.storage import materialize_for_hash_join
from outskirts.models.tiles import splitmix64
from outskirts.operators.components import connected_components, union_components
from outskirts.operators.sharding import aggregate_for_join
from outskirts.runtime import create_local_df, materialize

# Approximate number of cells per chunk when multiplying the binary text-by-n-gram matrix.
STRIP_CELLS = 1 << 21
_PIVOT_GROUP_SCHEMA = "node long, pivot long, copies long"


@dataclass(frozen=True)
class VerifiedPairs:
    """The verified pairs of a tile, as indices into ``members``."""

    members: pa.StructArray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. A text with fewer than ``n`` words is treated as a single
    n-gram, so null, empty and blank texts are duplicates of each other. A block is limited to about
    ``block_words`` words or ``block_texts`` texts, whichever is reached first.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    block_words: int = 200_000
    block_texts: int = 500
    seed: int = 1

    def banding(self) -> tuple[int, int]:
        """Return the most selective ``(bands, rows per band)`` that meets the target recall."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if (1 - self.threshold**n_rows) ** n_bands <= 1 - self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``representative_id`` and ``n_links`` for every row.

        ``class_id`` is the minimum id in the row's cluster (connected component), and ``representative_id``
        is the minimum id with identical text; null ids are ignored. ``n_links`` counts the other rows that
        meet the threshold, including identical texts and duplicate rows.
        """
        digests, nodes = self._nodes(documents)
        links = self._link_summaries(
            documents, nodes, closeness=(1 + self.threshold) / 2
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = _with_components(nodes, links)
        clusters = components.join(link_counts, "node", "left").join(
            _select_representatives(components), "component"
        )
        clusters_by_digest = clusters.selectExpr(
            "place.digest",
            "keeper.doc_id AS class_id",
            "place.doc_id AS representative_id",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
        return digests.join(clusters_by_digest, "digest").drop("digest")

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return similar pairs of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

        Each text is identified by its ``representative_id``, with the smaller id on the left.
        """
        candidates = self._candidates(documents, self._nodes(documents)[1])
        tiles = bucket_tiles.tiles(candidates, _empty_pivot_groups(candidates))
        verified = self._verify(
            tiles, _to_pair_batch, "a long, b long, similarity double"
        )
        ids = F.array_sort(F.array("a", "b"))
        return verified.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the row with the minimum id per cluster. Duplicate rows are also dropped."""
        key_col = columns.temp_column_name()
        nodes = self._nodes(documents)[1]
        components = _with_components(
            nodes, self._link_summaries(documents, nodes, closeness=self.threshold)
        )
        representatives = _select_representatives(components).select(
            F.col("keeper").alias(key_col)
        )
        matched = documents.withColumn(key_col, _row_key()).join(
            representatives.hint("shuffle_hash"), key_col, "semi"
        )
        return matched.dropDuplicates([key_col]).drop(key_col)

    def _nodes(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's text ``digest``, and one node per distinct digest with its id and band hashes."""
        minhash_udf = batches.text_udf(self._sign, "n_words long, bands array<long>")
        hashed = documents.select(
            _row_key().alias("place"),
            minhash_udf(columns.text_or_empty()).alias("signature"),
        )
        hashed = materialize(hashed, "signatures")
        nodes = hashed.groupBy("place.digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        nodes = nodes.select(
            F.monotonically_increasing_id().alias("node"),
            "place",
            "copies",
            "signature.*",
        )
        return hashed.select("place.doc_id", "place.digest"), materialize(
            nodes, "nodes"
        )

    def _candidates(self, documents: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket, with their texts, in the schema expected by ``bucket_tiles``."""
        block_fraction = F.greatest(
            F.col("n_words") / self.block_words, F.lit(1 / self.block_texts)
        )
        sized = nodes.withColumn(
            "load", F.ceil(block_fraction * bucket_tiles.BLOCK_CAPACITY)
        )
        bucketed = sized.select("node", "place", "copies", "load").join(
            bucket_tiles.find_shared_buckets(sized), "node"
        )
        texts = documents.select(
            _row_key().alias("place"), columns.text_or_empty().alias("text")
        )
        candidates = texts.join(
            materialize_for_hash_join(bucketed, "buckets"), "place"
        ).dropDuplicates(["place"])
        member = F.struct("node", "place.doc_id", "copies", "text").alias("member")
        digest_hash = F.xxhash64("place.digest").alias("draw")
        return materialize(
            candidates.select("node", "load", "buckets", digest_hash, member),
            "candidates",
        )

    def _link_summaries(
        self, documents: DataFrame, nodes: DataFrame, closeness: float
    ) -> DataFrame:
        """Return the ``links`` count and a connected ``neighbor`` for each ``node`` in each pivot group or tile.

        All pairs in a pivot group count as links, so counts are exact only if ``closeness`` guarantees they match.
        """
        candidates = self._candidates(documents, nodes)
        groups = self._clans(candidates, closeness)
        sizes = aggregate_for_join(groups, "pivot", F.sum("copies").alias("size"))
        inferred_links = groups.join(sizes, "pivot").selectExpr(
            "node", "pivot AS neighbor", "size - copies AS links"
        )
        tiles = bucket_tiles.tiles(candidates, groups)
        verified_links = self._verify(
            tiles, _to_summary_batch, "node long, neighbor long, links long"
        )
        return materialize(verified_links.unionByName(inferred_links), "links")

    def _clans(self, candidates: DataFrame, closeness: float) -> DataFrame:
        """Return each ``node`` in an oversized bucket whose similarity to its ``pivot`` is at least ``closeness``."""
        oversized = bucket_tiles.select_oversized_buckets(candidates)
        if oversized.isEmpty():
            return _empty_pivot_groups(candidates)
        groups = replace(self, threshold=closeness)._verify(
            bucket_tiles.build_pivot_tiles(oversized),
            _to_pivot_group_batch,
            _PIVOT_GROUP_SCHEMA,
        )
        return materialize(groups, "clans")

    def _verify(
        self,
        tiles: DataFrame,
        to_batch: Callable[[VerifiedPairs], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def verify_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                if len(batch):
                    yield pa.concat_batches(
                        [
                            to_batch(self._links(sides.values))
                            for sides in batch["sides"]
                        ]
                    )

        return tiles.mapInArrow(verify_partition, schema)

    def _sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and MinHash band hashes."""
        n_bands, n_rows = self.banding()
        words = TokenizedBatch(texts)
        ngrams, counts = self._grams(words, words.hashes(), batches.gram_hashes)
        ngrams, starts = (
            splitmix64(ngrams).astype(np.uint32),
            batches.counts_to_offsets(counts)[:-1],
        )
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(n_rows, n_bands), dtype=np.uint32
            )
            | 1
        )
        bands = splitmix64(np.arange(n_bands, dtype=np.uint64))
        for row in factors:
            minhashes = np.column_stack(
                [np.minimum.reduceat(ngrams * factor, starts) for factor in row]
            )
            bands = splitmix64(bands + minhashes)
        bands = batches.to_list_array(
            np.full(len(texts), n_bands), bands.view(np.int64).ravel()
        )
        return batches.to_struct_array(n_words=words.counts, bands=bands)

    def _grams(
        self, words: TokenizedBatch, values: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Combine word values into n-gram values, and count the n-grams per text. Short texts are padded."""
        sizes = np.maximum(words.counts, self.n)
        offsets = batches.counts_to_offsets(sizes)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[batches.concat_ranges(offsets[:-1], words.counts)] = values + 1
        counts = sizes - self.n + 1
        return (
            combine(padded, self.n)[batches.concat_ranges(offsets[:-1], counts)],
            counts,
        )

    def _links(self, sides: pa.ListArray) -> VerifiedPairs:
        """Return the pairs across a tile's first and last sides whose exact Jaccard similarity meets the threshold."""
        members = sides.flatten()
        words = TokenizedBatch(members.field("text"))
        ngrams, counts = self._grams(words, words.ids, batches.gram_ids)
        cells = np.sort(ngrams * len(members) + batches.counts_to_segment_ids(counts))
        ngrams, text_idx = np.divmod(
            cells[np.diff(cells, prepend=-1) > 0], len(members)
        )

        left = slice(0, len(sides[0]))
        right = slice(len(members) - len(sides[-1]), len(members))
        intersection = _count_shared_ngrams(ngrams, text_idx, left, right)
        set_sizes = np.bincount(text_idx)
        similarity = intersection / (
            set_sizes[left, None] + set_sizes[right] - intersection
        )
        left_idx, right_idx = np.nonzero(
            np.triu(similarity >= self.threshold, 1 - right.start)
        )
        return VerifiedPairs(
            members, left_idx, right_idx + right.start, similarity[left_idx, right_idx]
        )


def _row_key() -> Column:
    """Build a row key from the id and text digest that sorts by id, nulls last.

    The key is cast to its stored type, so joins on it need no cast and the next step can reuse their shuffle.
    """
    digest = F.substring(F.unhex(F.sha2(columns.text_or_empty(), 256)), 1, 16)
    return F.struct(F.isnull("doc_id"), "doc_id", digest).cast(
        "struct<unnamed: boolean, doc_id: long, digest: binary>"
    )


def _empty_pivot_groups(candidates: DataFrame) -> DataFrame:
    return create_local_df(candidates.sparkSession, [], _PIVOT_GROUP_SCHEMA)


def _with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(links), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _select_representatives(nodes: DataFrame) -> DataFrame:
    """Return the row key of each component's representative."""
    return aggregate_for_join(nodes, "component", F.min("place").alias("keeper"))


def _count_shared_ngrams(
    ngrams: np.ndarray, text_idx: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count shared n-grams for each pair of distinct ``left`` and ``right`` texts. Input must be sorted by n-gram."""
    is_shared = np.bincount(ngrams) > 1
    mask = is_shared[ngrams]
    ngrams = (np.cumsum(is_shared) - 1)[ngrams[mask]]
    text_idx = text_idx[mask]
    n_shared = np.count_nonzero(is_shared)
    chunk_width = math.ceil(STRIP_CELLS / right.stop)
    intersection = np.zeros((left.stop, right.stop - right.start))
    for start in range(0, n_shared, chunk_width):
        cells = slice(*np.searchsorted(ngrams, [start, start + chunk_width]))
        chunk = np.zeros((right.stop, min(chunk_width, n_shared - start)), np.float32)
        chunk[text_idx[cells], ngrams[cells] - start] = 1
        intersection += chunk[left] @ chunk[right].T
    return intersection


def _to_pair_batch(links: VerifiedPairs) -> pa.RecordBatch:
    ids = links.members.field("doc_id")
    return pa.record_batch(
        {
            "a": ids.take(links.left),
            "b": ids.take(links.right),
            "similarity": links.similarity,
        }
    )


def _to_pivot_group_batch(links: VerifiedPairs) -> pa.RecordBatch:
    pivots = links.members.field("node").take(links.left)
    nodes, copies = (
        links.members.field(name).take(links.right) for name in ("node", "copies")
    )
    return pa.record_batch({"node": nodes, "pivot": pivots, "copies": copies})


def _to_summary_batch(links: VerifiedPairs) -> pa.RecordBatch:
    """Aggregate a tile's links into a count and a connectivity-preserving edge for each linked node."""
    nodes, node_idx = np.unique(
        links.members.field("node").to_numpy(), return_inverse=True
    )
    roots = union_components(
        np.arange(len(nodes)), node_idx[links.left], node_idx[links.right]
    )
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    counts = np.bincount(
        node_idx[src], links.members.field("copies").to_numpy()[dst], len(nodes)
    ).astype(np.int64)
    return pa.record_batch(
        {"node": nodes, "neighbor": nodes[roots], "links": counts}
    ).filter(counts > 0)
