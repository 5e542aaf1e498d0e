"""Document fingerprints from closed syncmers (Edgar, 2021), using only column expressions.

A k-mer (k consecutive tokens) is a closed syncmer if its first or last s-mer has the minimum
hash. This depends only on the k-mer, so a passage has the same anchors wherever it appears. Any k - s
consecutive k-mers contain a syncmer, so texts that share 2k - s - 1 consecutive tokens share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import columns
from outskirts.llm.columns import let

CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerSampler:
    """Samples about 2 / (k - s + 1) of a text's k-mers. ``token`` is a regex: words, or ``CHARACTER_PATTERN``."""

    k: int = 8
    s: int = 3
    token: str = columns.WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def fingerprint(self, documents: DataFrame) -> DataFrame:
        """Add each text's ``anchors`` and their digest, ``fingerprint``. Requires no shuffle."""
        with_anchors = documents.withColumn("anchors", self.anchors(F.col("text")))
        return with_anchors.withColumn("fingerprint", digest(F.col("anchors")))

    def anchors(self, text: Column) -> Column:
        """Return the ``hash`` and 0-based token ``position`` of every closed syncmer, in order.

        A text too short to contain one, including a null or empty text, gets one anchor covering all its tokens.
        """

        def build_anchors(token_hashes: Column) -> Column:
            starts = columns.index_range(F.size(token_hashes) - self.s + 1)
            smer_hashes = F.transform(
                starts, lambda i: F.xxhash64(F.slice(token_hashes, i + 1, self.s))
            )
            fallback = F.array(_make_anchor(F.xxhash64(token_hashes), F.lit(0)))
            return let(
                let(smer_hashes, self._syncmers),
                lambda syncmers: F.when(F.size(syncmers) > 0, syncmers).otherwise(
                    fallback
                ),
            )

        tokens = columns.extract_matches(columns.text_or_empty(text), self.token)
        return let(F.transform(tokens, lambda token: F.xxhash64(token)), build_anchors)

    def compare(
        self, left: Column, right: Column, left_anchors: Column, right_anchors: Column
    ) -> Column:
        """Return the ``anchor_similarity`` of two texts, falling back to character anchors if either is short.

        A text is short if it has fewer than four times the 2k - s - 1 tokens that guarantee a shared anchor. It has
        so few anchors that half of it could be duplicated without including any of them.
        """
        char_sampler = SyncmerSampler(k=4, s=2, token=CHARACTER_PATTERN)
        n_tokens = F.least(
            *(
                F.regexp_count(columns.text_or_empty(text), F.lit(self.token))
                for text in (left, right)
            )
        )
        min_tokens = 4 * (2 * self.k - self.s - 1)
        # A text has no more anchors than tokens, so the token count can be skipped for long texts.
        is_short = (
            F.least(F.size(left_anchors), F.size(right_anchors)) < min_tokens
        ) & (n_tokens < min_tokens)
        char_similarity = let(
            char_sampler.anchors(left),
            lambda a: let(
                char_sampler.anchors(right), lambda b: anchor_similarity(a, b)
            ),
        )
        return F.when(is_short, char_similarity).otherwise(
            anchor_similarity(left_anchors, right_anchors)
        )

    def _syncmers(self, smer_hashes: Column) -> Column:
        """Return an anchor for each closed syncmer, given the hashes of all s-mers."""
        last_offset = self.k - self.s

        def get_window(start: Column) -> Column:
            return F.slice(smer_hashes, start + 1, last_offset + 1)

        starts = columns.index_range(F.size(smer_hashes) - last_offset)
        syncmer_starts = F.filter(
            starts,
            lambda i: F.least(smer_hashes[i], smer_hashes[i + last_offset])
            == F.array_min(get_window(i)),
        )
        return F.transform(
            syncmer_starts, lambda i: _make_anchor(F.xxhash64(get_window(i)), i)
        )


def _make_anchor(hash_value: Column, position: Column) -> Column:
    return F.struct(hash_value.alias("hash"), position.alias("position"))


def digest(anchors: Column) -> Column:
    """Return the SHA-256 hex digest of a sequence of anchor hashes."""
    return F.sha2(F.concat_ws(",", anchors["hash"].cast("array<string>")), 256)


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors, which estimates the similarity over all their k-mers."""
    return F.size(F.array_intersect(left["hash"], right["hash"])) / F.size(
        F.array_union(left["hash"], right["hash"])
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the ``left`` and ``right`` position of each anchor that occurs exactly once in each text, in order.

    A shared passage appears as a run of matches with a constant offset between the two positions.
    """

    def tag_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(a["hash"], F.lit(side).alias("side"), a["position"]),
        )

    def find_matches(sorted_anchors: Column) -> Column:
        def has_same_hash(i: Column, j: Column) -> Column:
            return F.get(sorted_anchors, i)["hash"].eqNullSafe(
                F.get(sorted_anchors, j)["hash"]
            )

        def is_match(i: Column) -> Column:
            crosses_sides = sorted_anchors[i]["side"] < sorted_anchors[i + 1]["side"]
            return (
                crosses_sides
                & has_same_hash(i, i + 1)
                & ~has_same_hash(i - 1, i)
                & ~has_same_hash(i, i + 2)
            )

        def get_positions(i: Column) -> Column:
            return F.struct(
                sorted_anchors[i]["position"].alias("left"),
                sorted_anchors[i + 1]["position"].alias("right"),
            )

        return F.sort_array(
            F.transform(
                F.filter(columns.index_range(F.size(sorted_anchors) - 1), is_match),
                get_positions,
            )
        )

    all_anchors = F.concat(tag_side(left, 0), tag_side(right, 1)).cast(
        "array<struct<hash: long, side: int, position: int>>"
    )
    return let(F.sort_array(all_anchors), find_matches)
