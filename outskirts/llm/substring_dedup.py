"""Remove passages that occurred earlier in the corpus, using one FM-index per shard.

Comparing every document against every shard would be quadratic, so shards are partitioned by content. A
window's *anchor* (minimizer) is the minimum hash of its shorter n-grams, and consecutive windows with the
same anchor form a *passage*. Identical windows have the same anchor, so each passage only needs to be
searched in its anchor's shard.

1. Count anchors. An anchor that occurs once cannot belong to a duplicate, so its passage is skipped.
2. Shuffle the remaining passages to their shards and deduplicate them, keeping the earliest.
3. Index each shard and compute the matching statistics of its passages against the index.
4. Remove the spans that match an earlier location for at least a full window.

Hashes are only used for partitioning. Windows are compared by their words, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches, columns
from outskirts.llm.batches import TokenizedBatch
from outskirts.llm.fm_index import SEPARATOR, FMIndex
from outskirts.llm.storage import materialize_for_hash_join
from outskirts.runtime import materialize, materialized

# Periodic text can keep the same anchor indefinitely, so cap the number of windows per passage.
MAX_PASSAGE_WINDOWS = 64
LOCATION_COLUMNS = ["doc_id", "text_hash", "start"]
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a window that also occurs at an earlier location.

    Locations are ordered by document id, then by position in the document. Windows are compared on the
    original input, before any removal. Null ids sort first, different texts with the same id are ordered
    by hash, and rows with the same id and text are not treated as duplicates of each other.

    ``window`` is the minimum duplicate length in words, and ``anchor_words`` is the length of the n-grams
    used for partitioning. A shard holds about ``shard_words`` words. An anchor that occurs more than
    ``hot_anchor`` times is treated as a hot key, and each of its windows is partitioned by its own hash.
    """

    window: int = 20
    anchor_words: int = 8
    shard_words: int = 500_000
    hot_anchor: int = 2_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError("anchor_words must lie between 1 and window")

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets) and ``kept_text``.

        Each word is removed with its trailing whitespace; all other formatting is preserved. Null text
        produces an empty ``kept_text``, and text shorter than a window is unchanged.
        """
        with_spans = columns.join_lookup(
            documents,
            columns.document_key(),
            self._repeated_spans(documents),
            lambda lookup: {
                "removed_spans": F.coalesce(
                    lookup["spans"], F.array().cast(SPANS_SCHEMA)
                )
            },
        )
        text = columns.text_or_empty()
        spans = F.col("removed_spans")
        words_with_whitespace = columns.extract_matches(
            text,
            f"(?:^{columns.WHITESPACE_PATTERN}++)?{columns.WORD_PATTERN}{columns.WHITESPACE_PATTERN}*",
        )
        return with_spans.withColumns(
            {
                "n_words": columns.word_count(text),
                "n_removed": F.aggregate(
                    spans,
                    F.lit(0).cast("long"),
                    lambda acc, span: acc + span["end"] - span["start"],
                ),
                "kept_text": F.when(
                    F.size(spans) > 0,
                    columns.replace_spans(words_with_whitespace, spans, ""),
                ).otherwise(text),
            }
        )

    def _repeated_spans(self, documents: DataFrame) -> DataFrame:
        """Return ``key`` and the merged duplicate ``spans`` for each document that has any."""
        texts = documents.select(
            columns.document_key().alias("key"), columns.text_or_empty().alias("text")
        )
        candidates = self._candidates(texts)
        locations = candidates.select(
            "key", F.inline(F.concat("passages", "hot_windows"))
        )
        n_words = locations.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        # Map-side aggregation deduplicates hot-anchor windows, so each task shuffles at most one copy of each.
        hot_windows = (
            _extract_passages(texts, candidates, "hot_windows")
            .groupBy("words")
            .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("place"))
            .select("words", "place.*", F.xxhash64("words").alias("anchor"))
        )
        matches = (
            _extract_passages(texts, candidates, "passages")
            .unionByName(hot_windows)
            .withColumn(
                "shard", F.pmod("anchor", F.lit(n_words // self.shard_words + 1))
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: self._search_shard(shard),
                f"doc_id long, text_hash long, start int, repeats {SPANS_SCHEMA}",
            )
            .select(F.struct("doc_id", "text_hash").alias("key"), "start", "repeats")
        )
        # A passage with no result row was dropped as a copy of an earlier one, so its whole span is a duplicate.
        duplicate_spans = F.coalesce("repeats", F.array(F.struct("start", "end")))
        spans = (
            locations.join(materialize(matches, "matches"), ["key", "start"], "left")
            .select("key", F.explode(duplicate_spans).alias("span"))
            .groupBy("key")
            .agg(columns.merge_spans(F.collect_list("span")).alias("spans"))
        )
        return materialize_for_hash_join(spans, "repeats")

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return ``key``, the ``passages`` whose anchor occurs at least twice, and the ``hot_windows``."""
        split_udf = batches.text_udf(
            self._cut_passages,
            "array<struct<anchor: long, start: int, end: int, n_anchors: int>>",
        )
        with materialized(
            texts.select("key", split_udf("text").alias("passages")), "passages"
        ) as document_passages:
            passages = document_passages.select("key", F.inline("passages"))
            anchor_counts = (
                passages.groupBy("anchor")
                .agg(F.sum("n_anchors").alias("n"))
                .filter("n > 1")
            )
            repeated_anchors = materialize(
                anchor_counts.select(
                    "anchor", (F.col("n") > self.hot_anchor).alias("hot")
                ),
                "anchors",
            )

            is_hot = F.col("hot")
            passage = F.struct("anchor", "start", "end")
            last_start = F.when(is_hot, F.col("end") - self.window).otherwise(
                F.col("start")
            )
            candidates = (
                passages.join(repeated_anchors, "anchor")
                .withColumn("start", F.explode(F.sequence("start", last_start)))
                .withColumn(
                    "end",
                    F.when(is_hot, F.col("start") + self.window).otherwise(
                        F.col("end")
                    ),
                )
                .groupBy("key")
                .agg(
                    F.collect_set(F.when(~is_hot, passage)).alias("passages"),
                    F.collect_set(F.when(is_hot, passage)).alias("hot_windows"),
                )
            )
            return materialize(candidates, "candidates")

    def _cut_passages(self, texts: pa.Array) -> pa.Array:
        """Split each text into passages and count the anchor's occurrences in each passage."""
        words = TokenizedBatch(texts)
        ngram_hashes = batches.gram_hashes(words.hashes(), self.anchor_words)
        starts, text_indices = words.windows(self.window)
        anchors = batches.sliding_reduce(
            np.minimum, ngram_hashes, self.window - self.anchor_words + 1
        )[starts]

        is_run_start = (starts == words.offsets[text_indices]) | (
            anchors != np.roll(anchors, 1)
        )
        window_indices = np.arange(len(starts))
        first_windows = np.flatnonzero(
            (window_indices - np.maximum.accumulate(window_indices * is_run_start))
            % MAX_PASSAGE_WINDOWS
            == 0
        )
        sizes = np.diff(first_windows, append=len(starts)) + self.window - 1
        starts = starts[first_windows]
        text_indices = text_indices[first_windows]
        anchors = anchors[first_windows]

        ngram_counts = sizes - self.anchor_words + 1
        is_anchor = ngram_hashes[
            batches.concat_ranges(starts, ngram_counts)
        ] == np.repeat(anchors, ngram_counts)
        starts = starts - words.offsets[text_indices]
        passages = batches.to_struct_array(
            anchor=anchors.view(np.int64),
            start=starts.astype(np.int32),
            end=(starts + sizes).astype(np.int32),
            n_anchors=np.add.reduceat(
                is_anchor, batches.counts_to_offsets(ngram_counts)[:-1], dtype=np.int32
            ),
        )
        return batches.to_list_array(
            np.bincount(text_indices, minlength=len(texts)), passages
        )

    def _search_shard(self, shard: pa.Table) -> pa.Table:
        """Return the spans that match an earlier location, for each distinct passage in a shard."""
        shard = shard.sort_by(
            [(name, "ascending") for name in LOCATION_COLUMNS],
            null_placement="at_start",
        )
        shard = shard.take(
            np.unique(
                shard["words"].combine_chunks().dictionary_encode().indices,
                return_index=True,
            )[1]
        )
        words = TokenizedBatch(shard["words"].combine_chunks())
        text = np.insert(words.ids + 1, words.offsets[1:], SEPARATOR)
        index = FMIndex(text, self.window)

        # Every passage is itself in the index, so require two occurrences to exclude self-matches.
        match_lengths, first_rows = index.matching_statistics(text, min_count=2)
        match_positions = np.flatnonzero(match_lengths >= self.window)
        match_positions = match_positions[
            index.first_occurrence(first_rows[match_positions]) < match_positions
        ]

        starts = match_positions[np.diff(match_positions, prepend=-2) > 1]
        ends = (
            match_positions[np.diff(match_positions, append=len(text) + 1) > 1]
            + self.window
        )
        offsets = batches.counts_to_offsets(words.counts + 1)
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[passage_indices] - offsets[passage_indices]
        spans = batches.to_struct_array(
            start=(starts + shift).astype(np.int32), end=(ends + shift).astype(np.int32)
        )
        duplicate_spans = batches.to_list_array(
            np.bincount(passage_indices, minlength=len(shard)), spans
        )
        return shard.select(LOCATION_COLUMNS).append_column("repeats", duplicate_spans)


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Extract the passages listed in ``column`` and return their location, ``anchor`` and ``words``."""

    def extract_passage(words: Column, passage: Column) -> Column:
        passage_text = F.concat_ws(
            " ", F.slice(words, passage["start"] + 1, passage["end"] - passage["start"])
        )
        return F.struct(
            passage["start"].alias("start"),
            passage["anchor"].alias("anchor"),
            passage_text.alias("words"),
        )

    passages = columns.let(
        columns.extract_matches(F.col("text"), columns.WORD_PATTERN),
        lambda words: F.transform(
            column, lambda passage: extract_passage(words, passage)
        ),
    )
    nonempty_candidates = candidates.filter(F.size(column) > 0).hint("shuffle_hash")
    return texts.join(nonempty_candidates, "key").select("key.*", F.inline(passages))
