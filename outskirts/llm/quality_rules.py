"""Rule-based quality filtering: remove per-host boilerplate lines and reject documents with too little text left."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches, columns
from outskirts.llm.batches import TokenizedBatch
from outskirts.llm.jaccard_join import JaccardJoin
from outskirts.llm.storage import materialize_for_hash_join
from outskirts.runtime import broadcast_if_small, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Line comparison ignores case, whitespace and ASCII punctuation, and treats every digit as 0.
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_BYTES = (string.punctuation + " \t\v\f\r").encode()
_LINE_TYPE = pa.struct(
    {"line_no": pa.int32(), "line_hash": pa.int64(), "line_words": pa.int32()}
)
_HOST_LINE_KEY = ["host", "line_hash"]
_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in SIGNALS)
    + ", lines array<struct<line_no: int, line_hash: long, line_words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Evaluates documents on their own text, then on lines shared with documents that have the same ``host``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in word trigrams repeated within the document.

    A normalised line is boilerplate if it appears in more than ``max_line_documents`` documents of a host,
    regardless of host size. Identical texts count as one document: exact duplicates are left to deduplication,
    which keeps one of them. A document is rejected as mostly boilerplate if less than ``min_kept_share`` of its
    words remain. Null is treated as a regular host, and a line that is empty after normalisation is never
    boilerplate. If ``max_line_share`` is set, a line must also be in more than that share of the host's documents.

    Near-duplicates would mark each other's lines as boilerplate, dropping their text entirely. To avoid this,
    mostly-boilerplate documents are clustered with ``JaccardJoin``. Per host, the lowest id in each cluster with
    multiple distinct texts loses only the lines that are still boilerplate when each cluster counts as one document.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float | None = None
    min_kept_share: float = 0.5

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality signals and filter result. Null text has all signals 0 and fails.

        - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOLS``.
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
        - ``n_repeat_words``: words in word trigrams that occur at least twice in the text.
        - ``base_failed``: failed the base rules; ``kept``: passed them and is not mostly boilerplate.
        - ``removed_lines``: zero-based boilerplate line numbers; ``n_removed_words``: their total word count.
        """
        return self._verdicts(documents).select("key.doc_id", "*").drop("key")

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass, with boilerplate lines removed and ``n_chars`` updated."""
        changes_df = self._verdicts(documents).where(
            "not kept or size(removed_lines) > 0"
        )
        changes_df = materialize_for_hash_join(
            changes_df.select("key", "kept", "removed_lines").distinct(),
            "line-verdicts",
        )
        change_col = columns.temp_column_name()
        change = F.col(change_col)
        joined_df = columns.join_lookup(
            documents, self._key(), changes_df, lambda row: {change_col: row}
        )
        text = F.when(change["kept"], _remove_lines(change["removed_lines"])).otherwise(
            F.col("text")
        )
        return columns.with_text(
            joined_df.where(change.isNull() | change["kept"]), text
        ).drop(change_col)

    def _key(self) -> Column:
        return columns.document_key(F.xxhash64(self.host).alias("host"))

    def _verdicts(self, documents: DataFrame) -> DataFrame:
        profile = batches.text_udf(_profile_texts, _PROFILE_SCHEMA)(
            columns.text_or_empty()
        )
        profiles_df = documents.select(
            self._key().alias("key"), profile.alias("profile")
        ).select("key", "profile.*")
        profiles_df = materialize(profiles_df, "line-profiles")
        lines_df = profiles_df.select("key", "key.host", F.inline("lines"))
        boilerplate_df = self._boilerplate(
            profiles_df, lines_df, F.col("key.text_hash")
        )
        removals_df = materialize(
            lines_df.join(boilerplate_df, _HOST_LINE_KEY, "semi"), "line-cuts"
        )
        rejected_df = (
            self._weigh(profiles_df, removals_df)
            .where("not base_failed and not kept")
            .select("key", "key.text_hash")
        )
        rejected_df = materialize(rejected_df, "depleted")
        if not rejected_df.isEmpty():
            removals_df = removals_df.join(
                self._spared(documents, profiles_df, removals_df, rejected_df),
                ["key", "line_no"],
                "anti",
            )
        return self._weigh(profiles_df, removals_df)

    def _weigh(self, profiles_df: DataFrame, removals_df: DataFrame) -> DataFrame:
        """Return the filter result for each document profile, given the lines to remove."""
        removed_lines = F.sort_array(F.collect_set(F.struct("line_no", "line_words")))
        doc_removals_df = removals_df.groupBy("key").agg(removed_lines.alias("removed"))
        n_words = F.col("n_words")
        n_removed = F.zeroifnull(
            F.aggregate(
                "removed.line_words", F.lit(0).cast("long"), lambda acc, x: acc + x
            )
        )
        failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return profiles_df.join(doc_removals_df, "key", "left").select(
            "key",
            *SIGNALS,
            failed.alias("base_failed"),
            (~failed & (n_words - n_removed >= self.min_kept_share * n_words)).alias(
                "kept"
            ),
            F.coalesce("removed.line_no", F.array()).alias("removed_lines"),
            n_removed.alias("n_removed_words"),
        )

    def _boilerplate(
        self, profiles_df: DataFrame, lines_df: DataFrame, dedup_key: Column
    ) -> DataFrame:
        """Return ``host`` and ``line_hash`` for lines that occur with too many distinct ``dedup_key`` values.

        Distinct counts are partitioned by document and partially aggregated in each task, so skewed hosts
        and lines are handled however many documents they cover.
        """
        counts_df = lines_df.groupBy(_HOST_LINE_KEY).agg(
            F.count_distinct(dedup_key).alias("line_documents")
        )
        frequent_df = counts_df.where(F.col("line_documents") > self.max_line_documents)
        if self.max_line_share is not None:
            hosts_df = profiles_df.groupBy("key.host").agg(
                F.count_distinct("key.text_hash").alias("host_documents")
            )
            frequent_df = frequent_df.join(materialize(hosts_df, "hosts"), "host")
            frequent_df = frequent_df.where(
                F.col("line_documents") > self.max_line_share * F.col("host_documents")
            )
        return materialize(frequent_df.select(_HOST_LINE_KEY), "boilerplate")

    def _spared(
        self,
        documents: DataFrame,
        profiles_df: DataFrame,
        removals_df: DataFrame,
        rejected_df: DataFrame,
    ) -> DataFrame:
        """Return ``key`` and ``line_no`` for lines exempt from removal in near-duplicate cluster representatives."""
        clusters_df = _group_near_duplicates(documents, rejected_df)
        representatives_df = (
            rejected_df.join(clusters_df, "text_hash")
            .groupBy("key.host", "class_id")
            .agg(
                F.min("key").alias("key"),
                (F.min("text_hash") < F.max("text_hash")).alias("varied"),
            )
            .where("varied")
        )
        clustered_df = removals_df.withColumn("text_hash", F.col("key.text_hash")).join(
            clusters_df, "text_hash", "left"
        )
        boilerplate_df = self._boilerplate(
            profiles_df, clustered_df, F.coalesce("class_id", "text_hash")
        )
        exempt_df = removals_df.join(representatives_df, "key", "semi").join(
            boilerplate_df, _HOST_LINE_KEY, "anti"
        )
        return materialize(exempt_df.select("key", "line_no"), "spared-lines")


def _group_near_duplicates(documents: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Cluster ``candidates_df`` into near-duplicates and return each distinct ``text_hash`` with its ``class_id``."""
    texts_df = documents.select(
        columns.document_key()["text_hash"].alias("doc_id"), "text"
    )
    candidate_ids_df = broadcast_if_small(
        candidates_df.select(F.col("text_hash").alias("doc_id")).distinct()
    )
    texts_df = materialize(
        texts_df.join(candidate_ids_df, "doc_id", "semi").distinct(), "depleted-texts"
    )
    return materialize(
        JaccardJoin().classes(texts_df).selectExpr("doc_id AS text_hash", "class_id"),
        "near-copies",
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            columns.index_range(F.size(lines)), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return columns.let(F.split("text", "\n"), join_remaining_lines)


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = TokenizedBatch(texts)
    n_symbols, n_dup_lines, lines = zip(
        *map(_compute_line_stats, texts.to_pylist()), strict=True
    )
    return batches.to_struct_array(
        n_words=words.counts,
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        n_symbols=np.array(n_symbols),
        n_dup_lines=np.array(n_dup_lines),
        n_repeat_words=words.totals(flag_repeated_windows(words)),
        lines=pa.array(lines, pa.list_(_LINE_TYPE)),
    )


def _compute_line_stats(text: str) -> tuple[int, int, list[tuple[int, int, int]]]:
    """Return a text's symbol count, duplicate line count, and per-line (line number, hash, word count) tuples."""
    raw = text.encode()
    lines = raw.split(b"\n")
    non_blank = [line for line in lines if line.strip()]
    normalised = (
        text.casefold().encode().translate(_DIGITS_TO_ZERO, _IGNORED_BYTES).split(b"\n")
    )
    line_stats = [
        (
            line_no,
            xxhash.xxh3_64_intdigest(line) - (1 << 63),
            len(lines[line_no].split()),
        )
        for line_no, line in enumerate(normalised)
        if line
    ]
    return (
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(non_blank) - len(set(non_blank)),
        line_stats,
    )


def flag_repeated_windows(words: TokenizedBatch) -> np.ndarray:
    """Flag each word that is part of a word trigram occurring at least twice in the same text."""
    starts, text_indices = words.windows(REPEAT_WINDOW)
    window_ids = pd.factorize(
        batches.gram_ids(words.ids, REPEAT_WINDOW)[starts] * len(words.counts)
        + text_indices
    )[0]
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
