"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. Convert weights to target word counts. Cap each source at its epoch limit and redistribute the excess.
2. Divide the mix into fixed-size word blocks and allocate them to sources by highest quotient.
3. Split each source into districts (groups of shards), and each district into shards of bounded size. Allocate
   blocks the same way at each level, so no task processes all the shards of a very large source.
4. Treat each shard's documents as a circular word sequence in seeded order. Sample its quota of consecutive
   blocks from a seeded start block, so no word is repeated until every word has been sampled.

Documents are shuffled once, by shard. All other steps process one row per source, district or shard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.llm import columns
from outskirts.runtime import materialize


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    weight_col: str,
    seats: Column,
) -> DataFrame:
    """Add ``seats``, allocating each group's seats to the rows with the highest ``weight / (2 * allocated + 1)``.

    With n rows and s seats, rounding the exact shares of s - n/2 seats gives a lower bound, and of
    s + n/2 an upper bound. Only the few quotients between the bounds are ranked, so the cost does not grow
    with the seat count. Ties are broken by ``key_col``, and rows with zero weight get no seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(group_window)), F.lit(0.0)
    )
    slack = F.count("*").over(group_window) / 2
    bounds_df = df.withColumns(
        {
            "house": seats,
            "sure": F.greatest(F.floor(share * (seats - slack) - 0.5), F.lit(0)),
            "possible": F.floor(share * (seats + slack) + 1.5),
        }
    )
    candidates_df = bounds_df.withColumn(
        "open", F.col("house") - F.sum("sure").over(group_window)
    )
    candidates_df = candidates_df.withColumn(
        "seat", F.explode(F.sequence(F.col("sure") + 1, "possible"))
    )
    rank = F.row_number().over(
        group_window.orderBy(
            (F.col(weight_col) / (2 * F.col("seat") - 1)).desc(), key_col
        )
    )
    return (
        candidates_df.withColumn(
            "won", (rank <= F.col("open")) & (F.col(weight_col) > 0)
        )
        .groupBy(*df.columns)
        .agg((F.max("sure") + F.count_if("won")).alias("seats"))
    )


@dataclass(frozen=True)
class CorpusMixer:
    """Samples ``budget`` times the corpus word count, using each word at most ``max_epochs`` times.

    ``weights`` maps values of the ``source`` column to weights; unlisted sources get weight 0. If it is a
    sequence, the weights are assigned cyclically to the sources in code point order, nulls last. Null is
    treated as a regular source. Duplicate rows count as separate documents. The result depends on
    the rows and the ``seed``, not on row order or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    source: str = "source"
    block_words: int = 32
    shard_documents: int = 4096
    district_shards: int = 4096
    seed: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor the budget may be negative"
            )
        if (
            min(
                self.max_epochs,
                self.block_words,
                self.shard_documents,
                self.district_shards,
            )
            < 1
        ):
            raise ValueError(
                "epochs and the sizes of blocks, shards and districts must be at least 1"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Add ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` and ``copies``.

        ``taken`` counts the document's words in the sampled blocks, including repeats. It is a multiple
        of ``size`` except at the boundaries of a shard's sampled range. ``copies`` rounds it to whole documents.
        Documents with no words are never sampled.
        """
        plan_col = columns.temp_column_name()
        return columns.with_struct_fields(
            self._planned(documents, plan_col), F.col(plan_col)
        ).drop(plan_col)

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated according to its planned ``copies``."""
        plan_col = columns.temp_column_name()
        repeats = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
        return (
            self._planned(documents, plan_col)
            .withColumn(plan_col, repeats)
            .drop(plan_col)
        )

    def _planned(self, documents: DataFrame, plan_col: str) -> DataFrame:
        """Add each row's sampling plan as the struct column ``plan_col``."""
        source_key = F.struct(F.col(self.source).cast("string").alias("name"))
        n_shards = F.ceil(F.count("*") / self.shard_documents).alias("n_shards")
        sources_df = materialize(
            documents.groupBy(source_key.alias("key")).agg(n_shards), "sources"
        )

        def assign_shard(source_stats: Column) -> dict[str, Column]:
            doc_hash = F.xxhash64(F.lit(self.seed), columns.document_key())
            shard = F.struct(
                source_key.alias("source"),
                F.pmod(doc_hash, source_stats["n_shards"]).alias("number"),
            )
            size = columns.word_count(columns.text_or_empty())
            return {
                plan_col: F.struct(
                    shard.alias("shard"), doc_hash.alias("draw"), size.alias("size")
                )
            }

        sharded_df = columns.join_lookup(
            documents, source_key, sources_df, assign_shard
        )
        row = F.col(plan_col)
        shards_df = sharded_df.groupBy(row["shard"].alias("key")).agg(
            F.sum(row["size"]).alias("shard_size")
        )
        quotas_df = self._quotas(materialize(shards_df, "shards"))

        window = (
            Window.partitionBy(row["shard"])
            .orderBy(row["draw"])
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = F.sum(row["size"]).over(window) - row["size"]
        return columns.join_lookup(
            sharded_df,
            row["shard"],
            quotas_df,
            lambda quota: {plan_col: self._take(row, offset, quota)},
        )

    def _quotas(self, shards_df: DataFrame) -> DataFrame:
        """Compute ``seats``, the number of blocks to sample from each shard."""
        district = F.floor(F.col("key.number") / self.district_shards)
        shards_df = shards_df.withColumns(
            {"source": F.col("key.source"), "district": district}
        )
        join_keys = ["source", "district"]
        districts_df = shards_df.groupBy(*join_keys).agg(
            F.sum("shard_size").alias("district_size")
        )
        sources_df = self._targets(
            districts_df.groupBy("source").agg(
                F.sum("district_size").alias("source_size")
            )
        )

        n_blocks = F.round(
            F.sum("target").over(Window.partitionBy()) / self.block_words
        ).cast("long")
        sources_df = apportion(
            sources_df, [], "source", "target", n_blocks
        ).withColumnRenamed("seats", "n_blocks")
        districts_df = districts_df.join(sources_df, "source")
        districts_df = apportion(
            districts_df, ["source"], "district", "district_size", F.col("n_blocks")
        )
        districts_df = districts_df.drop("n_blocks").withColumnRenamed(
            "seats", "n_blocks"
        )
        quotas_df = apportion(
            shards_df.join(districts_df, join_keys),
            join_keys,
            "key",
            "shard_size",
            F.col("n_blocks"),
        )
        return materialize(
            quotas_df.select("key", "shard_size", "source_size", "target", "seats"),
            "quotas",
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Compute each source's ``target`` word count by water-filling.

        Sort sources by when they reach their cap. For each one, estimate the words per unit of weight
        assuming that all earlier sources are capped and the rest split the remaining budget by weight.
        No estimate exceeds the true level and one equals it, so the maximum is exact.
        """
        sources_df = sources_df.withColumn("weight", self._weight().cast("double"))
        weight = F.col("weight")
        all_rows = Window.partitionBy()
        cap = F.when(weight > 0, self.max_epochs * F.col("source_size")).otherwise(0)
        prior_rows = Window.orderBy(F.try_divide(cap, weight), "source").rowsBetween(
            Window.unboundedPreceding, -1
        )
        words_left = self.budget * F.sum("source_size").over(all_rows) - F.zeroifnull(
            F.sum(cap).over(prior_rows)
        )
        weight_left = F.sum(weight).over(all_rows) - F.zeroifnull(
            F.sum(weight).over(prior_rows)
        )
        estimates_df = sources_df.withColumn(
            "level", F.try_divide(words_left, weight_left)
        )
        target = F.least(cap, weight * F.max("level").over(all_rows))
        return estimates_df.select("source", "source_size", target.alias("target"))

    def _weight(self) -> Column:
        name = F.col("source.name")
        if not isinstance(self.weights, Mapping):
            weight_index = (
                F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
            ) % len(self.weights)
            return F.lit([float(weight) for weight in self.weights])[weight_index]
        weights = {
            source: float(weight)
            for source, weight in self.weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(weights)).cast("array<string>"), F.lit(list(weights.values()))
        )
        return F.when(name.isNull(), self.weights.get(None, 0.0)).otherwise(
            F.coalesce(weight_map[name], F.lit(0.0))
        )

    def _take(self, row: Column, offset: Column, quota: Column) -> Column:
        """Return the sampling plan for a row starting at ``offset`` in its shard's circular word sequence."""
        size = row["size"]
        shard_size = F.greatest(quota["shard_size"], F.lit(1))

        def count_words_before(position: Column) -> Column:
            epochs = F.call_function("div", position, shard_size)
            return epochs * size + F.least(
                F.greatest(position % shard_size - offset, F.lit(0)), size
            )

        first_block = F.pmod(
            F.xxhash64(F.lit(self.seed), row["shard"]),
            F.ceil(shard_size / self.block_words),
        )
        start = first_block * self.block_words
        length = F.least(
            quota["seats"] * self.block_words, self.max_epochs * shard_size
        )
        n_sampled_words = count_words_before(start + length) - count_words_before(start)
        return F.struct(
            size.alias("size"),
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            n_sampled_words.alias("taken"),
            F.round(n_sampled_words / F.greatest(size, F.lit(1)))
            .cast("int")
            .alias("copies"),
        )
