"""Exact running totals and order statistics for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.runtime import broadcast_if_small, cached, checkpoint

RELATIVE_BIN_WIDTH = 0.005

RankFunction = Callable[[Column], Column]


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total ``<col>_so_far`` and group total ``<col>_total`` for each value column.

    The running total covers rows up to the current one in ``order_by`` order, including ties. Rows are
    range-partitioned roughly evenly, so a large group spans many tasks. Each partition computes a local
    running total and adds the sum of the preceding partitions as an offset. Group columns must not be null.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    partition_keys = [*group, "range_no"]

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *partition_keys,
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_offset")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    return partitioned.join(offsets, partition_keys).select(
        *df.columns,
        *(
            (F.sum(name).over(local_window) + F.col(f"{name}_offset")).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def order_statistics(
    df: DataFrame, group: Sequence[str], value_col: str, **rank_fns: RankFunction
) -> DataFrame:
    """Return the values at the given ascending ranks within each group.

    Each keyword names an output column and gives a function that maps the group size to a 1-based rank.

    A histogram first bounds the requested values. Clamping to those bounds leaves the results unchanged
    but lets out-of-range values be pre-aggregated, so only in-range values are shuffled and sorted.
    """
    with cached(df.select(*group, F.col(value_col).alias("value"))) as values:
        bounds = broadcast_if_small(
            _find_value_bounds(values, group, rank_fns.values())
        )
        clamped = F.least(F.greatest("value", "low"), "high").alias("value")
        counts = (
            values.join(bounds, list(group))
            .groupBy(*group, clamped)
            .agg(F.count("*").alias("n"))
        )
        ranked = with_running_totals(counts, group, ["value"], ["n"])

    def get_value_at_rank(rank_fn: RankFunction) -> Column:
        return F.min(
            F.when(F.col("n_so_far") >= rank_fn(F.col("n_total")), F.col("value"))
        )

    return ranked.groupBy(*group).agg(
        *(get_value_at_rank(rank_fn).alias(name) for name, rank_fn in rank_fns.items())
    )


def _find_value_bounds(
    values: DataFrame, group: Sequence[str], rank_fns: Iterable[RankFunction]
) -> DataFrame:
    """Return per-group ``low`` and ``high`` bounds on the values at all requested ranks."""
    # Bins grow geometrically, so their number is bounded by the range of a double and not by the data.
    bin_no = F.signum("value") * F.floor(F.log1p(F.abs("value")) / RELATIVE_BIN_WIDTH)
    bins = values.groupBy(*group, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_window = Window.partitionBy(*group)
    last_rank = F.sum("n").over(group_window.orderBy("bin_no"))
    size = F.sum("n").over(group_window)
    contains_rank = reduce(
        or_,
        (
            rank_fn(size).between(last_rank - F.col("n") + 1, last_rank)
            for rank_fn in rank_fns
        ),
    )
    target_bins = bins.withColumn("holds_one", contains_rank).filter("holds_one")
    return target_bins.groupBy(*group).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def per_mille_rank(per_mille: int) -> RankFunction:
    """Return a function that maps a group size to the rank of the ``per_mille / 1000`` quantile, rounded up."""
    return lambda size: F.ceil(size * per_mille / 1000)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group stays distributed.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_group_total(
    df: DataFrame, value_col: str, **groups: Sequence[str]
) -> DataFrame:
    """Add one column per keyword with the sum of ``value_col`` grouped by the given columns.

    Grouping is null-safe. Unlike a window function, this never requires a whole group in one task.
    """
    result = df
    for name, group in groups.items():
        totals = df.groupBy(F.struct(*group).alias("group_key")).agg(
            F.sum(value_col).alias(name)
        )
        result = (
            result.withColumn("group_key", F.struct(*group))
            .join(totals, "group_key")
            .drop("group_key")
        )
    return result
