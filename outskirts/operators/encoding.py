"""Feature spaces that encode records as vectors, fitted once on the training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from outskirts.functions.vectors import (
    all_valid,
    to_double_array,
    differences_sql,
    is_finite,
    one_hot_segments,
    position_in,
    to_scaled_array,
    aggregate_elementwise,
)
from outskirts.models.tiles import VectorLayout
from outskirts.operators.ranking import with_running_totals
from outskirts.runtime import collect_bounded
from outskirts.schema import CATEGORIES, NUMERICS

# Every center has one dimension per category, so high-cardinality ID columns must not be one-hot encoded.
MAX_CATEGORIES = 100_000
TYPICAL_VALUE_ROWS = 15


class VectorSpace(Protocol):
    """Interface to a DataFrame's feature vectors, used for model fitting and cluster assignment."""

    @property
    def width(self) -> int:
        """The number of dimensions in a feature vector."""

    def is_usable(self, df: DataFrame) -> Column:
        """Return whether a row has a valid feature vector. Never null."""

    def vector(self) -> Column:
        """Return a row's whole vector as an ``array<double>``."""

    def packed(self) -> Column:
        """Return a row's feature vector in the compact representation passed to tasks."""

    def layout(self) -> VectorLayout:
        """Return the layout that tasks use to unpack the compact representation."""


@dataclass(frozen=True)
class FeatureSpace:
    """Encodes a record as its numeric columns followed by its one-hot encoded categorical columns.

    If ``deviations`` is set, each feature is divided by its standard deviation, or set to 0 if that is 0.
    Features are not mean-centered. Unknown categories are encoded as all zeros.
    """

    numerics: Sequence[str] = NUMERICS
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)
    deviations: Sequence[float] | None = None

    @property
    def width(self) -> int:
        """The number of dimensions in a feature vector."""
        return len(self.numerics) + sum(map(len, self.categories.values()))

    def slot_names(self) -> list[str]:
        """Return the feature names: the column name for numerics and ``column=value`` for categories."""
        one_hot_names = [
            f"{column}={value}"
            for column, values in self.categories.items()
            for value in values
        ]
        return [*self.numerics, *one_hot_names]

    def reduced(self, *, one_hot: bool, scaled: bool) -> FeatureSpace:
        """Return a copy of this space, optionally dropping one-hot encoding, scaling or both."""
        space = replace(self, categories=self.categories if one_hot else {})
        return replace(
            space, deviations=self.deviations[: space.width] if scaled else None
        )

    def is_usable(self, df: DataFrame) -> Column:
        """Return whether none of the feature columns is null or non-finite."""
        return all_valid(df, [*self.numerics, *self.categories])

    def index(self, column: str) -> Column:
        """Return the 0-based category index of a row's value, or null for an unknown category."""
        return F.nullifzero(self._position(column)) - 1

    def category_slots(self, column: str) -> Column:
        """Return the slice of the feature vector that encodes one categorical column."""
        return F.concat(*self._one_hot_pieces(column))

    def vector(self) -> Column:
        """Return a row's whole vector as an ``array<double>``."""
        if self.deviations is None:
            numerics = to_double_array(self.numerics)
        else:
            numerics = to_scaled_array(
                self.numerics, self.deviations[: len(self.numerics)]
            )
        segments = [
            segment
            for name in self.categories
            for segment in self._one_hot_pieces(name)
        ]
        return F.concat(numerics, *segments) if segments else numerics

    def packed(self) -> Column:
        """Return the category positions followed by the unscaled numeric features."""
        if not self.categories:
            return to_double_array(self.numerics)
        positions = F.array(
            *(self._position(name).cast("double") for name in self.categories)
        )
        return F.concat(positions, to_double_array(self.numerics))

    def layout(self) -> VectorLayout:
        """Return the layout that tasks use to expand :meth:`packed` into :meth:`vector`."""
        stddevs = (
            np.ones(self.width)
            if self.deviations is None
            else np.array(self.deviations)
        )
        category_offsets = np.cumsum(
            [len(self.numerics), *map(len, self.categories.values())]
        )[:-1]
        return VectorLayout(np.where(stddevs > 0, stddevs, np.inf), category_offsets)

    def _position(self, column: str) -> Column:
        """Return the 1-based category position of a row's value, or 0 for an unknown category."""
        return position_in(self.categories[column], F.col(column))

    def _one_hot_pieces(self, column: str) -> list[Column]:
        layout = self.layout()
        offset = layout.first_slots[list(self.categories).index(column)]
        return one_hot_segments(
            self._position(column),
            1 / layout.divisors[offset : offset + len(self.categories[column])],
        )


NUMERIC_SPACE = FeatureSpace()


@dataclass(frozen=True)
class ReadyVectors:
    """An array column used as the feature vector. Wrong lengths and null or non-finite elements are invalid."""

    column: str
    width: int

    @classmethod
    def commonest_length(cls, df: DataFrame, column: str) -> ReadyVectors:
        """Infer the width as the most frequent length among valid arrays, preferring the longest on ties."""
        length_counts_df = (
            df.filter(_is_valid_vector(column))
            .groupBy(F.size(column).alias("width"))
            .count()
        )
        mode_row = length_counts_df.orderBy(F.desc("count"), F.desc("width")).first()
        return cls(column, mode_row["width"] if mode_row else 0)

    def is_usable(self, df: DataFrame) -> Column:
        """Return whether the array has the expected length and only finite elements."""
        return _is_valid_vector(self.column) & (F.size(self.column) == self.width)

    def vector(self) -> Column:
        """Return the column cast to ``array<double>``."""
        return F.col(self.column).cast("array<double>")

    def packed(self) -> Column:
        """Return the dense vector, since it has no compact representation."""
        return self.vector()

    def layout(self) -> VectorLayout:
        """Return an identity layout that leaves the array unchanged."""
        return VectorLayout(np.ones(self.width))


def _is_valid_vector(column: str) -> Column:
    """Return whether an array is non-empty and has only finite elements."""
    values = F.col(column)
    # Nulls sort first and NaN last, so checking the two extremes validates every element.
    extremes = F.get(F.sort_array(values), 0), F.array_max(values)
    return F.coalesce(is_finite(extremes[0]) & is_finite(extremes[1]), F.lit(False))


def filter_valid_rows(df: DataFrame, space: VectorSpace) -> DataFrame:
    """Return the rows that have a valid feature vector in ``space``."""
    return df.filter(space.is_usable(df))


def with_features(df: DataFrame, space: VectorSpace) -> DataFrame:
    """Filter to rows that are valid in ``space`` and add a ``features`` vector column."""
    return filter_valid_rows(df, space).withColumn("features", space.vector())


def build_category_dictionary(
    df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, then code point, with no cardinality limit."""
    counts_df = (
        df.unpivot([], list(categories), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"), F.lit(1).alias("entries"))
    )
    ranked_df = with_running_totals(
        counts_df, ["column_name"], [F.desc("n_rows"), "category"], ["entries"]
    )
    category_index = (F.col("entries_so_far") - 1).cast("int").alias("category_index")
    return ranked_df.select("column_name", "category", "n_rows", category_index)


def learn_space(
    df: DataFrame,
    numerics: Sequence[str] = NUMERICS,
    categories: Sequence[str] = CATEGORIES,
    *,
    scaled: bool,
) -> FeatureSpace:
    """Fit the category vocabularies and, if ``scaled``, each feature's sample standard deviation in one pass.

    Rows with a null or non-finite feature are excluded. Categories are ordered as in
    :func:`build_category_dictionary`. The standard deviation of a one-hot feature is derived from its
    count, so no one-hot vectors are materialized.
    """
    if not categories and not scaled:
        return FeatureSpace(list(numerics))
    valid_df = df.filter(all_valid(df, [*numerics, *categories]))
    moment_rows = _moments_by_category(valid_df, numerics if scaled else (), categories)
    rows_by_column = {
        name: [row for row in moment_rows if row.column_name == name]
        for name in categories
    }
    space = FeatureSpace(
        list(numerics),
        {name: [row.category for row in rows] for name, rows in rows_by_column.items()},
    )
    if not scaled:
        return space

    # The categories of any single column cover every input row exactly once, so they sum to the global moments.
    disjoint_groups = rows_by_column[categories[0]] if categories else moment_rows
    n = sum(row.moments[0] for row in disjoint_groups)
    if n < 2:
        return replace(space, deviations=[0.0] * space.width)
    sums, sum_squares = (
        np.sum([row.moments[1:] for row in disjoint_groups], axis=0).reshape(-1, 2).T
    )
    category_counts = np.array(
        [row.moments[0] for rows in rows_by_column.values() for row in rows]
    )
    sum_sq_dev = np.append(
        np.maximum(sum_squares - sums * sums / n, 0),
        category_counts * (n - category_counts) / n,
    )
    return replace(space, deviations=np.sqrt(sum_sq_dev / (n - 1)).tolist())


def _moments_by_category(
    df: DataFrame, numerics: Sequence[str], categories: Sequence[str]
) -> list[Row]:
    """Return the row count and each numeric column's sum and sum of squares per category, most frequent first.

    Numeric columns are shifted by the median of the first few rows. This avoids catastrophic cancellation
    in the variance and makes the sums exactly 0 for a constant column.
    """
    sample_rows = (
        df.select(to_double_array(numerics)).take(TYPICAL_VALUE_ROWS)
        if numerics
        else []
    )
    medians = np.sort(
        [row[0] for row in sample_rows] or [[0.0] * len(numerics)], axis=0
    )[len(sample_rows) // 2]
    agg_exprs = [
        "double(count(*))",
        *(
            f"sum({diff}), sum({diff} * {diff})"
            for diff in differences_sql(numerics, medians)
        ),
    ]
    moments_df = df.groupBy(*categories).agg(
        F.expr(f"array({', '.join(agg_exprs)})").alias("moments")
    )
    if not categories:
        return [moments_df.first()]
    category_moments_df = (
        moments_df.unpivot("moments", list(categories), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            aggregate_elementwise("sum", "moments", 1 + 2 * len(numerics)).alias(
                "moments"
            )
        )
    )
    moment_rows = collect_bounded(
        category_moments_df, MAX_CATEGORIES, "category values to encode"
    )
    return sorted(moment_rows, key=lambda row: (-row.moments[0], row.category))
