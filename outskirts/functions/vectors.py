"""Column expressions for validating numeric values and building vectors.

Expressions over many columns are written as one SQL string, which Spark parses far faster than it
builds the same expression tree column by column.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many values, a linear scan is as fast as a hash lookup.
MAX_SCANNED_VALUES = 256


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Return a constant array that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based position of a string in ``values``; 0 if not found, and null for null input.

    Long lists are hash-bucketed by CRC32, so each row is compared with only a few values.
    """
    if len(values) <= MAX_SCANNED_VALUES:
        return F.array_position(literal_array(values, "string"), value).cast("int")
    n_buckets = len(values) // 4
    bucket_keys = [[] for _ in range(n_buckets)]
    bucket_positions = [[0] for _ in range(n_buckets)]
    for position, key in enumerate(values, 1):
        bucket_id = zlib.crc32(key.encode()) % n_buckets
        bucket_keys[bucket_id].append(key)
        bucket_positions[bucket_id].append(position)
    bucket = (F.crc32(value.cast("binary")) % n_buckets).cast("int")
    position_in_bucket = F.array_position(
        F.get(literal_array(bucket_keys, "array<string>"), bucket), value
    )
    return F.get(
        F.get(literal_array(bucket_positions, "array<int>"), bucket),
        position_in_bucket.cast("int"),
    )


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def _validity_predicates(df: DataFrame, columns: Iterable[str]) -> Iterator[str]:
    dtypes = dict(df.dtypes)
    for name in columns:
        finite_check = (
            f" AND abs({quote_identifier(name)}) < double('inf')"
            if dtypes.get(name) in ("float", "double")
            else ""
        )
        yield f"{quote_identifier(name)} IS NOT NULL{finite_check}"


def all_valid(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return whether none of the columns is null, NaN or infinite. The result is never null."""
    return F.expr(" AND ".join(_validity_predicates(df, columns)))


def first_invalid_index(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return the 0-based index of the first column that is null, NaN or infinite; null if all are valid."""
    cases = (
        f"WHEN NOT ({predicate}) THEN {index}"
        for index, predicate in enumerate(_validity_predicates(df, columns))
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def to_double_array(columns: Iterable[str]) -> Column:
    """Pack columns into one ``array<double>``."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def to_scaled_array(columns: Sequence[str], stddevs: Sequence[float]) -> Column:
    """Pack columns into one array, dividing each by its standard deviation. A zero deviation yields 0."""
    elements = (
        f"double({quote_identifier(name)}) / double('{stddev!r}')" if stddev else "0D"
        for name, stddev in zip(columns, stddevs, strict=True)
    )
    return F.expr(f"array({', '.join(elements)})")


def one_hot_segments(position: Column, hot_values: Sequence[float]) -> list[Column]:
    """Return arrays that concatenate to a one-hot vector with ``hot_values[position - 1]`` at ``position``.

    Positions are 1-based, and 0 yields all zeros. Combining the segments in one outer ``concat`` keeps the
    generated method small enough for the JVM to compile, which gives a 20x speedup.
    """
    if not len(hot_values):
        return [literal_array([], "double")]
    zero = F.lit(0.0)
    hot_value = F.get(literal_array([0.0, *hot_values], "double"), position)
    n_trailing = len(hot_values) - F.greatest(position, F.lit(1))
    return [
        F.array_repeat(zero, position - 1),
        F.array(hot_value),
        F.array_repeat(zero, n_trailing),
    ]


def differences_sql(columns: Sequence[str], point: Sequence[float]) -> list[str]:
    """Return SQL for each column's difference from a fixed point, using doubles to avoid overflow."""
    return [
        f"(double({quote_identifier(name)}) - {float(value)!r}D)"
        for name, value in zip(columns, point, strict=True)
    ]


def distance_to(columns: Sequence[str], center: Sequence[float]) -> Column:
    """Return the Euclidean distance between the columns of a row and a fixed center."""
    return F.expr(
        f"sqrt({' + '.join(f'{diff} * {diff}' for diff in differences_sql(columns, center))})"
    )


def aggregate_elementwise(agg_func: str, column: str, length: int) -> Column:
    """Aggregate an array column element-wise with the named SQL function, returning an array."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({quote_identifier(column)}[{i}])' for i in range(length))})"
    )
