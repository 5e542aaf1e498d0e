"""Column expressions and joins shared by the operators. None of them runs Python on an executor."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(column, F.lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or one capture group from each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def word_count(text: Column) -> Column:
    """Return the number of words."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array in O(n log n) time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            index_range(F.ceil(F.log2(F.size(values) + 1)).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    """Return the half-open interval ``[start, end)`` as a struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = span(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds["start"], bounds["end"]))


def replace_spans(strings: Column, spans: Column, replacement: str) -> Column:
    """Concatenate an array of strings, substituting ``replacement`` for each of the sorted, disjoint spans."""

    def join_parts(parts: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(parts))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.concat_ws("", F.slice(parts, start + 1, end - start)),
        )
        return F.concat_ws(replacement, segments)

    return let(strings, join_parts)


def document_key(*extra_fields: Column) -> Column:
    """Return a document's composite key. Keys sort by id, and null ids match each other in joins."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *extra_fields,
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup`` to ``df`` and add the columns returned by ``build_columns(match)``.

    ``lookup`` must be unique on its ``key`` column. ``match`` is a struct of its other
    columns, or null if no row matches.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    packed = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(match_col),
    )
    joined = df.withColumn(key_col, join_key).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace ``text``. If the ``n_chars`` column exists, recompute it for rows whose text changed."""
    temp_col = temp_column_name()
    updated = documents.withColumn(temp_col, text)
    if "n_chars" in documents.columns:
        is_unchanged = F.col(temp_col).eqNullSafe(F.col("text"))
        updated = updated.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(temp_col)),
        )
    return updated.withColumn("text", F.col(temp_col)).drop(temp_col)
