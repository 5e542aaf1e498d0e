"""Parsing and validation for capture file lines.

Lines are comma-delimited with no quoting. Simple lines, the vast majority, go through Spark's
CSV parser. The rest are validated field by field, because that parser accepts ``1.5d`` as a number and
treats some characters specially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.vectors import first_invalid_index, literal_array
from outskirts.schema import FEATURES, FIELD_TYPES, FIELDS, ddl

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Valid values for each field type. Integers must also fit into 32 bits.
FIELD_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "double": rf"\A(?:{NUMBER_PATTERN}|NaN|[+-]?Infinity)\z",
    "string": "(?s).",
}

_SIMPLE_FIELD_PATTERNS = [
    r"[\w.-]*+" if dtype == "string" else "[0-9.]*+" for dtype in FIELD_TYPES.values()
]
_SIMPLE_LINE_PATTERN = rf"\A{','.join(_SIMPLE_FIELD_PATTERNS)}\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into 42 typed columns. Empty, missing and malformed fields become null."""
    field_exprs = []
    for index, (name, dtype) in enumerate(FIELD_TYPES.items()):
        raw_value = f"get(pieces, {index})"
        field_exprs.append(
            f"if({raw_value} RLIKE r'{FIELD_PATTERNS[dtype]}', try_cast({raw_value} AS {dtype}), NULL) AS `{name}`"
        )
    strict_parsed = F.expr(
        f"transform(array(split(raw_line, ',')), pieces -> struct({', '.join(field_exprs)}))"
    )
    csv_parsed = F.array(F.from_csv("raw_line", ddl(FIELDS)))
    # The generator blocks predicate pushdown, so filters do not re-parse the line for each field they test.
    return lines.select(
        "*",
        F.inline(
            F.when(F.col("raw_line").rlike(_SIMPLE_LINE_PATTERN), csv_parsed).otherwise(
                strict_parsed
            )
        ),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields, their count ``n_fields``, and the ``reason`` and ``column_name`` for rejected lines.

    A line is rejected if it is ``blank``, has the wrong ``field_count``, or its first invalid
    feature is ``missing``, a ``bad_number`` or ``not_finite``.
    """
    line = F.col("raw_line")
    n_fields = F.col("n_fields")
    invalid_index = F.col("faulty")
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    raw_value = F.get(F.split(line, ","), invalid_index)
    is_double = (
        F.get(literal_array(FIELD_TYPES.values(), "string"), invalid_index) == "double"
    )
    reason = (
        F.when(is_blank(line), "blank")
        .when(n_fields != len(FIELDS), "field_count")
        .when(invalid_index.isNull(), None)
        .when(raw_value == "", "missing")
        .when(is_double & raw_value.rlike(FIELD_PATTERNS["double"]), "not_finite")
        .otherwise("bad_number")
    )
    column_name = F.when(
        n_fields == len(FIELDS), F.get(literal_array(FEATURES, "string"), invalid_index)
    )
    parsed = parse_fields(lines)
    checked = parsed.withColumns(
        {"n_fields": n_commas + 1, "faulty": first_invalid_index(parsed, FEATURES)}
    )
    return checked.withColumns({"reason": reason, "column_name": column_name}).drop(
        "faulty"
    )
