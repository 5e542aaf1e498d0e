"""Formatting and parsing for run reports.

A report is named ``results<yyyyMMddHHmm>_<title with _ for spaces>.txt`` and has three lines: the
title, ``Score=<number>`` and ``Duration=<seconds>``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.lines import NUMBER_PATTERN

TIMESTAMP_FORMAT = "%Y%m%d%H%M"

_FILENAME_PATTERN = r"(?s)\Aresults(?!0000)([0-9]{12})_.*\.txt\z"
_TITLE_PATTERN = r"(?s)\A(.*?) \(([0-9]{1,9})\)(.*)\z"


def format_report_filename(title: str, timestamp: datetime) -> str:
    """Return the file name of a report."""
    return f"results{timestamp:{TIMESTAMP_FORMAT}}_{title.replace(' ', '_')}.txt"


def format_report(title: str, score: float, seconds: float) -> str:
    """Return the content of a report. The numbers round-trip without loss of precision."""
    return f"{title}\nScore={float(score)!r}\nDuration={float(seconds)!r}\n"


def parse_report_timestamp(file_path: Column) -> Column:
    """Parse the timestamp from a report's file name; null for non-matching names and invalid timestamps."""
    raw_timestamp = F.regexp_extract(
        F.substring_index(file_path, "/", -1), _FILENAME_PATTERN, 1
    )
    return F.regexp_replace(
        raw_timestamp, "(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5"
    ).try_cast("timestamp_ntz")


def split_report_lines(content: Column) -> Column:
    """Split a file's content into its first three lines and the remainder."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n", 4)


def has_three_lines(lines: Column) -> Column:
    """Return whether :func:`split_report_lines` found at least three lines. A trailing newline adds no line."""
    return F.coalesce(
        F.get(lines, 3).isNotNull() | (F.get(lines, 2) != ""), F.lit(False)
    )


def extract_k(title: Column) -> Column:
    """Return the first parenthesized number in a title, or null."""
    return F.regexp_extract(title, _TITLE_PATTERN, 2).try_cast("int")


def extract_technique(title: Column) -> Column:
    """Return a title without its first parenthesized number."""
    return F.regexp_replace(title, _TITLE_PATTERN, "$1$3")


def parse_line_value(line: Column, name: str) -> Column:
    """Parse the number from a line that is exactly ``<name>=<number>``, else null. It may overflow to infinity."""
    return F.regexp_extract(line, rf"\A{name}=({NUMBER_PATTERN})\z", 1).try_cast(
        "double"
    )
