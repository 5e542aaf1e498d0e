"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.runtime import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two\twords \n",
    "no\u00a0break\u2003em\x1cseparator\x85next",
    "\ufeff😀 é e\u0301 İ ß 漢字 \x00 ▁ ▁▁mark",
    "x" * 3000,
    "again " * 300,
]
# Intermediate and output column names used by the operators.
INTERNAL_COLUMN_NAMES = "key place digest node anchor host shard spans names weight seats count votes a.b".split()
OUTPUT_COLUMN_NAMES = "kept size taken secrets licenses fingerprint n_words removed_spans class_id TOKEN_IDS".split()


def sample_data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def read_sample_rows(table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_data_dir()}/{table}.parquet").to_pylist()


def words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (doc_id, text, None, (source or ["web"])[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, records, SCHEMA).repartition(3)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long texts, null and extreme IDs, duplicates, and one ID with two texts."""
    return [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[
            (50, random_text(1, 80), "web"),
            (None, random_text(2, 80), ""),
            (None, None, None),
        ]
        * 2,
        (50, random_text(3, 80), "web"),
        ((1 << 63) - 1, random_text(4, 200_000), "books"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, edge_case_rows()).withColumns(
        {name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
