"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last preserve their
input columns, including extra ones. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.llm import secret_scan
from outskirts.llm.jaccard_join import JaccardJoin
from outskirts.llm.jobs import MIXER
from outskirts.llm.quality_rules import QualityRules
from outskirts.llm.storage import materialize, read_table
from outskirts.llm.tokenization import PieceTokenizer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop null, short, repetitive and boilerplate-heavy documents."""
    return QualityRules().clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates. Blank texts form one group."""
    return JaccardJoin().keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a marker. No rows are dropped; null texts and texts without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the target source weights. Texts without words are dropped."""
    return MIXER.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and ``lossless``. A null text has no tokens."""
    return PieceTokenizer(spark).encode(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
