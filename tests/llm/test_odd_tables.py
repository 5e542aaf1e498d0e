"""Tests that every operator handles nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest

from outskirts.llm import licenses, mixing, secret_scan, storage
from outskirts.llm.fingerprints import SyncmerSampler
from outskirts.llm.jaccard_join import JaccardJoin
from outskirts.llm.jobs import MIXER
from outskirts.llm.quality_classifier import fit_quality_classifier
from outskirts.llm.quality_rules import QualityRules
from outskirts.llm.substring_dedup import SubstringDedup
from outskirts.llm.tokenization import PieceTokenizer
from tests.llm import corpora

NATIVE_OPERATORS = {
    "licenses": licenses.scan_licenses,
    "fingerprints": SyncmerSampler().fingerprint,
    "mixing": MIXER.plan,
    "secrets": secret_scan.find_secrets,
    "redaction": secret_scan.redact_secrets,
}
OPERATORS = NATIVE_OPERATORS | {
    "substrings": SubstringDedup().remove_repeats,
    "classifier": lambda documents: fit_quality_classifier(documents).score(documents),
    "rules": QualityRules().judge,
    "join": JaccardJoin().classes,
    "tokens": lambda documents: PieceTokenizer(documents.sparkSession).encode(
        documents
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_edge_case_row(spark, name):
    result = OPERATORS[name](corpora.edge_case_documents(spark))
    rows = result.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in corpora.edge_case_rows()
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if "text" in result.columns:
        assert all(
            row[column] == "mine"
            for row in rows
            for column in corpora.INTERNAL_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_empty_result(spark, tmp_path, name):
    corpora.documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        OPERATORS[name](storage.read_table(spark, str(tmp_path), "documents")).collect()
        == []
    )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_use_no_python_udfs(spark, monkeypatch, name):
    step_dfs = []
    original_materialize = storage.materialize

    def materialize_spy(df, purpose):
        step_dfs.append(df)
        return original_materialize(df, purpose)

    for module in (mixing, storage):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    step_dfs.append(
        NATIVE_OPERATORS[name](
            storage.read_table(spark, corpora.sample_data_dir(), "documents")
        )
    )
    for step_df in step_dfs:
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )
