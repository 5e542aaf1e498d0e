"""Tests that each corpus job with a reference SQL query returns the same result as that query."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outskirts.llm import jobs
from tests.llm import corpora

JOBS_WITH_SQL = [
    name.removesuffix("_SQL").lower()
    for name in vars(jobs)
    if name.endswith("_SQL") and name[0] != "_"
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write the sample documents plus edge cases, near-duplicates and null-source pages that share a footer."""
    footer = corpora.random_text(0, 40)
    pages = [
        f"{corpora.random_text(page, 10 * page)}\n\nPage {page}: {footer}"
        for page in range(1, 9)
    ]
    pages += [
        f"{corpora.random_text(20, 90)}\n{corpora.random_text(page, 2)}\nPage 1: {footer}"
        for page in range(21, 29)
    ]
    pages += [corpora.random_text(page, 6) for page in range(100, 2100)]
    extra_rows = [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate([*corpora.EDGE_CASE_TEXTS, *pages])
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(corpora.read_sample_rows() + extra_rows),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(jobs, f"{job.upper()}_SQL")).to_arrow_table()
    actual = getattr(jobs, job)(spark, corpus_dir)
    assert actual.columns == expected.column_names
    assert (
        actual.toArrow().sort_by("doc_id").to_pylist()
        == expected.sort_by("doc_id").to_pylist()
    )
