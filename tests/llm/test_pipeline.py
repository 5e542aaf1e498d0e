"""Tests that each pipeline stage's output feeds the next, for both typical and edge-case inputs."""

from collections import Counter

import corpus_pipeline
from outskirts.llm.tokenization import PieceTokenizer
from outskirts.runtime import materialize
from tests.llm import corpora


def test_pipeline_end_to_end(spark, tmp_path):
    bodies = {doc_id: corpora.random_text(doc_id, 120) for doc_id in range(16)}
    rows = [(n, f"Accept our cookies\n{bodies[n]}", "a") for n in range(8)]
    rows += [(n, bodies[n], "b") for n in range(8, 16)]
    rows += [
        (20, "too short", "a"),
        (21, "buy now " * 60, "a"),
        (22, bodies[8], "a"),
        (23, bodies[0] + " more", "b"),
    ]
    # The password is fake.
    rows += [(24, f"{corpora.random_text(24, 119)} password=madeup1", "a")]
    corpora.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = (
        PieceTokenizer(spark)
        .decode(corpus_pipeline.run(spark, str(tmp_path)))
        .collect()
    )
    expected = bodies | {24: f"{corpora.random_text(24, 119)} [REDACTED]"}
    assert all(
        row.decoded_text == expected[row.doc_id]
        and row.n_chars == len(row.decoded_text)
        for row in result
    )
    copy_counts = Counter(row.doc_id for row in result)
    assert [copy_counts[doc_id] for doc_id in (*range(8), 24)] == [2] * 9
    assert sum(copy_counts[doc_id] for doc_id in range(8, 16)) in (7, 8)


def run_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        yield docs


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark):
    documents = corpora.edge_case_documents(spark)
    results = list(run_stages(spark, documents))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    assert [result.count() for result in results[:3]] == [6, 4, 4]
    assert {row.lossless for row in results[-1].select("lossless").collect()} == {True}


def test_stages_handle_empty_table(spark):
    assert [
        result.count() for result in run_stages(spark, corpora.documents(spark, []))
    ] == [0] * 5


def test_downstream_stages_handle_unfiltered_input(spark):
    documents = corpora.edge_case_documents(spark)
    assert (
        corpus_pipeline.drop_near_duplicates(spark, documents, "unused").count() == 11
    )
    assert (
        corpus_pipeline.mix_sources(spark, documents, "unused")
        .filter("text is null or text = ''")
        .isEmpty()
    )
