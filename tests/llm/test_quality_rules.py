"""Tests that quality signals match their definitions and that only per-host boilerplate lines are removed."""

import pytest

from outskirts.llm import jobs
from outskirts.llm.quality_rules import QualityRules
from tests.llm import brute_force, corpora


def assert_signals_match(actual, texts):
    for doc_id, text in texts.items():
        expected = brute_force.quality_signals(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id]["kept"] and expected["base_failed"])


def test_signals_match_reference_on_edge_cases(spark):
    repeated_text = " ".join(corpora.words(1, 15) * 2)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b \na b",
        "a a a a",
        "a b c | a b c <#*$%&>",
        corpora.random_text(2, 49),
        corpora.random_text(3, 50),
        f"{repeated_text} {corpora.random_text(4, 30)}",
        f"{repeated_text} {corpora.random_text(5, 29)}",
    ]
    actual = corpora.collect_by_id(
        QualityRules().judge(corpora.make_documents_from_texts(spark, texts))
    )
    assert_signals_match(actual, dict(enumerate(texts)))
    assert [actual[doc_id]["kept"] for doc_id in range(len(texts))][-4:] == [
        False,
        True,
        True,
        False,
    ]


@pytest.fixture(scope="module")
def site(spark):
    boilerplate = corpora.random_text(0, 60)
    rows = [
        (
            n,
            f"Page {n} of 9 | HOME\n{corpora.random_text(n, 60)}\n---\n{boilerplate}",
            None,
        )
        for n in range(1, 6)
    ]
    rows += [
        (
            6,
            f"page 7 of 8, home.\n{corpora.random_text(6, 80)}\n---\n{boilerplate.upper()}\n",
            None,
        )
    ]
    rows += [
        (10 + n, f"{boilerplate}\n{corpora.random_text(10 + n, 5)}", "at the limit")
        for n in range(5)
    ]
    rows += [(20 + n, boilerplate, "copies") for n in range(20)]
    return corpora.documents(spark, rows)


def test_normalized_lines_are_counted_per_host_once_per_distinct_text(site):
    actual = corpora.collect_by_id(QualityRules().judge(site))
    assert {
        doc_id: row["removed_lines"]
        for doc_id, row in actual.items()
        if row["removed_lines"]
    } == {doc_id: [0, 3] for doc_id in range(1, 7)}
    assert sorted(doc_id for doc_id, row in actual.items() if not row["kept"]) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert actual[6]["n_removed_words"] == 65


def test_lines_are_removed_only_above_max_line_share(site):
    assert (
        QualityRules(max_line_share=1.0)
        .judge(site)
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_removes_rare_footer_from_large_host(spark):
    texts = [
        corpora.random_text(n, 60) + ("" if n % 200 else "\nAll rights reserved.")
        for n in range(6000)
    ]
    actual = corpora.collect_by_id(
        QualityRules().judge(corpora.make_documents_from_texts(spark, texts))
    )
    assert [actual[n]["removed_lines"] for n in range(6000)] == [
        [] if n % 200 else [1] for n in range(6000)
    ]
    assert all(row["kept"] for row in actual.values())


def test_keeps_one_near_duplicate_per_host_and_strips_footer(spark):
    body = "\n".join(corpora.random_text(seed, 40) for seed in range(100, 104))
    texts = {
        n: (
            f"{body}\n{corpora.random_text(n, 3)}"
            if n < 20
            else corpora.random_text(n, 60)
        )
        for n in range(30)
    }
    rows = [
        (n, f"{text}\nAll rights reserved.", "web" if n % 2 else None)
        for n, text in texts.items()
    ]
    actual = corpora.collect_by_id(QualityRules().clean(corpora.documents(spark, rows)))
    assert {n: row["text"] for n, row in actual.items()} == {
        n: texts[n] for n in (0, 1, *range(20, 30))
    }


def test_clean_strips_boilerplate_and_drops_boilerplate_heavy_documents(site):
    before = corpora.collect_by_id(site)
    after = corpora.collect_by_id(QualityRules().clean(site))
    text = f"{corpora.random_text(6, 80)}\n---\n"
    assert after.pop(6) == before[6] | {"text": text, "n_chars": len(text)}
    assert after == {doc_id: row for doc_id, row in before.items() if doc_id >= 10}


def test_job_computes_signals_and_keeps_high_quality_documents(spark):
    actual = corpora.collect_by_id(
        jobs.apply_quality_rules(spark, corpora.sample_data_dir())
    )
    assert_signals_match(
        actual, {row["doc_id"]: row["text"] for row in corpora.read_sample_rows()}
    )
    high_quality_rows = [
        actual[label["doc_id"]]
        for label in corpora.read_sample_rows("labels")
        if label["quality"]
    ]
    assert all(row["kept"] for row in high_quality_rows if not row["base_failed"])
