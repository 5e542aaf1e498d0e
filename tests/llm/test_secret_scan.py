"""Tests that the trigram-indexed secret scan matches a full regex scan. All credentials here are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import jobs, trigram_index
from outskirts.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)
from outskirts.runtime import materialize
from tests.llm import brute_force, corpora

# Fake test values, like everything else that looks like a credential in this file.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmadeup\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_api_key": "AIza" + "x" * 35,
    "web_token": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "://user:madeup@",
}
TEXTS = [
    *corpora.EDGE_CASE_TEXTS,
    f'😀é İ token = "{HEX}" and\n"API_KEY":\'{ACCESS}\' ApiKey=abcdef',
    "password=short passwd: longer secret\t= tabbed1 token=token: abcdefg to\u212aen=kelvin1",
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()} x{HEX}x {ACCESS[:19]} AKIA{ACCESS}a{ACCESS}",
    "a secret without a value, and tok oke ken apart",
    f"{HEX} " * 3000,
]


def trigrams(text):
    return {text.lower()[i : i + 3] for i in range(len(text.lower()))}


def secret_spans(row):
    return [tuple(secret.values()) for secret in row["secrets"]]


def test_regex_to_query_extracts_required_trigrams():
    assert trigram_index.regex_to_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert trigram_index.regex_to_query("ab?cd").trigrams() == {"abc", "bcd", "acd"}
    assert trigram_index.regex_to_query("x{5,}").trigrams() == {"xxx"}
    for pattern in ("[0-9a-f]{24,}", "abc|d", "(abc)*", "a.b.c", "[^a]bc", "ééé"):
        assert trigram_index.regex_to_query(pattern) == trigram_index.MATCH_ALL
    query = trigram_index.regex_to_query(r"(hello|world)\s+(?:again)+")
    matches = [
        query.holds(trigrams(text).__contains__)
        for text in ("again World", "hello", "hell worl again")
    ]
    assert matches == [True, False, False]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        "a(bc|de?f)+g[hi]j{2,4}k?l",
        "(?:ab){2}c(d|)e[^f]ghi",
        "(?i)xy[z-]w(é|uv)st",
    ],
)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    alphabet = st.characters(max_codepoint=0xE9)
    text = data.draw(
        st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True, alphabet=alphabet)
    )
    assert trigram_index.regex_to_query(pattern).holds(trigrams(text).__contains__)


def test_base_rule_spans_match_full_scan(spark):
    actual = corpora.collect_by_id(
        find_secrets(corpora.make_documents_from_texts(spark, TEXTS), BASE_RULES)
    )
    assert [secret_spans(actual[doc_id]) for doc_id in range(len(TEXTS))] == list(
        map(brute_force.base_secrets, TEXTS)
    )


def test_rule_without_trigrams_falls_back_to_full_scan(spark):
    actual = corpora.collect_by_id(
        find_secrets(
            corpora.make_documents_from_texts(spark, [HEX, "none"]), BASE_RULES[2:]
        )
    )
    assert (secret_spans(actual[0]), secret_spans(actual[1])) == ([("hex", 0, 32)], [])


def test_prebuilt_index_prunes_candidates_and_finds_every_format(spark):
    documents = corpora.make_documents_from_texts(
        spark,
        [
            *(f"see {secret} here" for secret in SAMPLE_SECRETS.values()),
            "harmless prose",
        ],
    )
    index = materialize(trigram_index.build_postings(documents), "index")
    queries = {
        rule.kind: trigram_index.regex_to_query(rule.pattern) for rule in FORMAT_RULES
    }
    candidates_df = trigram_index.candidates(index, queries).select(
        "key.doc_id", "names"
    )
    assert dict(candidates_df.collect()) == {
        doc_id: [kind] for doc_id, kind in enumerate(SAMPLE_SECRETS)
    }

    actual = corpora.collect_by_id(find_secrets(documents, index=index))
    for doc_id, (kind, secret) in enumerate(SAMPLE_SECRETS.items()):
        assert secret_spans(actual[doc_id]) == [(kind, 4, 4 + len(secret))]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"😀 token={HEX}, é\n{ACCESS}", f"{HEX} end", None, "clean"]
    actual = corpora.collect_by_id(
        redact_secrets(corpora.make_documents_from_texts(spark, texts), marker="#")
    )
    assert [(actual[n]["text"], actual[n]["n_chars"]) for n in range(4)] == [
        ("😀 #, é\n#", 8),
        ("# end", 5),
        (None, 0),
        ("clean", 5),
    ]


def test_job_counts_and_hashes_secret_spans(spark):
    actual = corpora.collect_by_id(jobs.scan_secrets(spark, corpora.sample_data_dir()))
    for document in corpora.read_sample_rows():
        row, secrets = actual[document["doc_id"]], brute_force.base_secrets(
            document["text"]
        )
        assert row["base_sha256"] == brute_force.sha256(
            ",".join(":".join(map(str, secret)) for secret in secrets)
        )
        assert all(
            row[f"n_{rule.kind}"] == sum(kind == rule.kind for kind, *_ in secrets)
            for rule in BASE_RULES
        )
    assert any(row["spans"] for row in actual.values())
