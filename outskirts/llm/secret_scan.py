"""Find and redact credentials with a trigram index, using only DataFrame operations.

Each rule's regex is converted to a Boolean trigram query. The regex itself runs only on the documents that
satisfy the query, or on all documents if it has no required trigram.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import columns, trigram_index
from outskirts.llm.storage import materialize_for_hash_join

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Reports the leftmost non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule(
        "github_token", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of every match, in zero-based code points.

    Matches are sorted by start, then by rule order; spans of different kinds may overlap. Null or empty text
    has no matches. ``index`` accepts precomputed ``trigram_index.build_postings`` output for these documents.
    """
    return _scan_documents(
        documents, rules, index, lambda secrets: {"secrets": secrets}
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each merged span of secrets with ``marker`` and update ``n_chars``. Other rows are unchanged."""
    spans_col = columns.temp_column_name()
    scanned_df = _scan_documents(
        documents,
        rules,
        None,
        lambda secrets: {spans_col: columns.let(secrets, columns.merge_spans)},
    )
    redacted = columns.replace_spans(F.split("text", ""), F.col(spans_col), marker)
    text = F.when(F.size(spans_col) > 0, redacted).otherwise(F.col("text"))
    return columns.with_text(scanned_df, text).drop(spans_col)


def _scan_documents(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    queries = {rule.kind: trigram_index.regex_to_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("a scan needs rules, each of a kind of its own")
    index_queries = {
        kind: query
        for kind, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }
    candidates_df = trigram_index.candidates(
        trigram_index.build_postings(documents) if index is None else index,
        index_queries,
    )

    def verify(candidate: Column) -> Mapping[str, Column]:
        spans_by_rule = [
            F.when(
                F.array_contains(candidate["names"], rule.kind)
                | (rule.kind not in index_queries),
                _find_match_spans(rule, i),
            )
            for i, rule in enumerate(rules)
        ]
        spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
        kinds = F.lit(list(queries))
        return build_columns(
            F.transform(
                spans, lambda s: F.struct(kinds[s["rule"]], s["start"], s["end"])
            ).cast(SECRETS_SCHEMA)
        )

    return columns.join_lookup(
        documents,
        columns.document_key(),
        materialize_for_hash_join(candidates_df, "suspects"),
        verify,
    )


def _find_match_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return ``start``, ``rule`` and ``end`` for each match of a rule, or null if the pattern does not match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """
    text = F.col("text")

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(lengths: Column) -> Column:
        match_lengths = lengths[0]
        gap_lengths = lengths[1]
        group_lengths = lengths[2]
        ends = columns.prefix_sums(
            F.transform(match_lengths, lambda length, i: gap_lengths[i] + length)
        )
        spans = F.transform(
            ends,
            lambda end, i: F.struct(
                (end - match_lengths[i]).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
            ),
        )
        return F.filter(spans, lambda _, i: group_lengths[i] >= rule.min_length)

    substrings = (
        columns.extract_matches(text, rule.pattern),
        F.split(text, rule.pattern),
        columns.extract_matches(text, rule.pattern, rule.group),
    )
    return F.when(
        text.rlike(rule.pattern),
        columns.let(F.array(*map(get_lengths, substrings)), build_spans),
    )
