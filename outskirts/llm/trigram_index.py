"""A trigram inverted index, with Boolean queries that prefilter candidate documents for a regex.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of the
lowercased UTF-8 text, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import columns

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR query over ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, has_trigram: Callable[[str], Column | bool]) -> Column | bool:
        """Evaluate the query, using ``has_trigram`` to test whether each trigram is present."""
        values = (
            has_trigram(term) if isinstance(term, str) else term.holds(has_trigram)
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_, values, self.needs_all
        )


MATCH_ALL = TrigramQuery(True, ())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every matching text, or ``MATCH_ALL`` if no trigram is required.

    The pattern must only use regex syntax common to Java and Python.
    """
    return _sequence_query(syntax.parse(pattern))


def build_postings(documents: DataFrame) -> DataFrame:
    """Build the inverted index, with one (``trigram``, ``key``) row per distinct trigram in each document.

    The index can be persisted for repeated scans. If it is queried directly, Spark pushes the filter in
    ``candidates`` down to the texts, so only the requested posting lists are built.
    """
    lowercased = documents.select(
        columns.document_key().alias("key"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    with_offsets = lowercased.withColumn(
        "at", F.explode(columns.index_range(F.length("bytes") - 2))
    )
    return with_offsets.select(
        F.substring("bytes", F.col("at") + 1, 3).alias("trigram"), "key"
    ).distinct()


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return ``key`` and the matching query ``names`` for each document that matches at least one query.

    Posting lists are intersected by grouping on the document key, so a trigram that occurs in every text
    does not cause skew. Queries must not be ``MATCH_ALL``.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigram = F.col("trigram").cast("string")
    document_trigrams = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set(trigram).alias("trigrams"))
    )
    has_trigram = partial(F.array_contains, "trigrams")
    query_matches = [
        F.when(query.holds(has_trigram), name) for name, query in queries.items()
    ]
    names = F.array_compact(F.array(*query_matches).cast("array<string>"))
    return document_trigrams.select("key", names.alias("names")).filter(
        F.size("names") > 0
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _literals_query(literals: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of nodes into at most ``MAX_EXPANSIONS`` literals each, and require one literal per run."""
    terms, run_literals = [], {""}
    for node in nodes:
        node_literals = _expand_node(node)
        if extended_literals := _concatenate(run_literals, node_literals):
            run_literals = extended_literals
        else:
            terms += [
                _literals_query(run_literals),
                MATCH_ALL if node_literals else _inner_query(node),
            ]
            run_literals = node_literals or {""}
    return _all_of([*terms, _literals_query(run_literals)])


def _inner_query(node: tuple) -> TrigramQuery:
    match node:
        case (syntax.SUBPATTERN, (*_, subpattern)):
            return _sequence_query(subpattern)
        case (syntax.BRANCH, (_, branches)):
            return _any_of(map(_sequence_query, branches))
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, _, subpattern),
        ) if min_repeats:
            return _sequence_query(list(subpattern) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return the lowercased strings a node matches, or None unless it expands to a small ASCII set."""
    match node:
        case (syntax.LITERAL, code_point) if code_point < 128:
            return {chr(code_point).lower()}
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.SUBPATTERN, (*_, subpattern)):
            return _expand_alternatives([subpattern])
        case (syntax.BRANCH, (_, branches)):
            return _expand_alternatives(branches)
        case (syntax.IN, members):
            return _expand_alternatives([member] for member in members)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern)):
            return _expand_alternatives([[], subpattern])
    return None


def _expand_alternatives(branches: Iterable[Iterable[tuple]]) -> set[str] | None:
    expansions = [
        reduce(_concatenate, map(_expand_node, branch), {""}) for branch in branches
    ]
    return (
        set().union(*expansions)
        if all(expansions) and sum(map(len, expansions)) <= MAX_EXPANSIONS
        else None
    )


def _concatenate(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None
