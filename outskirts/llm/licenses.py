"""Recognize licences sentence by sentence, in column expressions alone.

The method is that of German, Manabe and Inoue (2010). A text's legal sentences are normalised and mapped
to identifiers. Ordered rules then match sequences of identifiers, and each uses up what it matches, so
that the three-clause BSD licence is not also reported as the two-clause one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import columns
from outskirts.llm.license_catalog import (
    CATEGORIES,
    LEGAL_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"
# A sentence ends at its mark, unless that closes "v." or "ver.", or at a line without letters and digits.
# Other line breaks are taken for wrapping.
SENTENCE_END_PATTERN = r"[.!?](?<!\b[Vv]\.)(?<!\b[Vv]er\.)\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: str = LEGAL_KEYWORD_PATTERN,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category``. No rows are shuffled.

    ``license_sentences`` holds the identifiers in the order of the text, with ``unknown`` for a legal
    sentence that the catalogue lacks. ``licenses`` holds the names of the rules that matched, in their
    order. The category is the strictest among them. A text that names no licence, a null or empty one
    included, has no licences and a null category.
    """
    text = columns.text_or_empty()
    legal = F.filter(
        F.split(text, SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(legal_words),
    )
    identified = F.transform(
        F.transform(legal, _normalise),
        lambda sentence: _extract_identifiers(sentence, sentences),
    )
    identifiers = F.when(text.rlike(legal_words), F.flatten(identified)).otherwise(
        F.array()
    )

    def describe(found: Column, matched: Column) -> Column:
        return F.struct(
            found.alias("license_sentences"),
            F.array_distinct(matched["name"]).alias("licenses"),
            F.get(F.lit(list(CATEGORIES)), F.array_max(matched["strictness"])).alias(
                "license_category"
            ),
        )

    scan = columns.let(
        identifiers,
        lambda found: columns.let(
            _match_rules(found, rules), lambda hit: describe(found, hit)
        ),
    )
    return columns.with_struct_fields(documents, scan)


def _normalise(sentence: Column) -> Column:
    """Keep lower-case words and version numbers, one space apart, with one spelling of "license"."""
    plain = F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    spaced = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}.]+", " "))
    return F.replace(spaced, F.lit("licenc"), F.lit("licens"))


def _extract_identifiers(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the identifiers that a normalised sentence holds, from left to right."""
    places = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})(?![\w.])")).alias("at"),
            F.lit(name).alias("name"),
        )
        for name, pattern in sentences.items()
    ]
    found = F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
        "name"
    ]
    return columns.let(
        found,
        lambda names: F.when(F.size(names) > 0, names).otherwise(F.lit([UNKNOWN])),
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in turn, and return ``name`` and ``strictness`` of those that used something up."""
    listed = F.array(
        *(
            F.struct(
                F.lit(rule.name).alias("name"),
                F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(rule.pattern()).alias("pattern"),
            )
            for rule in rules
        )
    )

    def apply(state: Column, rule: Column) -> Column:
        rest = F.regexp_replace(state["rest"], rule["pattern"], F.lit("<>"))
        used = F.struct(
            rest.alias("rest"),
            F.concat(state["matched"], F.array(rule)).alias("matched"),
        )
        return F.when(F.regexp_like(state["rest"], rule["pattern"]), used).otherwise(
            state
        )

    none = F.slice(listed, 1, 0)
    sequence = F.concat(F.lit("<"), F.concat_ws("><", identifiers), F.lit(">"))
    matched = F.aggregate(
        listed, F.struct(sequence.alias("rest"), none.alias("matched")), apply
    )["matched"]
    return F.when(
        F.exists(identifiers, lambda name: name != UNKNOWN), matched
    ).otherwise(none)
