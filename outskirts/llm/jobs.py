"""Predefined jobs that each apply one operator, with production settings, to a full table in a data directory.

Jobs expressible in plain SQL are followed by a DuckDB reference query for the tests. These assume unique ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm import columns, licenses, secret_scan, url_filter
from outskirts.llm.jaccard_join import JaccardJoin
from outskirts.llm.mixing import CorpusMixer
from outskirts.llm.quality_classifier import fit_quality_classifier
from outskirts.llm.quality_rules import QualityRules
from outskirts.llm.storage import read_table
from outskirts.llm.substring_dedup import SubstringDedup
from outskirts.llm.tokenization import PieceTokenizer
from outskirts.llm.url_filter import UrlRule

MIXER = CorpusMixer(weights=(3, 1, 2), budget=1.5, max_epochs=2)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Keywords that flag a host as gambling, adult, pharmacy or advertising spam.
UNWANTED_HOST_WORDS = "ads adult bet bets betting casino escort pharmacy pills poker porn slots spam viagra xxx".split()

_TEXTS_SQL = f"""
texts AS (
    SELECT doc_id, source, text, regexp_extract_all(text, '{columns.WORD_PATTERN}') AS words
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
),
tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
)"""


def _windows_sql(width: int) -> str:
    """Return SQL that adds the ``width``-word ``phrase`` starting at each token, or null if too few words remain."""
    window_spec = f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    phrase_expr = f"CASE WHEN place + {width} <= n_words THEN string_agg(word, ' ') OVER ({window_spec}) END"
    return f"SELECT *, {phrase_expr} AS phrase FROM tokens"


def _near_duplicates_sql(table: str) -> str:
    """Return CTEs for the similar pairs in ``table`` (``links``) and each row's reachable lower ids (``reached``)."""
    return f"""
shingles AS (
    SELECT doc_id, phrase FROM ({_windows_sql(5)} SEMI JOIN {table} USING (doc_id)) WHERE phrase IS NOT NULL
    UNION SELECT doc_id, coalesce(array_to_string(words, ' '), '') FROM {table} WHERE len(words) < 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM {table}
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their strictest category, and the matched sentence identifiers."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus mix with a 150% word budget, source weights cycling 3, 1, 2, and at most two epochs per source."""
    return MIXER.plan(_read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the language models.

    The models are trained on the input table. A URL is a negative example if a rule blocks it or its host
    contains a blocklisted word, and a positive example otherwise.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    has_unwanted_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(UNWANTED_HOST_WORDS)
    )
    is_accepted = ~(F.col("verdict").eqNullSafe("block") | has_unwanted_word)
    model = url_filter.fit_url_model(
        url_filter.match_rules(pages, URL_RULES).withColumn("accepted", is_accepted)
    )
    classified = url_filter.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "probability"
    )


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences, and return the removed spans and a digest of the remaining words."""
    deduplicated = SubstringDedup(window=20).remove_repeats(
        _read_documents(spark, data_dir)
    )
    normalised_text = F.trim(
        F.regexp_replace(
            "kept_text", rf"{columns.WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


REMOVE_REPEATED_SUBSTRINGS_SQL = f"""
WITH {_TEXTS_SQL},
judged AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM ({_windows_sql(20)})
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
),
spans AS (
    SELECT doc_id, count(*) AS n, struct_pack("start" := min(place)::INT, "end" := max(place)::INT + 1) AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM marked WHERE removed)
    GROUP BY doc_id, run
),
cuts AS (SELECT doc_id, sum(n) AS n_removed, list(span ORDER BY span) AS spans FROM spans GROUP BY doc_id),
rest AS (SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept FROM marked WHERE NOT removed GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN cuts USING (doc_id) LEFT JOIN rest USING (doc_id)
"""


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' weak labels, and score every document with it."""
    documents = _read_documents(spark, data_dir)
    return (
        fit_quality_classifier(documents)
        .score(documents)
        .select("doc_id", "quality_score", "kept")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals, detect per-source boilerplate lines, and flag the documents to keep."""
    return QualityRules().judge(_read_documents(spark, data_dir))


APPLY_QUALITY_RULES_SQL = rf"""
WITH RECURSIVE {_TEXTS_SQL},
judged AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM ({_windows_sql(3)})
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered FROM judged
),
by_word AS (SELECT doc_id, sum(length(word)) AS chars, count_if(covered) AS repeats FROM marked GROUP BY doc_id),
lines AS (
    SELECT doc_id, source, md5(text) AS digest, line, line_no::INT - 1 AS line_no,
        len(regexp_extract_all(line, '{columns.WORD_PATTERN}')) AS n,
        regexp_replace(regexp_replace(lower(line), '[[:punct:][:space:]]', '', 'g'), '\d', '0', 'g') AS normalised
    FROM texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
),
by_line AS (SELECT doc_id, count_if(n > 0) - count(DISTINCT line) FILTER (n > 0) AS doubled FROM lines GROUP BY doc_id),
signals AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, doubled::BIGINT AS n_dup_lines,
        coalesce(repeats, 0)::BIGINT AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN by_word USING (doc_id) JOIN by_line USING (doc_id)
),
frequent AS (
    SELECT * FROM (SELECT *, replace(normalised, 'ß', 'ss') AS folded FROM lines WHERE normalised != '')
    QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, folded) > 5
),
depleted AS (
    SELECT texts.* FROM texts JOIN signals USING (doc_id)
    JOIN (SELECT doc_id, sum(n) AS cut_words FROM frequent GROUP BY doc_id) USING (doc_id)
    WHERE NOT base_failed AND 2 * cut_words > n_words
),
{_near_duplicates_sql("depleted")},
classes AS (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id),
firsts AS (
    SELECT min(doc_id) AS doc_id FROM depleted JOIN classes USING (doc_id)
    GROUP BY source, class_id HAVING count(DISTINCT text) > 1
),
regrouped AS (
    SELECT *, count(DISTINCT coalesce(class_id::VARCHAR, digest)) OVER (PARTITION BY source, folded) AS line_groups
    FROM frequent LEFT JOIN classes USING (doc_id)
),
cuts AS (
    SELECT doc_id, list(line_no ORDER BY line_no) AS cut_lines, sum(n) AS cut_words
    FROM regrouped WHERE line_groups > 5 OR doc_id NOT IN (SELECT doc_id FROM firsts)
    GROUP BY doc_id
)
SELECT signals.*, NOT base_failed AND 2 * coalesce(cut_words, 0) <= n_words AS kept,
    coalesce(cut_lines, []) AS removed_lines, coalesce(cut_words, 0)::BIGINT AS n_removed_words
FROM signals LEFT JOIN cuts USING (doc_id)
"""


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using 5-word shingles and a 0.8 threshold."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


JOIN_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_TEXTS_SQL},
{_near_duplicates_sql("texts")}
SELECT doc_id, class_id, min(doc_id) OVER (PARTITION BY text) AS representative_id, n_links
FROM texts
JOIN (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with 10% merge dropout, and check that the round trip is lossless."""
    encoded = PieceTokenizer(spark).encode(_read_documents(spark, data_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")
