"""Filter URLs by explicit rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's score
is the difference between its per-character log-likelihoods. A logistic curve fitted on held-out
examples converts the score to the probability that the URL is acceptable.

Both models are stored in one table of substring counts, which grows with the training data. The frequent
substrings (the *head*) are also broadcast. Other n-grams are scored with a join, which gives the same result.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches, columns
from outskirts.llm.storage import materialize_for_hash_join
from outskirts.runtime import collect_bounded, materialize, share

START, END = "\x02", "\x03"
# Smoothing backs off to a uniform distribution over this many characters, which covers unseen ones.
ALPHABET_SIZE = 256
# Bin width and range of the held-out score histogram used for calibration.
SCORE_STEP, MAX_SCORE = 0.001, 20.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a verdict is 'allow' or 'block'")


class MarkovModel:
    """Predicts a character from the longest known context, interpolated with shorter contexts.

    ``counts`` maps substrings to their training counts and must cover at least the queried n-grams.
    ``smoothing`` is the pseudocount that weights the estimate from the next shorter context.
    """

    def __init__(self, counts: Mapping[str, int], smoothing: float):
        self.counts = dict(counts)
        self.smoothing = smoothing

    def probability(self, ngram: str) -> float:
        """Return the probability of the last character, given the preceding characters."""
        probability = 1 / ALPHABET_SIZE
        for start in reversed(range(len(ngram))):
            context_count = self.counts.get(ngram[start:-1])
            if not context_count:
                break
            probability = (
                self.counts.get(ngram[start:], 0) + self.smoothing * probability
            ) / (context_count + self.smoothing)
        return probability


@dataclass(frozen=True)
class UrlModel:
    """Language models for accepted and rejected URLs, with logistic calibration of their log-likelihood ratio.

    ``counts`` holds ``n_accepted`` and ``n_rejected`` for every ``substring``. ``head`` is a broadcast of
    both models, restricted to the substrings that are frequent in either class.
    """

    counts: DataFrame
    head: Broadcast
    order: int
    smoothing: float
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``score``, the per-character log-likelihood ratio of the accepted model to the rejected model."""
        url = _normalize_url(F.col("url"))
        urls = self._score_by_head(pages.select(url.alias("key")).distinct())
        rare_ngrams = urls.select("url_no", F.explode("rare").alias("gram"))
        # Sum as decimals so the result does not depend on row order.
        ratio_sum = F.sum(F.col("ratio").cast("decimal(28, 18)")).cast("double")
        rare_sums = (
            rare_ngrams.join(self._ratios(rare_ngrams), "gram")
            .groupBy("url_no")
            .agg(ratio_sum.alias("rest"))
        )
        score = (F.col("head_sum") + F.zeroifnull("rest")) / (F.length("key") + 1)
        scores = materialize_for_hash_join(
            urls.join(rare_sums, "url_no", "left").select("key", score.alias("score")),
            "url-scores",
        )
        return columns.join_lookup(
            pages, url, scores, lambda lookup: {"score": lookup["score"]}
        )

    def _score_by_head(self, urls: DataFrame) -> DataFrame:
        """Add ``url_no``, ``head_sum`` (summed log ratios of frequent n-grams) and the ``rare`` n-grams per ``key``."""
        head, order = self.head, self.order

        def score_frequent_ngrams(keys: pa.Array) -> pa.Array:
            head_counts = head.value[0].counts
            cached_log_ratio = cache(lambda ngram: _log_ratio(head.value, ngram))
            head_sums, rare_ngrams = [], []
            for key in keys.to_pylist():
                ngrams = list(_grams(key, order))
                head_sums.append(
                    sum(
                        cached_log_ratio(ngram)
                        for ngram in ngrams
                        if ngram in head_counts
                    )
                )
                rare_ngrams.append(
                    [ngram for ngram in ngrams if ngram not in head_counts]
                )
            return batches.to_struct_array(
                head_sum=np.array(head_sums, float),
                rare=pa.array(rare_ngrams, pa.list_(pa.string())),
            )

        partial_scores = batches.text_udf(
            score_frequent_ngrams, "head_sum double, rare array<string>"
        )("key")
        with_ids = urls.select(
            "key",
            F.monotonically_increasing_id().alias("url_no"),
            partial_scores.alias("parts"),
        )
        return materialize(with_ids.select("key", "url_no", "parts.*"), "url-parts")

    def _ratios(self, rare_ngrams: DataFrame) -> DataFrame:
        """Return the log ``ratio`` of each distinct ``gram``. Broadcast substrings are hot keys and skip the join."""
        head, smoothing = self.head, self.smoothing

        def find_missing_substrings(ngrams: pa.Array) -> pa.Array:
            head_counts = head.value[0].counts
            substrings = [
                [
                    substring
                    for substring in _required_substrings(ngram)
                    if substring not in head_counts
                ]
                for ngram in ngrams.to_pylist()
            ]
            return pa.array(substrings, pa.list_(pa.string()))

        def compute_log_ratio(ngram: str, joined_counts: list[dict]) -> float:
            accepted, rejected = (model.counts for model in head.value)
            head_rows = [
                (substring, accepted[substring], rejected[substring])
                for substring in _required_substrings(ngram)
                if substring in accepted
            ]
            return _log_ratio(
                _build_models(
                    head_rows + [tuple(row.values()) for row in joined_counts],
                    smoothing,
                ),
                ngram,
            )

        def compute_log_ratios(ngrams: pa.Array, joined_counts: pa.Array) -> pa.Array:
            return pa.array(
                map(compute_log_ratio, ngrams.to_pylist(), joined_counts.to_pylist()),
                pa.float64(),
            )

        missing_substring = F.explode(
            batches.text_udf(find_missing_substrings, "array<string>")("gram")
        )
        joined = (
            rare_ngrams.select("gram")
            .distinct()
            .withColumn("substring", missing_substring)
            .join(self.counts, "substring", "left")
        )
        counts_by_ngram = (
            joined.fillna(0)
            .groupBy("gram")
            .agg(F.collect_list(F.struct(*self.counts.columns)).alias("found"))
        )
        log_ratios = counts_by_ngram.select(
            "gram",
            batches.text_udf(compute_log_ratios, "double")("gram", "found").alias(
                "ratio"
            ),
        )
        return materialize(log_ratios, "url-ratios")

    def probability(self, score: Column) -> Column:
        """Return the probability that a URL with this score is acceptable."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Ties
    go to the first rule listed; if no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(columns.text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = F.array(
        *(
            F.struct(F.lit(rule.host), F.lit(rule.path), F.lit(rule.verdict))
            for rule in sorted_rules
        )
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    def format_match(rule: Column) -> Column:
        return F.struct(
            F.concat(rule["host"], rule["path"]).alias("rule"),
            rule["verdict"].alias("verdict"),
        )

    matching_rules = F.filter(
        rule_array.cast("array<struct<host: string, path: string, verdict: string>>"),
        matches_rule,
    )
    return columns.with_struct_fields(
        parsed, columns.let(F.get(matching_rules, 0), format_match)
    )


def fit_url_model(
    examples: DataFrame,
    order: int = 5,
    min_share: float = 2e-5,
    smoothing: float = 4.0,
    held_out: float = 0.2,
) -> UrlModel:
    """Fit a model on all ``url`` values with a non-null ``accepted`` label.

    Contexts have up to ``order - 1`` characters, and rare substrings are not pruned. Substrings that end
    at ``min_share`` or more of a class's positions are also broadcast, at most ``order / min_share`` per
    class; this does not affect scores. A ``held_out`` fraction of the distinct URLs is reserved for
    calibration. If the calibration set is empty, every probability is 0.5.
    """
    url = _normalize_url(F.col("url"))
    is_held_out = F.pmod(F.xxhash64(url), F.lit(1000)) < 1000 * held_out
    labelled = examples.filter(F.col("accepted").isNotNull()).select(
        "url", "accepted", is_held_out.alias("held")
    )
    counts = _count_substrings(
        labelled.filter("not held").select(url.alias("url"), "accepted"), order
    )
    head = _build_models(_frequent_substrings(counts, order, min_share), smoothing)
    model = UrlModel(counts, share(examples.sparkSession, head), order, smoothing)

    clipped_score = F.least(F.greatest("score", F.lit(-MAX_SCORE)), F.lit(MAX_SCORE))
    binned = model.score(labelled.filter("held")).withColumn(
        "score", F.round(clipped_score / SCORE_STEP) * SCORE_STEP
    )
    bins = collect_bounded(
        binned.groupBy("score", "accepted").count(),
        int(4 * MAX_SCORE / SCORE_STEP) + 2,
        "bins",
    )
    slope, intercept = fit_logistic_curve(
        *np.array(sorted(bins), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``match_rules`` columns and the model's ``score`` and ``probability``, and fill null verdicts.

    If no rule matches, a URL is allowed when its probability is at least ``min_probability``. A null URL
    is scored as an empty string. Rows are shuffled once, for the join with their scores.
    """
    scored = model.score(match_rules(pages, rules))
    probability = model.probability(F.col("score"))
    model_verdict = F.when(probability >= min_probability, "allow").otherwise("block")
    return scored.withColumns(
        {"verdict": F.coalesce("verdict", model_verdict), "probability": probability}
    )


def fit_logistic_curve(
    scores: np.ndarray, accepted: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept fitted by Platt scaling. Label smoothing keeps both finite."""
    n_accepted = counts @ accepted
    n_rejected = counts @ (1 - accepted)
    targets = np.where(
        accepted > 0, (n_accepted + 1) / (n_accepted + 2), 1 / (n_rejected + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    params = np.array([0.0, math.log((n_accepted + 1) / (n_rejected + 1))])

    def log_loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ params) - targets * (design @ params))

    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(design @ params / 2)
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design.T @ (counts * (targets - probabilities))
        )
        next_params = min(
            (params + newton_step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(next_params) >= log_loss(params):
            break
        params = next_params
    return float(params[0]), float(params[1])


def _normalize_url(url: Column) -> Column:
    """Lowercase a URL and strip its scheme and control characters for use as model input."""
    return F.regexp_replace(
        F.lower(columns.text_or_empty(url)), r"^[a-z][a-z0-9+.-]*://|[\x00-\x1F]", ""
    )


def _grams(url: str, order: int) -> Iterator[str]:
    """Yield an n-gram for each character and the end marker, with up to ``order - 1`` characters of context."""
    padded = START + url + END
    return (padded[max(end - order, 0) : end] for end in range(2, len(padded) + 1))


def _required_substrings(ngram: str) -> set[str]:
    """Return the substrings needed to compute an n-gram's probability: its suffixes and their contexts."""
    return {
        substring
        for start in range(len(ngram))
        for substring in (ngram[start:], ngram[start:-1])
    }


def _build_models(
    rows: Sequence[tuple[str, int, int]], smoothing: float
) -> tuple[MarkovModel, ...]:
    """Build the accepted and rejected models from ``(substring, n_accepted, n_rejected)`` rows."""
    return tuple(
        MarkovModel({row[0]: row[count_index] for row in rows}, smoothing)
        for count_index in (1, 2)
    )


def _log_ratio(models: Sequence[MarkovModel], ngram: str) -> float:
    accepted, rejected = models
    return math.log(accepted.probability(ngram) / rejected.probability(ngram))


def _count_substrings(examples: DataFrame, order: int) -> DataFrame:
    """Count substrings per class. The empty substring's count is the total number of predicted characters."""

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for batch_slice in batches.slice_by_size(batches.byte_lengths(batch[0])):
                counters = {True: Counter(), False: Counter()}
                for url, accepted in zip(
                    *batch[batch_slice].to_pydict().values(), strict=True
                ):
                    counters[accepted].update([START, *_grams(url, order)])
                for accepted, ngrams in counters.items():
                    if ngrams:
                        labels = [accepted] * len(ngrams)
                        yield pa.record_batch(
                            {
                                "accepted": labels,
                                "gram": list(ngrams),
                                "n": list(ngrams.values()),
                            }
                        )

    ngram_counts = examples.mapInArrow(
        count_ngrams, "accepted boolean, gram string, n long"
    )
    lengths = F.sequence((F.col("gram") == START).cast("int"), F.length("gram"))
    suffixes = ngram_counts.withColumn("length", F.explode(lengths)).withColumn(
        "gram", F.right("gram", "length")
    )
    counts = suffixes.groupBy(F.col("gram").alias("substring")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("n_rejected"),
    )
    return materialize(counts, "url-grams")


def _frequent_substrings(
    counts: DataFrame, order: int, min_share: float
) -> list[tuple[str, int, int]]:
    """Collect the rows that reach ``min_share`` in either class. Each entry's substrings are included too."""
    _, *totals = counts.filter("substring = ''").first() or ("", 0, 0)
    min_accepted, min_rejected = (max(min_share * total, 1) for total in totals)
    frequent = counts.filter(
        (F.col("n_accepted") >= min_accepted) | (F.col("n_rejected") >= min_rejected)
    )
    return collect_bounded(
        frequent, 2 * math.ceil(order / min_share + 2), "URL substrings"
    )
