"""Unoptimized pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def remove_repeated_substrings(texts, width):
    """Remove previously seen n-grams and return the remaining words of each text, in input order."""
    seen, results = set(), []
    for text in texts:
        removed = set()
        for i, ngram in enumerate(windows(words(text), width)):
            if ngram in seen:
                removed.update(range(i, i + width))
            seen.add(ngram)
        results.append([word for i, word in enumerate(words(text)) if i not in removed])
    return results


def similar_pairs(texts, n=5, threshold=0.8):
    """Return the n-gram Jaccard similarity of each pair in the ``texts`` dict that meets ``threshold``."""
    shingles = {
        key: set(windows(words(text), n) or [tuple(words(text))])
        for key, text in texts.items()
    }
    pairs = {}
    for left, right in combinations(sorted(texts), 2):
        sizes = len(shingles[left]), len(shingles[right])
        if min(sizes) >= threshold * max(sizes) - 1:
            intersection_size = len(shingles[left] & shingles[right])
            if (
                similarity := intersection_size / (sum(sizes) - intersection_size)
            ) >= threshold:
                pairs[left, right] = similarity
    return pairs


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def quality_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        i + offset
        for i, ngram in enumerate(windows(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def base_secrets(text):
    """Return ``(kind, start, end)`` for each match of the three base secret patterns."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def sainte_lague(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def allocate_budget(sizes, weights, budget, epochs):
    """Allocate the budget by weight, repeatedly capping sources at their epoch limit and redistributing the excess."""
    capped = {source: 0 for source in sizes if not weights[source]}
    while uncapped := [source for source in sizes if source not in capped]:
        rate = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: epochs * sizes[source]
            for source in uncapped
            if rate * weights[source] > epochs * sizes[source]
        }
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= over_cap
    return capped
