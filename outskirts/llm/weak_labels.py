"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies.

The label model follows data programming (Ratner et al., 2016): each labeller has its own probability of being
correct when it does not abstain. Accuracies are estimated from agreement alone, without ground-truth labels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import IntFlag, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm import batches
from outskirts.llm.batches import TokenizedBatch
from outskirts.llm.quality_rules import flag_repeated_windows

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by be this are from at or
    le la les de des du et un une est que qui dans pour sur par au
    der die das und ist den von zu mit sich auf für nicht ein eine im dem als
    el los las del y en se por con no su para al una
""".split()


class WordShape(IntFlag):
    """Bit flags for a word's surface features."""

    PLAIN = auto()
    CAPITALS = auto()
    SYMBOL = auto()
    DIGIT = auto()
    FULL_STOP = auto()
    EXCLAIMED = auto()
    STOP_WORD = auto()


_SHAPE_PATTERNS = {
    WordShape.PLAIN: r"""^["'(«“¿¡]?\pL[\pL\pM'’-]*["')»”]?[.,;:!?]?["')»”]?$""",
    WordShape.CAPITALS: r"^\p{Lu}{2}\P{Ll}*$",
    WordShape.SYMBOL: r"[#*$%&|<>{}=~^\\]",
    WordShape.DIGIT: r"[0-9]",
    WordShape.FULL_STOP: r"""[\pL\pN]["')»”]?[.?]["')»”]?$""",
    WordShape.EXCLAIMED: r"!",
}


class TextSignals:
    """Features of a batch of texts, used as input to the labellers."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedBatch(texts)
        flags = {
            shape: pc.match_substring_regex(words.vocabulary, regex)
            for shape, regex in _SHAPE_PATTERNS.items()
        }
        flags[WordShape.STOP_WORD] = pc.is_in(words.vocabulary, pa.array(STOP_WORDS))
        self.shapes = sum(
            int(shape) * flag.to_numpy(zero_copy_only=False)
            for shape, flag in flags.items()
        )[words.ids]
        self.owners = batches.counts_to_segment_ids(words.counts)
        self.follows = np.arange(len(words.ids)) > words.offsets[self.owners]
        self.echoes = self.follows & (words.ids == np.roll(words.ids, 1))

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text."""
        return self.words.totals(flags) / np.maximum(self.words.counts, 1)

    def shaped(self, shape: WordShape) -> np.ndarray:
        """Return the fraction of words in each text that match ``shape`` and do not repeat the previous word."""
        return self.share((self.shapes & int(shape) > 0) & ~self.echoes)


Labeller = Callable[[TextSignals], np.ndarray]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    """Return 1 for good, -1 for bad, and 0 to abstain."""
    return np.asarray(good, np.int8) - np.asarray(bad, np.int8)


def _make_share_labeller(
    shape: WordShape, bad_threshold: float, good_threshold: float
) -> Labeller:
    return lambda signals: vote(
        signals.shaped(shape) >= good_threshold, signals.shaped(shape) < bad_threshold
    )


LABELLERS: Mapping[str, Labeller] = {
    "plain_words": _make_share_labeller(WordShape.PLAIN, 0.6, 0.8),
    "stop_words": _make_share_labeller(WordShape.STOP_WORD, 0.05, 0.12),
    "sentences": _make_share_labeller(WordShape.FULL_STOP, 0.02, 0.05),
    "symbols": lambda signals: vote(bad=signals.shaped(WordShape.SYMBOL) > 0.1),
    "capitals": lambda signals: vote(bad=signals.shaped(WordShape.CAPITALS) > 0.3),
    "exclamations": lambda signals: vote(bad=signals.shaped(WordShape.EXCLAIMED) > 0.2),
    "echoes": lambda signals: vote(bad=signals.share(signals.echoes) > 0.2),
    "repeated_phrases": lambda signals: vote(
        bad=signals.share(flag_repeated_windows(signals.words)) > 0.5
    ),
    "length": lambda signals: vote(
        good=signals.words.counts >= 200, bad=signals.words.counts < 10
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's accuracy when it does not abstain, and the prior probability that a text is good."""

    accuracies: np.ndarray
    prior: float = 0.5

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        log_odds = np.log(self.prior / (1 - self.prior)) + votes @ np.log(
            self.accuracies / (1 - self.accuracies)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        prior: float = 0.5,
        max_iterations: int = 500,
    ) -> LabelModel:
        """Run expectation-maximization on the distinct rows of ``votes``, weighted by their text ``counts``.

        Each labeller starts with pseudocounts of seven correct votes out of ten. This breaks the symmetry
        between the good and bad classes and keeps the accuracies away from 0 and 1.
        """
        model = cls(np.full(votes.shape[1], 0.7), prior)
        for _ in range(max_iterations):
            p_good = model.posterior(votes)
            expected_correct = (counts * p_good) @ (votes > 0) + (
                counts * (1 - p_good)
            ) @ (votes < 0)
            previous_model = model
            model = cls((expected_correct + 7) / (counts @ (votes != 0) + 10), prior)
            if np.allclose(
                model.accuracies, previous_model.accuracies, rtol=0, atol=1e-9
            ):
                break
        return model
