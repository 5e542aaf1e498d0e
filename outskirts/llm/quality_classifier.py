"""A weakly supervised quality classifier that needs no labelled documents.

1. Heuristic labellers vote on every document, and Spark counts each distinct vote pattern.
2. Expectation-maximisation on those counts estimates each labeller's accuracy.
3. A logistic regression is trained on the posterior labels, using hashed words and word shapes as features.
4. The resulting linear model, which has no thresholds and never abstains, scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.llm import batches, columns
from outskirts.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordShape,
    TextSignals,
)
from outskirts.models.tiles import splitmix64
from outskirts.runtime import cached, collect_bounded

# n labellers produce at most 3 ** n distinct vote patterns, so up to twelve always fit within this limit.
MAX_VOTE_PATTERNS = 1_000_000
DOCUMENTS_PER_TRAINING_TASK = 4_000
_TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("posterior", "double")


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over hashed features, with the labeller accuracies used to derive its training labels."""

    weights: np.ndarray
    intercept: float
    accuracies: Mapping[str, float]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept``, which is true if the score is at least ``threshold``.

        Texts with no words score 0. Does not trigger a shuffle.
        """
        score = batches.text_udf(self._score, "double")(columns.text_or_empty())
        return documents.withColumn("quality_score", score).withColumn(
            "kept", F.col("quality_score") >= threshold
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        signals = TextSignals(texts)
        text_indices, feature_indices, values = _extract_features(
            signals, len(self.weights)
        )
        margins = (
            np.bincount(
                text_indices, self.weights[feature_indices] * values, len(texts)
            )
            + self.intercept
        )
        return pa.array((0.5 + 0.5 * np.tanh(margins / 2)) * (signals.words.counts > 0))


def fit_quality_classifier(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    n_features: int = 1 << 14,
    training_documents: int = 20_000,
    regularization: float = 1e-3,
    seed: int = 1,
) -> QualityClassifier:
    """Estimate labeller accuracies on all texts that contain words, and train the classifier on a sample of them.

    The hash-based sample has about ``training_documents`` rows, or all rows if there are fewer.
    If there is no training data, the classifier scores every text that contains words as 0.5.
    """

    def apply_labellers(signals: TextSignals) -> np.ndarray:
        return np.column_stack([labeller(signals) for labeller in labellers.values()])

    def compute_votes(texts: pa.Array) -> pa.Array:
        return batches.to_list_array(
            np.full(len(texts), len(labellers)),
            apply_labellers(TextSignals(texts)).ravel(),
        )

    documents = documents.where(F.col("text").rlike(columns.WORD_PATTERN))
    votes_df = documents.select(
        batches.text_udf(compute_votes, "array<tinyint>")("text").alias("votes")
    )
    patterns = sorted(
        collect_bounded(
            votes_df.groupBy("votes").count(), MAX_VOTE_PATTERNS, "vote patterns"
        )
    )
    counts = np.array([count for _, count in patterns])
    label_model = LabelModel.fit(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(labellers)), counts
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist(), strict=True))

    def make_examples(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.slice_by_size(batches.byte_lengths(batch["text"])):
                signals = TextSignals(batch["text"][chunk])
                examples = [
                    _to_sparse_vectors(signals, n_features),
                    label_model.posterior(apply_labellers(signals)),
                ]
                yield pa.record_batch(examples, _TRAINING_SCHEMA.names).cast(
                    to_arrow_schema(_TRAINING_SCHEMA)
                )

    n_texts = max(int(counts.sum()), 1)
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), columns.document_key()), F.lit(n_texts)
    )
    n_partitions = min(n_texts, training_documents) // DOCUMENTS_PER_TRAINING_TASK + 1
    sample_df = (
        documents.where(hash_bucket < training_documents)
        .select("text")
        .repartition(n_partitions)
    )
    with cached(sample_df.mapInArrow(make_examples, _TRAINING_SCHEMA)) as examples_df:
        if examples_df.isEmpty():
            return QualityClassifier(np.zeros(n_features), 0.0, accuracies)
        # Expand each soft label into a positive and a negative example, weighted by their probabilities.
        weighted_df = examples_df.selectExpr(
            "features", "stack(2, 1D, posterior, 0D, 1 - posterior) as (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=regularization,
            standardization=False,
            maxIter=40,
        )
        model = estimator.fit(weighted_df)
    return QualityClassifier(model.coefficients.toArray(), model.intercept, accuracies)


def _extract_features(
    signals: TextSignals, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, feature indices and values of the hashed features.

    Values are the square roots of the relative frequencies of words, word shapes and shape bigrams.
    """
    shape_bits = len(WordShape) + 1
    shapes = signals.shapes << 1 | signals.echoes
    bigrams = (np.roll(shapes, 1) * signals.follows + 1) << shape_bits | shapes
    hashes = np.stack(
        [
            signals.words.hashes(),
            *splitmix64(np.stack([shapes, bigrams]).astype(np.uint64)),
        ]
    )
    keys, counts = np.unique(
        signals.owners * n_features + (hashes % n_features).astype(np.int64),
        return_counts=True,
    )
    text_indices, feature_indices = np.divmod(keys, n_features)
    return (
        text_indices,
        feature_indices,
        np.sqrt(counts / signals.words.counts[text_indices]),
    )


def _to_sparse_vectors(signals: TextSignals, n_features: int) -> pa.Array:
    """Return each text's features in the layout of a sparse MLlib vector."""
    n_texts = len(signals.words.counts)
    text_indices, feature_indices, values = _extract_features(signals, n_features)
    counts = np.bincount(text_indices, minlength=n_texts)
    return batches.to_struct_array(
        type=np.zeros(n_texts, np.int8),
        size=np.full(n_texts, n_features),
        indices=batches.to_list_array(counts, feature_indices),
        values=batches.to_list_array(counts, values),
    )
