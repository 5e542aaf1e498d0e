"""The five training recipes, each pairing a feature space with a clustering algorithm."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.models.centers import ClusterModel
from outskirts.operators.assignment import Clustering
from outskirts.operators.bisecting import fit_bisecting_kmeans
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import VectorSpace, learn_space
from outskirts.operators.kmeans import SEED, DataSummary, fit_kmeans, summarize
from outskirts.operators.mixtures import fit_gaussian_mixture, groups_within_budget
from outskirts.operators.scoring import CLUSTER_KEY, describe_fit
from outskirts.runtime import collect_bounded
from outskirts.schema import CATEGORIES, NUMERICS

log = logging.getLogger(__name__)

DEFAULT_K = 20
SWEEP_KS = tuple(range(20, 101, 10))


@dataclass(frozen=True)
class Recipe:
    """A clustering algorithm and its preprocessing options.

    ``title`` is the run report header, with a ``{k}`` placeholder. ``groups(ks, width)`` batches the
    k values that can share passes over the data; by default they form a single batch.
    """

    name: str
    title: str
    fit: Callable[
        [VectorBlocks, DataSummary, Sequence[int]], Mapping[int, ClusterModel]
    ]
    one_hot: bool = True
    scaled: bool = True
    groups: Callable[[Sequence[int], int], Sequence[Sequence[int]]] = (
        lambda ks, width: [ks]
    )

    @property
    def technique(self) -> str:
        """The title without the k placeholder, used to group runs for comparison."""
        return self.title.replace(" ({k})", "")


# The titles are part of the report format: tools that read reports match them exactly.
KMEANS_SIMPLE = Recipe(
    "kmeans_simple", "K-means ({k}) simple", fit_kmeans, one_hot=False, scaled=False
)
KMEANS_ONE_HOT = Recipe(
    "kmeans_one_hot", "K-means ({k}) with one-hot encoder", fit_kmeans, scaled=False
)
KMEANS_ONE_HOT_SCALED = Recipe(
    "kmeans_one_hot_scaled",
    "K-means ({k}) with one-hot encoder with normalization",
    fit_kmeans,
)
BISECTING_ONE_HOT_SCALED = Recipe(
    "bisecting_one_hot_scaled",
    "Bisecting K-means ({k}) with one-hot encoder with normalization",
    fit_bisecting_kmeans,
)
GMM_ONE_HOT_SCALED = Recipe(
    "gmm_one_hot_scaled",
    "GaussianMixture ({k}) with one-hot encoder with normalization",
    fit_gaussian_mixture,
    groups=groups_within_budget,
)
RECIPES = (
    KMEANS_SIMPLE,
    KMEANS_ONE_HOT,
    KMEANS_ONE_HOT_SCALED,
    BISECTING_ONE_HOT_SCALED,
    GMM_ONE_HOT_SCALED,
)


@dataclass(frozen=True)
class TrainingResult:
    """A recipe's fitted models, per-cluster training ``statistics`` and duration in ``seconds`` for each k.

    A run's duration is the measured time to encode, cache and summarize the vectors, plus the time to
    fit and score the model. A shared step counts in full toward every run that uses it.
    """

    recipe: Recipe
    clustering: Clustering
    statistics: DataFrame
    seconds: Mapping[int, float]

    def __add__(self, other: TrainingResult) -> TrainingResult:
        """Merge results of the same recipe for different values of k."""
        clustering = Clustering(
            self.clustering.space, {**self.clustering.models, **other.clustering.models}
        )
        statistics = self.statistics.unionByName(other.statistics)
        return TrainingResult(
            self.recipe, clustering, statistics, {**self.seconds, **other.seconds}
        )

    def clusters(self) -> DataFrame:
        """Return the statistics joined with each cluster's ``center``, which is null if none was fitted."""
        centers = self.clustering.centers(self.statistics.sparkSession)
        return self.statistics.join(F.broadcast(centers), CLUSTER_KEY, "left")

    def scores(self) -> dict[int, float]:
        """Return the model scores keyed by k."""
        return self.by_k("score")

    def by_k(self, column: str) -> dict[int, Any]:
        """Collect a model-level statistics column into a dict keyed and sorted by k."""
        rows = collect_bounded(
            self.statistics.select("k", column), self.clustering.n_clusters, "clusters"
        )
        return dict(sorted(rows))

    def detector(self) -> Detector:
        """Build a detector that uses each cluster's maximum training distance as its threshold."""
        return Detector.from_table(self.clustering, self.statistics)


def train(
    df: DataFrame, recipe: Recipe, ks: Sequence[int] = (DEFAULT_K,), **options: Any
) -> TrainingResult:
    """Fit and score one recipe. ``options`` are passed to :func:`train_recipes`."""
    return train_recipes(df, [recipe], ks, **options)[0]


def train_recipes(
    df: DataFrame,
    recipes: Sequence[Recipe] = RECIPES,
    ks: Sequence[int] = SWEEP_KS,
    numerics: Sequence[str] = NUMERICS,
    categories: Sequence[str] = CATEGORIES,
    **options: Any,
) -> list[TrainingResult]:
    """Fit and score each recipe for each k. Only the given feature columns are read, so labels cannot leak.

    Each encoding is fitted once and shared by its scaled and unscaled recipes. ``options`` are passed to
    :class:`Trainer`.
    """
    trainer = Trainer(ks, **options)
    for one_hot, encoding_recipes in _group_recipes(recipes, "one_hot").items():
        by_scaling = _group_recipes(encoding_recipes, "scaled")
        start_time = trainer.clock()
        base_space = learn_space(
            df, numerics, categories if one_hot else (), scaled=any(by_scaling)
        )
        encoding_seconds = trainer.clock() - start_time
        for scaled, space_recipes in by_scaling.items():
            trainer.run(
                df,
                base_space.reduced(one_hot=one_hot, scaled=scaled),
                space_recipes,
                encoding_seconds,
            )
    return trainer.results(recipes)


def train_in_space(
    df: DataFrame, space: VectorSpace, recipes: Sequence[Recipe], ks: Sequence[int]
) -> list[TrainingResult]:
    """Fit and score each recipe's algorithm in the given feature space."""
    trainer = Trainer(ks)
    trainer.run(df, space, recipes)
    return trainer.results(recipes)


class Trainer:
    """Runs fits sequentially, so that one recipe's load does not distort another's timing.

    ``on_finished`` is called with each batch of runs as soon as it is scored. A failed fit does not stop
    the others; its error is raised by :meth:`results`. If ``share_passes`` is false, each k is fitted
    separately, which is slower but gives per-k timings.
    """

    def __init__(
        self,
        ks: Sequence[int],
        seed: int = SEED,
        on_finished: Callable[[TrainingResult], None] = lambda result: None,
        share_passes: bool = True,
        clock: Callable[[], float] = time.perf_counter,
    ):
        if not ks or min(ks) < 1:
            raise ValueError("give at least one k, and none below 1")
        self.ks = list(dict.fromkeys(ks))
        self.seed = seed
        self.on_finished = on_finished
        self.share_passes = share_passes
        self.clock = clock
        self._finished: dict[Recipe, TrainingResult] = {}
        self._failures: list[Exception] = []

    def run(
        self,
        df: DataFrame,
        space: VectorSpace,
        recipes: Sequence[Recipe],
        setup_seconds: float = 0.0,
    ) -> None:
        """Fit recipes on a shared vector cache and summary, adding ``setup_seconds`` to each run's duration."""
        start_time = self.clock()
        with VectorBlocks.cached(df, space) as blocks:
            summary = summarize(blocks, max(self.ks), self.seed)
            setup_seconds += self.clock() - start_time
            for recipe in recipes:
                for ks in (
                    recipe.groups(self.ks, space.width)
                    if self.share_passes
                    else [[k] for k in self.ks]
                ):
                    start_time = self.clock()
                    try:
                        clustering = Clustering(space, recipe.fit(blocks, summary, ks))
                        statistics = describe_fit(clustering, blocks)
                    except Exception as error:
                        log.exception("%s failed for k = %s", recipe.name, ks)
                        self._failures.append(error)
                        continue
                    seconds = dict.fromkeys(
                        ks, setup_seconds + self.clock() - start_time
                    )
                    self._finish(
                        TrainingResult(recipe, clustering, statistics, seconds)
                    )

    def results(self, recipes: Sequence[Recipe]) -> list[TrainingResult]:
        """Return one result per recipe, or re-raise the first error if any fit failed."""
        if self._failures:
            raise self._failures[0]
        return [self._finished[recipe] for recipe in recipes]

    def _finish(self, result: TrainingResult) -> None:
        previous = self._finished.get(result.recipe)
        self._finished[result.recipe] = previous + result if previous else result
        self.on_finished(result)


def _group_recipes(
    recipes: Sequence[Recipe], attribute: str
) -> dict[bool, list[Recipe]]:
    groups: dict[bool, list[Recipe]] = {}
    for recipe in recipes:
        groups.setdefault(getattr(recipe, attribute), []).append(recipe)
    return groups
