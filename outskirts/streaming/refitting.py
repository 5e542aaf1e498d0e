"""Continuous anomaly detection on the live feed, with background refitting on recent traffic."""

from __future__ import annotations

import logging
import math
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.detection import Detector
from outskirts.operators.recipes import DEFAULT_K, KMEANS_ONE_HOT_SCALED, Recipe, train
from outskirts.schema import FEATURES, ddl
from outskirts.sources.files import Location
from outskirts.sources.model_files import DetectorRegistry
from outskirts.streaming.jobs import FeedJob

log = logging.getLogger(__name__)


class RefittingDetector(FeedJob):
    """Scores each batch with the latest published detector, keeping one prediction per record.

    Whenever the feed has advanced by ``refit_days``, a background thread fits a detector to the last
    ``history_days`` and publishes it. Scoring never blocks on a refit, and keeps using the previous detector
    if the refit fails. Scoring and refitting communicate only through files, so with ``refit_days=None``
    another application can call :meth:`refit` instead. Each refitted detector is published with the last day
    of its training data, so the schedule survives a restart.
    """

    def __init__(
        self,
        folder: Location,
        recipe: Recipe = KMEANS_ONE_HOT_SCALED,
        k: int = DEFAULT_K,
        history_days: int = 7,
        refit_days: int | None = 7,
    ):
        prediction_ddl = "model_version int, cluster_no int, dist double, threshold double, anomaly int"
        super().__init__(
            folder,
            f"sensor_id bigint, captured_at timestamp_ntz, {ddl(FEATURES)}, {prediction_ddl}",
        )
        self.recipe = recipe
        self.k = k
        self.history_days = history_days
        self.refit_days = refit_days
        self.registry = DetectorRegistry(folder / "detectors")
        self._background = ThreadPoolExecutor(1)
        self._refit: Future | None = None
        self._refit_day = -math.inf
        self._version, self._published_day = 0, -math.inf
        self._detector: Detector | None = None

    def publish_fit(self, records: DataFrame) -> int:
        """Fit a detector to ``records`` and publish it as the latest version. One must exist before the first batch."""
        return self.registry.publish(train(records, self.recipe, [self.k]).detector())

    def refit(self) -> int | None:
        """Fit a detector to recent traffic, publish it and return its version.

        Nothing is published if there is too little data to produce ``k`` clusters.
        """
        days = self.journal.days()
        return self._refit_on(self._traffic_until(days[-1]), days[-1]) if days else None

    def await_refit(self) -> None:
        """Wait for the background refit, if one was started, and re-raise any exception."""
        if self._refit:
            self._refit.result()

    def note(self, batch: DataFrame) -> DataFrame:
        """Score every record; those without a valid feature vector get null predictions."""
        version = self.registry.newest_version()
        if not version:
            raise RuntimeError("publish a first detector before starting the stream")
        if version != self._version:
            self._version, self._detector = version, self.registry.load(version)
            self._published_day = self.registry.notes(version).get(
                "last_day", -math.inf
            )
        self._start_refit_if_due()
        return self._detector.judge(batch, keep_unusable=True).withColumn(
            "model_version", F.lit(version)
        )

    def result(self) -> DataFrame:
        """Return each record's prediction and the ``model_version`` that produced it."""
        return (
            self.journal.read()
            .drop("received_at", *FEATURES)
            .withColumnRenamed("cluster_no", "prediction")
        )

    def _start_refit_if_due(self) -> None:
        days = self.journal.days()
        if (
            not days
            or self.refit_days is None
            or (self._refit and not self._refit.done())
        ):
            return
        if self._refit and self._refit.exception():
            log.error(
                "the last refit failed and is tried again",
                exc_info=self._refit.exception(),
            )
        elif days[-1] < max(self._refit_day, self._published_day) + self.refit_days:
            return
        self._refit_day = days[-1]
        self._refit = self._background.submit(
            self._refit_on, self._traffic_until(days[-1]), days[-1]
        )

    def _traffic_until(self, last_day: int) -> DataFrame:
        return self.journal.read(range(last_day - self.history_days + 1, last_day + 1))

    def _refit_on(self, records: DataFrame, last_day: int) -> int | None:
        detector = train(records, self.recipe, [self.k]).detector()
        if len(detector.clustering.models[self.k].centers) < self.k:
            return None
        return self.registry.publish(detector, last_day=last_day)
