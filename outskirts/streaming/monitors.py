"""Streaming metrics for the live feed, updated as late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.times import epoch_day, period_start
from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.scoring import describe_fit
from outskirts.sources.files import Location
from outskirts.sources.stored_table import VersionedTable
from outskirts.streaming.jobs import FeedJob

RATES_SCHEMA = "sensor_id bigint, hour_start timestamp_ntz, n_rows bigint, n_anomalies bigint, max_dist double, n_late bigint"


class HourlyRates(FeedJob):
    """Maintains each sensor's hourly counts of records, anomalies and late arrivals, for a single model."""

    def __init__(self, folder: Location, detector: Detector, late_minutes: int = 60):
        super().__init__(
            folder,
            "sensor_id bigint, captured_at timestamp_ntz, dist double, anomaly int",
        )
        self.detector = detector
        self.late_minutes = late_minutes
        self.table = VersionedTable(
            folder / "rates", RATES_SCHEMA, epoch_day("hour_start")
        )

    def note(self, batch: DataFrame) -> DataFrame:
        """Run anomaly detection on the records with a non-null capture time."""
        return self.detector.judge(batch.filter(F.col("captured_at").isNotNull()))

    def take_in(self, batch_no: int) -> None:
        """Upsert new records into the hourly aggregates, rewriting only the affected day partitions."""
        is_late = F.col("received_at") > F.col("captured_at") + F.make_dt_interval(
            mins=F.lit(self.late_minutes)
        )
        updates_df = self.journal.new_in(batch_no).select(
            "sensor_id",
            period_start("captured_at", 60).alias("hour_start"),
            F.lit(1).alias("n_rows"),
            F.col("anomaly").alias("n_anomalies"),
            F.col("dist").alias("max_dist"),
            is_late.cast("int").alias("n_late"),
        )
        self.table.upsert(updates_df, _aggregate_hourly_stats, batch_no)

    def result(self) -> DataFrame:
        """Return the counts for every sensor and hour with records."""
        return self.table.read()


def _aggregate_hourly_stats(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_rows", "n_anomalies", "n_late"))
    return rows.groupBy("sensor_id", "hour_start").agg(
        F.max("max_dist").alias("max_dist"), *sums
    )


class ClusterDrift(FeedJob):
    """Measures drift between one model's live and training cluster distributions over sliding windows.

    Counts are pre-aggregated by slide interval and cluster, then rolled up into overlapping windows.
    """

    def __init__(
        self,
        folder: Location,
        clustering: Clustering,
        train: DataFrame,
        window_hours: int = 24,
        step_hours: int = 6,
    ):
        if 24 % step_hours or window_hours % step_hours:
            raise ValueError("the step must divide both the day and the window")
        super().__init__(folder, "captured_at timestamp_ntz, cluster_no int")
        self.clustering = clustering
        self.window_hours = window_hours
        self.step_hours = step_hours
        training_stats = describe_fit(clustering, train)
        self.training_shares = training_stats.select(
            "cluster_no", F.try_divide("n_rows", "n_used").alias("usual")
        )
        self.table = VersionedTable(
            folder / "counts", "step_start timestamp_ntz, cluster_no int, n_rows bigint"
        )

    def note(self, batch: DataFrame) -> DataFrame:
        """Assign a cluster to each record with a non-null capture time."""
        return self.clustering.assign(batch.filter(F.col("captured_at").isNotNull()))

    def take_in(self, batch_no: int) -> None:
        """Upsert new records into the counts per slide interval and cluster."""
        step_start = period_start("captured_at", 60 * self.step_hours).alias(
            "step_start"
        )
        updates_df = self.journal.new_in(batch_no).select(
            step_start, "cluster_no", F.lit(1).alias("n_rows")
        )
        total = F.sum("n_rows").alias("n_rows")
        self.table.upsert(
            updates_df,
            lambda rows: rows.groupBy("step_start", "cluster_no").agg(total),
            batch_no,
        )

    def result(self) -> DataFrame:
        """Return each window's row count and total variation distance from the training distribution."""
        window = F.window(
            "step_start", f"{self.window_hours} hours", f"{self.step_hours} hours"
        )
        share = F.col("n_rows") / F.sum("n_rows").over(
            Window.partitionBy("window_start")
        )
        # Both distributions sum to 1, so half their L1 distance equals the sum of the positive differences.
        share_diff = F.col("share") - F.col("usual")
        return (
            self.table.read()
            .groupBy(window["start"].alias("window_start"), "cluster_no")
            .agg(F.sum("n_rows").alias("n_rows"))
            .withColumn("share", share)
            .join(F.broadcast(self.training_shares), "cluster_no")
            .groupBy("window_start")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum((share_diff + F.abs(share_diff)) / 2).alias("drift"),
            )
        )
