"""Streaming alerts from the live feed, per anomalous record or sessionized into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.functions.times import epoch_day, period_start
from outskirts.operators.detection import Detector
from outskirts.runtime import checkpoint
from outskirts.schema import FEATURES, ddl
from outskirts.sources.exports import (
    read_json_lines,
    quarantine_records,
    write_json_lines,
)
from outskirts.sources.files import Location
from outskirts.sources.stored_table import VersionedTable
from outskirts.sources.tables import FEED_SCHEMA
from outskirts.streaming.jobs import FeedJob

ALERT_SCHEMA = "record_id bigint, sensor_id bigint, captured_at timestamp_ntz, prediction int, dist double, threshold double"
BURST_SCHEMA = "sensor_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_anomalies bigint, max_dist double"


class AlertJob(FeedJob):
    """Appends one JSON line to ``alerts`` for each record that exceeds its threshold, using a single model.

    Records that cannot be vectorized go to ``skipped``. To keep the journal small, normal records are omitted.
    """

    def __init__(self, folder: Location, detector: Detector):
        score_ddl = "cluster_no int, dist double, threshold double, anomaly int"
        super().__init__(
            folder,
            f"sensor_id bigint, captured_at timestamp_ntz, {ddl(FEATURES)}, {score_ddl}",
        )
        self.detector = detector
        self._alerts = folder / "alerts"
        self._skipped = folder / "skipped"
        self._alerts.make_folder()
        self._skipped.make_folder()

    def note(self, batch_df: DataFrame) -> DataFrame:
        """Score the batch and return the records that are anomalous or cannot be vectorized."""
        return self.detector.judge(batch_df, keep_unusable=True).filter(
            ~F.col("anomaly").eqNullSafe(0)
        )

    def take_in(self, batch_no: int) -> None:
        """Write the batch's new alerts and skipped records, unless a previous attempt committed them."""
        new_df = self.journal.new_in(batch_no)
        alerts_folder = self._alerts / f"batch={batch_no}"
        skipped_folder = self._skipped / f"batch={batch_no}"
        if not alerts_folder.exists():
            anomalies = new_df.filter(F.col("anomaly") == 1)
            write_json_lines(
                anomalies.drop("received_at", "anomaly", *FEATURES), alerts_folder
            )
        if not skipped_folder.exists():
            with skipped_folder.publishing() as staging:
                quarantine_records(
                    new_df.filter(F.col("anomaly").isNull()).to(
                        StructType.fromDDL(FEED_SCHEMA)
                    ),
                    staging,
                )

    def result(self) -> DataFrame:
        """Return all alerts."""
        return read_json_lines(self._alerts, ALERT_SCHEMA)

    def skipped(self) -> DataFrame:
        """Return the records quarantined because they could not be vectorized."""
        return self.folder.spark.read.schema(FEED_SCHEMA).parquet(
            self._skipped.path, recursiveFileLookup=True
        )


class BurstJob(FeedJob):
    """Maintains a table of bursts: per-sensor sessions of anomalies with gaps of at most ``gap_minutes``.

    Bursts are partitioned by end day. A batch rewrites only its own partitions and those of the
    bursts that it extends.
    """

    def __init__(self, folder: Location, detector: Detector, gap_minutes: int = 30):
        super().__init__(
            folder, "sensor_id bigint, captured_at timestamp_ntz, dist double"
        )
        self.detector = detector
        self.gap_minutes = gap_minutes
        self.table = VersionedTable(
            folder / "bursts", BURST_SCHEMA, epoch_day("last_at")
        )

    def note(self, batch_df: DataFrame) -> DataFrame:
        """Return the anomalies with non-null ``sensor_id`` and ``captured_at``."""
        return self.detector.anomalies(
            batch_df.dropna(subset=["sensor_id", "captured_at"])
        )

    def take_in(self, batch_no: int) -> None:
        """Upsert new anomalies into the bursts table. A late-arriving anomaly may merge two existing bursts."""
        # Anomalies in a gap-sized window share a burst. Pre-aggregate so the sort scales with time, not traffic.
        intervals = (
            self.journal.new_in(batch_no)
            .groupBy(
                "sensor_id",
                period_start("captured_at", self.gap_minutes).alias("period"),
            )
            .agg(
                F.min("captured_at").alias("first_at"),
                F.max("captured_at").alias("last_at"),
                F.count("*").alias("n_anomalies"),
                F.max("dist").alias("max_dist"),
            )
        )
        intervals = checkpoint(intervals.drop("period"))
        self.table.upsert(
            intervals, self._join_close, batch_no, self._bursts_near(intervals)
        )

    def result(self) -> DataFrame:
        """Return the current bursts."""
        return self.table.read()

    def _bursts_near(self, intervals: DataFrame) -> DataFrame:
        """Return the existing bursts within ``gap_minutes`` of an interval, pruning earlier day partitions."""
        gap = F.make_dt_interval(mins=F.lit(self.gap_minutes))
        since = (F.col("first_at") - gap).alias("since")
        until = (F.col("last_at") + gap).alias("until")
        bounds = intervals.select(F.col("sensor_id").alias("sensor"), since, until)
        first_day = bounds.agg(F.min(epoch_day("since"))).first()[0]
        bursts = self.table.read(
            day
            for day in self.table.partitions()
            if first_day is not None and day >= first_day
        )
        return bursts.join(
            bounds,
            F.expr("sensor_id = sensor AND last_at >= since AND first_at <= until"),
            "left_semi",
        )

    def _join_close(self, intervals: DataFrame) -> DataFrame:
        sensor_window = Window.partitionBy("sensor_id").orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_burst = F.col("first_at") > prev_max_end + F.make_dt_interval(
            mins=F.lit(self.gap_minutes)
        )
        return (
            intervals.withColumn("starts_burst", starts_burst)
            .withColumn("burst_no", F.count_if("starts_burst").over(sensor_window))
            .groupBy("sensor_id", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_anomalies").alias("n_anomalies"),
                F.max("max_dist").alias("max_dist"),
            )
        )
