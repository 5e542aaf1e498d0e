"""Distance-based anomaly detection: flag records whose distance exceeds their cluster's threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.operators.assignment import Clustering
from outskirts.operators.ranking import order_statistics, per_mille_rank
from outskirts.operators.scoring import CLUSTER_KEY, cluster_statistics
from outskirts.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    create_local_df,
    snapshot,
)
from outskirts.schema import LABEL, NORMAL_LABEL


@dataclass(frozen=True)
class Detector:
    """A clustering with a distance threshold for every cluster: ``thresholds[k][cluster_no]``."""

    clustering: Clustering
    thresholds: Mapping[int, Sequence[float]]

    @classmethod
    def from_table(
        cls, clustering: Clustering, thresholds_df: DataFrame, column: str = "threshold"
    ) -> Detector:
        """Load thresholds from a DataFrame with one row per cluster. Missing clusters default to 0."""
        thresholds = {k: [0.0] * k for k in clustering.models}
        for k, cluster_no, threshold in collect_bounded(
            thresholds_df.select(*CLUSTER_KEY, column),
            clustering.n_clusters,
            "thresholds",
        ):
            thresholds[k][cluster_no] = threshold or 0.0
        return cls(clustering, thresholds)

    @classmethod
    def learn(cls, clustering: Clustering, train_df: DataFrame) -> Detector:
        """Set each threshold to the cluster's maximum training distance, so no training record is flagged."""
        return cls.from_table(clustering, cluster_statistics(clustering, train_df))

    @classmethod
    def learn_quantile(
        cls, clustering: Clustering, train_df: DataFrame, per_mille: int
    ) -> Detector:
        """Set each threshold to an exact quantile of the cluster's training distances."""
        rank = per_mille_rank(per_mille)
        quantiles_df = order_statistics(
            clustering.assign(train_df), CLUSTER_KEY, "dist", threshold=rank
        )
        return cls.from_table(clustering, quantiles_df)

    def only(self, k: int) -> Detector:
        """Return a detector containing only the model for ``k``."""
        return Detector(self.clustering.only(k), {k: self.thresholds[k]})

    def table(self, spark: SparkSession, column: str = "threshold") -> DataFrame:
        """Return the thresholds as a DataFrame with one row per cluster and a broadcast hint."""
        rows = [
            (k, *entry)
            for k, values in self.thresholds.items()
            for entry in enumerate(values)
        ]
        return F.broadcast(
            create_local_df(spark, rows, f"k int, cluster_no int, {column} double")
        )

    def judge(self, df: DataFrame, *, keep_unusable: bool = False) -> DataFrame:
        """Assign records to clusters and add ``threshold`` and a 0/1 ``anomaly`` flag for ``dist > threshold``.

        Supports streaming DataFrames and requires no shuffle.
        """
        assigned_df = self.clustering.assign(df, keep_unusable=keep_unusable)
        joined_df = assigned_df.join(self.table(df.sparkSession), CLUSTER_KEY, "left")
        anomaly_flag = (F.col("dist") > F.col("threshold")).cast("int")
        return joined_df.select(
            *assigned_df.columns, "threshold", anomaly_flag.alias("anomaly")
        )

    def anomalies(self, df: DataFrame) -> DataFrame:
        """Score the records and return those flagged as anomalies."""
        return self.judge(df).filter(F.col("anomaly") == 1)


def normal_baseline_anomalies(
    clustering: Clustering, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Detect anomalies using thresholds fitted on normal training traffic only.

    ``newly_found`` marks the anomalies that thresholds fitted on all training traffic would miss.
    """
    normal_dist = F.when(F.col(LABEL) == NORMAL_LABEL, F.col("dist"))
    by_cluster = clustering.assign(train_df).groupBy(*CLUSTER_KEY)
    max_dist_df = by_cluster.agg(
        F.max(normal_dist).alias("normal"), F.max("dist").alias("any")
    )
    max_dist_df = snapshot(max_dist_df, clustering.n_clusters, "thresholds")
    default_thresholds_df = Detector.from_table(clustering, max_dist_df, "any").table(
        test_df.sparkSession, "usual_threshold"
    )
    anomalies_df = (
        Detector.from_table(clustering, max_dist_df, "normal")
        .anomalies(test_df)
        .join(default_thresholds_df, CLUSTER_KEY)
    )
    return anomalies_df.withColumn(
        "newly_found", F.col("dist") <= F.col("usual_threshold")
    )


def rolling_backtest(
    clustering: Clustering, feed_df: DataFrame, history_days: int = 7
) -> DataFrame:
    """Count daily anomalies per cluster, using thresholds refitted on the preceding ``history_days`` days."""
    daily_key = [*CLUSTER_KEY, "capture_date"]
    assigned_df = clustering.assign(feed_df.filter(F.col("captured_at").isNotNull()))
    # Duplicates get identical assignments, so deduplicate after projecting to fewer columns.
    deduplicated_df = checkpoint(
        assigned_df.select(
            "record_id",
            *CLUSTER_KEY,
            F.to_date("captured_at").alias("capture_date"),
            "dist",
        ).distinct()
    )
    history_window = (
        Window.partitionBy(*CLUSTER_KEY)
        .orderBy(F.unix_date("capture_date"))
        .rangeBetween(-history_days, -1)
    )
    thresholds_df = (
        deduplicated_df.groupBy(*daily_key)
        .agg(F.count("*").alias("n_rows"), F.max("dist").alias("largest"))
        .select(
            *daily_key,
            F.zeroifnull(F.sum("n_rows").over(history_window)).alias("n_history"),
            F.zeroifnull(F.max("largest").over(history_window)).alias("threshold"),
        )
    )
    return (
        deduplicated_df.join(broadcast_if_small(thresholds_df), daily_key)
        .groupBy(*daily_key, "n_history", "threshold")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("dist") > F.col("threshold")).alias("n_anomalies"),
        )
    )
