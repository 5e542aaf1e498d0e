"""Summaries, rankings and explanations for triaging detected anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.vectors import literal_array
from outskirts.operators.detection import Detector
from outskirts.operators.ranking import top_n_per_group
from outskirts.operators.scoring import CLUSTER_KEY


def count_model_votes(detector: Detector, df: DataFrame) -> DataFrame:
    """Count the models that flag each anomalous record and indicate whether they form a majority."""
    return (
        detector.anomalies(df)
        .groupBy("record_id")
        .agg(
            F.count("*").cast("int").alias("n_votes"),
            F.min("k").alias("lowest_k"),
            F.max("k").alias("highest_k"),
        )
        .withColumn("majority", F.col("n_votes") * 2 > len(detector.thresholds))
    )


def top_anomalies_per_service(anomalies_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` anomalies per model and service, ranked by distance above the threshold."""
    excess_dist = F.col("dist") - F.col("threshold")
    return top_n_per_group(
        anomalies_df, ["k", "service"], [excess_dist.desc(), "record_id"], n
    )


def explanations(detector: Detector, df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` features that contribute most to each anomaly's squared distance, with their ``share``."""
    space = detector.clustering.space
    centers_df = F.broadcast(detector.clustering.centers(df.sparkSession))
    diffs = F.zip_with("vector", "center", lambda value, center: value - center)
    # Negate so that a single ascending sort puts the largest contributions first and breaks ties by feature index.
    contributions = F.transform(
        diffs,
        lambda diff, index: F.struct(
            (-diff * diff).alias("negated"), index.alias("slot")
        ),
    )
    feature_index = F.col("contribution.slot")
    return (
        detector.anomalies(df)
        .join(centers_df, CLUSTER_KEY)
        .withColumn("vector", space.vector())
        .select(
            "*",
            F.posexplode(F.slice(F.sort_array(contributions), 1, n)).alias(
                "position", "contribution"
            ),
        )
        .filter(F.col("contribution.negated") < 0)
        .select(
            "k",
            "record_id",
            (F.col("position") + 1).alias("place"),
            literal_array(space.slot_names(), "string")[feature_index].alias("feature"),
            F.col("vector")[feature_index].alias("feature_value"),
            F.col("center")[feature_index].alias("center_value"),
            F.least(
                -F.col("contribution.negated") / (F.col("dist") * F.col("dist")),
                F.lit(1.0),
            ).alias("share"),
        )
    )


def anomaly_rates_by_service(scored_df: DataFrame) -> DataFrame:
    """Count records and anomalies per protocol and service, per protocol, and in total."""
    scope = F.when(F.grouping("protocol_type") == 1, "total").when(
        F.grouping("service") == 1, "protocol"
    )
    total_bytes = F.col("src_bytes").cast("bigint") + F.col("dst_bytes")
    grouping_sets = [["k", "protocol_type", "service"], ["k", "protocol_type"], ["k"]]
    return scored_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        scope.otherwise("service").alias("scope"),
        F.count("*").alias("n_rows"),
        F.sum("anomaly").alias("n_anomalies"),
        (F.sum("anomaly") / F.count("*")).alias("anomaly_rate"),
        F.sum(total_bytes * F.col("anomaly")).alias("anomaly_bytes"),
    )
