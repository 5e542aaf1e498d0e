"""Evaluate clusterings and detectors against ground-truth labels, which are never used for fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.vectors import literal_array
from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import filter_valid_rows
from outskirts.operators.ranking import with_running_totals, with_group_total
from outskirts.operators.scoring import CLUSTER_KEY, left_join_aggregates
from outskirts.runtime import checkpoint, create_local_df
from outskirts.schema import LABEL, NORMAL_LABEL

UNKNOWN_FAMILY = "unknown"


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the records with a non-null label."""
    return df.filter(F.col(LABEL).isNotNull())


def is_attack() -> Column:
    """Return whether a record's label differs from the normal label, or null if it has no label."""
    return F.col(LABEL) != NORMAL_LABEL


def _confusion_counts(
    keys_df: DataFrame, df: DataFrame, is_flagged: Column
) -> DataFrame:
    """Return confusion matrix counts for every row of ``keys_df``, with attacks as the positive class."""
    counts_df = df.groupBy(*keys_df.columns).agg(
        F.count_if(is_attack() & is_flagged).alias("true_pos"),
        F.count_if(~is_attack() & is_flagged).alias("false_pos"),
        F.count_if(is_attack() & ~is_flagged).alias("false_neg"),
        F.count_if(~is_attack() & ~is_flagged).alias("true_neg"),
    )
    return left_join_aggregates(keys_df, counts_df).fillna(0)


def detection_metrics(detector: Detector, test_df: DataFrame) -> DataFrame:
    """Return each model's confusion matrix counts, precision, recall and false alarm rate."""
    scored_df = detector.judge(filter_labelled(test_df))
    counts_df = _confusion_counts(
        detector.clustering.ks(test_df.sparkSession), scored_df, F.col("anomaly") == 1
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS alert_precision",
        "try_divide(true_pos, true_pos + false_neg) AS attack_recall",
        "try_divide(false_pos, false_pos + true_neg) AS false_alarm_rate",
    )


def threshold_tradeoff(
    detector: Detector, test_df: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Return confusion matrix counts with all thresholds scaled by each of the given percentages."""
    param_grid = [
        (k, percentage) for k in detector.thresholds for percentage in percentages
    ]
    sweep_df = detector.judge(filter_labelled(test_df)).withColumn(
        "threshold_pct", F.explode(literal_array(percentages, "int"))
    )
    is_flagged = F.col("dist") > F.col("threshold") * (F.col("threshold_pct") / 100)
    return _confusion_counts(
        create_local_df(test_df.sparkSession, param_grid, "k int, threshold_pct int"),
        sweep_df,
        is_flagged,
    )


def recall_by_label(
    detector: Detector, train_df: DataFrame, test_df: DataFrame, families_df: DataFrame
) -> DataFrame:
    """Return each test label's detection rate, its family and whether it appears in the training set."""
    train_labels_df = (
        filter_valid_rows(train_df, detector.clustering.space)
        .select(LABEL, F.lit(True).alias("seen_in_training"))
        .distinct()
    )
    return (
        detector.judge(filter_labelled(test_df))
        .groupBy("k", LABEL)
        .agg(F.count("*").alias("n_rows"), F.sum("anomaly").alias("n_anomalies"))
        .join(families_df, LABEL, "left")
        .join(train_labels_df, LABEL, "left")
        .fillna({"seen_in_training": False})
        .withColumn("detection_rate", F.col("n_anomalies") / F.col("n_rows"))
    )


def distance_auc(clustering: Clustering, test_df: DataFrame) -> DataFrame:
    """Return each model's exact ROC AUC, using distance as the attack score.

    Computed from cumulative counts over the distinct distances, with ties weighted by 0.5.
    """
    counts_df = (
        clustering.assign(filter_labelled(test_df))
        .groupBy("k", "dist")
        .agg(
            F.count_if(is_attack()).alias("attacks"),
            F.count_if(~is_attack()).alias("normal"),
        )
    )
    normal_fraction_below = F.try_divide(
        F.col("normal_so_far") - F.col("normal") / 2, "normal_total"
    )
    auc_df = (
        with_running_totals(counts_df, ["k"], ["dist"], ["normal"])
        .groupBy("k")
        .agg(
            F.sum("attacks").alias("n_attacks"),
            F.sum("normal").alias("n_normal"),
            F.try_divide(
                F.sum(F.col("attacks") * normal_fraction_below), F.sum("attacks")
            ).alias("auc"),
        )
    )
    return left_join_aggregates(clustering.ks(test_df.sparkSession), auc_df).fillna(
        0, ["n_attacks", "n_normal"]
    )


def label_counts(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Count records by cluster and label."""
    return (
        clustering.assign(df)
        .groupBy(*CLUSTER_KEY, LABEL)
        .agg(F.count("*").alias("n_rows"))
    )


def label_distribution(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Return record counts by cluster and label, with their share of the cluster total and the label total."""
    counts_df = checkpoint(label_counts(clustering, df))
    with_totals_df = with_group_total(
        counts_df, "n_rows", in_cluster=CLUSTER_KEY, with_label=["k", LABEL]
    )
    share_exprs = (
        "n_rows / in_cluster AS cluster_share",
        "n_rows / with_label AS label_share",
    )
    return with_totals_df.selectExpr(*counts_df.columns, *share_exprs)


def label_entropy(clustering: Clustering, df: DataFrame) -> DataFrame:
    """Return each model's size-weighted label entropy (natural logarithm) and its purity."""
    n = F.col("n_rows")
    cluster_stats_df = (
        label_counts(clustering, filter_labelled(df))
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum(n).alias("n_rows"),
            (F.sum(n) * F.log(F.sum(n)) - F.sum(n * F.log(n))).alias(
                "weighted_entropy"
            ),
            F.max(n).alias("commonest"),
        )
    )
    model_stats_df = cluster_stats_df.groupBy("k").agg(
        F.sum(n).alias("n_rows"),
        (F.sum("weighted_entropy") / F.sum(n)).alias("entropy"),
        (F.sum("commonest") / F.sum(n)).alias("purity"),
    )
    return left_join_aggregates(clustering.ks(df.sparkSession), model_stats_df).fillna(
        {"n_rows": 0}
    )


def family_confusion(
    clustering: Clustering,
    train_df: DataFrame,
    test_df: DataFrame,
    families_df: DataFrame,
) -> DataFrame:
    """Return the test confusion matrix by family, where each cluster predicts its most frequent training family."""

    def count_by_family(df: DataFrame, family_col: str) -> DataFrame:
        with_family_df = label_counts(clustering, filter_labelled(df)).join(
            families_df, LABEL, "left"
        )
        family = F.coalesce("family", F.lit(UNKNOWN_FAMILY)).alias(family_col)
        return with_family_df.groupBy(*CLUSTER_KEY, family).agg(
            F.sum("n_rows").alias("n_rows")
        )

    majority_family = F.min_by("family", F.struct(-F.col("n_rows"), "family")).alias(
        "predicted_family"
    )
    predictions_df = (
        count_by_family(train_df, "family").groupBy(*CLUSTER_KEY).agg(majority_family)
    )
    confusion_df = checkpoint(
        count_by_family(test_df, "true_family")
        .join(predictions_df, CLUSTER_KEY, "left")
        .fillna({"predicted_family": UNKNOWN_FAMILY})
        .groupBy("k", "true_family", "predicted_family")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    with_totals_df = with_group_total(
        confusion_df, "n_rows", in_family=["k", "true_family"]
    )
    return with_totals_df.selectExpr(
        *confusion_df.columns, "n_rows / in_family AS share"
    )
