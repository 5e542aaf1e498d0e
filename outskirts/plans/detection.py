"""Jobs that detect and analyze anomalies using the supplied centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators import triage
from outskirts.operators.detection import (
    Detector,
    normal_baseline_anomalies,
    rolling_backtest,
)
from outskirts.operators.encoding import NUMERIC_SPACE, learn_space, with_features
from outskirts.operators.linkage import cluster_by_radius
from outskirts.operators.neighbors import nearest_neighbors
from outskirts.operators.projection import density_map
from outskirts.operators.recipes import DEFAULT_K
from outskirts.plans import sql
from outskirts.plans.context import (
    ALL_K,
    resolve_output_folder,
    load_supplied_clustering,
    build_supplied_detector,
)
from outskirts.schema import FEATURES
from outskirts.sources.exports import export_anomalies, read_anomalies
from outskirts.sources.reports import current_utc_minute
from outskirts.sources.stored_table import VersionedTable
from outskirts.sources.tables import Tables

_ONE_MODEL = sql.supplied_models_cte(DEFAULT_K)
_ALL_MODELS = sql.supplied_models_cte()
_VERDICT = ("record_id", "cluster_no AS prediction", "dist", "threshold")
_FULL_ANOMALY_SQL = f"record_id, {sql.FEATURE_COLUMNS}, features, cluster_no AS prediction, dist, 1 AS anomaly"


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test records whose distance to their center exceeds the cluster's maximum training distance."""
    tables = Tables(spark, data_dir)
    return build_supplied_detector(tables).anomalies(tables.test).selectExpr(*_VERDICT)


DETECT_ANOMALIES_SQL = (
    f"{_ONE_MODEL} SELECT {', '.join(_VERDICT)} FROM test WHERE anomaly"
)


def get_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full anomalous test records, excluding the label, with their feature vector, cluster and distance."""
    tables = Tables(spark, data_dir)
    anomalies_df = (
        build_supplied_detector(tables)
        .anomalies(tables.test)
        .withColumn("features", NUMERIC_SPACE.vector())
    )
    return anomalies_df.withColumnRenamed("cluster_no", "prediction").select(
        "record_id", *FEATURES, "features", "prediction", "dist", "anomaly"
    )


GET_ANOMALIES_SQL = f"{_ONE_MODEL} SELECT {_FULL_ANOMALY_SQL} FROM test WHERE anomaly"


def write_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export anomalies as JSON Lines, one directory per model, then read them back."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "anomalies")
    run_time = current_utc_minute()
    export_anomalies(
        build_supplied_detector(tables, ALL_K), tables.test, output_dir, run_time
    )
    return read_anomalies(output_dir, run_time)


WRITE_ANOMALIES_SQL = (
    f"{_ALL_MODELS} SELECT k, {_FULL_ANOMALY_SQL} FROM test WHERE anomaly"
)


def flag_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a prediction for every test record, null if it has no valid vector. Reruns overwrite the table."""
    tables = Tables(spark, data_dir)
    schema = (
        "record_id bigint, prediction int, dist double, threshold double, anomaly int"
    )
    predictions_table = VersionedTable(
        resolve_output_folder(spark, output, "verdicts"), schema
    )
    scored_df = build_supplied_detector(tables).judge(tables.test, keep_unusable=True)
    predictions_table.overwrite(scored_df.selectExpr(*_VERDICT, "anomaly"))
    return predictions_table.read()


FLAG_ANOMALIES_SQL = f"""{_ONE_MODEL}
SELECT {", ".join(_VERDICT)}, anomaly::INT AS anomaly FROM test_connections LEFT JOIN test USING (record_id)
"""


def detect_anomalies_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the encoded, scaled feature space, so byte counts do not dominate the distance."""
    tables = Tables(spark, data_dir)
    detector = build_supplied_detector(
        tables, space=learn_space(tables.train, scaled=True)
    )
    return detector.anomalies(tables.test).selectExpr(*_VERDICT)


DETECT_ANOMALIES_SCALED_SQL = f"""{sql.ENCODED_CTE},
models AS (SELECT list(scaled ORDER BY record_id) AS centers FROM encoded WHERE data_set = 'center'),
placed AS {sql.assigned("(SELECT data_set, record_id, scaled AS features FROM encoded)")}
SELECT record_id, cluster_no AS prediction, dist,
       coalesce(max(dist) FILTER (data_set = 'train') OVER (PARTITION BY cluster_no), 0) AS threshold
FROM placed QUALIFY data_set = 'test' AND dist > threshold
"""


def detect_normal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies with thresholds fitted on normal traffic only, so attacks in training do not inflate them."""
    tables = Tables(spark, data_dir)
    anomalies_df = normal_baseline_anomalies(
        load_supplied_clustering(tables), tables.train, tables.test
    )
    return anomalies_df.selectExpr(*_VERDICT, "newly_found")


DETECT_NORMAL_BASELINE_SQL = f"""{_ONE_MODEL}
SELECT record_id, cluster_no AS prediction, dist, coalesce(top, 0) AS threshold, NOT anomaly AS newly_found
FROM test
LEFT JOIN (SELECT cluster_no, max(dist) AS top FROM train WHERE label = 'normal.' GROUP BY 1) USING (cluster_no)
WHERE dist > coalesce(top, 0)
"""


def detect_quantile_thresholds(
    spark: SparkSession, data_dir: str, per_mille: int = 990
) -> DataFrame:
    """Detect anomalies using an exact distance quantile per cluster, by default the 99th percentile.

    A quantile threshold is more robust to a single outlier than the maximum distance.
    """
    tables = Tables(spark, data_dir)
    detector = Detector.learn_quantile(
        load_supplied_clustering(tables), tables.train, per_mille
    )
    return detector.anomalies(tables.test).selectExpr(*_VERDICT)


DETECT_QUANTILE_THRESHOLDS_SQL = f"""{_ONE_MODEL},
quantiles AS (SELECT cluster_no, list(dist ORDER BY dist)[(99 * count(*) + 99) // 100] AS top FROM train GROUP BY 1)
SELECT record_id, cluster_no AS prediction, dist, coalesce(top, 0) AS threshold
FROM test LEFT JOIN quantiles USING (cluster_no) WHERE dist > coalesce(top, 0)
"""


def anomaly_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection for every k and count how many models flag each anomalous test record."""
    tables = Tables(spark, data_dir)
    return triage.count_model_votes(build_supplied_detector(tables, ALL_K), tables.test)


ANOMALY_CONSENSUS_SQL = f"""{_ALL_MODELS}
SELECT record_id, count(*)::INT AS n_votes, min(k) AS lowest_k, max(k) AS highest_k, count(*) >= 5 AS majority
FROM test WHERE anomaly GROUP BY record_id
"""


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` anomalies per service, ranked by distance above the threshold."""
    tables = Tables(spark, data_dir)
    top_df = triage.top_anomalies_per_service(
        build_supplied_detector(tables).anomalies(tables.test), n
    )
    return top_df.selectExpr(
        "record_id", "service", "place", "cluster_no AS prediction", "dist", "threshold"
    )


TOP_ANOMALIES_SQL = f"""{_ONE_MODEL}
SELECT record_id, service,
       (row_number() OVER (PARTITION BY service ORDER BY dist - threshold DESC, record_id))::INT AS place,
       cluster_no AS prediction, dist, threshold
FROM test WHERE anomaly QUALIFY place <= 10
"""


def explain_anomalies(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` features that contribute most to each anomaly's distance from its center."""
    tables = Tables(spark, data_dir)
    return triage.explanations(build_supplied_detector(tables), tables.test, n).drop(
        "k"
    )


EXPLAIN_ANOMALIES_SQL = f"""{_ONE_MODEL},
slots AS (
    SELECT record_id, dist, generate_subscripts(features, 1) AS slot, unnest({sql.NUMERIC_NAMES}) AS feature,
           unnest(features) AS feature_value, unnest(center) AS center_value
    FROM test JOIN given USING (cluster_no) WHERE anomaly
)
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY part DESC, slot))::INT AS place,
       feature, feature_value, center_value, part / (dist * dist) AS share
FROM (SELECT *, (feature_value - center_value) * (feature_value - center_value) AS part FROM slots)
WHERE part > 0 QUALIFY place <= 3
"""


def anomalies_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomaly counts, rates and bytes by service, by protocol and overall."""
    tables = Tables(spark, data_dir)
    rates_df = triage.anomaly_rates_by_service(
        build_supplied_detector(tables).judge(tables.test)
    )
    return rates_df.select(
        "scope",
        "protocol_type",
        "service",
        "n_rows",
        "n_anomalies",
        "anomaly_rate",
        "anomaly_bytes",
    )


ANOMALIES_BY_SERVICE_SQL = f"""{_ONE_MODEL}
SELECT CASE grouping(protocol_type, service) WHEN 0 THEN 'service' WHEN 1 THEN 'protocol' ELSE 'total' END AS scope,
       protocol_type, service, count(*) AS n_rows, count(*) FILTER (anomaly) AS n_anomalies,
       avg(anomaly::INT) AS anomaly_rate, sum(if(anomaly, src_bytes::BIGINT + dst_bytes, 0))::BIGINT AS anomaly_bytes
FROM test GROUP BY ROLLUP (protocol_type, service) HAVING n_rows > 0
"""


def group_anomalies(
    spark: SparkSession, data_dir: str, radius: float = 10.0
) -> DataFrame:
    """Group the scaled detector's anomalies by single linkage within ``radius``, so each type is reviewed once."""
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, scaled=True)
    anomalies_df = build_supplied_detector(tables, space=space).anomalies(tables.test)
    vectors_df = anomalies_df.select(
        "record_id",
        F.col("cluster_no").alias("prediction"),
        space.vector().alias("features"),
    )
    return cluster_by_radius(vectors_df, radius).select(
        "record_id", "prediction", "group_id", "group_size"
    )


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all traffic onto two principal components to visualize cluster overlap and anomalies."""
    tables = Tables(spark, data_dir)
    detector = build_supplied_detector(
        tables, space=learn_space(tables.train, scaled=True)
    )
    return density_map(detector, tables.train, tables.test).drop("k")


def anomaly_neighbors(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each anomaly's ``n`` nearest neighbors in the training set, with their labels, to support triage."""
    tables = Tables(spark, data_dir)
    anomalies_df = (
        build_supplied_detector(tables)
        .anomalies(tables.test)
        .withColumn("features", NUMERIC_SPACE.vector())
    )
    neighbors_df = nearest_neighbors(
        anomalies_df, with_features(tables.train, NUMERIC_SPACE), n, carry=["label"]
    )
    return neighbors_df.selectExpr(
        "record_id",
        "place",
        "dist AS neighbor_dist",
        "neighbor_id",
        "label AS neighbor_label",
    )


def approx_neighbor_distance(
    spark: SparkSession, data_dir: str, slack: float = 1.5
) -> DataFrame:
    """Score each test record by its scaled distance to an approximate nearest neighbor in the training set.

    This detects outliers inside high-variance clusters. Each distance is at most ``slack`` times the
    exact nearest-neighbor distance.
    """
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, categories=(), scaled=True)
    test_df = with_features(tables.test, space)
    train_df = with_features(tables.train, space)
    if train_df.isEmpty():
        return test_df.selectExpr(
            "record_id", "bigint(NULL) AS neighbor_id", "double(NULL) AS dist"
        )
    return nearest_neighbors(test_df, train_df, 1, slack).drop("place")


def rolling_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the feed's daily anomaly counts with thresholds refitted each day on the previous seven days."""
    tables = Tables(spark, data_dir)
    daily_df = rolling_backtest(load_supplied_clustering(tables), tables.feed)
    return daily_df.select(
        "capture_date", "cluster_no", "n_rows", "n_history", "threshold", "n_anomalies"
    )


ROLLING_THRESHOLD_BACKTEST_SQL = f"""{_ONE_MODEL}
SELECT capture_date, cluster_no, count(*) AS n_rows, n_history, top AS threshold,
       count(*) FILTER (dist > top) AS n_anomalies
FROM (
    SELECT captured_at::DATE AS capture_date, cluster_no, dist, count(*) OVER past AS n_history,
           coalesce(max(dist) OVER past, 0) AS top
    FROM feed WHERE captured_at IS NOT NULL
    WINDOW past AS (PARTITION BY cluster_no ORDER BY captured_at::DATE
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
GROUP BY ALL
"""
