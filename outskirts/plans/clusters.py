"""Jobs that assign training records to the supplied centers and profile the resulting clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.vectors import distance_to
from outskirts.operators import cluster_profiles, comparison
from outskirts.operators.encoding import NUMERIC_SPACE, learn_space, filter_valid_rows
from outskirts.operators.ranking import top_n_per_group
from outskirts.operators.recipes import DEFAULT_K
from outskirts.operators.scoring import CLUSTER_KEY, cluster_statistics, model_scores
from outskirts.plans import sql
from outskirts.plans.context import (
    ALL_K,
    resolve_output_folder,
    supplied_centers,
    load_supplied_clustering,
)
from outskirts.schema import NUMERICS
from outskirts.sources.stored_table import VersionedTable
from outskirts.sources.tables import Tables

_ONE_MODEL = sql.supplied_models_cte(DEFAULT_K)
_ALL_MODELS = sql.supplied_models_cte()


def euclidean_distance(
    spark: SparkSession, data_dir: str, cluster_no: int = 0
) -> DataFrame:
    """Compute each training record's Euclidean distance to the specified center, which need not be its nearest."""
    tables = Tables(spark, data_dir)
    center = load_supplied_clustering(tables).models[DEFAULT_K].centers[cluster_no]
    return filter_valid_rows(tables.train, NUMERIC_SPACE).select(
        "record_id", distance_to(NUMERICS, center).alias("dist")
    )


EUCLIDEAN_DISTANCE_SQL = f"""
SELECT record_id, list_distance(features, (SELECT center FROM supplied_centers WHERE k = 20 AND cluster_no = 0)) AS dist
FROM {sql.with_vectors("train_connections")}
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training record to its nearest center, returning the cluster as ``prediction`` and the distance."""
    tables = Tables(spark, data_dir)
    return (
        load_supplied_clustering(tables)
        .assign(tables.train)
        .selectExpr("record_id", "cluster_no AS prediction", "dist")
    )


ASSIGN_CLUSTERS_SQL = (
    f"{_ONE_MODEL} SELECT record_id, cluster_no AS prediction, dist FROM train"
)


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record's cluster and distance to its center, a threshold-free anomaly score."""
    tables = Tables(spark, data_dir)
    return (
        load_supplied_clustering(tables)
        .assign(tables.test)
        .selectExpr("record_id", "cluster_no AS prediction", "dist")
    )


DISTANCE_TO_CENTER_SQL = (
    f"{_ONE_MODEL} SELECT record_id, cluster_no AS prediction, dist FROM test"
)


def cluster_members(
    spark: SparkSession, data_dir: str, output: str | None = None, cluster_no: int = 0
) -> DataFrame:
    """Write all training vectors partitioned by cluster, then read back the partition for ``cluster_no``."""
    tables = Tables(spark, data_dir)
    schema = "cluster_no int, record_id bigint, features array<double>"
    members_table = VersionedTable(
        resolve_output_folder(spark, output, "members"), schema, F.col("cluster_no")
    )
    members_table.overwrite(
        load_supplied_clustering(tables)
        .assign(tables.train)
        .withColumn("features", NUMERIC_SPACE.vector())
    )
    return members_table.read([cluster_no]).drop("cluster_no")


CLUSTER_MEMBERS_SQL = (
    f"{_ONE_MODEL} SELECT record_id, features FROM train WHERE cluster_no = 0"
)


def _compute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return cluster_statistics(load_supplied_clustering(tables, ALL_K), tables.train)


def cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean distance and threshold per model and cluster, including empty clusters."""
    return _compute_statistics(spark, data_dir).select(
        *CLUSTER_KEY, "n_rows", "mean_dist", "threshold"
    )


CLUSTER_THRESHOLDS_SQL = f"{_ALL_MODELS} SELECT * FROM clusters"


def cluster_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean distance and its share of the model's score."""
    score_share = F.expr(
        "try_divide(mean_dist, sum(mean_dist) OVER (PARTITION BY k))"
    ).alias("score_share")
    return _compute_statistics(spark, data_dir).select(
        *CLUSTER_KEY, "mean_dist", score_share
    )


CLUSTER_MEAN_DISTANCE_SQL = f"""{_ALL_MODELS}
SELECT k, cluster_no, mean_dist, mean_dist / nullif(sum(mean_dist) OVER (PARTITION BY k), 0) AS score_share
FROM clusters
"""


def clustering_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model on the training set and count its non-empty clusters."""
    return model_scores(_compute_statistics(spark, data_dir))


CLUSTERING_SCORE_SQL = f"""{_ALL_MODELS}
SELECT k, any_value(score) AS score, count(DISTINCT cluster_no)::INT AS n_nonempty, count(dist) AS n_rows,
       coalesce(sum(dist), 0) AS sum_dist, coalesce(sum(dist * dist), 0) AS sum_sq_dist
FROM (SELECT k, sum(mean_dist) / k AS score FROM clusters GROUP BY k) LEFT JOIN train USING (k) GROUP BY k
"""


def compare_feature_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how one-hot encoding and scaling affect the score and anomaly count for the same centers."""
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, scaled=True)
    spaces = {
        "numeric": space.reduced(one_hot=False, scaled=False),
        "one_hot": space.reduced(one_hot=True, scaled=False),
        "one_hot_scaled": space,
    }
    return comparison.compare_spaces(
        supplied_centers(tables), spaces, tables.train, tables.test
    ).drop("k")


def _feature_space_sql(space_name: str, vector_col: str) -> str:
    models_sql = f"(SELECT list({vector_col} ORDER BY record_id) AS centers FROM encoded WHERE data_set = 'center')"
    vectors_sql = f"(SELECT data_set, {vector_col} AS features FROM encoded)"
    return f"""(
    WITH placed AS {sql.assigned(vectors_sql, models_sql)},
    trained AS (SELECT cluster_no, avg(dist) AS mean, max(dist) AS top FROM placed WHERE data_set = 'train' GROUP BY 1)
    SELECT '{space_name}' AS feature_space, max(len(features))::INT AS width,
           (SELECT count(*) FROM trained)::INT AS n_nonempty,
           (SELECT coalesce(sum(mean), 0) / 20 FROM trained) AS score,
           count(*) FILTER (data_set = 'test' AND dist > coalesce(top, 0)) AS n_anomalies
    FROM placed LEFT JOIN trained USING (cluster_no)
)"""


COMPARE_FEATURE_SPACES_SQL = f"""{sql.ENCODED_CTE}
{_feature_space_sql("numeric", "numerics")} UNION ALL {_feature_space_sql("one_hot", "one_hot")}
UNION ALL {_feature_space_sql("one_hot_scaled", "scaled")}
"""


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by silhouette score, which, unlike the clustering score, does not reward empty clusters."""
    tables = Tables(spark, data_dir)
    return comparison.silhouette_scores(
        load_supplied_clustering(tables, ALL_K), tables.train
    )


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of models on the training set."""
    tables = Tables(spark, data_dir)
    return comparison.adjusted_rand_scores(
        load_supplied_clustering(tables, ALL_K), tables.train
    )


CLUSTERING_AGREEMENT_SQL = f"""{_ALL_MODELS},
cells AS (
    SELECT a.k AS k_low, b.k AS k_high, a.cluster_no AS i, b.cluster_no AS j, count(*)::DOUBLE AS n
    FROM train a JOIN train b ON a.record_id = b.record_id AND a.k < b.k GROUP BY ALL
),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY k_low, k_high, i) AS n_i, sum(n) OVER (PARTITION BY k_low, k_high, j) AS n_j
    FROM cells
),
pairs AS (
    SELECT k_low, k_high, count(*) AS n_cells, sum(n * (n - 1)) AS shared, sum(n * (n_i - 1)) AS low,
           sum(n * (n_j - 1)) AS high, low * high / nullif(sum(n) * (sum(n) - 1), 0) AS expected
    FROM margins GROUP BY k_low, k_high
)
SELECT k_low, k_high, coalesce(n_cells, 0) AS n_cells,
       coalesce((shared - expected) / nullif((low + high) / 2 - expected, 0), 1) AS adjusted_rand
FROM (SELECT a.k AS k_low, b.k AS k_high FROM models a JOIN models b ON a.k < b.k) LEFT JOIN pairs USING (k_low, k_high)
"""


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's share of records and mean distance between the training and test sets."""
    tables = Tables(spark, data_dir)
    drift_df = cluster_profiles.cluster_drift(
        load_supplied_clustering(tables), tables.train, tables.test
    )
    return drift_df.select(
        "cluster_no",
        "n_train",
        "n_test",
        "train_share",
        "test_share",
        "train_mean_dist",
        "test_mean_dist",
    )


CLUSTER_DRIFT_SQL = f"""{_ONE_MODEL}
SELECT cluster_no, n_rows AS n_train, count(dist) AS n_test,
       n_rows / nullif((SELECT count(*) FROM train), 0) AS train_share,
       count(dist) / nullif((SELECT count(*) FROM test), 0) AS test_share,
       mean_dist AS train_mean_dist, coalesce(avg(dist), 0) AS test_mean_dist
FROM clusters LEFT JOIN test USING (cluster_no) GROUP BY cluster_no, n_rows, mean_dist
"""


def threshold_setters(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each cluster's ``n`` farthest training records, to show what kind of record sets its threshold."""
    tables = Tables(spark, data_dir)
    assigned_df = load_supplied_clustering(tables).assign(tables.train)
    farthest_df = top_n_per_group(
        assigned_df, ["cluster_no"], [F.desc("dist"), "record_id"], n
    )
    return farthest_df.select(
        "cluster_no", "place", "record_id", "dist", "service", "label"
    )


THRESHOLD_SETTERS_SQL = f"""{_ONE_MODEL}
SELECT cluster_no, (row_number() OVER (PARTITION BY cluster_no ORDER BY dist DESC, record_id))::INT AS place,
       record_id, dist, service, label
FROM train QUALIFY place <= 5
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each cluster's distances as candidate thresholds."""
    tables = Tables(spark, data_dir)
    assigned_df = load_supplied_clustering(tables, ALL_K).assign(tables.train)
    quantiles_df = cluster_profiles.distance_quantiles(
        assigned_df, per_milles=(500, 900, 990, 999)
    )
    return quantiles_df.select(*CLUSTER_KEY, "per_mille", "n_rows", "dist")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric feature per cluster, giving a profile that is robust to outliers."""
    tables = Tables(spark, data_dir)
    return cluster_profiles.feature_quantiles(
        load_supplied_clustering(tables).assign(tables.train)
    ).drop("k")


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vectors per cluster, to find large groups of duplicates that increasing k cannot split."""
    tables = Tables(spark, data_dir)
    return cluster_profiles.distinct_vectors(
        load_supplied_clustering(tables), tables.train
    ).drop("k")
