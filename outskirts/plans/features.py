"""Jobs that build feature vectors and profile the input features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.vectors import all_valid
from outskirts.operators import profiling
from outskirts.operators.encoding import (
    NUMERIC_SPACE,
    build_category_dictionary,
    learn_space,
    filter_valid_rows,
    with_features,
)
from outskirts.plans import sql
from outskirts.schema import CATEGORIES, FEATURES, LABEL, NUMERICS
from outskirts.sources.tables import Tables


def drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records without the label column, as used for model fitting."""
    return Tables(spark, data_dir).train.drop(LABEL)


DROP_LABEL_SQL = "SELECT * EXCLUDE (label) FROM train_connections"


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records' numeric columns, in schema order."""
    return Tables(spark, data_dir).train.select("record_id", *NUMERICS)


NUMERIC_FEATURES_SQL = (
    "SELECT * EXCLUDE (protocol_type, service, flag, label) FROM train_connections"
)


def assemble_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training record's numeric features into a vector, skipping records missing any of them."""
    return with_features(Tables(spark, data_dir).train, NUMERIC_SPACE).select(
        "record_id", "features"
    )


ASSEMBLE_NUMERIC_SQL = (
    f"SELECT record_id, features FROM {sql.with_vectors('train_connections')}"
)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index protocols, services and flags by their frequency in complete training records."""
    train_df = Tables(spark, data_dir).train
    return build_category_dictionary(train_df.filter(all_valid(train_df, FEATURES)))


INDEX_CATEGORIES_SQL = f"{sql.ENCODED_CTE} SELECT * FROM dictionary"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test record's categorical features as indices and one-hot vectors using the training dictionary."""
    tables = Tables(spark, data_dir)
    space = learn_space(tables.train, scaled=False)
    return filter_valid_rows(tables.test, space).select(
        "record_id",
        *(space.index(name).alias(f"{name}_index") for name in CATEGORIES),
        *(space.category_slots(name).alias(f"{name}_vec") for name in CATEGORIES),
    )


ONE_HOT_ENCODE_SQL = f"""{sql.ENCODED_CTE}
SELECT record_id, list_position(protocol_type_vec, 1) - 1 AS protocol_type_index,
       list_position(service_vec, 1) - 1 AS service_index, list_position(flag_vec, 1) - 1 AS flag_index,
       protocol_type_vec, service_vec, flag_vec
FROM mixed WHERE data_set = 'test'
"""


def assemble_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble numeric and one-hot encoded features into a vector for each complete training record."""
    train_df = Tables(spark, data_dir).train
    return with_features(train_df, learn_space(train_df, scaled=False)).select(
        "record_id", "features"
    )


ASSEMBLE_MIXED_SQL = f"{sql.ENCODED_CTE} SELECT record_id, one_hot AS features FROM mixed WHERE data_set = 'train'"


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and test sets identically, dividing each feature by its training standard deviation."""
    tables = Tables(spark, data_dir)
    combined_df = profiling.both_sets(tables.train, tables.test)
    return with_features(combined_df, learn_space(tables.train, scaled=True)).select(
        "data_set", "record_id", "features"
    )


SCALE_FEATURES_SQL = f"""{sql.ENCODED_CTE}
SELECT data_set, record_id, scaled AS features FROM encoded WHERE data_set <> 'center'
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature in the training and test sets.

    Reports null, non-finite, valid and zero counts, plus the range, mean and standard deviation.
    """
    tables = Tables(spark, data_dir)
    return profiling.feature_profile(profiling.both_sets(tables.train, tables.test))


_VALUES = f"(SELECT data_set, unnest({sql.NUMERIC_NAMES}) AS feature, unnest({sql.VECTOR}) AS x FROM {sql.TRAIN_TEST_UNION})"
FEATURE_PROFILE_SQL = f"""
SELECT data_set, feature, count(*) - count(x) AS n_null, count(x) - count(valid) AS n_not_finite,
       count(valid) AS n_valid, count(*) FILTER (valid = 0) AS n_zero, min(valid) AS min_value,
       max(valid) AS max_value, avg(valid) AS mean_value, stddev_samp(valid) AS std_value
FROM (SELECT *, if(isfinite(x), x, NULL) AS valid FROM {_VALUES}) GROUP BY ALL
"""


def encoding_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List test values lost in encoding and scaling: unseen categories and changes to zero-variance features."""
    tables = Tables(spark, data_dir)
    return profiling.blind_spots(tables.train, tables.test)


ENCODING_BLIND_SPOTS_SQL = f"""{sql.ENCODED_CTE},
numbers AS (
    SELECT data_set, record_id, unnest({sql.NUMERIC_NAMES}) AS column_name, unnest(features) AS x FROM complete
),
constants AS (
    SELECT column_name, min(x) AS usual FROM numbers WHERE data_set = 'train' GROUP BY 1 HAVING usual = max(x)
)
SELECT record_id, column_name, 'unseen_category' AS kind, category, NULL AS train_value, NULL AS test_value
FROM (SELECT record_id, unnest({list(CATEGORIES)}) AS column_name, unnest([protocol_type, service, flag]) AS category
      FROM complete WHERE data_set = 'test')
ANTI JOIN dictionary USING (column_name, category)
UNION ALL
SELECT record_id, column_name, 'constant_changed', NULL, usual, x
FROM numbers JOIN constants USING (column_name) WHERE data_set = 'test' AND x <> usual
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's train-to-test drift (Kolmogorov-Smirnov statistic) as a signal to retrain."""
    tables = Tables(spark, data_dir)
    return profiling.feature_drift(tables.train, tables.test)


FEATURE_DRIFT_SQL = f"""WITH
counts AS (
    SELECT feature, x, count(*) FILTER (data_set = 'train') AS a, count(*) FILTER (data_set = 'test') AS b
    FROM {_VALUES} WHERE isfinite(x) GROUP BY ALL
),
gaps AS (
    SELECT *, sum(a) OVER below / nullif(sum(a) OVER whole, 0) - sum(b) OVER below / nullif(sum(b) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, coalesce(sum(a), 0)::BIGINT AS n_train, coalesce(sum(b), 0)::BIGINT AS n_test, max(abs(gap)) AS max_gap
FROM (SELECT unnest({sql.NUMERIC_NAMES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature
"""
