"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries.

The queries define a job's expected output. They are used in tests and never run on Spark.
"""

from __future__ import annotations

from outskirts.schema import CATEGORIES, FEATURES, FIELD_TYPES, NUMERICS

FEATURE_COLUMNS = ", ".join(f'"{name}"' for name in FEATURES)
VECTOR = "[" + ", ".join(f'"{name}"' for name in NUMERICS) + "]::DOUBLE[]"
NUMERIC_NAMES = str(list(NUMERICS))
NUMERICS_VALID = (
    "coalesce("
    + " AND ".join(f'isfinite("{name}"::DOUBLE)' for name in NUMERICS)
    + ", false)"
)
IS_COMPLETE = " AND ".join(
    [NUMERICS_VALID, *(f"{name} IS NOT NULL" for name in CATEGORIES)]
)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

TRAIN_TEST_UNION = """(
    SELECT 'train' AS data_set, * FROM train_connections UNION ALL SELECT 'test', * FROM test_connections
)"""


def with_vectors(table: str, condition: str = NUMERICS_VALID) -> str:
    """Return a subquery that filters ``table`` by ``condition`` and assembles numeric columns into ``features``."""
    return f"(SELECT *, {VECTOR} AS features FROM {table} WHERE {condition})"


def assigned(vectors: str, models: str = "models") -> str:
    """Return a subquery assigning rows to each model's nearest center, adding ``k``, ``cluster_no`` and ``dist``."""
    return f"""(
    SELECT * EXCLUDE (centers, dists), (list_position(dists, list_min(dists)) - 1)::INT AS cluster_no,
           list_min(dists) AS dist
    FROM (SELECT *, list_transform(centers, lambda c: list_distance(features, c)) AS dists FROM {vectors}, {models})
)"""


def supplied_models_cte(k: int | None = None) -> str:
    """Return CTEs for ``train`` assignments, ``clusters`` statistics, and ``test`` and ``feed`` anomaly flags."""
    return f"""WITH
given AS (SELECT * FROM supplied_centers WHERE k = {k or "k"}),
models AS (SELECT k, list(center ORDER BY cluster_no) AS centers FROM given GROUP BY k),
train AS {assigned(with_vectors("train_connections"))},
clusters AS (
    SELECT k, cluster_no, count(dist) AS n_rows, coalesce(avg(dist), 0) AS mean_dist,
           coalesce(max(dist), 0) AS threshold
    FROM given LEFT JOIN train USING (k, cluster_no) GROUP BY ALL
),
test AS (
    SELECT t.*, threshold, dist > threshold AS anomaly
    FROM {assigned(with_vectors("test_connections"))} t JOIN clusters USING (k, cluster_no)
),
feed AS (
    SELECT t.*, threshold, dist > threshold AS anomaly
    FROM {assigned(with_vectors("(SELECT DISTINCT * FROM connection_feed)"))} t JOIN clusters USING (k, cluster_no)
)"""


# CTEs for the category ``dictionary`` and the ``encoded`` features of all complete rows and the k = 20 centers.
ENCODED_CTE = f"""WITH
complete AS {with_vectors(TRAIN_TEST_UNION, IS_COMPLETE)},
dictionary AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1)::INT AS category_index
    FROM (
        SELECT column_name, category, count(*) AS n_rows
        FROM (SELECT unnest({list(CATEGORIES)}) AS column_name, unnest([{", ".join(CATEGORIES)}]) AS category
              FROM complete WHERE data_set = 'train')
        GROUP BY ALL
    )
),
known AS (
    SELECT list(category ORDER BY category_index) FILTER (column_name = 'protocol_type') AS protocols,
           list(category ORDER BY category_index) FILTER (column_name = 'service') AS services,
           list(category ORDER BY category_index) FILTER (column_name = 'flag') AS flags
    FROM dictionary
),
mixed AS (
    SELECT data_set, record_id, features AS numerics,
           list_transform(protocols, lambda v: (v = protocol_type)::DOUBLE) AS protocol_type_vec,
           list_transform(services, lambda v: (v = service)::DOUBLE) AS service_vec,
           list_transform(flags, lambda v: (v = flag)::DOUBLE) AS flag_vec,
           list_concat(features, protocol_type_vec, service_vec, flag_vec) AS one_hot
    FROM known, (
        SELECT data_set, record_id, protocol_type, service, flag, features FROM complete
        UNION ALL SELECT 'center', cluster_no, protocol_type, service, flag, center FROM supplied_centers WHERE k = 20
    )
),
spread AS (
    SELECT list(deviation ORDER BY slot) AS deviations
    FROM (
        SELECT slot, if(min(x) = max(x), 0, stddev_samp(x)) AS deviation
        FROM (SELECT unnest(one_hot) AS x, generate_subscripts(one_hot, 1) AS slot FROM mixed WHERE data_set = 'train')
        GROUP BY slot
    )
),
encoded AS (
    SELECT mixed.*, list_transform(list_zip(one_hot, deviations), lambda p: if(p[2] > 0, p[1] / p[2], 0)) AS scaled
    FROM mixed, spread
)"""


def _cast_field_sql(position: int, name: str, data_type: str) -> str:
    field_expr = f"pieces[{position}]"
    if data_type == "string":
        return f"nullif({field_expr}, '') AS {name}"
    pattern = (
        "[+-]?[0-9]+" if data_type == "int" else f"{NUMBER_PATTERN}|NaN|[+-]?Infinity"
    )
    return f"""if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {data_type}), NULL) AS "{name}" """


# Subquery that splits capture lines into ``pieces`` and casts them to typed columns.
PARSED_LINES = f"""(
    SELECT *, {", ".join(_cast_field_sql(position, *field) for position, field in enumerate(FIELD_TYPES.items(), 1))}
    FROM (SELECT *, string_split(raw_line, ',') AS pieces FROM connection_lines)
)"""
