"""Tests for feature encoding against hand-computed values and MLlib's transformers."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from outskirts.operators import encoding
from outskirts.operators.encoding import learn_space, with_features
from outskirts.runtime import TooLargeError

SCHEMA = "c string, x double, z double"
TRAIN = [
    ("b", 1.0, 0.1),
    ("a", 2.0, 0.1),
    ("c", 3.0, 0.1),
    ("c", 6.0, 0.1),
    ("d", None, 0.1),
    (None, 9.0, 9.0),
]


def test_large_vocabulary_indexes_exact_matches_only(spark):
    vocabulary = ["", "é", "web ", "Web", *(f"service{i}" for i in range(600))]
    space = encoding.FeatureSpace(["x"], {"c": vocabulary})
    df = spark.createDataFrame(
        [(value, 7.0) for value in [*vocabulary, "web", "e", None]],
        "c string, x double",
    )
    assert dict(df.select("c", space.index("c")).collect()) == {
        **{value: index for index, value in enumerate(vocabulary)},
        **dict.fromkeys(["web", "e", None]),
    }
    vectors = dict(
        df.filter("c IN ('é', 'service599', 'web')")
        .select("c", space.vector())
        .collect()
    )
    assert {
        value: np.flatnonzero(vector).tolist() for value, vector in vectors.items()
    } == {
        "é": [0, 2],
        "service599": [0, 604],
        "web": [0],
    }


def test_categories_are_indexed_by_frequency_then_alphabetically(spark):
    space = learn_space(
        spark.createDataFrame(TRAIN, SCHEMA), ["x", "z"], ["c"], scaled=False
    )
    assert space.slot_names() == ["x", "z", "c=c", "c=a", "c=b"]


def test_unseen_categories_and_zero_variance_features_encode_as_zero(spark):
    space = learn_space(
        spark.createDataFrame(TRAIN, SCHEMA), ["x", "z"], ["c"], scaled=True
    )
    vector = (
        with_features(spark.createDataFrame([("q", 1.0, 9.0)], SCHEMA), space)
        .first()
        .features
    )
    assert vector == pytest.approx([0.4629100498862757, 0, 0, 0, 0], abs=1e-15)


def test_jvm_and_python_vectors_match_mllib(spark):
    columns = [
        "sqrt(id) AS `x y`",
        "id % 7 AS count",
        "string(id % 4) AS c",
        "string(id > 9) AS d",
    ]
    df = spark.range(300).selectExpr(*columns)
    stages = [
        StringIndexer(inputCols=["c", "d"], outputCols=["c_index", "d_index"]),
        OneHotEncoder(
            inputCols=["c_index", "d_index"],
            outputCols=["c_vec", "d_vec"],
            dropLast=False,
        ),
        VectorAssembler(
            inputCols=["x y", "count", "c_vec", "d_vec"], outputCol="plain"
        ),
        StandardScaler(inputCol="plain", outputCol="scaled", withMean=False),
    ]
    space = learn_space(df, ["x y", "count"], ["c", "d"], scaled=True)
    mllib_df = Pipeline(stages=stages).fit(df).transform(df)
    encoded_df = mllib_df.select(
        vector_to_array("scaled"), space.vector(), space.packed()
    )
    expected, vectors, packed = map(np.array, zip(*encoded_df.collect(), strict=True))
    assert_allclose(vectors, expected, rtol=1e-12)
    assert_array_equal(next(space.layout().tiles(packed)).values, vectors)


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = spark.range(1000).selectExpr("2e9 + id % 2 AS x")
    [stddev] = learn_space(df, ["x"], [], scaled=True).deviations
    assert stddev == pytest.approx(np.std([0, 1] * 500, ddof=1), rel=1e-14)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_stddev_is_zero_with_fewer_than_two_rows(spark, n_rows):
    space = learn_space(
        spark.createDataFrame(TRAIN[:n_rows], SCHEMA), ["x", "z"], ["c"], scaled=True
    )
    assert space.deviations == [0.0] * (2 + n_rows)


def test_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 10)
    with pytest.raises(TooLargeError, match="more than 10 category values"):
        learn_space(
            spark.range(11).selectExpr("id", "string(id) AS c"),
            ["id"],
            ["c"],
            scaled=False,
        )
