"""Tests that bisecting K-means chooses splits from the full dataset and has no depth limit."""

import numpy as np
import pandas as pd
import pytest

from outskirts.operators.bisecting import fit_tree, describe_hierarchy
from outskirts.operators.blocks import VectorBlocks
from outskirts.operators.encoding import FeatureSpace, learn_space
from outskirts.operators.kmeans import DataSummary, summarize
from outskirts.runtime import TooLargeError

SPACE_1D = FeatureSpace(["x"])


def make_1d_blocks(spark, values):
    return VectorBlocks.cached(
        spark.createDataFrame(pd.DataFrame({"x": np.array(values, float)})), SPACE_1D
    )


def test_splits_rare_services_without_depth_limit(spark):
    df = spark.range(2000).selectExpr(
        "0D AS x", "if(id < 120, concat('rare', id), 'web') AS service"
    )
    with VectorBlocks.cached(
        df, learn_space(df, ["x"], ["service"], scaled=True)
    ) as blocks:
        tree = fit_tree(blocks, summarize(blocks, 100), 100)
        assert (
            len(tree.leaves) == 100
            and blocks.cluster_totals([tree])[0].counts.min() > 0
        )
        with pytest.raises(TooLargeError, match="cannot be numbered"):
            describe_hierarchy(blocks, tree)


def test_splits_high_variance_leaf_with_one_sampled_record(spark):
    with make_1d_blocks(
        spark, [0, 1, 2] * 10 + [1000, 1001, 1100, 1101] * 50
    ) as blocks:
        summary = DataSummary.of(
            blocks, np.array([[0.0], [1.0], [2.0], [1000.0]]), seed=1
        )
        assert sorted(fit_tree(blocks, summary, 3).centers.ravel()) == [
            1,
            1000.5,
            1100.5,
        ]


def test_split_order_uses_full_dataset_not_sample(spark):
    # The sampled records are 10 apart in the first group and 1 apart in the second, whose full range exceeds 100.
    with make_1d_blocks(spark, [0, 10] * 50 + [1000, 1001, 1100, 1101] * 25) as blocks:
        tree = fit_tree(
            blocks,
            DataSummary.of(
                blocks, np.array([[0.0], [10.0], [1000.0], [1001.0]]), seed=1
            ),
            4,
        )
    assert sorted(tree.cut(3).centers.ravel()) == [5, 1000.5, 1100.5]
    assert sorted(tree.centers.ravel()) == [0, 10, 1000.5, 1100.5]
