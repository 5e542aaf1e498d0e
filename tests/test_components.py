"""Tests for distributed and task-local connected components, and the materialization and broadcast helpers."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outskirts import runtime
from outskirts.operators.components import connected_components, union_components
from tests import brute_force as brute


def test_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(3).sample(range(40, 80), 40)
    edges = [*zip(path, path[1:]), *((30, leaf) for leaf in range(1, 30)), (35, 35)]
    actual = dict(
        connected_components(
            runtime.create_local_df(spark, edges, "node long, neighbor long")
        ).collect()
    )
    assert [actual.get(node, node) for node in range(80)] == brute.components(80, edges)


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_components_merges_edges_in_batches(edges):
    roots = np.arange(30)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        roots = union_components(roots, *batch.T)
    assert roots.tolist() == brute.components(30, edges)


def test_materialized_deletes_temp_table_and_restores_session_conf(spark):
    original_conf = spark.conf.get(runtime.RELEASE_SHUFFLES)
    with runtime.materialized(
        spark.range(10).groupBy((F.col("id") % 2).alias("odd")).count(), "counts"
    ) as temp_df:
        copy_df = runtime.materialize(temp_df, "copy")
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
    assert not temp_dir.exists()
    assert sorted(copy_df.collect()) == [(0, 5), (1, 5)]
    assert spark.conf.get(runtime.RELEASE_SHUFFLES) == original_conf


@pytest.mark.parametrize(("width", "hinted"), [(10, True), (10_000, False)])
def test_broadcast_hint_depends_on_lookup_size_in_bytes(
    spark, monkeypatch, width, hinted
):
    monkeypatch.setattr(runtime, "MAX_LOOKUP_BYTES", 5_000)
    lookup_df = runtime.broadcast_if_small(
        spark.range(3).withColumn("text", F.repeat(F.lit("x"), width))
    )
    plan = lookup_df._jdf.queryExecution().analyzed().toString()
    assert ("broadcast" in plan) == hinted and "LocalRelation" not in plan
    assert lookup_df.count() == 3
