"""Tests for the shared execution patterns, including skewed inputs where one key has a third of the rows."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from tallyframe.plans.components import connected_components
from tallyframe.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    materialize_lookup,
)
from tallyframe.plans.ordering import with_position
from tallyframe.plans.scratch import materialize, create_scratch_folder, scratch_scope
from tests.support import assert_same_rows, make_df, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )


def test_row_numbers_and_running_sums_are_global_across_partitions(spark):
    rows = [(i, i % 7) for i in range(2000)]
    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, rows, "id int, n bigint").repartition(5)
        ranked = with_position(df, [desc("n"), "id"], running_sums={"so_far": "n"})
        assert len(ranked.inputFiles()) > 4
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_sums = accumulate(n for _, n in rows)
    assert_same_rows(
        ranked,
        [(*row, pos, next(running_sums)) for pos, row in enumerate(rows, start=1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_join, how):
    df = skewed.union(make_df(spark, [(None,)], "key bigint"))
    lookup = spark.range(0, 1000, 2).selectExpr(
        "CAST(id AS INT) AS key", "-id AS found"
    )
    actual = lookup_join(df, lookup, ["key"], how)
    expected = df.join(lookup, "key", how)
    assert (
        actual.toArrow().sort_by("key").to_pydict()
        == expected.toArrow().sort_by("key").to_pydict()
    )


def test_hot_key_is_spread_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark, skewed
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000", **NO_COALESCE_CONF}):
        joined = lookup_join(skewed, spark.range(90_000).toDF("key"), ["key"])
        partition_counts = (
            joined.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        sizes = [size for _, size in collect_tuples(partition_counts)]
    assert sum(sizes) == 90_000
    assert max(sizes) < 90_000 / 4


def test_materialize_lookup_reports_row_count_and_size(spark):
    short, long = (
        materialize_lookup(
            spark.range(10).selectExpr("id", f"repeat('x', {n}) AS text")
        )
        for n in (1, 1001)
    )
    assert (short.rows, long.size - short.size) == (10, 10_000)
    assert (
        materialize_lookup(spark.range(10).filter("id < 0").groupBy("id").count()).size
        == 0
    )


def reference_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_handles_chains_stars_and_self_loops(spark, either_join):
    rng = random.Random(3)
    chain = [f"c{i}" for i in rng.sample(range(200), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"s{i}", "s5") for i in range(60)),
        ("x", "x"),
        ("y\0a", "y\0b"),
    ]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(70)]
    labels = connected_components(make_df(spark, edges, "a string, b string"))
    components = collect_tuples(labels.groupBy("component").agg(collect_list("node")))
    assert {frozenset(nodes) for _, nodes in components} == reference_components(edges)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in components
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
