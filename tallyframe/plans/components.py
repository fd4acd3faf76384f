"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyframe.plans.joins import LookupTable, lookup_join, materialize_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)``, returning a materialized table of ``node`` and ``component``.

    The label is one of the component's nodes, not necessarily the smallest. Each level merges every node
    into its neighbour with the lowest hash, until no edges remain. This removes a constant fraction of the nodes
    per level regardless of topology, so even a long chain takes a logarithmic number of shrinking levels.
    """
    remaining_edges = materialize_lookup(edges.select("a", "b"))
    if not remaining_edges.rows:
        return remaining_edges.table.toDF("node", "component")
    levels = []
    while remaining_edges.rows:
        levels.append(
            materialize_lookup(
                _choose_representatives(remaining_edges.table, len(levels))
            )
        )
        remaining_edges = materialize_lookup(
            _contract_edges(remaining_edges.table, levels[-1])
        )

    labels = levels.pop()
    for representatives in reversed(levels):
        labelled = lookup_join(
            representatives.table,
            labels.renamed("leader", "component"),
            ["leader"],
            "left",
        )
        labels = materialize_lookup(
            labelled.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels.table.toDF("node", "component")


def _choose_representatives(edges: DataFrame, level: int) -> DataFrame:
    # The first level orders by node ID, which contracts a star centred on its smallest node in one step.
    ranks = {
        endpoint: xxhash64(lit(level), endpoint) if level else lit(0)
        for endpoint in ("a", "b")
    }
    endpoints = [
        struct(rank.alias("rank"), col(endpoint).alias("leader"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, representatives.renamed(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cross_edges = edges.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
