"""Connected-component grouping: incidents linked by case number, and regions of dense grid cells."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    nullif,
    when,
)

from tallyframe.operators.records import select_categories_as_strings
from tallyframe.plans.components import connected_components
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

# A cell id is x * stride + y, so ids sort like (x, y) and neighbours differ by fixed offsets.
_STRIDE = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _STRIDE - 1, _STRIDE, _STRIDE + 1)


def link_incidents(records: DataFrame, id_column: str, case_column: str) -> DataFrame:
    """Group ids that share a non-empty case number, directly or transitively.

    Returns one row per non-empty id, with its incident's smallest id (``incident_id``), ``n_ids`` and ``n_rows``.

    The graph's nodes are cases, and only ids with multiple cases create edges. A heavily skewed case, such as
    one shared by a third of all records, therefore does not enlarge the graph.
    """
    rows = select_categories_as_strings(
        records, [id_column, case_column], ["id", "case"]
    ).filter(col("id") != "")
    case = nullif(col("case"), lit(""))
    id_stats = materialize(
        rows.groupBy("id").agg(
            count("*").alias("own_rows"),
            F.min(case).alias("node"),
            (F.min(case) < F.max(case)).alias("links"),
        )
    )
    edges = lookup_join(
        rows, id_stats.filter("links").select("id", "node"), ["id"]
    ).filter(col("case") > col("node"))
    components = connected_components(
        edges.select("node", "case").toDF("a", "b").distinct()
    )

    # Most cases have a single id and no edges. Filter them out before aggregating by incident.
    by_case = id_stats.filter(col("node").isNotNull()).groupBy("node")
    linked_cases = materialize(
        by_case.agg(
            F.min("id").alias("id"),
            count("*").alias("ids"),
            F.sum("own_rows").alias("rows"),
        )
        .join(components, "node", "left")
        .filter((col("ids") > 1) | col("component").isNotNull())
        .withColumn("component", coalesce("component", "node"))
    )
    incidents = linked_cases.groupBy("component").agg(
        F.min("id").alias("smallest"),
        F.sum("ids").alias("ids"),
        F.sum("rows").alias("rows"),
    )
    incident_by_case = lookup_join(
        linked_cases.select("node", "component"),
        materialize_lookup(incidents),
        ["component"],
    )
    return lookup_join(
        id_stats,
        materialize_lookup(incident_by_case.drop("component")),
        ["node"],
        "left",
    ).select(
        col("id").alias(id_column),
        coalesce("smallest", "id").alias("incident_id"),
        coalesce("ids", lit(1)).alias("n_ids"),
        coalesce("rows", "own_rows").alias("n_rows"),
    )


def find_hot_spot_regions(
    records: DataFrame, x: Column, y: Column, cell_size: int = 1000, factor: int = 2
) -> DataFrame:
    """Find dense grid cells and merge those that share a side or corner into regions.

    Only records whose integer coordinates are both positive are counted. A cell is dense if its count is at least
    ``factor`` times the mean of the non-empty cells. Returns one row per dense cell, with its region's first cell
    (``region_x``, ``region_y``), ``region_cells`` and ``region_cnt``.
    """
    points = records.select(x.alias("x"), y.alias("y"))
    cell_id = floor(col("x") / cell_size) * _STRIDE + floor(col("y") / cell_size)
    binned = points.select(when((col("x") > 0) & (col("y") > 0), cell_id).alias("node"))
    cells = materialize(
        binned.groupBy("node").agg(count("node").alias("cnt")).filter(col("cnt") > 0)
    )
    n_cells, total = cells.agg(count("*"), F.sum("cnt")).first()
    dense_cells = cells.filter(
        col("cnt") >= (ceil(factor * Fraction(total, n_cells)) if n_cells else 0)
    )

    neighbours = explode(
        array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges = dense_cells.select(col("node").alias("a"), neighbours.alias("b"))
    components = connected_components(
        candidate_edges.join(
            dense_cells.select(col("node").alias("b")), "b", "left_semi"
        )
    )

    members = dense_cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    regions = members.groupBy("component").agg(
        F.min("node").alias("first"),
        count("*").alias("region_cells"),
        F.sum("cnt").alias("region_cnt"),
    )
    return lookup_join(members, materialize_lookup(regions), ["component"]).select(
        *_decode_cell_coordinates("node", "cell"),
        "cnt",
        *_decode_cell_coordinates("first", "region"),
        "region_cells",
        "region_cnt",
    )


def _decode_cell_coordinates(cell_id_column: str, prefix: str) -> list[Column]:
    return [
        expr(f"{cell_id_column} DIV {_STRIDE}").cast("int").alias(f"{prefix}_x"),
        (col(cell_id_column) % _STRIDE).cast("int").alias(f"{prefix}_y"),
    ]
