"""Top-k rankings and cumulative shares of grouped counts.

These functions take the output of :func:`tallyframe.operators.counts.count_by`: key columns and ``cnt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyframe.functions.text import quote_name
from tallyframe.plans.ordering import with_position


def top_groups(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest groups with ``pos`` and ``cnt_rank``. Tied groups have the same ``cnt_rank``.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are aggregated and numbered.
    """
    entry = struct((-col("cnt")).alias("fewer"), struct("*").alias("group"))
    top_k = (
        counts.orderBy(*_order_by_count_desc(counts))
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("head"))
    )
    return top_k.select(
        "head.fewer", posexplode("head").alias("place", "entry")
    ).select(
        (col("place") + 1).cast("bigint").alias("pos"),
        "entry.group.*",
        array_position("fewer", col("entry.fewer")).alias("cnt_rank"),
    )


def top_values_per_group(
    counts: DataFrame, group_column: str, value_column: str, k: int
) -> DataFrame:
    """Return each group's ``k`` most frequent values, plus one null-valued row aggregating any remaining values.

    The output has the group, ``pos``, the value, ``n_values``, ``cnt`` and ``share`` of the group. Spark also
    applies the limit on ``pos`` before the shuffle, so a high-cardinality group does not overload one task.
    """
    pair_counts = counts.select(
        quote_name(group_column), quote_name(value_column), "cnt"
    ).toDF("group", "value", "cnt")
    group_window = Window.partitionBy("group").orderBy(desc("cnt"), "value")
    top_values = pair_counts.withColumn("pos", row_number().over(group_window)).filter(
        col("pos") <= k
    )
    totals = pair_counts.groupBy("group").agg(
        count("*").alias("all_values"), F.sum("cnt").alias("all_cnt")
    )
    ranked = top_values.withColumn("cnt_so_far", F.sum("cnt").over(group_window)).join(
        totals, "group"
    )

    def build_row(pos: Column, value: Column, n_values: Column, cnt: Column) -> Column:
        return struct(
            pos.alias("pos"),
            value.alias("value"),
            n_values.alias("n_values"),
            cnt.alias("cnt"),
        )

    pos = col("pos").cast("bigint")
    value_row = build_row(pos, col("value"), lit(1), col("cnt"))
    others_row = build_row(
        pos + 1, lit(None), col("all_values") - k, col("all_cnt") - col("cnt_so_far")
    )
    rows = when(
        (pos == k) & (col("all_values") > k), array(value_row, others_row)
    ).otherwise(array(value_row))
    result = ranked.select("group", inline(rows), "all_cnt").withColumn(
        "share", col("cnt") / col("all_cnt")
    )
    return result.drop("all_cnt").toDF(
        group_column, "pos", value_column, "n_values", "cnt", "share"
    )


def compute_cumulative_shares(counts: DataFrame) -> DataFrame:
    """Rank all groups by descending count, adding ``pos``, ``running_cnt``, ``share`` and ``running_share``."""
    ranked = with_position(
        counts, _order_by_count_desc(counts), running_sums={"running_cnt": "cnt"}
    )
    total = ranked.agg(F.sum("cnt")).scalar()
    return ranked.select(
        "pos",
        *map(quote_name, counts.columns),
        "running_cnt",
        (col("cnt") / total).alias("share"),
        (col("running_cnt") / total).alias("running_share"),
    )


def _order_by_count_desc(counts: DataFrame) -> list[Column | str]:
    return [
        desc("cnt"),
        *(quote_name(column) for column in counts.columns if column != "cnt"),
    ]
