"""Global row numbers and running sums without moving all rows to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallyframe.functions.literals import array_literal, create_literal_df
from tallyframe.plans.scratch import materialize

# monotonically_increasing_id() stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33
_ROW_OFFSET_MASK = (1 << _ROW_OFFSET_BITS) - 1


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``pos``, a 1-based row number in the given sort order.

    ``running_sums`` maps additional output columns to the integer columns to sum cumulatively.

    The rows are range-partitioned, sorted and materialized, so later recomputation cannot change the partitions.
    Each partition then needs only the totals of the preceding ones, which takes one collected row per partition.
    """
    running_sums = running_sums or {}
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": row_offset}
        )
    )
    sums = [F.sum(source).alias(name) for name, source in running_sums.items()]
    totals = {
        row["_range"]: row
        for row in sorted_df.groupBy("_range")
        .agg(count("*").alias("pos"), *sums)
        .collect()
    }

    def get_partition_offset(name: str) -> Column:
        subtotals = (
            totals[index][name] if index in totals else 0
            for index in range(max(totals, default=0))
        )
        return get(
            array_literal(accumulate(subtotals, initial=0), "bigint"), col("_range")
        )

    new_columns = {"pos": get_partition_offset("pos") + col("_place") + 1}
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, source in running_sums.items():
        new_columns[name] = get_partition_offset(name) + F.sum(source).over(
            running_window
        )
    return sorted_df.withColumns(new_columns).drop("_range", "_place")


def with_serial(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add ``serial``, which :func:`number_by_serial` converts to row numbers once materialized."""
    return df.orderBy(*order_by).withColumn("serial", monotonically_increasing_id())


def number_by_serial(materialized_df: DataFrame, group_key: Column) -> DataFrame:
    """Replace ``serial`` with ``pos``, a 1-based row number within each ``group_key``.

    ``group_key`` must be a string and the leading sort key. The rows are not sorted or shuffled; one row per
    group and range partition is collected and broadcast.
    """
    keyed = materialized_df.withColumns(
        {"_group": group_key, "_range": shiftright("serial", _ROW_OFFSET_BITS)}
    )
    partition_stats = (
        keyed.groupBy("_group", "_range").agg(F.min("serial"), count("*")).collect()
    )
    offsets, running_counts = [], Counter()
    for group, partition_id, min_serial, row_count in sorted(partition_stats):
        offsets.append(
            {
                "_group": group,
                "_range": partition_id,
                "_shift": running_counts[group] + 1 - min_serial,
            }
        )
        running_counts[group] += row_count
    offsets = broadcast(
        create_literal_df(
            materialized_df.sparkSession,
            offsets,
            "_group string, _range bigint, _shift bigint",
        )
    )
    numbered = keyed.join(offsets, ["_group", "_range"]).withColumn(
        "pos", col("serial") + col("_shift")
    )
    return numbered.drop("serial", "_group", "_range", "_shift")
