"""Format counts as text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tallyframe.categories import COUNT_SEPARATOR, TITLE_SEPARATOR
from tallyframe.operators.counts import (
    SET_COLUMNS,
    build_label,
    build_set_categories,
    build_set_name,
)
from tallyframe.plans.ordering import number_by_serial, with_serial
from tallyframe.plans.scratch import materialize


def format_report_line() -> Column:
    """Format a row of labelled counts as ``<label>: <count>``."""
    return concat_ws(COUNT_SEPARATOR, "label", col("cnt").cast("string")).alias("line")


def sort_for_report(counts: DataFrame, *set_columns: str) -> DataFrame:
    """Sort by category set, descending count and label, adding ``serial`` to preserve that order after a write.

    All sets share one global sort, so even a set with one group per record is distributed across partitions.
    """
    return with_serial(counts, [*set_columns, desc("cnt"), build_label()])


def build_titled_reports(counts: DataFrame) -> DataFrame:
    """Build one report per category set, as ``categories``, ``pos`` and ``line``.

    Line 1 is the title, followed by the groups in descending order of count.
    """
    return build_presorted_reports(
        materialize(sort_for_report(counts, *SET_COLUMNS))
    ).drop("names")


def build_presorted_reports(sorted_counts: DataFrame) -> DataFrame:
    """Build reports with each set's ``names`` from materialized :func:`sort_for_report` output, without re-sorting."""
    numbered = number_by_serial(
        sorted_counts, to_json(build_set_categories())
    ).withColumn("label", build_label())
    numbered = numbered.select(
        *SET_COLUMNS, (col("pos") + 1).alias("pos"), format_report_line()
    )
    title = struct(
        lit(1).cast("bigint").alias("pos"),
        concat_ws(TITLE_SEPARATOR, *SET_COLUMNS).alias("line"),
    )
    entry = struct("pos", "line")
    lines = inline(when(col("pos") == 2, array(title, entry)).otherwise(array(entry)))
    return numbered.select(
        build_set_name(), lines, build_set_categories().alias("names")
    )
