"""Data quality checks for issues that distort counts: failed conversions, spelling variants and code conflicts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_remove,
    col,
    count,
    lit,
    stack,
    struct,
    when,
)

from tallyframe.categories import validate_categories
from tallyframe.functions.text import as_key_text, normalize_text, quote_name
from tallyframe.operators.counts import count_values
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize


def convert_types(
    records: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply type conversions to cleaned string columns, keeping every row.

    Values that fail to convert become null. ``bad_columns`` lists, in schema order, the columns where
    a non-empty value failed to convert.
    """
    validate_categories(conversions, records.columns)
    columns = {
        name: col(quote_name(name)) for name in records.columns if name in conversions
    }
    # array_compact also keeps this step out of whole-stage code generation, where the trimming and all the
    # conversions would make one method too large for the JVM to compile.
    non_empty_names = array_compact(
        array(*(when(column != "", name) for name, column in columns.items()))
    )
    converted = {name: conversions[name](column) for name, column in columns.items()}
    typed = records.withColumns(converted | {"bad_columns": non_empty_names})
    null_names = array(
        *(when(column.isNull(), name).otherwise("") for name, column in columns.items())
    )
    return typed.withColumn(
        "bad_columns", array_intersect("bad_columns", array_remove(null_names, ""))
    )


def find_spelling_variants(records: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Find values that differ from another only in case, whitespace or Unicode form.

    Each variant is returned with its group's most frequent spelling (``standard_val``) and total (``merged_cnt``).
    Normalization runs after aggregation, once per distinct value.
    """
    value_counts = materialize(
        count_values(records, categories).withColumn(
            "folded", normalize_text(col("val"))
        )
    )
    variants = _with_group_mode(value_counts, ["category", "folded"])
    return variants.select(
        "category",
        "val",
        "cnt",
        col("usual_val").alias("standard_val"),
        col("group_cnt").alias("merged_cnt"),
    )


def find_code_conflicts(
    records: DataFrame, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find violations of the functional dependencies given as ``(code column, value column)`` rules.

    Returns one row per code and value other than the code's most frequent one, ``usual_val``. Records with
    an empty code or value are ignored.
    """
    validate_categories((name for rule in rules for name in rule), records.columns)
    stack_args = [
        arg for rule in rules for arg in (*map(lit, rule), *map(as_key_text, rule))
    ]
    group_columns = ["code_column", "value_column", "code_val"]
    stacked = records.select(
        stack(lit(len(rules)), *stack_args).alias(*group_columns, "val")
    )
    non_empty = stacked.filter((col("code_val") != "") & (col("val") != ""))
    counts = materialize(
        non_empty.groupBy(*group_columns, "val").agg(count("*").alias("cnt"))
    )
    conflicts = _with_group_mode(counts, group_columns).filter(
        col("val") != col("usual_val")
    )
    return conflicts.select(
        *group_columns,
        "val",
        "usual_val",
        "cnt",
        "usual_cnt",
        col("group_cnt").alias("code_cnt"),
    )


def _with_group_mode(counts: DataFrame, group_columns: list[str]) -> DataFrame:
    """Keep groups with multiple values and add the group's mode to each row. Ties go to the smallest value."""
    group_stats = counts.groupBy(*group_columns).agg(
        F.min(struct((-col("cnt")).alias("fewer"), "val"))["val"].alias("usual_val"),
        F.max("cnt").alias("usual_cnt"),
        F.sum("cnt").alias("group_cnt"),
    )
    return lookup_join(
        counts,
        materialize_lookup(group_stats.filter(col("group_cnt") > col("usual_cnt"))),
        group_columns,
    )
