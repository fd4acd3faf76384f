"""Exact counts by one or two categories.

Every count is a hash aggregate with map-side partial aggregation, so even a heavily skewed key produces
only one shuffle row per task.

Counts for multiple requests share one schema, the *counts table*: ``category_a``, ``category_b``, ``val_a``,
``val_b`` and ``cnt``, where the ``_b`` columns are null for a one-way count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, desc, get, lit, when
from pyspark.sql.types import BooleanType, DateType, IntegralType

from tallyframe.categories import (
    LABEL_SEPARATOR,
    NAME_SEPARATOR,
    CategorySet,
    Request,
    get_distinct_category_sets,
    get_category_names,
)
from tallyframe.functions.literals import array_literal, create_empty_df
from tallyframe.functions.text import as_key_text
from tallyframe.operators.records import (
    rename_by_position,
    select_categories,
    select_categories_as_strings,
    get_positional_names,
)
from tallyframe.plans.ordering import with_position

SET_COLUMNS = ("category_a", "category_b")
VALUE_COLUMNS = ("val_a", "val_b")
COUNTS_TABLE_SCHEMA = (
    "category_a string, category_b string, val_a string, val_b string, cnt bigint"
)

# Distinct values of these types stay distinct as strings, so the cast can be deferred until after aggregation.
_NATIVE_GROUPING_TYPES = (IntegralType, BooleanType, DateType)
# Each record is replicated once per set. At this ratio of sets to categories, pre-aggregating is cheaper.
_SETS_PER_CATEGORY_TO_MERGE = 2


def count_by(
    records: DataFrame, categories: Request, count_column: str = "cnt"
) -> DataFrame:
    """Count records per observed value or value pair. Returns the key columns in name order, then the count.

    Keys of any type are counted as strings, with null as ``""``. If the count column's name collides with a
    category, it gets the suffix ``_2``.
    """
    category_set = CategorySet.of(categories, records.columns)
    return count_groups(records, **dict(zip(VALUE_COLUMNS, category_set))).toDF(
        *category_set.columns, category_set.free_name(count_column)
    )


def count_groups(records: DataFrame, /, **categories: str) -> DataFrame:
    """Return ``cnt`` per observed combination of any number of categories, each aliased to its keyword."""
    selected = select_categories(records, categories.values(), categories)
    columns_to_cast = [
        field.name
        for field in selected.schema
        if not isinstance(field.dataType, _NATIVE_GROUPING_TYPES)
    ]
    grouped = selected.withColumns(
        {key: as_key_text(key) for key in columns_to_cast}
    ).groupBy(*categories)
    return (
        grouped.count()
        .select(*(as_key_text(key) for key in categories), "count")
        .toDF(*categories, "cnt")
    )


def count_sets(records: DataFrame, requests: Iterable[Request]) -> DataFrame:
    """Compute the counts table for any number of requests in a single scan of the records."""
    category_sets = get_distinct_category_sets(requests, records.columns)
    if not category_sets:
        return create_empty_df(records.sparkSession, COUNTS_TABLE_SCHEMA)
    return with_set_names(
        count_numbered_sets(records, category_sets), category_sets
    ).drop("set_no")


def count_numbered_sets(
    records: DataFrame, category_sets: Sequence[CategorySet]
) -> DataFrame:
    """Count by each category set, identified by its index ``set_no``, which is cheaper to shuffle than names."""
    aliases = {
        name: f"key_{index}"
        for index, name in enumerate(get_category_names(category_sets))
    }
    if len(category_sets) >= _SETS_PER_CATEGORY_TO_MERGE * len(aliases):
        weighted = count_groups(
            records, **{alias: name for name, alias in aliases.items()}
        )
    else:
        weighted = select_categories_as_strings(
            records, aliases, aliases.values()
        ).withColumn("cnt", lit(1))
    stack_rows = []
    for set_no, category_set in enumerate(category_sets):
        val_a, val_b = [
            *(aliases[name] for name in category_set),
            "CAST(NULL AS STRING)",
        ][:2]
        stack_rows.append(f"{set_no}, {val_a}, {val_b}")
    stacked = weighted.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (set_no, val_a, val_b)",
        "cnt",
    )
    return stacked.groupBy("set_no", *VALUE_COLUMNS).agg(F.sum("cnt").alias("cnt"))


def with_set_names(df: DataFrame, category_sets: Sequence[CategorySet]) -> DataFrame:
    """Prepend the category name columns for each row's ``set_no``."""
    names = get(
        array_literal(
            (category_set.names for category_set in category_sets), "array<string>"
        ),
        col("set_no"),
    )
    return df.select(
        *(get(names, index).alias(column) for index, column in enumerate(SET_COLUMNS)),
        "*",
    )


def count_values(records: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Compute one-way counts for multiple categories, as ``category``, ``val`` and ``cnt``."""
    return to_one_way_counts(count_sets(records, categories))


def to_one_way_counts(counts_table: DataFrame) -> DataFrame:
    """Convert a counts table holding one-way counts to ``category``, ``val`` and ``cnt``."""
    return counts_table.select(
        col("category_a").alias("category"), col("val_a").alias("val"), "cnt"
    )


def to_counts_table(counts: DataFrame, category_set: CategorySet) -> DataFrame:
    """Convert the :func:`count_by` output for one category set to the counts table schema."""
    positional_df = rename_by_position(counts)
    null_columns = [lit(None).cast("string")] * (
        len(SET_COLUMNS) - len(category_set.names)
    )
    *value_columns, count_column = positional_df.columns
    counts_table = positional_df.select(
        *map(lit, category_set),
        *null_columns,
        *value_columns,
        *null_columns,
        count_column,
    )
    return counts_table.toDF(*SET_COLUMNS, *VALUE_COLUMNS, "cnt")


def build_set_categories() -> Column:
    """Build an array of the one or two category names in a counts table row."""
    category_a, category_b = map(col, SET_COLUMNS)
    return when(category_b.isNull(), array(category_a)).otherwise(
        array(category_a, category_b)
    )


def build_set_name() -> Column:
    """Build the set name for a counts table row by joining its category names with a space."""
    return concat_ws(NAME_SEPARATOR, *SET_COLUMNS).alias("categories")


def build_label(value_columns: Sequence[str] = VALUE_COLUMNS) -> Column:
    """Build a group's ``label``. Labels are added after aggregation so groups with equal labels are not merged."""
    return concat_ws(LABEL_SEPARATOR, *value_columns).alias("label")


def with_labels(counts_table: DataFrame) -> DataFrame:
    """Convert a counts table to ``categories``, ``label`` and ``cnt``."""
    return counts_table.select(build_set_name(), build_label(), "cnt")


def labeled_counts(records: DataFrame, categories: Request) -> DataFrame:
    """Return the counts for one request as ``label`` and ``cnt``, sorted by count descending."""
    return sort_counts(count_sets(records, [categories]).select(build_label(), "cnt"))


def sort_counts(counts: DataFrame, count_column: str | None = None) -> DataFrame:
    """Sort by count (default: the last column) descending, then by the other columns in code point order."""
    return (
        rename_by_position(counts)
        .orderBy(*_order_by_count_desc(counts, count_column))
        .toDF(*counts.columns)
    )


def rank_counts(counts: DataFrame, count_column: str | None = None) -> DataFrame:
    """Prepend a row number ``pos`` that follows the order of :func:`sort_counts`."""
    positional_df = rename_by_position(counts)
    ranked = with_position(positional_df, _order_by_count_desc(counts, count_column))
    return ranked.select("pos", *positional_df.columns).toDF("pos", *counts.columns)


def _order_by_count_desc(
    counts: DataFrame, count_column: str | None
) -> list[Column | str]:
    count_alias = get_positional_names(counts)[
        counts.columns[-1] if count_column is None else count_column
    ]
    return [
        desc(count_alias),
        *(
            column
            for column in rename_by_position(counts).columns
            if column != count_alias
        ),
    ]
