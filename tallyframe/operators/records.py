"""Operators for listing, selecting and reshaping a table's category columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, map_from_arrays

from tallyframe.categories import CategorySet, Request, validate_categories
from tallyframe.functions.literals import array_literal, create_literal_df
from tallyframe.functions.text import as_key_text


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1`` and so on.

    Header names may contain dots, differ only in case or collide with a column that an operator adds. Spark
    cannot resolve these reliably, so operators that accept arbitrary tables reference columns by position.
    """
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def get_positional_names(df: DataFrame) -> dict[str, str]:
    """Each column's name in :func:`by_place`. Of a repeated name the last column wins."""
    return {name: f"_{index}" for index, name in enumerate(df.columns)}


def select_categories(
    records: DataFrame, names: Iterable[str], aliases: Iterable[str]
) -> DataFrame:
    """Select columns by exact name and rename them to ``aliases``."""
    names, positional_names = list(names), get_positional_names(records)
    validate_categories(names, positional_names)
    return rename_by_position(records).select(
        *(
            col(positional_names[name]).alias(alias)
            for name, alias in zip(names, aliases)
        )
    )


def select_categories_as_strings(
    records: DataFrame, names: Iterable[str], aliases: Iterable[str]
) -> DataFrame:
    """Select columns like :func:`select_categories`, converting each value to its grouping key string."""
    selected = select_categories(records, names, aliases)
    return selected.select(
        *(as_key_text(alias).alias(alias) for alias in selected.columns)
    )


def list_categories(records: DataFrame) -> DataFrame:
    """Return the table's column names in order, as ``pos`` (1-based) and ``category``."""
    rows = [
        {"pos": pos, "category": name}
        for pos, name in enumerate(records.columns, start=1)
    ]
    return create_literal_df(records.sparkSession, rows, "pos bigint, category string")


def rows_as_maps(records: DataFrame) -> DataFrame:
    """Convert each record to a ``record_map`` from column name to string value."""
    return rename_by_position(records).select(
        _build_string_map(get_positional_names(records)).alias("record_map")
    )


def project_categories(
    records: DataFrame, categories: Request, rest_column: str = "rest"
) -> DataFrame:
    """Project each record to its one or two key columns, ordered by name, and a map of the remaining columns."""
    keys = CategorySet.of(categories, records.columns)
    positional_names = get_positional_names(records)
    rest_map = _build_string_map(
        {
            name: column
            for name, column in positional_names.items()
            if name not in keys.names
        }
    )
    key_values = [as_key_text(positional_names[name]) for name in keys]
    return (
        rename_by_position(records)
        .select(*key_values, rest_map)
        .toDF(*keys.columns, rest_column)
    )


def _build_string_map(positional_names: Mapping[str, str]) -> Column:
    values = array(*(as_key_text(column) for column in positional_names.values()))
    return map_from_arrays(
        array_literal(positional_names), values.cast("array<string>")
    )
