"""Clean parsed records for aggregation: trim padding, fill null strings and drop header rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyframe.categories import validate_categories
from tallyframe.functions.text import trim_padding
from tallyframe.operators.records import rename_by_position


def trim_fields(
    df: DataFrame, columns: Collection[str] | None = None, null_as_empty: bool = False
) -> DataFrame:
    """Trim leading and trailing padding from all string columns, or only those listed in ``columns``."""
    validate_categories(columns or (), df.columns)
    positional_df = rename_by_position(df)
    select_exprs = [
        (
            trim_padding(positional_name, null_as_empty)
            if dtype == "string" and (columns is None or name in columns)
            else positional_name
        )
        for positional_name, (name, dtype) in zip(positional_df.columns, df.dtypes)
    ]
    return positional_df.select(*select_exprs).toDF(*df.columns)


def drop_header_rows(df: DataFrame, first_header_name: str | None = None) -> DataFrame:
    """Drop the header rows that concatenated exports leave behind.

    A row is a header if its trimmed first value equals ``first_header_name``, which defaults to the name
    of the first column. Rows whose first value is null are kept.
    """
    name, dtype = df.dtypes[0]
    if dtype != "string":
        return df
    positional_df = rename_by_position(df)
    is_header = trim_padding(positional_df.columns[0]).eqNullSafe(
        lit(name if first_header_name is None else first_header_name)
    )
    return positional_df.filter(~is_header).toDF(*df.columns)


def clean_records(df: DataFrame, first_header_name: str | None = None) -> DataFrame:
    """Drop header rows, trim all string columns and replace null strings with ``""``."""
    return trim_fields(drop_header_rows(df, first_header_name), null_as_empty=True)
