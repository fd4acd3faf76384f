"""Helpers for selecting from and filtering document DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, xxhash64

from tallyframe.operators.records import rename_by_position
from tallyframe.plans.joins import lookup_join, materialize_lookup

# Ids may be null or duplicated, so rows use a composite key of the id and a hash of the text.
ROW_KEY = ["id_key", "text_key"]


def select_and_cast(table: DataFrame, **types: str) -> DataFrame:
    """Select columns by exact name and cast them to the given types. Duplicate names resolve to the first match."""
    return rename_by_position(table).select(
        *(
            _resolve_column(table, name).cast(dtype).alias(name)
            for name, dtype in types.items()
        )
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return select_and_cast(docs, doc_id="bigint", text="string").fillna({"text": ""})


def build_row_key(doc_id: Column, text: Column) -> dict[str, Column]:
    """Build the :data:`ROW_KEY` columns, which are never null."""
    text_key = xxhash64(doc_id.isNull(), coalesce(text, lit("")))
    return {"id_key": coalesce(doc_id.cast("bigint"), lit(0)), "text_key": text_key}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the result of :func:`select_texts` with the :data:`ROW_KEY` columns added."""
    return select_texts(docs).withColumns(build_row_key(col("doc_id"), col("text")))


def filter_by_text(docs: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""
    text = coalesce(_resolve_column(docs, "text").cast("string"), lit(""))
    return rename_by_position(docs).filter(predicate(text)).toDF(*docs.columns)


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by per-row decisions (:data:`ROW_KEY` and ``kept``), preserving all columns.

    The lookup holds only keys with a dropped row, so the join does not shuffle text as long as those keys can be
    broadcast. If a key has both kept and dropped rows, exactly one row is retained.
    """
    flags_df = decisions.groupBy(ROW_KEY).agg(
        bool_and("kept").alias("whole"), bool_or("kept").alias("one_stays")
    )
    drop_lookup = materialize_lookup(flags_df.filter("NOT whole").drop("whole"))
    positional_df = rename_by_position(docs)
    keyed_df = positional_df.withColumns(
        build_row_key(
            _resolve_column(docs, "doc_id"),
            _resolve_column(docs, "text").cast("string"),
        )
    )
    joined_df = lookup_join(keyed_df, drop_lookup, ROW_KEY, "left")
    retained_df = joined_df.filter("one_stays IS NULL")
    if not drop_lookup.table.filter("one_stays").isEmpty():
        retained_df = retained_df.unionByName(
            joined_df.filter("one_stays").dropDuplicates(ROW_KEY)
        )
    return retained_df.select(positional_df.columns).toDF(*docs.columns)


def _resolve_column(table: DataFrame, name: str) -> Column:
    """Resolve an exact column name to its unambiguous positional name from :func:`rename_by_position`."""
    if name not in table.columns:
        raise ValueError(f"the table has no column {name!r}")
    return col(rename_by_position(table).columns[table.columns.index(name)])
