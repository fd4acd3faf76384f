"""Record deduplication and change data capture (CDC) with upserts and deletes.

A change feed has the record's columns, including ``id``, plus ``published_at``, ``change_id`` and
``change_kind``. The latest row per id is selected with an aggregate rather than a window, so skewed ids
are reduced by map-side aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    sha2,
    struct,
    to_json,
    unhex,
)

from tallyframe.categories import CategorySet
from tallyframe.functions.text import as_key_text, quote_name
from tallyframe.operators.counts import VALUE_COLUMNS
from tallyframe.operators.records import (
    rename_by_position,
    select_categories,
    get_positional_names,
)
from tallyframe.plans.joins import lookup_join

ID = "id"
UPSERT = "upsert"
DELETE = "delete"
CHANGE_ORDER = ("published_at", "change_id")
CHANGE_COLUMNS = (*CHANGE_ORDER, "change_kind")

# An empty id does not identify a record, and "ID" comes from a header row mixed into the data.
_INVALID_IDS = ("", "ID")


def get_latest_versions(
    records: DataFrame, written_at: Column, id_column: str = ID
) -> DataFrame:
    """Return the latest row per non-empty id, with the id's ``n_rows`` and ``n_versions`` (distinct rows).

    A null ``written_at`` is treated as the oldest. Ties go to the greatest row, compared column by column.
    """
    key = get_positional_names(records)[id_column]
    valid_rows = rename_by_position(records.select("*", written_at)).filter(
        as_key_text(key) != ""
    )
    *columns, ts_column = valid_rows.columns
    latest = valid_rows.groupBy(key).agg(
        F.max(struct(ts_column, *columns)).alias("newest"), count("*").alias("n_rows")
    )
    # Count distinct row hashes so that the full rows are shuffled only once.
    row_hash = unhex(
        sha2(to_json(array(*(col(column).cast("string") for column in columns))), 256)
    )
    version_counts = (
        valid_rows.withColumn("digest", row_hash)
        .groupBy(key)
        .agg(count_distinct("digest").alias("n_versions"))
    )
    joined = latest.join(version_counts, key).select(
        *(f"newest.{column}" for column in columns), "n_rows", "n_versions"
    )
    return joined.toDF(*records.columns, "n_rows", "n_versions")


def select_with_category_keys(
    df: DataFrame, category_set: CategorySet, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns``, then the categories as the string grouping keys ``val_a`` and ``val_b``."""
    value_columns = VALUE_COLUMNS[: len(category_set.names)]
    selected = select_categories(
        df,
        [*passthrough_columns, *category_set],
        [*passthrough_columns, *value_columns],
    )
    return selected.withColumns(
        {column: as_key_text(column) for column in value_columns}
    )


def is_valid_change() -> Column:
    """Return whether a change has a known ``change_kind`` and a valid id. The result is never null."""
    is_valid = col("change_kind").isin(UPSERT, DELETE) & ~as_key_text(ID).isin(
        *_INVALID_IDS
    )
    return is_valid.eqNullSafe(True)


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid change per id by ``published_at``, breaking ties by the greatest ``change_id``."""
    payload_columns = [
        quote_name(column)
        for column in feed.columns
        if column not in (ID, *CHANGE_ORDER)
    ]
    latest_changes = (
        feed.filter(is_valid_change())
        .groupBy(ID)
        .agg(F.max(struct(*CHANGE_ORDER, *payload_columns)).alias("winner"))
    )
    return latest_changes.select(ID, "winner.*")


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep changes newer than their id's applied change, which is added as ``previous`` (null if none)."""
    previous_changes = applied_changes.select(ID, struct("*").alias("previous"))
    is_newer = struct(*CHANGE_ORDER) > struct(
        *(col("previous")[name].alias(name) for name in CHANGE_ORDER)
    )
    return latest_changes.join(previous_changes, ID, "left").filter(
        col("previous").isNull() | is_newer
    )


def apply_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove all rows for the changed ids, then append the upserts. ``latest_changes`` should be materialized."""
    columns = [quote_name(column) for column in records.columns]
    unchanged = lookup_join(records, latest_changes.select(ID), [ID], "left_anti")
    return unchanged.select(*columns).union(
        latest_changes.filter(col("change_kind") == UPSERT).select(*columns)
    )
