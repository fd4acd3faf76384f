"""Count history built from a change feed, supporting point-in-time reports for any past day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lead, lit, struct

from tallyframe.categories import CategorySet, Request
from tallyframe.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_ORDER,
    ID,
    UPSERT,
    is_valid_change,
    select_with_category_keys,
)
from tallyframe.operators.counts import VALUE_COLUMNS, to_counts_table
from tallyframe.operators.reports import build_titled_reports
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize, scratch_scope
from tallyframe.sources.versions import VersionedFolder

HISTORY_TABLE = "history"


class CountHistory:
    """Day-level history of counts by one or two categories, stored as validity intervals (SCD Type 2)."""

    def __init__(self, folder: VersionedFolder, categories: Request) -> None:
        self._folder = folder
        self._keys = CategorySet.of(categories)
        self._values = VALUE_COLUMNS[: len(self._keys.names)]
        if (stored_keys := folder.latest().notes.get(HISTORY_TABLE)) not in (
            None,
            list(self._keys),
        ):
            raise ValueError(
                f"{folder.root} holds the history of {stored_keys}, not of {list(self._keys)}"
            )

    def rebuild(self, records: DataFrame, feed: DataFrame) -> None:
        """Rebuild the history from ``records`` and the full change feed, publishing only if it changed.

        For each id, the latest change published as of a given day replaces all records with that id. The records
        are scanned once, regardless of the number of days.
        """
        folder, base = self._folder, self._folder.latest()
        with scratch_scope():
            initial_records = select_with_category_keys(records, self._keys, [ID])
            changes = select_with_category_keys(feed, self._keys, [ID, *CHANGE_COLUMNS])
            intervals = _build_validity_intervals(
                _compute_daily_deltas(initial_records, changes, self._values),
                self._values,
            )
            staged_path = folder.stage(intervals)
        old_history, new_history = (
            folder.scan(paths, intervals.schema)
            for paths in (base.folders(HISTORY_TABLE), [staged_path])
        )
        if (
            HISTORY_TABLE in base.tables
            and old_history.exceptAll(new_history)
            .union(new_history.exceptAll(old_history))
            .isEmpty()
        ):
            folder.discard(staged_path)
        else:
            folder.publish(
                base, {HISTORY_TABLE: [staged_path]}, {HISTORY_TABLE: list(self._keys)}
            )

    def runs(self) -> DataFrame:
        """Return one row per group and maximal date interval with a constant positive count.

        ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
        """
        extra_columns = map(self._keys.free_name, ("valid_from", "valid_to", "cnt"))
        return self._folder.read(HISTORY_TABLE).toDF(
            *self._keys.columns, *extra_columns
        )

    def report(self, as_of_date: date) -> DataFrame:
        """Return the titled report as of the end of the given day, with ``pos`` and ``line`` columns."""
        is_future = col("valid_from") > as_of_date
        is_expired = col("valid_to") <= as_of_date
        snapshot = self._folder.read(HISTORY_TABLE).filter(
            ~(is_future | is_expired).eqNullSafe(True)
        )
        return build_titled_reports(
            to_counts_table(snapshot.select(*self._values, "cnt"), self._keys)
        ).drop("categories")


def _compute_daily_deltas(
    initial_records: DataFrame, changes: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return a delta (``move``) of 1 on the ``day`` a record is added to a group, and -1 on the day it is removed.

    Initial records are added with a null ``day``.
    """
    changes_by_day = changes.filter(is_valid_change()).groupBy(
        ID, col("published_at").cast("date").alias("since")
    )
    latest_per_day = changes_by_day.agg(
        F.max(struct(*CHANGE_ORDER, "change_kind", *value_columns)).alias("last")
    )
    valid_to = lead("since").over(Window.partitionBy(ID).orderBy("since"))
    versions = materialize(
        latest_per_day.select(ID, "last.*", "since", valid_to.alias("until"))
    )

    first_changes = materialize_lookup(
        versions.groupBy(ID).agg(F.min("since").alias("until"))
    )
    initial_intervals = lookup_join(
        initial_records, first_changes, [ID], "left"
    ).select(*value_columns, lit(None).cast("date"), "until")
    record_intervals = (
        versions.filter(col("change_kind") == UPSERT)
        .select(*value_columns, "since", "until")
        .union(initial_intervals)
    )
    deltas = record_intervals.selectExpr(
        *value_columns, "stack(2, since, 1, until, -1) AS (day, move)"
    )
    return deltas.filter("move > 0 OR day IS NOT NULL")


def _build_validity_intervals(
    deltas: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    net_deltas = (
        deltas.groupBy(*value_columns, "day")
        .agg(F.sum("move").alias("move"))
        .filter("move != 0")
    )
    group_window = Window.partitionBy(*value_columns).orderBy(asc_nulls_first("day"))
    return net_deltas.select(
        *value_columns,
        col("day").alias("valid_from"),
        lead("day").over(group_window).alias("valid_to"),
        F.sum("move").over(group_window).alias("cnt"),
    ).filter("cnt > 0")
