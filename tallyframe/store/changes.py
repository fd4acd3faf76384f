"""Apply a change feed to stored records and counts.

Each stored result is published atomically with a log of its applied changes, including deletes. A change is
applied only if it is newer than the logged change for its id. Updates are therefore idempotent: feeds can be
replayed, overlap or arrive out of order, and an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyframe.categories import CategorySet, Request
from tallyframe.operators.changes import (
    CHANGE_COLUMNS,
    ID,
    UPSERT,
    apply_changes,
    is_valid_change,
    select_with_category_keys,
    filter_newer_changes,
    get_latest_changes,
)
from tallyframe.operators.counts import (
    COUNTS_TABLE_SCHEMA,
    VALUE_COLUMNS,
    to_counts_table,
)
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.scratch import materialize
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.counts import CountStore, changes_table, counts_table

RECORDS_TABLE = "records"
REJECTED_TABLE = "rejected_changes"
APPLIED_TABLE = "applied_changes"

# Compact the change log into one folder once it reaches this many.
_MAX_LOG_FOLDERS = 16


@dataclass(frozen=True)
class _LogUpdate:
    """Newly logged changes, each with its ``previous`` change, and the updated list of log folders."""

    fresh: DataFrame
    folders: list[str]
    has_news: bool


def merge_changes(
    folder: VersionedFolder, initial_records: DataFrame, feed: DataFrame
) -> DataFrame:
    """Merge a change feed into the folder's ``records`` table and return that table.

    The table is initialized from ``initial_records``; later feeds rewrite only the files containing a changed id.
    An extra ``change_id`` column identifies the upsert that wrote each row. Changes with an invalid kind or id
    are deduplicated and written to the ``rejected_changes`` table.
    """
    base, tables = folder.latest(), {}
    records = initial_records.withColumn("change_id", lit(None).cast("bigint"))
    log_update = _append_to_log(folder, base.folders(APPLIED_TABLE), feed)
    if RECORDS_TABLE not in base.tables:
        tables = {
            RECORDS_TABLE: [folder.stage(apply_changes(records, log_update.fresh))],
            APPLIED_TABLE: log_update.folders,
        }
    elif log_update.has_news:
        unchanged_files, affected_files = _split_files_by_ids(
            folder, base.folders(RECORDS_TABLE), log_update.fresh.select(ID)
        )
        staged_path = folder.stage(
            apply_changes(folder.scan(affected_files, records.schema), log_update.fresh)
        )
        tables = {
            RECORDS_TABLE: [*unchanged_files, staged_path],
            APPLIED_TABLE: log_update.folders,
        }

    rejected = feed.filter(~is_valid_change()).distinct()
    rejected_folders = base.folders(REJECTED_TABLE)
    if rejected_folders:
        rejected = materialize(
            rejected.join(
                folder.scan(rejected_folders, feed.schema), "change_id", "left_anti"
            )
        )
    if not rejected_folders or not rejected.isEmpty():
        tables[REJECTED_TABLE] = [*rejected_folders, folder.stage(rejected)]

    if tables:
        folder.publish(base, tables)
    return folder.read(RECORDS_TABLE, records.schema)


def refresh_counts(
    store: CountStore,
    categories: Request,
    feed: DataFrame,
    initial_records: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update one category set's stored counts from a change feed.

    ``initial_records`` are the records before any change; without them the counts start empty. They are only
    used to look up ids that change for the first time, so existing counts are not recomputed.
    Groups whose count drops to zero are removed from the store.

    Returns the key columns with ``cnt_before``, ``cnt_after`` and ``cnt_change``.
    """
    keys = CategorySet.of(categories, feed.columns)
    value_columns = VALUE_COLUMNS[: len(keys.names)]
    if counts_table(keys) in store.folder.latest().notes:
        raise ValueError(
            f"a stream keeps the counts by {list(keys)} current; send the changes through it"
        )
    if initial_records is not None:
        store.ensure(initial_records, [keys])
    folder, base = store.folder, store.folder.latest()

    before = after = folder.scan(base.folders(counts_table(keys)), COUNTS_TABLE_SCHEMA)
    log_update = _append_to_log(
        folder,
        base.folders(changes_table(keys)),
        select_with_category_keys(feed, keys, [ID, *CHANGE_COLUMNS]),
    )
    if log_update.has_news:
        keyed_records = (
            None
            if initial_records is None
            else select_with_category_keys(initial_records, keys, [ID])
        )
        counts_with_deltas = before.select(*value_columns, "cnt").unionByName(
            _compute_count_deltas(log_update.fresh, keyed_records, value_columns)
        )
        counts = (
            counts_with_deltas.groupBy(*value_columns)
            .agg(F.sum("cnt").alias("cnt"))
            .filter(col("cnt") > 0)
        )
        staged_paths = [folder.stage(to_counts_table(counts, keys))]
        folder.publish(
            base,
            {counts_table(keys): staged_paths, changes_table(keys): log_update.folders},
        )
        after = folder.scan(staged_paths, COUNTS_TABLE_SCHEMA)

    old_counts = before.select(
        *value_columns, col("cnt").alias("old"), lit(0).alias("new")
    )
    combined_counts = old_counts.union(after.select(*value_columns, lit(0), "cnt"))
    comparison = combined_counts.groupBy(*value_columns).agg(
        F.sum("old"), F.sum("new"), F.sum("new") - F.sum("old")
    )
    return comparison.toDF(*keys.columns, "cnt_before", "cnt_after", "cnt_change")


def _split_files_by_ids(
    folder: VersionedFolder, paths: Sequence[str], ids: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the files with no matching id and the files with at least one. Only the id column is read."""
    ids_with_files = folder.scan(paths, ids.schema).withColumn(
        "file", folder.file_of_row()
    )
    joined = lookup_join(
        ids_with_files, ids.withColumn("found", lit(True)), [ID], "left"
    )
    file_stats = joined.groupBy("file").agg(count("found").alias("hits")).collect()
    return sorted(row.file for row in file_stats if not row.hits), sorted(
        row.file for row in file_stats if row.hits
    )


def _compute_count_deltas(
    new_changes: DataFrame,
    initial_records: DataFrame | None,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return a row with ``cnt`` 1 for each record added to a group, and -1 for each record removed."""
    is_upsert = col("change_kind") == UPSERT
    additions = new_changes.filter(is_upsert).select(*value_columns)
    retractions = (
        new_changes.select("previous.*").filter(is_upsert).select(*value_columns)
    )
    if initial_records is not None:
        first_changed_ids = new_changes.filter(col("previous").isNull()).select(ID)
        retractions = retractions.union(
            lookup_join(initial_records, first_changed_ids, [ID], "left_semi").select(
                *value_columns
            )
        )
    return additions.withColumn("cnt", lit(1)).union(
        retractions.withColumn("cnt", lit(-1))
    )


def _append_to_log(
    folder: VersionedFolder, log_folders: Sequence[str], feed: DataFrame
) -> _LogUpdate:
    latest_changes = get_latest_changes(feed)
    change_log = matching_entries = folder.scan(log_folders, latest_changes.schema)
    if log_folders:
        latest_changes = materialize(latest_changes)
        matching_entries = lookup_join(
            change_log, latest_changes.select(ID), [ID], "left_semi"
        )
    new_changes = filter_newer_changes(
        latest_changes, get_latest_changes(matching_entries)
    )

    staged_path = folder.stage(new_changes)
    if folder.scan([staged_path], new_changes.schema).isEmpty():
        folder.discard(staged_path)
        return _LogUpdate(
            folder.scan([], new_changes.schema), list(log_folders), has_news=False
        )
    if len(log_folders) >= _MAX_LOG_FOLDERS:
        log_folders = [folder.stage(get_latest_changes(change_log))]
    return _LogUpdate(
        folder.scan([staged_path], new_changes.schema),
        [*log_folders, staged_path],
        has_news=True,
    )
