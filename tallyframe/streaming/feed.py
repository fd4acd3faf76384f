"""Streaming counts over a change feed with the schema described in :mod:`tallyframe.operators.changes`.

Changes may arrive late, out of order or more than once. None is lost or double counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallyframe.categories import CategorySet, Request, validate_categories
from tallyframe.functions.text import as_key_text
from tallyframe.operators.changes import (
    CHANGE_COLUMNS,
    ID,
    UPSERT,
    select_with_category_keys,
)
from tallyframe.operators.counts import VALUE_COLUMNS, to_counts_table
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.scratch import materialize
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.counts import CountStore, changes_table, counts_table
from tallyframe.store.totals import (
    merge_batch,
    build_batch_metadata,
    merge_totals,
    stage_day_partitions,
    get_day_partitions,
)
from tallyframe.streaming.moves import track_group_transitions
from tallyframe.streaming.runner import start_foreach_batch, start_deduplicated_batches

DAILY_TABLE = "daily_counts"
PUBLISHED_TABLE = "published_per_day"
TOP_VALUES_TABLE = "leaders"


def start_daily_counts(
    changes: DataFrame,
    category: str,
    event_time: Column,
    folder: VersionedFolder,
    late_after_hours: int = 168,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_counts`` table: upsert counts by ``day`` of ``event_time`` and category value.

    Alongside ``cnt``, ``n_late`` counts upserts published more than ``late_after_hours`` after their event time.
    Upserts with a null event time are ignored.
    """
    validate_categories([category], changes.columns)
    timestamped = (
        changes.filter(col("change_kind") == UPSERT)
        .withColumn("_time", event_time)
        .dropna(subset="_time")
    )
    is_late = col("published_at") > col("_time") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    upserts = timestamped.select(
        "change_id", col("_time").cast("date"), as_key_text(category), is_late
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("day", "val").agg(count("*"), count_if("is_late"))
        merge_aggs = {"cnt": F.sum, "n_late": F.sum}
        merge_batch(
            folder,
            DAILY_TABLE,
            totals.toDF("day", category, *merge_aggs),
            merge_aggs,
            batch_id,
        )

    stream = upserts.toDF("change_id", "day", "val", "is_late")
    return start_deduplicated_batches(
        stream, process_batch, folder, DAILY_TABLE, interval
    )


def start_current_counts(
    changes: DataFrame,
    categories: Request,
    store: CountStore,
    initial_snapshot: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain stored counts of the current records as upserts and deletes arrive.

    The query keeps the latest change per ID in state and applies only the deltas from group transitions.
    ``initial_snapshot`` holds the records before any change; without it the result starts empty. It is scanned
    in every batch that changes some ID for the first time.
    """
    keys = CategorySet.of(categories, changes.columns)
    value_columns = VALUE_COLUMNS[: len(keys.names)]
    folder = store.folder
    table = counts_table(keys)
    if folder.latest().folders(changes_table(keys)):
        raise ValueError(
            f"the counts by {list(keys)} already reflect changes that this stream has not seen"
        )
    if initial_snapshot is not None and table not in folder.latest().notes:
        store.ensure(initial_snapshot, [keys])

    def process_batch(transitions: DataFrame, batch_id: int) -> None:
        transitions, base = materialize(transitions), folder.latest()
        additions, retractions = (
            transitions.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("new", "old")
        )
        first_seen_ids = transitions.filter("is_first").select(ID)
        if initial_snapshot is not None and not first_seen_ids.isEmpty():
            replaced = lookup_join(
                select_with_category_keys(initial_snapshot, keys, [ID]),
                first_seen_ids,
                [ID],
                "left_semi",
            )
            retractions = retractions.union(replaced.select(*value_columns))
        deltas = additions.withColumn("cnt", lit(1)).union(
            retractions.withColumn("cnt", lit(-1))
        )
        net_deltas = to_counts_table(deltas.groupBy(*value_columns).sum("cnt"), keys)
        if metadata := build_batch_metadata(folder, base, table, net_deltas, batch_id):
            counts = merge_totals(
                folder, base.folders(table), net_deltas, {"cnt": F.sum}
            ).filter("cnt > 0")
            folder.publish(base, {table: [folder.stage(counts)]}, metadata)

    stream = track_group_transitions(
        select_with_category_keys(changes, keys, [ID, *CHANGE_COLUMNS]), value_columns
    )
    return start_foreach_batch(
        stream,
        process_batch,
        folder,
        hashlib.sha256(table.encode()).hexdigest(),
        interval,
    )


def start_top_values(
    changes: DataFrame,
    category: str,
    folder: VersionedFolder,
    k: int = 10,
    window_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``leaders`` table: the top ``k`` non-empty values by upsert count in each sliding window.

    Windows are based on ``published_at`` and slide by one day. The table has ``window_start``, ``pos``, the
    category and ``cnt``. Totals and rankings are partitioned by day, so a batch rewrites only the days it has
    upserts for and the windows that cover them.
    """
    validate_categories([category], changes.columns)
    day = unix_date(col("published_at").cast("date"))
    upserts = changes.filter(col("change_kind") == UPSERT).select(
        "change_id", day, as_key_text(category)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch.groupBy("day", "val").agg(count("*").alias("cnt"))
        )
        base = folder.latest()
        affected_days = [
            row.day for row in batch_counts.select("day").distinct().collect()
        ]
        metadata = build_batch_metadata(
            folder, base, PUBLISHED_TABLE, batch_counts, batch_id
        )
        if not affected_days or not metadata:
            return
        daily_paths = get_day_partitions(base, PUBLISHED_TABLE)
        totals = merge_totals(
            folder,
            [daily_paths[day] for day in affected_days if day in daily_paths],
            batch_counts,
            {"cnt": F.sum},
        )
        daily_paths |= stage_day_partitions(folder, totals, col("day"))

        window_starts = {
            day - offset for day in affected_days for offset in range(window_days)
        }
        scan_days = {
            start + offset for start in window_starts for offset in range(window_days)
        } & daily_paths.keys()
        ranked = _rank_windows(
            folder.scan([daily_paths[day] for day in scan_days], batch_counts.schema),
            window_starts,
            window_days,
            k,
        )
        top_k_paths = get_day_partitions(base, TOP_VALUES_TABLE)
        top_k_paths |= stage_day_partitions(
            folder,
            ranked.toDF("window_start", "pos", category, "cnt"),
            unix_date("window_start"),
        )
        folder.publish(
            base,
            {
                PUBLISHED_TABLE: list(daily_paths.values()),
                TOP_VALUES_TABLE: list(top_k_paths.values()),
            },
            metadata,
        )

    stream = upserts.toDF("change_id", "day", "val").filter(col("val") != "")
    return start_deduplicated_batches(
        stream, process_batch, folder, TOP_VALUES_TABLE, interval
    )


def _rank_windows(
    daily_counts: DataFrame, window_starts: Collection[int], window_days: int, k: int
) -> DataFrame:
    """Return the top ``k`` values for each window that starts on one of the given day numbers."""
    day, start = col("day"), col("start")
    rank = row_number().over(Window.partitionBy(start).orderBy(desc("cnt"), "val"))
    return (
        daily_counts.withColumn("start", explode(sequence(day - window_days + 1, day)))
        .filter(start.isin(sorted(window_starts)))
        .groupBy(start, "val")
        .agg(F.sum("cnt").alias("cnt"))
        .withColumn("pos", rank)
        .filter(col("pos") <= k)
        .select(date_from_unix_date(start), col("pos").cast("bigint"), "val", "cnt")
    )
