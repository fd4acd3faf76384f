"""Stored aggregates that are updated incrementally per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyframe.functions.text import quote_name
from tallyframe.sources.versions import Version, VersionedFolder

MergeAggregates = Mapping[str, Callable[[str], Column]]


def merge_batch(
    folder: VersionedFolder,
    table: str,
    totals: DataFrame,
    merge_aggs: MergeAggregates,
    batch_id: int,
) -> None:
    """Merge one micro-batch's totals into a table, skipping batches that are already committed.

    ``merge_aggs`` maps each measure to its aggregate function, such as ``sum`` or ``min``; the other columns
    form the grouping key. The batch ID is committed with the rows, so replays after a restart are idempotent.
    """
    base = folder.latest()
    if metadata := build_batch_metadata(folder, base, table, totals, batch_id):
        folder.publish(
            base,
            {
                table: [
                    folder.stage(
                        merge_totals(folder, base.folders(table), totals, merge_aggs)
                    )
                ]
            },
            metadata,
        )


def build_batch_metadata(
    folder: VersionedFolder, base: Version, table: str, totals: DataFrame, batch_id: int
) -> dict | None:
    """Return the metadata to publish with a batch's totals, or None if the batch is already committed."""
    last_commit = base.notes.get(table, {"batch_id": -1, "columns": totals.columns})
    if last_commit["columns"] != totals.columns:
        raise ValueError(
            f"{folder.root} holds totals of {last_commit['columns']}, not of {totals.columns}"
        )
    if batch_id <= last_commit["batch_id"]:
        # A stateful query commits its state as the batch is read, so even a replay must be fully consumed.
        totals.write.format("noop").mode("append").save()
        return None
    return {table: {"batch_id": batch_id, "columns": totals.columns}}


def merge_totals(
    folder: VersionedFolder,
    paths: Sequence[str],
    totals: DataFrame,
    merge_aggs: MergeAggregates,
) -> DataFrame:
    """Merge new totals with those stored in the given data folders."""
    if not paths:
        return totals
    keys = [quote_name(column) for column in totals.columns if column not in merge_aggs]
    combined = folder.scan(paths, totals.schema).union(totals)
    return combined.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in merge_aggs.items())
    )


def stage_day_partitions(
    folder: VersionedFolder, df: DataFrame, day: Column
) -> dict[int, str]:
    """Stage rows partitioned by day number, so that each partition can be replaced independently."""
    rebalanced = df.withColumn("day_no", day).hint("rebalance", col("day_no"))
    return {
        int(day_no): path
        for day_no, path in folder.stage_split(rebalanced, "day_no").items()
    }


def get_day_partitions(version: Version, table: str) -> dict[int, str]:
    """Map each day number to its partition folder, for a table written by :func:`stage_day_partitions`."""
    return {int(path.rpartition("=")[2]): path for path in version.folders(table)}
