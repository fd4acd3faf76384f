"""Shared helpers for starting streaming queries and deduplicating redelivered rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.scratch import scratch_scope
from tallyframe.plans.settings import session_settings
from tallyframe.sources.versions import VersionedFolder

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: BatchHandler,
    folder: VersionedFolder,
    checkpoint_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``, which must be idempotent as the latest batch may be replayed.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Otherwise it processes the available
    data and stops. State is kept on disk in RocksDB, unless the session configures another state store provider.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    # The query copies the session config when it starts.
    with session_settings(
        spark,
        {
            _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None)
            or _ROCKSDB_PROVIDER
        },
    ):
        return writer.start(
            checkpointLocation=f"{folder.root}/checkpoints/{checkpoint_name}"
        )


def start_deduplicated_batches(
    stream: DataFrame,
    batch_handler: BatchHandler,
    folder: VersionedFolder,
    checkpoint_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but deduplicate rows within and across micro-batches.

    ``dropDuplicates`` would send every duplicate of a row to one task. An aggregation combines duplicates before
    the shuffle, and a row is new if its minimum and maximum batch times are equal. There is no watermark,
    because rows may arrive arbitrarily late; the state is therefore unbounded and is kept on disk.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    flagged = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )

    def process_new_rows(batch: DataFrame, batch_id: int) -> None:
        batch_handler(batch.filter("_is_new").drop("_is_new"), batch_id)

    return start_foreach_batch(
        flagged, process_new_rows, folder, checkpoint_name, interval
    )
