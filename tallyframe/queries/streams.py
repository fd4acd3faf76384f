"""Structured Streaming queries. Each query processes the available data and returns the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import to_local_time
from tallyframe.operators.counts import VALUE_COLUMNS
from tallyframe.plans.scratch import create_scratch_folder
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import (
    STANDARD_HEADER,
    clean_changes,
    read_crime_export,
    stream_table,
    with_column_names,
)
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.counts import CountStore
from tallyframe.streaming import exports, feed, requests


def stream_csv_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally count records by district and offense type from a stream of CSV lines."""
    output = VersionedFolder(spark, folder or create_scratch_folder(spark))
    lines = stream_table(spark, data_dir, "crime_lines")
    exports.start_csv_counts(
        lines, STANDARD_HEADER, ["District", "Primary Type"], output
    ).awaitTermination()
    return with_column_names(
        output.read(
            exports.COUNTS_TABLE, "District string, `Primary Type` string, cnt bigint"
        )
    )


STREAM_CSV_COUNTS_SQL = f"""
WITH {clauses.LINE_RECORDS_CTE} SELECT district, primary_type, count(*) AS cnt FROM records GROUP BY ALL"""


def stream_daily_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count upserts by event date and offense type, including how many arrived over a week late."""
    output = VersionedFolder(spark, folder or create_scratch_folder(spark))
    event_time = to_local_time(col("crime_date"))
    feed.start_daily_counts(
        _read_change_stream(spark, data_dir), "primary_type", event_time, output
    ).awaitTermination()
    counts = output.read(
        feed.DAILY_TABLE, "day date, primary_type string, cnt bigint, n_late bigint"
    )
    return counts.withColumnRenamed("day", "crime_day")


STREAM_DAILY_COUNTS_SQL = f"""
WITH {clauses.CHANGES_CTE}
SELECT CAST(happened_at AS DATE) AS crime_day, primary_type, count(*) AS cnt,
       count(*) FILTER (published_at > happened_at + INTERVAL 168 HOUR) AS n_late
FROM (SELECT *, {clauses.parse_timestamp_sql("crime_date")} AS happened_at FROM changes WHERE change_kind = 'upsert')
WHERE happened_at IS NOT NULL GROUP BY ALL"""


def stream_current_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count active records by arrest flag and offense type, accounting for updates and deletes."""
    store = CountStore(spark, folder or create_scratch_folder(spark))
    categories = ["arrest", "primary_type"]
    feed.start_current_counts(
        _read_change_stream(spark, data_dir), categories, store
    ).awaitTermination()
    return store.read().select(*VALUE_COLUMNS, "cnt").toDF(*categories, "cnt")


STREAM_CURRENT_COUNTS_SQL = f"""
WITH {clauses.CHANGES_CTE}
SELECT arrest, primary_type, count(*) AS cnt FROM winners WHERE change_kind = 'upsert' GROUP BY ALL"""


def stream_top_blocks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the top ten blocks by upsert count in each seven-day sliding window."""
    output = VersionedFolder(spark, folder or create_scratch_folder(spark))
    feed.start_top_values(
        _read_change_stream(spark, data_dir), "block", output, k=10, window_days=7
    ).awaitTermination()
    return output.read(
        feed.TOP_VALUES_TABLE, "window_start date, pos bigint, block string, cnt bigint"
    )


STREAM_TOP_BLOCKS_SQL = f"""
WITH {clauses.CHANGES_CTE},
windowed AS (
    SELECT CAST(published_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, block
    FROM changes WHERE change_kind = 'upsert' AND block <> '')
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, block) AS pos, block,
       count(*) AS cnt
FROM windowed GROUP BY window_start, block QUALIFY pos <= 10"""


def stream_count_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the service that counts each category set on first request, and return its request catalogue."""
    dataset = read_crime_export(spark, data_dir)
    store = CountStore(spark, folder or create_scratch_folder(spark))
    requests.start_request_service(
        stream_table(spark, data_dir, "count_commands"), dataset, store
    ).awaitTermination()
    return requests.read_request_catalogue(store)


STREAM_COUNT_REQUESTS_SQL = f"""
WITH {clauses.REQUESTED_RESULTS_CTE}
SELECT categories, n_groups, count(*) AS n_requests, min(sent_at) AS first_sent_at
FROM requests JOIN sizes USING (categories) GROUP BY ALL"""


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_changes(stream_table(spark, data_dir, "crime_updates"))
