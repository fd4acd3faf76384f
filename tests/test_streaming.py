"""Compare streaming output with the batch SQL after incremental file ingestion, injected failures and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tallyframe import VersionedFolder
from tallyframe.cli import main
from tallyframe.functions.values import to_local_time
from tallyframe.queries import streams
from tallyframe.sources.crime_tables import (
    STANDARD_HEADER,
    clean_changes,
    read_table,
    stream_table,
)
from tallyframe.streaming import exports, feed
from tests.support import make_arrow_table, assert_same_rows, run_sql

NUM_DELIVERIES = 3
FEED_SCHEMA = "change_id bigint, published_at timestamp_ntz, change_kind string, id string, kind string"
NEW_YEAR = datetime(2017, 1, 1)


@pytest.fixture(params=["before", "after"])
def deliver(request, spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job in micro-batches. The second batch fails just before or after its first publish."""
    original_publish = VersionedFolder.publish

    def fail_on_publish(*args, **kwargs):
        if request.param == "after":
            original_publish(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    def run_batches(table: str, start_query) -> None:
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        input_dir = tmp_path / f"{table}.parquet"
        input_dir.mkdir()
        stream_df = stream_table(spark, tmp_path, table)
        if table == "crime_updates":
            stream_df = clean_changes(stream_df)
        for batch_index in range(NUM_DELIVERIES):
            pq.write_table(
                rows[batch_index::NUM_DELIVERIES], input_dir / f"{batch_index}.parquet"
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(VersionedFolder, "publish", fail_on_publish)
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run_batches


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, tmp_path / "output")


def assert_equals_batch(result_df, data_dir: str, batch_sql: str) -> None:
    assert_same_rows(
        result_df, [row.values() for row in run_sql(data_dir, batch_sql).to_pylist()]
    )


def test_csv_counts_match_batch_sql(deliver, folder, odd_dir):
    categories = ["Primary Type", "District"]
    deliver(
        "crime_lines",
        lambda stream_df: exports.start_csv_counts(
            stream_df, STANDARD_HEADER, categories, folder
        ),
    )
    assert_equals_batch(
        folder.read(exports.COUNTS_TABLE), odd_dir, streams.STREAM_CSV_COUNTS_SQL
    )


def test_daily_counts_match_batch_sql(spark, deliver, folder, odd_dir):
    event_time = to_local_time(col("crime_date"))
    deliver(
        "crime_updates",
        lambda stream_df: feed.start_daily_counts(
            stream_df, "primary_type", event_time, folder
        ),
    )
    assert_equals_batch(
        folder.read(feed.DAILY_TABLE), odd_dir, streams.STREAM_DAILY_COUNTS_SQL
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_top_blocks_match_batch_sql(deliver, folder, odd_dir):
    deliver(
        "crime_updates",
        lambda stream_df: feed.start_top_values(stream_df, "block", folder),
    )
    assert_equals_batch(
        folder.read(feed.TOP_VALUES_TABLE), odd_dir, streams.STREAM_TOP_BLOCKS_SQL
    )


def test_watch_ingests_each_csv_file_exactly_once(tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in [
        ("a.csv", "ID,Kind\n1,A\n"),
        ("b.csv", "ID,Kind\n2,A\n3,B\n"),
        ("c.csv", "ID,Kind\n"),
    ]:
        (input_dir / name).write_text(content)
        assert (
            main(["watch", str(input_dir), "--by", "Kind", "--output", folder.root])
            == 0
        )
    assert_same_rows(folder.read(exports.COUNTS_TABLE), [("A", 2), ("B", 1)])

    (input_dir / "d.csv").write_text("ID,Kind\n4,B\n")
    with pytest.raises(StreamingQueryException, match="holds totals of"):
        main(["watch", str(input_dir), "--by", "ID", "--output", folder.root])
    main(["watch", str(input_dir), "--by", "Kind", "--output", folder.root])
    assert_same_rows(folder.read(exports.COUNTS_TABLE), [("A", 2), ("B", 2)])


def test_watch_handles_category_named_cnt_and_fails_on_header_mismatch(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_file(name: str, content: str) -> None:
        (input_dir / name).write_text(content)
        lines_df = exports.watch_csv_folder(spark, input_dir)
        exports.start_csv_counts(
            lines_df, ["ID", "cnt"], "cnt", folder
        ).awaitTermination()

    ingest_file("a.csv", "ID,cnt\n1,A\n")
    ingest_file("b.csv", "ID,cnt\n2,A\n")
    with pytest.raises(StreamingQueryException, match="c.csv has the header"):
        ingest_file("c.csv", "cnt,ID\nA,3\n")
    assert_same_rows(folder.read(exports.COUNTS_TABLE), [("A", 2)])


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that appends a Parquet file to a test change feed and returns the feed as a stream."""
    input_dir = tmp_path / "feed"
    input_dir.mkdir()

    def append_changes(*changes: tuple):
        pq.write_table(
            make_arrow_table(changes, FEED_SCHEMA),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return spark.readStream.schema(FEED_SCHEMA).parquet(str(input_dir))

    return append_changes


def test_change_is_late_only_beyond_168_hours(send, folder):
    late_cutoff = NEW_YEAR + timedelta(hours=168)
    stream_df = send(
        (1, late_cutoff, "upsert", "1", "A"),
        (2, late_cutoff + timedelta(seconds=1), "upsert", "2", "A"),
    )
    feed.start_daily_counts(
        stream_df, "kind", expr("TIMESTAMP_NTZ '2017-01-01'"), folder
    ).awaitTermination()
    assert_same_rows(folder.read(feed.DAILY_TABLE), [(NEW_YEAR.date(), "A", 2, 1)])


def test_late_batch_rewrites_only_affected_day_and_windows(send, folder):
    def ingest_upserts(*entries: tuple):
        stream_df = send(
            *(
                (change_id, NEW_YEAR + timedelta(day_offset), "upsert", "1", kind)
                for change_id, day_offset, kind in entries
            )
        )
        feed.start_top_values(
            stream_df, "kind", folder, k=2, window_days=2
        ).awaitTermination()
        return [
            set(folder.latest().folders(table))
            for table in (feed.PUBLISHED_TABLE, feed.TOP_VALUES_TABLE)
        ]

    paths_before = ingest_upserts(
        (1, 1, "b"), (2, 1, "a"), (3, 1, "c"), (4, 2, "b"), (5, 20, "z")
    )
    paths_after = ingest_upserts((6, 1, "c"), (1, 1, "b"))
    assert [len(new - old) for old, new in zip(paths_before, paths_after)] == [1, 2]
    expected = [
        (1, 1, "c", 2),
        (1, 2, "a", 1),
        (2, 1, "b", 2),
        (2, 2, "c", 2),
        (3, 1, "b", 1),
    ]
    expected += [(20, 1, "z", 1), (21, 1, "z", 1)]
    assert_same_rows(
        folder.read(feed.TOP_VALUES_TABLE),
        [(date(2017, 1, day), *rest) for day, *rest in expected],
    )
