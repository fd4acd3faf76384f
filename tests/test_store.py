"""Tests for versioned folders, cached counts and resumable batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyframe import VersionedFolder
from tallyframe.plans.scratch import materialize
from tallyframe.sources.versions import MAX_RETAINED_VERSIONS, ConcurrentWriteError
from tests.support import make_df, collect_tuples


@pytest.fixture
def records(spark):
    return make_df(
        spark,
        [("a, b", "c", "1"), ("a", "b, c", "1"), ("a", None, "2")],
        "A string, B string, `A B` string",
    )


def with_unreadable_columns(df, *columns):
    """Replace the given columns with expressions that fail the job when evaluated."""
    error_expr = raise_error("the source is gone").cast("string")
    return materialize(df).withColumns(dict.fromkeys(columns, error_expr))


def test_staged_rows_are_invisible_until_published(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    folder.replace("t", spark.range(1))
    staged_path = folder.stage(spark.range(2))
    assert (folder.read("t").count(), folder.unused_folders()) == (1, [staged_path])
    folder.publish(folder.latest(), {"t": [staged_path]}, {"note": 5})
    reader = VersionedFolder(spark, f"file://{tmp_path}/")
    assert (reader.read("t").count(), reader.latest().notes) == (2, {"note": 5})


def test_concurrent_write_from_stale_version_is_rejected(spark, tmp_path):
    first_writer = VersionedFolder(spark, tmp_path)
    second_writer = VersionedFolder(spark, tmp_path)
    base_version = second_writer.latest()
    first_writer.publish(first_writer.latest(), {"t": []})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(base_version, {"u": []})
    assert second_writer.latest().tables == {"t": []}


def test_writer_deletes_only_its_own_expired_data(spark, tmp_path):
    def publish_new_version(folder: VersionedFolder) -> Path:
        data_path = folder.new_folder()
        folder.publish(folder.latest(), {"t": [data_path]})
        return Path(data_path)

    previous_run_path = publish_new_version(VersionedFolder(spark, tmp_path))
    writer = VersionedFolder(spark, tmp_path)
    retained_path = writer.stage_split(
        spark.range(1).withColumn("part", lit(1)), "part"
    )["1"]
    writer.publish(writer.latest(), {"other": [retained_path]})
    written_paths = [
        publish_new_version(writer) for _ in range(MAX_RETAINED_VERSIONS + 3)
    ]
    assert [path.exists() for path in written_paths] == [False] * 3 + [
        True
    ] * MAX_RETAINED_VERSIONS
    assert previous_run_path.exists() and writer.read("other").count() == 1
    assert VersionedFolder(spark, tmp_path).latest().number == MAX_RETAINED_VERSIONS + 5
