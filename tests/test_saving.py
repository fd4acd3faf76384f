"""Tests for saving counts over JDBC, using an embedded in-memory database."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tallyframe import Database, labeled_counts
from tallyframe.sources.jdbc import (
    SaveVerificationError,
    read_saved_counts,
    save_counts,
)
from tests.support import assert_same_rows, make_df, settings, collect_tuples

LONG_VALUE = "é\U0001f6a7" * 20_000


@pytest.fixture
def database(spark):
    return Database.in_memory(spark)


@pytest.fixture
def records(spark):
    rows = [("A", "2015"), ("A", "2015"), (LONG_VALUE, "2015"), (None, "2016")]
    return make_df(spark, rows, "`A Kind` string, Year string")


def list_table_names(spark, database) -> list[str]:
    reader = spark.read.format("jdbc").options(**database.options)
    tables_df = reader.load(
        query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return [name for (name,) in collect_tuples(tables_df)]


@pytest.mark.parametrize("doubled_writes", [1, 99])
def test_save_detects_duplicate_rows_from_task_retry(
    spark, records, database, monkeypatch, doubled_writes
):
    original_save = DataFrameWriter.save
    save_calls = []

    def save_with_duplicates(writer, **options):
        original_save(writer.mode("overwrite"), **options)
        save_calls.append(options)
        if len(save_calls) <= doubled_writes:
            original_save(writer.mode("append"), **options)

    counts_df = labeled_counts(records, "Year")
    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicates)
    if doubled_writes > 1:
        with pytest.raises(SaveVerificationError):
            save_counts(counts_df, "Year", database)
        monkeypatch.undo()
    assert save_counts(counts_df, "Year", database) == 2
    assert_same_rows(
        read_saved_counts(spark, "Year", database), [("2015", 3), ("2016", 1)]
    )


def test_database_loads_from_settings_and_hides_password_in_repr(spark):
    # These are dummy credentials.
    jdbc_options = {
        "url": "jdbc:derby:memory:x",
        "driver": "some.Driver",
        "user": "someone",
        "password": "not-a-secret",
    }
    assert Database.from_settings(spark) is None
    with settings(
        spark,
        {
            f"spark.tallyframe.jdbc.{name}": value
            for name, value in jdbc_options.items()
        },
    ):
        database = Database.from_settings(spark)
    assert database.options == jdbc_options
    assert jdbc_options["password"] not in repr(database)


def test_in_memory_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.in_memory(spark)
