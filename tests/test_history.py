"""Tests for CountHistory, using a synthetic change feed small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyframe import CountHistory, VersionedFolder
from tests.support import assert_same_rows, make_df, collect_tuples

RECORDS = [("1", "A"), ("1", "A"), ("2", "A"), ("", "B")]
FEED_SCHEMA = "change_id bigint, published_at timestamp_ntz, change_kind string, id string, kind string"
CHANGES = [
    (9, datetime(2017, 1, 2, 8), "upsert", "1", "C"),
    (1, datetime(2017, 1, 2, 9), "upsert", "1", "B"),
    (1, datetime(2017, 1, 2, 9), "upsert", "1", "B"),
    (2, datetime(2017, 1, 3), "delete", "2", None),
    (3, datetime(2017, 1, 3), "upsert", "3", "A"),
    (4, datetime(2017, 1, 5), "delete", "3", None),
    (5, datetime(2017, 1, 6), "delete", "", None),
    (6, datetime(2017, 1, 8), "upsert", "2", "A"),
]


def test_validity_intervals_and_point_in_time_reports_after_rerun(
    spark, tmp_path, either_join
):
    records = make_df(spark, RECORDS, "id string, kind string")
    feed = make_df(spark, CHANGES, FEED_SCHEMA)
    for _ in range(2):
        CountHistory(VersionedFolder(spark, tmp_path), "kind").rebuild(records, feed)
    folder = VersionedFolder(spark, tmp_path)
    assert (folder.latest().number, folder.unused_folders()) == (1, [])

    history, (jan_2, jan_5, jan_8) = CountHistory(folder, "kind"), (
        date(2017, 1, day) for day in (2, 5, 8)
    )
    a_intervals = [("A", None, jan_2, 3), ("A", jan_2, jan_5, 1), ("A", jan_8, None, 1)]
    assert_same_rows(
        history.runs(), [*a_intervals, ("B", None, jan_2, 1), ("B", jan_2, None, 2)]
    )
    assert sorted(collect_tuples(history.report(date(2017, 1, 1)))) == [
        (1, "kind"),
        (2, "A: 3"),
        (3, "B: 1"),
    ]
    assert sorted(collect_tuples(history.report(jan_5))) == [(1, "kind"), (2, "B: 2")]
    with pytest.raises(ValueError, match="holds the history of"):
        CountHistory(folder, "id")
