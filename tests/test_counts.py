"""Tests for counting, labelling, sorting and reshaping records."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe import (
    InvalidCategory,
    clean_records,
    count_by,
    count_sets,
    labeled_counts,
    rank_counts,
    sort_counts,
)
from tallyframe.operators.cleaning import drop_header_rows, trim_fields
from tallyframe.operators.records import (
    list_categories,
    project_categories,
    rows_as_maps,
)
from tallyframe.operators.reports import build_titled_reports
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def records(spark):
    return make_df(
        spark,
        [("A", "X"), ("A", "X"), ("B", "X"), ("A", "Y"), (None, "Y")],
        "Kind string, Place string",
    )


def test_counts_sort_descending_and_treat_null_as_empty_string(records):
    assert collect_tuples(sort_counts(count_by(records, "Kind"))) == [
        ("A", 3),
        ("", 1),
        ("B", 1),
    ]
    assert sorted(collect_tuples(rank_counts(count_by(records, "Kind")))) == [
        (1, "A", 3),
        (2, "", 1),
        (3, "B", 1),
    ]


def test_labels_use_sorted_column_order_instead_of_request_order(records):
    assert collect_tuples(labeled_counts(records, ["Place", "Kind"])) == [
        ("A, X", 2),
        (", Y", 1),
        ("A, Y", 1),
        ("B, X", 1),
    ]


def test_duplicate_category_is_allowed(records):
    assert count_by(records, ["Place", "Place"]).columns == ["Place", "Place_2", "cnt"]
    assert collect_tuples(labeled_counts(records, ["Place", "Place"])) == [
        ("X, X", 3),
        ("Y, Y", 2),
    ]


def test_groups_with_identical_labels_are_not_merged(spark):
    df = make_df(spark, [("a, b", "c"), ("a", "b, c")], "x string, y string")
    assert collect_tuples(labeled_counts(df, ["x", "y"])) == [("a, b, c", 1)] * 2


@pytest.mark.parametrize("operator", [count_by, labeled_counts, project_categories])
@pytest.mark.parametrize(
    "names",
    ["kind", " Kind", ["Kind", "Nope"], [], ["Kind", None], ["Kind", "Place", "Kind"]],
)
def test_invalid_categories_are_rejected(records, operator, names):
    with pytest.raises(InvalidCategory, match="^Invalid category"):
        operator(records, names)


def test_counts_support_arbitrary_column_names(spark):
    names = [
        "cnt",
        "count",
        "a.b",
        "`",
        "Kind",
        "kind",
        "val_b",
        "val_a",
        "",
        "_0",
        "set_no",
    ]
    df = clean_records(
        spark.range(1).selectExpr(*(f"' {i}'" for i in range(len(names)))).toDF(*names)
    )
    assert_same_rows(
        count_sets(df, names),
        [(name, None, str(i), None, 1) for i, name in enumerate(names)],
    )
    assert collect_tuples(sort_counts(count_by(df, ["kind", "cnt"]))) == [("0", "5", 1)]
    assert collect_tuples(labeled_counts(df, ["val_b", "val_a"])) == [("7, 6", 1)]


def test_grouping_columns_are_cast_to_string(spark):
    df = make_df(
        spark,
        [(-1, True, date(2015, 1, 2), 1.5), (None,) * 4],
        "n int, b boolean, d date, x double",
    )
    assert_same_rows(count_by(df, ["n", "b"]), [("true", "-1", 1), ("", "", 1)])
    assert_same_rows(count_by(df, ["d", "x"]), [("2015-01-02", "1.5", 1), ("", "", 1)])
    assert collect_tuples(clean_records(df)) == collect_tuples(df)


VALUES = st.sampled_from([None, "", "a", "A", "a, b", "\uff5e", "\U0001f6a7"])


@settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(VALUES, VALUES), max_size=30), partitions=st.integers(1, 5)
)
def test_counts_match_counter_regardless_of_partitioning(spark, rows, partitions):
    df = make_df(spark, rows, "x string, y string").repartition(partitions)
    pair_counts = Counter((x or "", y or "") for x, y in rows)
    x_counts = Counter(x or "" for x, _ in rows)
    sorted_counts = sorted(
        ((*key, n) for key, n in pair_counts.items()), key=lambda row: (-row[2], row)
    )
    assert collect_tuples(sort_counts(count_by(df, ["y", "x"]))) == sorted_counts
    assert_same_rows(
        count_sets(df, [["y", "x"], "x", ["x", "y"]]),
        [("x", "y", *row) for row in sorted_counts]
        + [("x", None, x, None, n) for x, n in x_counts.items()],
    )


def test_overlapping_grouping_sets_match_individual_counts(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS a", "nullif(id % 3, 0) AS b", "CAST(id % 5 AS STRING) AS c"
    )
    grouping_sets = [*"abc", *combinations_with_replacement("abc", 2)]
    expected = [
        row
        for grouping_set in grouping_sets
        for row in collect_tuples(count_sets(df, [grouping_set]))
    ]
    assert_same_rows(count_sets(df, grouping_sets), expected)


def test_builds_one_titled_report_per_grouping_set(records):
    assert sorted(
        collect_tuples(
            build_titled_reports(count_sets(records, ["Place", ["Place", "Kind"]]))
        )
    ) == [
        ("Kind Place", 1, "Kind x Place"),
        ("Kind Place", 2, "A, X: 2"),
        ("Kind Place", 3, ", Y: 1"),
        ("Kind Place", 4, "A, Y: 1"),
        ("Kind Place", 5, "B, X: 1"),
        ("Place", 1, "Place"),
        ("Place", 2, "X: 3"),
        ("Place", 3, "Y: 2"),
    ]


def test_category_listing_map_conversion_and_projection(records):
    assert collect_tuples(list_categories(records)) == [(1, "Kind"), (2, "Place")]
    assert collect_tuples(rows_as_maps(records))[-1] == ({"Kind": "", "Place": "Y"},)
    assert collect_tuples(project_categories(records, "Place"))[0] == (
        "X",
        {"Kind": "A"},
    )
    assert collect_tuples(project_categories(records, ["Place", "Kind"]))[0] == (
        "A",
        "X",
        {},
    )


def test_cleaning_steps_affect_only_targeted_rows_and_columns(spark):
    df = make_df(
        spark,
        [(" ID\t", "h"), ("id", " a "), (None, None), (" ", "b")],
        "ID string, v string",
    )
    assert collect_tuples(drop_header_rows(df)) == [
        ("id", " a "),
        (None, None),
        (" ", "b"),
    ]
    assert collect_tuples(trim_fields(df, ["v"])) == [
        (" ID\t", "h"),
        ("id", "a"),
        (None, None),
        (" ", "b"),
    ]
    assert collect_tuples(clean_records(clean_records(df))) == [
        ("id", "a"),
        ("", ""),
        ("", "b"),
    ]
