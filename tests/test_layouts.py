"""Tests for per-file headers and multiline records. All data is synthetic."""

from __future__ import annotations

import random

import pytest

from tallyframe.operators.layouts import (
    audit_headers,
    count_across_layouts,
    parse_lines_to_maps,
    list_file_categories,
)
from tests.support import assert_same_rows, make_df, make_lines_df, collect_tuples


def reference_multiline_records(file_name: str, lines: list[str]) -> list[tuple]:
    records, buffer = [], []
    for line_no, line in enumerate(lines, start=1):
        buffer.append(line)
        quotes_balanced = "".join(buffer).count('"') % 2 == 0
        if quotes_balanced or line_no == len(lines):
            records.append(
                (
                    file_name,
                    line_no - len(buffer) + 1,
                    len(buffer),
                    "\n".join(buffer),
                    quotes_balanced,
                )
            )
            buffer = []
    return records


def test_header_is_lowest_numbered_line_per_file(spark):
    rows = [
        ("late", 9, "1,2"),
        ("late", 7, ' B ,"x,y",'),
        ("usual", 1, "A"),
        ("usual", 7, "record"),
    ]
    categories = list_file_categories(
        make_df(spark, rows, "file_name string, line_no bigint, line string")
    )
    assert_same_rows(
        categories,
        [("late", 1, "B"), ("late", 2, '"x,y"'), ("late", 3, ""), ("usual", 1, "A")],
    )


def test_duplicate_column_name_uses_last_available_value(spark):
    lines = make_lines_df(spark, f=["A,B,A,b,", "1,2,3,4,5,6", "1,2", " A ,x", ""])
    assert {
        line_no: record
        for _, line_no, record in collect_tuples(parse_lines_to_maps(lines))
    } == {
        2: {"A": "3", "B": "2", "b": "4", "": "5"},
        3: {"A": "1", "B": "2"},
    }


def test_header_audit_reports_each_mismatch_once(spark):
    lines = make_lines_df(spark, good=[" A ,B"], swapped=["B,A"], odd=['a,A,A,A,"B",'])
    assert_same_rows(
        audit_headers(lines, ["A", "B"]),
        [
            ("good", 2, [], [], [], True),
            ("swapped", 2, [], [], [], False),
            ("odd", 6, ["B"], ["", '"B"', "a"], ["A"], False),
        ],
    )


def test_files_with_missing_category_are_reported_as_skipped(spark, either_join):
    lines = make_lines_df(
        spark,
        one=["ID,Kind", "1,A", '2,"B', 'C"'],
        two=["Kind,ID", "A,3", "A"],
        three=["ID,KIND", "4,A"],
    )
    result = count_across_layouts(lines, "Kind")
    assert_same_rows(result.counts, [("A", 3, 2), ('"B\nC"', 1, 1)])
    assert collect_tuples(result.skipped_files) == [("three", ["Kind"])]
