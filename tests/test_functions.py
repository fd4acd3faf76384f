"""Tests that compare column expressions with pure Python reference implementations."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from tallyframe.functions import csv, text, values
from tallyframe.operators.parsing import decode_records, with_fields
from tests.support import (
    PADDING_CHARS,
    assert_same_rows,
    make_df,
    settings,
    reference_split_line,
    collect_tuples,
)

ALL_SHORT_LINES = [
    "".join(chars) for size in range(8) for chars in product('a," ', repeat=size)
]
EDGE_CASE_LINES = [
    'a\\",b"',
    "é,\U0001f6a7,\u2028",
    "a,b\u0085",
    '\x00a\x1f,"\t"\x01',
    'a,"b\nc",d\n',
    "a\rb,c",
]


def reference_decode_line(line: str) -> list[str] | None:
    """Return the decoded fields of a CSV line, or None if it is malformed."""
    fields, rest = [], line
    while True:
        rest = rest.lstrip(PADDING_CHARS)
        if rest.startswith('"'):
            parts = []
            while rest.startswith('"'):
                part, closing_quote, rest = rest[1:].partition('"')
                if not closing_quote:
                    return None
                parts.append(part)
            trailing, comma, rest = rest.partition(",")
            if trailing.strip(PADDING_CHARS):
                return None
            fields.append('"'.join(parts))
        else:
            value, comma, rest = rest.partition(",")
            fields.append(value.strip(PADDING_CHARS))
        if not comma:
            return fields


@pytest.fixture(scope="module")
def lines(spark):
    return make_df(
        spark, [(line,) for line in ALL_SHORT_LINES + EDGE_CASE_LINES], "line string"
    ).repartition(4)


def test_raw_splitting_matches_reference(lines):
    line = F.col("line")
    flags = csv.is_header_line(line, lit("a")), text.is_blank(line)
    split_df = with_fields(
        with_fields(lines, first=2).withColumnRenamed("fields", "leading")
    )
    result = split_df.select(line, csv.split_fields(line), "fields", "leading", *flags)
    for (
        raw,
        fields,
        two_step_fields,
        leading_fields,
        is_header,
        is_blank,
    ) in collect_tuples(result):
        assert fields == two_step_fields == reference_split_line(raw)
        assert leading_fields[:2] == fields[:2]
        assert is_header == (fields[0].strip(PADDING_CHARS) == "a")
        assert is_blank == (not raw.strip(PADDING_CHARS))


def test_decoding_matches_reference(lines):
    expected = []
    for line in ALL_SHORT_LINES + EDGE_CASE_LINES:
        fields = reference_decode_line(line)
        if fields is None:
            expected.append((line, False, None, None, None))
        elif line.strip(PADDING_CHARS) and fields[0] != "a":
            expected.append((line, True, *(fields + ["", ""])[:3]))
    assert_same_rows(
        decode_records(lines.withColumn("raw", F.col("line")), ["a", "b", "c"]),
        expected,
    )


def test_parses_long_quoted_line_without_stack_overflow_or_hang(spark):
    field = '"' + 'say ""hi"", ' * 100_000 + '"'
    line = F.col("line")
    split_df = with_fields(
        make_df(spark, [(f"1,{field},z",), (f'"1,{field},z',)], "line string")
    )
    result = split_df.select(
        F.size("fields"), get("fields", 2), F.size(csv.decodable_fields(line))
    )
    assert collect_tuples(result) == [(3, "z", 3), (3, "z", 0)]


def test_trim_removes_control_characters_and_preserves_unicode_spaces(spark):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product("\x00\n\x1f !\x7f\xa0é", repeat=size)
    ]
    result = make_df(
        spark, [(value,) for value in [*texts, None]], "`a.b` string"
    ).select(
        text.trim_padding("a.b"),
        text.trim_array_elements(array("`a.b`"))[0],
        text.trim_padding("a.b", null_as_empty=True),
    )
    assert collect_tuples(result) == [
        *((value.strip(PADDING_CHARS),) * 3 for value in texts),
        (None, None, ""),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_is_strict_and_ignores_daylight_saving(spark, ansi):
    cases = {
        "01/31/2015 09:05:07 PM": datetime(2015, 1, 31, 21, 5, 7),
        "01/31/2015 12:00:00 am": datetime(2015, 1, 31, 0, 0),
        "12/12/2012 12:12:12 Pm": datetime(2012, 12, 12, 12, 12, 12),
        "12/12/2012 01:12:12 AM": datetime(2012, 12, 12, 1, 12, 12),
        "03/08/2015 02:30:00 AM": datetime(2015, 3, 8, 2, 30),
        "01/01/0001 12:00:00 AM": datetime(1, 1, 1),
        "10/10/1582 01:00:00 AM": datetime(1582, 10, 10, 1),
        "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        "02/29/2015 01:00:00 AM",
        "13/01/2015 01:00:00 AM",
        "00/10/2015 01:00:00 AM",
        "01/01/0000 01:00:00 AM",
    ]
    invalid += [
        "01/01/2015 00:00:00 AM",
        "01/01/2015 01:00:60 AM",
        "1/1/2015 01:00:00 AM",
    ]
    cases |= dict.fromkeys([*invalid, "01/01/2015 01:00:00 AM\u0085", "", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result = make_df(spark, [(case,) for case in cases], "t string").select(
            values.to_local_time(F.col("t")).alias("time"),
            values.parse_date(F.col("t")).alias("day"),
        )
        actual = result.toArrow().to_pydict()
    assert actual == {
        "time": list(cases.values()),
        "day": [time and time.date() for time in cases.values()],
    }


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            values.to_flag,
            {
                "true": True,
                "FaLsE": False,
                "Y": None,
                "1": None,
                "fal\u017fe": None,
                "": None,
            },
        ),
        (
            values.to_whole_number,
            {
                "007": 7,
                "999999999": 999999999,
                "1000000000": None,
                "-1": None,
                "\u0663": None,
            },
        ),
        (values.to_year, {"2015": 2015, "0000": 0, "15": None, "20150": None}),
        (
            lambda col: values.to_degrees(col, 90),
            {"-90": -90.0, "1.5": 1.5, "90.1": None, "1e1": None, "NaN": None},
        ),
    ],
)
def test_boolean_and_numeric_conversions(spark, convert, cases):
    result = make_df(spark, [(case,) for case in cases], "t string").select(
        "t", convert(F.col("t"))
    )
    assert dict(collect_tuples(result)) == cases
