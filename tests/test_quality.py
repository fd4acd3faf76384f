"""Tests for spelling variant detection and line repair, which have no reference SQL."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tallyframe.operators.repair import repair_lines
from tallyframe.queries.ingest import repair_ragged_lines
from tallyframe.queries.preparation import FREE_TEXT_COLUMNS, value_spelling_variants
from tallyframe.sources.crime_tables import STANDARD_HEADER
from tests.support import (
    PADDING_CHARS,
    assert_same_rows,
    make_lines_df,
    reference_records,
    reference_split_line,
    get_tables_dir,
    collect_tuples,
)


@pytest.fixture(params=["sf0.01", "odd rows"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd rows" else get_tables_dir(request.param)


def is_well_formed(line: str) -> bool:
    return line.count('"') % 2 == 0 and len(reference_split_line(line)) == len(
        STANDARD_HEADER
    )


def is_record(line: str) -> bool:
    return (
        bool(line.strip(PADDING_CHARS))
        and reference_split_line(line)[0].strip(PADDING_CHARS) != "ID"
    )


def test_spelling_variants_match_python_reference(spark, data_dir):
    records = reference_records(data_dir)
    variant_groups = defaultdict(Counter)
    for column in FREE_TEXT_COLUMNS:
        for value in records[column]:
            normalized = re.sub(
                r"[\x00-\x20]+", " ", unicodedata.normalize("NFKC", value).upper()
            ).strip(" ")
            variant_groups[column, normalized][value] += 1
    expected = [
        (
            column,
            value,
            n,
            min((-count, variant) for variant, count in variant_counts.items())[1],
            variant_counts.total(),
        )
        for (column, _), variant_counts in variant_groups.items()
        for value, n in variant_counts.items()
        if len(variant_counts) > 1
    ]
    assert expected
    assert_same_rows(value_spelling_variants(spark, data_dir), expected)


def test_malformed_lines_are_reported_once_without_data_loss(spark, data_dir):
    lines = pd.read_parquet(f"{data_dir}/crime_lines.parquet").itertuples(index=False)
    malformed = {
        (file_name, line_no): line
        for file_name, line_no, line in lines
        if is_record(line) and not is_well_formed(line)
    }
    result = collect_tuples(repair_ragged_lines(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(malformed)
    assert any(row[3] == "repaired" for row in result)
    ignored_chars = dict.fromkeys(map(ord, PADDING_CHARS + '"'))
    for file_name, line_no, _, outcome, surplus, *values in result:
        if outcome == "repaired":
            rebuilt = ",".join(values if surplus is None else [*values, surplus])
            assert rebuilt.translate(ignored_chars) == malformed[
                file_name, line_no
            ].translate(ignored_chars)
        elif outcome == "rejoined":
            multiline_record = (
                f"{malformed[file_name, line_no]}\n{malformed[file_name, line_no + 1]}"
            )
            assert values == [
                field.strip(PADDING_CHARS)
                for field in reference_split_line(multiline_record)
            ]
        else:
            assert {surplus, *values} == {None}


def test_repair_restores_corrupted_lines(spark):
    # Corrupt a sample of valid lines and hold the originals out of the repair's training data.
    lines = pd.read_parquet(f"{get_tables_dir('sf0.01')}/crime_lines.parquet").line
    valid_lines = list(
        dict.fromkeys(
            line for line in lines if is_record(line) and is_well_formed(line)
        )
    )
    random.Random(2).shuffle(valid_lines)
    originals = [
        [field.strip(PADDING_CHARS) for field in reference_split_line(line)]
        for line in valid_lines[:600]
    ]
    corruptions = [
        lambda fields: ",".join(
            field.strip('"') if "," in field else field for field in fields
        ),
        lambda fields: ",".join([*fields[:3], '"' + fields[3], *fields[4:]]),
        lambda fields: ",".join([*fields, "note", ""]),
    ]
    corrupted_lines = [
        corruptions[i % len(corruptions)](fields) for i, fields in enumerate(originals)
    ]
    unrepairable_lines = [",".join(["?!"] * 30), "1,2,3"]
    result = collect_tuples(
        repair_lines(
            make_lines_df(
                spark,
                good=valid_lines[600:],
                bad=corrupted_lines,
                junk=unrepairable_lines,
            ),
            STANDARD_HEADER,
        )
    )

    matches_original = [
        list(row[5:]) == originals[row[1] - 1] for row in result if row[0] == "bad"
    ]
    assert len(matches_original) > 550
    assert sum(matches_original) >= 0.98 * len(matches_original)
    assert [row[3] for row in sorted(result) if row[0] == "junk"] == [
        "implausible",
        "incomplete",
    ]


def test_repair_rejoins_multiline_record_and_marks_truncated_record_incomplete(spark):
    # Synthetic data: the lines in the second file are deliberately malformed.
    valid_lines = [f'{record_id},THEFT,YARD,"(1, 2)"' for record_id in range(9)]
    malformed_lines = [
        '1,"THEFT',
        'of a bike",YARD,"(1, 2)"',
        '2,THEFT,YARD,"(1, ',
        '3,6" PIPE,YARD,"(1, 2)"',
    ]
    result = repair_lines(
        make_lines_df(spark, good=valid_lines, bad=malformed_lines),
        ["ID", "Kind", "Place", "Spot"],
    )
    assert sorted(
        collect_tuples(result.select("line_no", "outcome", "Kind", "Spot"))
    ) == [
        (1, "rejoined", '"THEFT\nof a bike"', '"(1, 2)"'),
        (2, "continuation", None, None),
        (3, "incomplete", None, None),
        (4, "repaired", '6" PIPE', '"(1, 2)"'),
    ]


def test_repair_is_robust_to_single_outlier(spark):
    # Synthetic data: the outlier is a valid line with a word after a comma in its last field.
    typical_df = spark.range(300_000).selectExpr(
        "'many' AS file_name", "id AS line_no", "'1,THEFT,7' AS line"
    )
    edge_cases_df = make_lines_df(
        spark, freak=['1,THEFT,"7, odd"'], bad=["1,THEFT,7,checked"]
    )
    result = repair_lines(typical_df.union(edge_cases_df), ["ID", "Kind", "Ward"])
    assert collect_tuples(result.select("Ward", "surplus")) == [("7", "checked")]
