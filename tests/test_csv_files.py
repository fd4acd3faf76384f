"""Tests for reading CSV files from disk. The data is synthetic, and some files are intentionally malformed."""

from __future__ import annotations

import gzip

import pytest

from tallyframe import (
    CsvDataset,
    InvalidCategory,
    MissingHeader,
    MixedHeaders,
    count_by,
    read_csv,
    read_lines,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_lines_df,
    settings,
    collect_tuples,
)

CASES = {
    "quotes stay": (
        'ID,Kind\n1,"X, Y"\n2,"say ""hi"""\n',
        ["ID", "Kind"],
        [("1", '"X, Y"'), ("2", '"say ""hi"""')],
    ),
    "padding": (
        ' ID , Kind \n1, A \n2,\tA\t\n3," A "\n',
        ["ID", "Kind"],
        [("1", "A"), ("2", "A"), ("3", '" A "')],
    ),
    "empty fields": (
        "ID,Kind,Place\n1,,\n,,\n",
        ["ID", "Kind", "Place"],
        [("1", "", ""), ("", "", "")],
    ),
    "repeated header": (
        "ID,Kind\n1,A\nID,Kind\n ID ,B\nid,C\n",
        ["ID", "Kind"],
        [("1", "A"), ("id", "C")],
    ),
    "ragged": (
        "ID,Kind,Place\n1,A\n2,B,Y,extra\n",
        ["ID", "Kind", "Place"],
        [("1", "A", ""), ("2", "B", "Y")],
    ),
    "blank lines": (
        "ID,Kind\n1,A\n\n \t\n2,B",
        ["ID", "Kind"],
        [("1", "A"), ("2", "B")],
    ),
    "stray quote": (
        'ID,Kind,Place\n1,6" pipe,X\n',
        ["ID", "Kind", "Place"],
        [('1,6" pipe', "X", "")],
    ),
    "repeated name": ("ID,Kind,Kind\n1,A,B\n", ["ID", "Kind"], [("1", "B")]),
    "names in two cases": (
        "ID,Kind,kind\n1,A,B\n",
        ["ID", "Kind", "kind"],
        [("1", "A", "B")],
    ),
    "awkward names": (
        "a.b,cnt,line,`,\n0486,2,3,4,5\n",
        ["a.b", "cnt", "line", "`", ""],
        [("0486", *"2345")],
    ),
    "byte order mark and CRLF": (
        "\ufeffID,Kind\r\n1,A\r\n",
        ["ID", "Kind"],
        [("1", "A")],
    ),
    "header only": ("ID,Kind\n", ["ID", "Kind"], []),
}


@pytest.mark.parametrize("case", CASES)
def test_read_csv_returns_expected_columns_and_rows(spark, tmp_path, case):
    content, columns, rows = CASES[case]
    (tmp_path / "export.csv").write_bytes(content.encode())
    records = read_csv(spark, tmp_path / "export.csv")
    assert (records.columns, collect_tuples(records)) == (columns, rows)


@pytest.mark.parametrize("content", ["", "\nID,Kind\n"])
def test_rejects_source_without_header(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(MissingHeader):
        read_csv(spark, tmp_path)


def test_reads_directory_using_header_of_first_non_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "b 100% é.csv").write_text("ID,Kind\n1,A\n")
    (tmp_path / "c.csv").write_text("2,A\n" * 1000)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"ID,Kind\n3,B\n"))
    assert_same_rows(
        count_by(read_csv(spark, tmp_path), "Kind"), [("A", 1001), ("B", 1)]
    )


@pytest.mark.parametrize(
    "other_header", ["ID,Place,Kind", "Place,Kind", "ID,Kind", '"id","kind","place"']
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, other_header):
    (tmp_path / "a.csv").write_text("ID,Kind,Place\n" + "1,THEFT,YARD\n" * 500)
    (tmp_path / "b.csv").write_text(f"{other_header}\n2,YARD,THEFT\n")
    (tmp_path / "c.csv").write_text(" ID ,Kind,Place\n")
    with pytest.raises(MixedHeaders, match="b.csv"):
        read_csv(spark, tmp_path)


def test_count_column_is_suffixed_on_name_collision(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,cnt\n1,A\n2,A\n")
    counts = count_by(read_csv(spark, tmp_path), "cnt")
    assert (counts.columns, collect_tuples(counts)) == (["cnt", "cnt_2"], [("A", 2)])


def test_multi_split_file_uses_first_line_as_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("ID,Kind\n" + "1,A\n" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert collect_tuples(count_by(read_csv(spark, tmp_path), "Kind")) == [
            ("A", 5000)
        ]


def test_decodes_quoted_headers_and_multiline_values(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"ID","Kind"\n1,"A"\n2,A\n3,"say\n\n""hi"", twice"\n4,"x"y\n'
    )
    records = CsvDataset.from_path(spark, tmp_path, multi_line=True).decoded_records()
    assert records.columns == ["well_formed", "ID", "Kind"]
    assert_same_rows(
        records,
        [
            (True, "1", "A"),
            (True, "2", "A"),
            (True, "3", 'say\n\n"hi", twice'),
            (False, None, None),
        ],
    )


def test_column_projection_matches_full_parse(spark):
    dataset = CsvDataset.from_lines(
        make_lines_df(spark, f=["A,B,C,D,E,F", '1,"x,y", 3 ,4,5,6', '1,2",3,4', "1,2"])
    )
    assert collect_tuples(dataset.records(["F", "C"])) == collect_tuples(
        dataset.records().select("F", "C")
    )
    with pytest.raises(InvalidCategory):
        dataset.records(["c"])


def test_from_lines_uses_lowest_line_number_as_header_and_rejects_empty_input(spark):
    schema = "file_name string, line_no bigint, line string"
    assert CsvDataset.from_lines(
        make_df(spark, [("f", 9, "1,A"), ("f", 5, "ID,Kind")], schema)
    ).header == ("ID", "Kind")
    with pytest.raises(MissingHeader):
        CsvDataset.from_lines(make_df(spark, [], schema))


def test_lines_are_numbered_across_file_splits(spark, tmp_path, either_join):
    line_counts = {"large.csv": 3000, "small.csv": 3, "tiny.csv": 1}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, line_count + 1))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = collect_tuples(read_lines(spark, tmp_path))
    assert len(rows) == sum(line_counts.values())
    assert all(
        f"{file_name} {line_no}".endswith(f"/{line}")
        for file_name, line_no, line in rows
    )
