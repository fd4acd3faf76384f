"""Tests for the report, load and command jobs and their CLI. The CSV export is synthetic."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from tallyframe import (
    CsvDataset,
    Database,
    InvalidCategory,
    MissingHeader,
    VersionedFolder,
    curate_report,
    read_report,
    write_csv_report,
)
from tallyframe.cli import main
from tallyframe.jobs.loading import (
    load_with_quarantine,
    read_loaded_records,
    read_quarantined_lines,
)
from tallyframe.queries.ingest import curated_report_job
from tallyframe.sources.crime_tables import SCHEMAS
from tests.support import (
    PADDING_CHARS,
    assert_same_rows,
    make_df,
    make_lines_df,
    settings,
    reference_split_line,
    get_tables_dir,
    collect_tuples,
)

COMMANDS = [
    (1, "save", None),
    (1, "count", ["Place", "Kind"]),
    (1, "count", ["kind"]),
    (1, None, ["ID"]),
    (1, "count", ["Kind", "Place"]),
    (1, "save", None),
    (2, "count", None),
    (2, "calculated", None),
    (2, "count", ["Kind"]),
    (2, "categories", None),
]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "export.csv").write_text("ID,Kind,Place\n1,A,X\n2,A,X\n3,B,X\n4,A,Y\n")
    return str(tmp_path / "export.csv")


@pytest.fixture
def commands(spark):
    rows = [
        (command_id, session, datetime(2017, 1, 1), *rest)
        for command_id, (session, *rest) in enumerate(COMMANDS)
    ]
    return make_df(spark, rows, SCHEMAS["count_commands"])


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> list[str]:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def read_report_lines(report_dir: str) -> list[str]:
    return [
        line
        for part in sorted(Path(report_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_report_is_sorted_across_part_files_and_overwritten_on_rerun(
    spark, tmp_path, source
):
    large_csv = tmp_path / "large.csv"
    output = tmp_path / "report"
    large_csv.write_text(
        "ID,Kind\n" + "".join(f"0,k{size}\n" * size for size in range(1, 121))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_dir = write_csv_report(spark, large_csv, "Kind", output)
    expected = [f"k{size}: {size}" for size in range(120, 0, -1)]
    assert len(list(Path(report_dir).glob("part-*"))) > 4
    assert read_report_lines(report_dir) == expected
    assert_same_rows(read_report(spark, output), enumerate(expected, start=1))

    write_csv_report(spark, source, ["Place", "Kind"], output)
    assert_same_rows(
        read_report(spark, output), [(1, "A, X: 2"), (2, "A, Y: 1"), (3, "B, X: 1")]
    )


def test_report_writes_no_output_when_validation_fails(spark, tmp_path, source):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(InvalidCategory):
        write_csv_report(spark, source, "Weather", tmp_path / "report")
    with pytest.raises(MissingHeader):
        write_csv_report(spark, tmp_path / "empty.csv", "Kind", tmp_path / "report")
    assert not (tmp_path / "report").exists()


def test_load_classifies_every_line_and_overwrites_previous_load(spark, tmp_path):
    header = ["ID", "The Kind"]
    folder = VersionedFolder(spark, tmp_path)
    lines = make_lines_df(
        spark, f=["ID,The Kind", "1, A ", "", "2", "3,B,C", '4,"D', "1,A"]
    )
    load_with_quarantine(lines, header, folder)
    load_summary = load_with_quarantine(lines, header, folder).drop("file_name")
    assert_same_rows(
        load_summary,
        [
            ("header", 1, 1),
            ("ok", 2, 2),
            ("blank", 1, 3),
            ("short", 1, 4),
            ("long", 1, 5),
            ("odd_quotes", 1, 6),
        ],
    )
    assert (
        read_loaded_records(folder).columns,
        collect_tuples(read_loaded_records(folder)),
    ) == (header, [("1", "A")] * 2)
    assert_same_rows(
        read_quarantined_lines(folder),
        [
            ("f", 4, "2", "short"),
            ("f", 5, "3,B,C", "long"),
            ("f", 6, '4,"D', "odd_quotes"),
        ],
    )
    load_with_quarantine(lines.where("line_no < 3"), header, folder)
    assert collect_tuples(read_quarantined_lines(folder)) == []


def test_loaded_table_has_only_source_columns_despite_name_collisions(spark, tmp_path):
    header = ["ID", "Status", "line", "file_name", "fields", "written_to"]
    folder = VersionedFolder(spark, tmp_path)
    load_with_quarantine(
        make_lines_df(spark, f=[",".join(header), "1,open,2,3,4,5", "2"]),
        header,
        folder,
    )
    assert (
        folder.read("records").columns,
        collect_tuples(read_loaded_records(folder)),
    ) == (header, [("1", "open", *"2345")])


def test_curated_report_deduplicates_by_id_and_normalizes_values(spark, tmp_path):
    valid = [
        '1,"Café",01/02/2016 01:00:00 AM',
        "1,BAR,01/01/2016 11:00:00 PM",
        "2, cafe\u0301 ,",
        '"2",Bar,never',
    ]
    valid += ['3,"two,\u00a0 ""words""",'] * 2
    lines = make_lines_df(
        spark,
        f=["ID,Kind,Updated On", *valid, "", '"ID",x,y', ",BAR,", "4,BAR", '5,"BAR,'],
    )
    curate_report(CsvDataset.from_lines(lines.where("line_no < 3")), "ID", tmp_path)
    groups = curate_report(CsvDataset.from_lines(lines), "Kind", tmp_path)
    assert_same_rows(
        groups, [(1, "CAFÉ", 2, 2), (2, 'TWO, "WORDS"', 1, 2), (3, "BAR", 0, 2)]
    )
    assert_same_rows(
        read_report(spark, tmp_path), [(1, "CAFÉ: 2"), (2, 'TWO, "WORDS": 1')]
    )
    folder = VersionedFolder(spark, tmp_path)
    assert_same_rows(
        read_loaded_records(folder).select("Kind"),
        [("Café",), ("cafe\u0301",), ('two,\u00a0 "words"',)],
    )
    quarantined = [
        ("f", 10, ",BAR,", "no_id"),
        ("f", 11, "4,BAR", "short"),
        ("f", 12, '5,"BAR,', "odd_quotes"),
    ]
    assert_same_rows(read_quarantined_lines(folder), quarantined)


def reference_curated_report(data_dir: str) -> list[tuple]:
    def parse_timestamp(text: str) -> datetime:
        with suppress(ValueError):
            if re.fullmatch(
                r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AaPp][Mm]", text, re.ASCII
            ):
                return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p") + timedelta(
                    microseconds=1
                )
        return datetime.min

    def get_group_key(fields: list[str]) -> tuple[str, ...]:
        normalized = (
            unicodedata.normalize("NFKC", fields[index]).upper() for index in (7, 5)
        )
        return tuple(
            re.sub(r"[\x00-\x20]+", " ", value).strip(" ") for value in normalized
        )

    valid_rows = []
    for line in pd.read_parquet(f"{data_dir}/crime_lines.parquet").line:
        trimmed = (field.strip(PADDING_CHARS) for field in reference_split_line(line))
        fields = [
            field[1:-1].replace('""', '"') if field[:1] == field[-1:] == '"' else field
            for field in trimmed
        ]
        if (
            line.count('"') % 2 == 0
            and len(fields) == 22
            and fields[0] not in ("", "ID")
        ):
            valid_rows.append(fields)
    latest = {
        fields[0]: fields
        for fields in sorted(
            valid_rows, key=lambda row: (parse_timestamp(row[18]), row)
        )
    }
    record_counts = Counter(map(get_group_key, latest.values()))
    line_counts = Counter(map(get_group_key, valid_rows))
    sorted_groups = sorted(
        line_counts, key=lambda group: (-record_counts[group], group)
    )
    return [
        (pos, *group, record_counts[group], line_counts[group])
        for pos, group in enumerate(sorted_groups, start=1)
    ]


def test_curated_report_matches_reference(spark, odd_dir):
    for data_dir in (get_tables_dir("sf0.01"), odd_dir):
        assert_same_rows(
            curated_report_job(spark, data_dir), reference_curated_report(data_dir)
        )


def test_cli_runs_categories_count_calculated_and_save(spark, run, source, tmp_path):
    store = ["--store", tmp_path / "store"]
    assert run("categories", source) == ["Aspects of Crimes! ID, Kind, Place"]
    assert run("calculated", *store) == ["Performed counts for "]
    assert run("count", source, "--by", "Place", "Kind", *store) == [
        "Kind x Place",
        "A, X: 2",
        "A, Y: 1",
        "B, X: 1",
    ]
    assert run("calculated", *store) == ["Performed counts for Kind Place"]
    save_messages = ["2 records written for Kind!", "3 records written for Kind Place!"]
    with settings(spark, {"spark.tallyframe.jdbc.url": Database.in_memory(spark).url}):
        assert run("count", source, "--by", "Kind", "--save", *store) == [
            "Kind",
            "A: 3",
            "B: 1",
            *save_messages,
        ]
        assert run("save", *store) == save_messages


def test_cli_runs_jobs(spark, run, source, commands, tmp_path):
    assert read_report_lines(
        *run("report", source, "--by", "Kind", "--output", tmp_path / "report")
    ) == ["A: 3", "B: 1"]
    assert run("load", source, "--output", tmp_path / "loaded") == ["header 1", "ok 4"]
    commands.write.parquet(str(tmp_path / "commands"))
    path_args = [
        "--commands",
        tmp_path / "commands",
        "--store",
        tmp_path / "store",
        "--output",
        tmp_path / "log",
    ]
    assert spark.read.parquet(*run("sessions", source, *path_args)).count() == len(
        COMMANDS
    )
    assert run("reply", 8, "--output", tmp_path / "log") == ["Kind", "A: 3", "B: 1"]
    (tmp_path / "versions.csv").write_text("ID,Kind,Updated On\n1,a,\n1,A,\n")
    assert read_report_lines(
        *run(
            "curate",
            tmp_path / "versions.csv",
            "--by",
            "Kind",
            "--output",
            tmp_path / "c",
        )
    ) == ["A: 1"]
    assert any(line.startswith("top_groups: ") for line in run("queries"))
    output_paths = run(
        "query", "top_groups", get_tables_dir("sf0.001"), "--output", tmp_path / "top"
    )
    assert spark.read.parquet(*output_paths).count() == 100


def test_cli_reports_errors_on_stderr(spark, source, tmp_path, capsys):
    assert (
        main(["count", source, "--by", "Weather", "--store", str(tmp_path / "store")])
        == 2
    )
    assert capsys.readouterr().err.startswith("Invalid category")
    assert main(["save", "--store", str(tmp_path / "store")]) == 2
    assert "needs a database" in capsys.readouterr().err
    assert main(["categories", str(tmp_path / "nowhere")]) == 2
    assert "does not exist" in capsys.readouterr().err


def test_cli_rejects_reusing_store_with_different_source(run, source, tmp_path, capsys):
    count_args = ["--by", "Kind", "--store", str(tmp_path / "store")]
    (tmp_path / "other.csv").write_text("ID,Kind\n1,Z\n")
    assert run("count", source, *count_args) == run(
        "count", f"file://{source}", *count_args
    )
    assert main(["count", str(tmp_path / "other.csv"), *count_args]) == 2
    assert "holds the counts of" in capsys.readouterr().err
