"""Build a sorted text report from a CSV export."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, size

from tallyframe.categories import CategorySet, Request
from tallyframe.functions.literals import create_literal_df
from tallyframe.operators.counts import labeled_counts
from tallyframe.operators.reports import format_report_line
from tallyframe.sources.csv_files import CsvDataset
from tallyframe.sources.versions import VersionedFolder

REPORT_TABLE = "report"

# Cap the file size: each file is read back as a single value so its lines can be numbered without a sort.
_LINES_PER_FILE = 100_000


def write_csv_report(
    spark: SparkSession, source: str, categories: Request, output: str
) -> str:
    """Count a CSV file or directory by one or two categories and write one ``<label>: <count>`` line per group.

    Returns the report directory under ``output``. Its text files, read in name order, list groups by descending
    count. A rerun replaces the report once the new one is complete. A missing header or an unknown category
    is rejected before anything is written.
    """
    dataset = CsvDataset.from_path(spark, source)
    keys = CategorySet.of(categories, dataset.header)
    folder = VersionedFolder(spark, output)
    base_version = folder.latest()
    report_path = stage_report(folder, labeled_counts(dataset.records(keys), keys))
    folder.publish(base_version, {REPORT_TABLE: [report_path]})
    return report_path


def stage_report(folder: VersionedFolder, sorted_df: DataFrame) -> str:
    """Write sorted rows of ``label`` and ``cnt`` as text files to a new, unpublished data directory."""
    report_path = folder.new_folder()
    sorted_df.select(format_report_line()).write.mode("append").option(
        "maxRecordsPerFile", _LINES_PER_FILE
    ).text(report_path)
    return report_path


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current report in ``output`` as ``pos`` (1-based) and ``line``."""
    report_paths = VersionedFolder(spark, output).latest().folders(REPORT_TABLE)
    if not report_paths:
        raise FileNotFoundError(f"no report has been written to {output}")
    files_df = spark.read.text(report_paths, wholetext=True).selectExpr(
        "_metadata.file_name AS file", r"array_remove(split(value, '\n'), '') AS lines"
    )
    line_counts = sorted(
        files_df.select("file", size("lines")).collect(),
        key=lambda row: _parse_part_numbers(row.file),
    )
    offsets = accumulate((count for _, count in line_counts), initial=1)
    offset_rows = [
        {"file": file_name, "first": offset}
        for (file_name, _), offset in zip(line_counts, offsets)
    ]
    joined_df = files_df.join(
        broadcast(create_literal_df(spark, offset_rows, "file string, first bigint")),
        "file",
    )
    return joined_df.selectExpr(
        "first", "posexplode(lines) AS (place, line)"
    ).selectExpr("first + place AS pos", "line")


def _parse_part_numbers(file_name: str) -> tuple[int, ...]:
    """Parse the partition index and the per-task file counter from a part file name."""
    return tuple(
        map(int, re.fullmatch(r"part-(\d+)-.*[-.]c(\d+)\.txt.*", file_name).groups())
    )
