"""Load a CSV export into Parquet once, so that later counts benefit from column pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.functions.text import trim_array_elements
from tallyframe.operators.parsing import (
    MALFORMED_STATUSES,
    classify_lines,
    fields_to_columns,
)
from tallyframe.sources.versions import VersionedFolder

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantine"
LOAD_SUMMARY_TABLE = "account"
LINE_COLUMNS = ("file_name", "line_no", "line", "status")

_LINE_SCHEMA = "file_name string, line_no bigint, line string, status string"


def load_with_quarantine(
    lines_df: DataFrame,
    header: Sequence[str],
    folder: VersionedFolder,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Split rows of ``file_name``, ``line_no`` and ``line`` into valid records and quarantined lines.

    The records table has exactly the given ``columns``, which default to the header names. Valid records are not
    shuffled. The tables atomically replace those of any previous load; read them with
    :func:`read_loaded_records` and :func:`read_quarantined_lines`.

    Returns a load summary covering every line: ``n_lines`` and ``first_line_no`` per file and ``status``.
    """
    columns = list(columns or header)
    base_version = folder.latest()
    classified_df = classify_lines(lines_df, header)
    valid_df = classified_df.filter(col("status") == "ok").select(
        trim_array_elements(col("fields")).alias("fields")
    )
    tables = {
        RECORDS_TABLE: [folder.stage(fields_to_columns(valid_df, columns))],
        QUARANTINE_TABLE: [],
        LOAD_SUMMARY_TABLE: [],
    }

    # Keep one row per malformed line and aggregate all other lines into counts.
    is_malformed = col("status").isin(*MALFORMED_STATUSES)
    quarantine_keys = [
        when(is_malformed, col("line_no")).alias("own"),
        when(is_malformed, col("line")).alias("line"),
    ]
    aggregated_df = classified_df.groupBy("file_name", "status", *quarantine_keys).agg(
        F.min("line_no").alias("line_no"), count("*").alias("n_lines")
    )
    target_table = (
        when(is_malformed, QUARANTINE_TABLE)
        .otherwise(LOAD_SUMMARY_TABLE)
        .alias("written_to")
    )
    staged_paths = folder.stage_split(
        aggregated_df.select(*LINE_COLUMNS, "n_lines", target_table), "written_to"
    )
    folder.publish(
        base_version,
        tables | {name: [path] for name, path in staged_paths.items()},
        {"columns": columns},
    )

    grouped_lines = folder.scan(
        list(staged_paths.values()), f"{_LINE_SCHEMA}, n_lines bigint"
    ).groupBy("file_name", "status")
    return grouped_lines.agg(
        F.sum("n_lines").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def read_loaded_records(folder: VersionedFolder) -> DataFrame:
    """Read the valid records of the latest load, with one string column per header name."""
    version = folder.latest()
    if "columns" not in version.notes:
        raise FileNotFoundError(f"nothing has been loaded into {folder.root}")
    schema = StructType(
        [StructField(name, StringType()) for name in version.notes["columns"]]
    )
    return folder.scan(version.folders(RECORDS_TABLE), schema)


def read_quarantined_lines(folder: VersionedFolder) -> DataFrame:
    """Read the latest load's quarantined lines: ``file_name``, ``line_no``, the raw ``line`` and its ``status``."""
    return folder.read(QUARANTINE_TABLE, _LINE_SCHEMA)
