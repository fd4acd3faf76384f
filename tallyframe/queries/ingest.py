"""Queries that ingest raw CSV text: the export in ``crime_lines`` and the many small files in ``extract_lines``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.curation import curate_report
from tallyframe.jobs.loading import load_with_quarantine
from tallyframe.operators.layouts import (
    audit_headers,
    count_across_layouts,
    parse_lines_to_maps,
    list_file_categories,
)
from tallyframe.operators.multiline import join_multiline_records
from tallyframe.operators.parsing import decode_records, parse_records, split_lines
from tallyframe.operators.repair import repair_lines
from tallyframe.plans.scratch import create_scratch_folder
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import (
    COLUMNS,
    STANDARD_HEADER,
    read_crime_export,
    read_table,
    with_column_names,
)
from tallyframe.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_HEADERS_CTE = f"""headers AS (
    SELECT file_name, {clauses.trimmed_fields_sql("line")} AS names FROM extract_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))"""

_MULTILINE_RECORDS_CTE = f"""opened AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS starts_record
    FROM (SELECT *, {clauses.quote_count_sql("line")} AS quotes FROM extract_lines)),
whole_records AS (
    SELECT file_name, min(line_no) AS first_line_no, count(*) AS n_lines,
           string_agg(line, chr(10) ORDER BY line_no) AS record_text, sum(quotes) % 2 = 0 AS is_closed
    FROM (SELECT *, count_if(starts_record) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no FROM opened)
    GROUP BY file_name, record_no)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into 22 trimmed string columns, with each record's source file and line number."""
    return with_column_names(
        parse_records(read_table(spark, data_dir, "crime_lines"), STANDARD_HEADER)
    )


CSV_SCAN_SQL = f"WITH {clauses.LINE_RECORDS_CTE} SELECT file_name, line_no, {clauses.COLUMN_LIST} FROM records"


def csv_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each export line into raw fields and flag whether it has exactly 22."""
    return split_lines(read_table(spark, data_dir, "crime_lines"), len(STANDARD_HEADER))


CSV_SPLIT_LINES_SQL = f"""
SELECT *, len(fields) AS n_fields, len(fields) = 22 AS right_width
FROM (SELECT file_name, line_no, {clauses.raw_fields_sql("line")} AS fields FROM crime_lines)"""


def csv_decoded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export and decode CSV quoting, so that ``"A"`` and ``A`` yield the same value."""
    return with_column_names(
        decode_records(read_table(spark, data_dir, "crime_lines"), STANDARD_HEADER)
    )


_ENCODED_FIELD_PATTERN = (
    r'[\x00-\x20]*(?:"(?:[^"]|"")*"[\x00-\x20]*|[^",\x00-\x20][^,]*|)'
)
_DECODED_COLUMNS = ", ".join(
    f"CASE WHEN well_formed THEN coalesce(vals[{position}], '') END AS {column}"
    for position, column in enumerate(COLUMNS, start=1)
)
CSV_DECODED_SCAN_SQL = f"""
WITH encoded AS (
    SELECT file_name, line_no, regexp_full_match(line || ',', '(?:{_ENCODED_FIELD_PATTERN},)*') AS well_formed,
           list_transform(regexp_extract_all(line || ',', '({_ENCODED_FIELD_PATTERN}),', 1),
                          lambda field: {clauses.trim_sql("field")}) AS fields
    FROM crime_lines WHERE {clauses.trim_sql("line")} <> ''),
decoded AS (
    SELECT *, list_transform(fields, lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS vals
    FROM encoded)
SELECT file_name, line_no, well_formed, {_DECODED_COLUMNS} FROM decoded WHERE NOT (well_formed AND vals[1] = 'ID')"""


def csv_load_with_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load valid export lines into a table, quarantine malformed ones, and count all lines by file and status."""
    output_folder = VersionedFolder(spark, folder or create_scratch_folder(spark))
    return load_with_quarantine(
        read_table(spark, data_dir, "crime_lines"),
        STANDARD_HEADER,
        output_folder,
        COLUMNS,
    )


CSV_LOAD_WITH_QUARANTINE_SQL = f"""
SELECT file_name,
       CASE WHEN {clauses.trim_sql("line")} = '' THEN 'blank' WHEN fields[1] = 'ID' THEN 'header'
            WHEN {clauses.quote_count_sql("line")} % 2 = 1 THEN 'odd_quotes'
            WHEN len(fields) < 22 THEN 'short' WHEN len(fields) > 22 THEN 'long' ELSE 'ok' END AS status,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT *, {clauses.trimmed_fields_sql("line")} AS fields FROM crime_lines) GROUP BY ALL"""


def curated_report_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the main report after quarantining malformed lines, deduplicating records and normalizing spellings."""
    categories = ["Primary Type", "Location Description"]
    output_dir = folder or create_scratch_folder(spark)
    return with_column_names(
        curate_report(read_crime_export(spark, data_dir), categories, output_dir)
    )


def repair_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed export line, with its fields realigned to the schema where possible."""
    return with_column_names(
        repair_lines(read_table(spark, data_dir, "crime_lines"), STANDARD_HEADER)
    )


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories available for grouping in each extract, in header order."""
    return list_file_categories(read_table(spark, data_dir, "extract_lines"))


LIST_CATEGORIES_SQL = f"""
WITH {_HEADERS_CTE} SELECT file_name, generate_subscripts(names, 1) AS pos, unnest(names) AS category FROM headers"""


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each extract's header and the standard header."""
    return audit_headers(read_table(spark, data_dir, "extract_lines"), STANDARD_HEADER)


HEADER_DRIFT_AUDIT_SQL = f"""
WITH {_HEADERS_CTE}
SELECT file_name, len(names) AS n_names,
       list_sort(list_filter(standard, lambda name: NOT list_contains(names, name))) AS missing_names,
       list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(standard, name)))) AS unknown_names,
       list_sort(list_distinct(list_filter(names, lambda name, n: list_contains(names[n + 1:], name))))
           AS repeated_names,
       names = standard AS is_standard
FROM (SELECT *, {clauses.HEADER_LIST} AS standard FROM headers)"""


def row_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the extracts into a map keyed by the column names in its file's header."""
    return parse_lines_to_maps(read_table(spark, data_dir, "extract_lines"))


ROW_AS_MAP_SQL = f"""
WITH {_HEADERS_CTE},
pairs AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS val, generate_subscripts(names, 1) AS place
    FROM (SELECT *, {clauses.trimmed_fields_sql("line")} AS fields FROM extract_lines) JOIN headers USING (file_name)
    WHERE {clauses.trim_sql("line")} <> '' AND fields[1] <> names[1]),
entries AS (
    SELECT file_name, line_no, name, arg_max(val, place) AS val, min(place) AS first_place
    FROM pairs WHERE name IS NOT NULL AND val IS NOT NULL GROUP BY ALL)
SELECT file_name, line_no, map(list(name ORDER BY first_place), list(val ORDER BY first_place)) AS record_map
FROM entries GROUP BY ALL"""


def csv_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracts' records, reassembling those whose quoted values span multiple lines."""
    return join_multiline_records(read_table(spark, data_dir, "extract_lines"))


CSV_MULTILINE_RECORDS_SQL = f"WITH {_MULTILINE_RECORDS_CTE} SELECT * FROM whole_records"


def mixed_layout_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count records by location type and offense type across all extracts that have both columns, in any position."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    result = count_across_layouts(lines_df, ["Primary Type", "Location Description"])
    skipped_files_df = VersionedFolder(
        spark, folder or create_scratch_folder(spark)
    ).replace("skipped_files", result.skipped_files)
    n_skipped, example_file = skipped_files_df.selectExpr(
        "count(*)", "min(file_name)"
    ).first()
    if n_skipped:
        hint = (
            f"see table skipped_files in {folder}"
            if folder
            else "name a folder to keep their list"
        )
        log.warning(
            "%d files, such as %s, lack a requested category; %s",
            n_skipped,
            example_file,
            hint,
        )
    return with_column_names(result.counts)


MIXED_LAYOUT_COUNTS_SQL = f"""
WITH {_MULTILINE_RECORDS_CTE},
split AS (SELECT *, {clauses.trimmed_fields_sql("record_text")} AS fields FROM whole_records),
named AS (SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY first_line_no) AS names FROM split),
placed AS (
    SELECT *, len(names) + 1 - list_position(list_reverse(names), 'Location Description') AS place_at,
              len(names) + 1 - list_position(list_reverse(names), 'Primary Type') AS type_at
    FROM named WHERE {clauses.trim_sql("record_text")} <> '' AND fields[1] <> names[1])
SELECT coalesce(fields[place_at], '') AS location_description, coalesce(fields[type_at], '') AS primary_type,
       count(*) AS cnt, count(DISTINCT file_name) AS n_files
FROM placed WHERE place_at IS NOT NULL AND type_at IS NOT NULL GROUP BY ALL"""
