"""Queries that prepare the ``crimes`` table for aggregation and detect data quality issues that distort counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import to_local_time
from tallyframe.operators import cleaning, quality, records
from tallyframe.operators.changes import get_latest_versions
from tallyframe.plans.scratch import create_scratch_folder
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import (
    COLUMNS,
    CONVERSIONS,
    STANDARD_HEADER,
    read_crime_records,
    read_table,
)
from tallyframe.sources.versions import VersionedFolder

PROJECTED_COLUMNS = ("primary_type", "location_description")
FREE_TEXT_COLUMNS = ("block", "description", "location_description", "primary_type")
CODE_RULES = (("iucr", "primary_type"), ("iucr", "fbi_code"), ("beat", "district"))


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces and control characters from every value."""
    return cleaning.trim_fields(read_table(spark, data_dir, "crimes"))


TRIM_FIELDS_SQL = f"SELECT {', '.join(f'{clauses.trim_sql(column)} AS {column}' for column in COLUMNS)} FROM crimes"


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop embedded header rows, leaving all other rows unchanged."""
    return cleaning.drop_header_rows(
        read_table(spark, data_dir, "crimes"), STANDARD_HEADER[0]
    )


DROP_HEADER_ROWS_SQL = (
    f"SELECT * FROM crimes WHERE {clauses.trim_sql('id')} IS DISTINCT FROM 'ID'"
)


def project_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record to its location type, offense type and a map of the remaining columns."""
    return records.project_categories(
        read_crime_records(spark, data_dir), PROJECTED_COLUMNS
    )


_REMAINING_COLUMNS = [column for column in COLUMNS if column not in PROJECTED_COLUMNS]
PROJECT_CATEGORIES_SQL = f"""
WITH {clauses.RECORDS_CTE}
SELECT location_description, primary_type, map({_REMAINING_COLUMNS}, [{", ".join(_REMAINING_COLUMNS)}]) AS rest FROM records"""


def typed_crimes_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cast timestamp, boolean and numeric columns and write the result, listing each row's failed casts."""
    typed_df = quality.convert_types(read_crime_records(spark, data_dir), CONVERSIONS)
    return VersionedFolder(spark, folder or create_scratch_folder(spark)).replace(
        "typed_crimes", typed_df
    )


_CAST_EXPRS = {
    **{
        column: clauses.parse_timestamp_sql(column)
        for column in ("crime_date", "updated_on")
    },
    **{column: clauses.flag(column) for column in ("arrest", "domestic")},
    **{
        column: clauses.parse_integer_sql(column)
        for column in ("ward", "community_area", "crime_year")
    },
    **{
        column: clauses.parse_integer_sql(column)
        for column in ("x_coordinate", "y_coordinate")
    },
    **{
        column: rf"""CASE WHEN regexp_full_match({column}, '-?\d+(\.\d+)?') AND abs(TRY_CAST({column} AS DOUBLE)) <= {max_degrees}
            THEN CAST({column} AS DOUBLE) END"""
        for column, max_degrees in (("latitude", 90), ("longitude", 180))
    },
}
_CAST_FAILURE_EXPRS = [
    f"if({column} <> '' AND ({_CAST_EXPRS[column]}) IS NULL, '{column}', NULL)"
    for column in COLUMNS
    if column in _CAST_EXPRS
]
TYPED_CRIMES_TABLE_SQL = f"""
WITH {clauses.RECORDS_CTE}
SELECT {", ".join(f"{_CAST_EXPRS.get(column, column)} AS {column}" for column in COLUMNS)}, bad_columns
FROM (SELECT *, list_filter([{", ".join(_CAST_FAILURE_EXPRS)}], lambda name: name IS NOT NULL) AS bad_columns FROM records)"""


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record by ``updated_on``, with its row count and distinct version count."""
    return get_latest_versions(
        read_crime_records(spark, data_dir), written_at=to_local_time(col("updated_on"))
    )


LATEST_RECORD_VERSIONS_SQL = f"""
WITH {clauses.RECORDS_CTE},
versions AS (SELECT *, count(*) AS copies FROM records WHERE id <> '' GROUP BY ALL)
SELECT {clauses.COLUMN_LIST}, CAST(sum(copies) OVER same_id AS BIGINT) AS n_rows, count(*) OVER same_id AS n_versions
FROM versions WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {clauses.parse_timestamp_sql("updated_on")} DESC NULLS LAST, [{clauses.COLUMN_LIST}] DESC) = 1"""


def value_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in the free-text columns and map each to its canonical spelling."""
    return quality.find_spelling_variants(
        read_crime_records(spark, data_dir), FREE_TEXT_COLUMNS
    )


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offense types, FBI codes and districts that differ from the most common value for their IUCR code or beat."""
    return quality.find_code_conflicts(read_crime_records(spark, data_dir), CODE_RULES)


_CODE_VALUE_PAIRS_SQL = clauses.union_all(
    f"SELECT '{code_column}' AS code_column, '{value_column}' AS value_column, {code_column} AS code_val, {value_column} AS val FROM records"
    for code_column, value_column in CODE_RULES
)
CODE_CONFLICTS_SQL = f"""
WITH {clauses.RECORDS_CTE},
pairs AS (SELECT *, count(*) AS cnt FROM ({_CODE_VALUE_PAIRS_SQL}) WHERE code_val <> '' AND val <> '' GROUP BY ALL)
SELECT code_column, value_column, code_val, val, first(val) OVER code AS usual_val, cnt,
       first(cnt) OVER code AS usual_cnt, CAST(sum(cnt) OVER code AS BIGINT) AS code_cnt
FROM pairs
WINDOW code AS (PARTITION BY code_column, value_column, code_val ORDER BY cnt DESC, val
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY val <> usual_val"""
