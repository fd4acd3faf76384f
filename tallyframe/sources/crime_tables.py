"""Schemas and readers for the crime tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.values import (
    to_degrees,
    to_flag,
    to_local_time,
    to_whole_number,
)
from tallyframe.operators.cleaning import clean_records, trim_fields
from tallyframe.sources.csv_files import CsvDataset
from tallyframe.sources.filesystem import Location

# Maps each crime record column to its CSV header name, in file order.
HEADER_NAMES = {
    "id": "ID",
    "case_number": "Case Number",
    "crime_date": "Date",
    "block": "Block",
    "iucr": "IUCR",
    "primary_type": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "community_area": "Community Area",
    "fbi_code": "FBI Code",
    "x_coordinate": "X Coordinate",
    "y_coordinate": "Y Coordinate",
    "crime_year": "Year",
    "updated_on": "Updated On",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "crime_location": "Location",
}
COLUMNS = tuple(HEADER_NAMES)
STANDARD_HEADER = tuple(HEADER_NAMES.values())

# Type conversions for columns with a non-string target type.
CONVERSIONS = {
    "crime_date": to_local_time,
    "arrest": to_flag,
    "domestic": to_flag,
    "ward": to_whole_number,
    "community_area": to_whole_number,
    "x_coordinate": to_whole_number,
    "y_coordinate": to_whole_number,
    "crime_year": to_whole_number,
    "updated_on": to_local_time,
    "latitude": partial(to_degrees, limit=90),
    "longitude": partial(to_degrees, limit=180),
}

_RECORD_SCHEMA = ", ".join(f"{column} string" for column in COLUMNS)
_LINES_SCHEMA = "file_name string, line_no bigint, line string"
SCHEMAS = {
    "crimes": _RECORD_SCHEMA,
    "crime_lines": _LINES_SCHEMA,
    "extract_lines": _LINES_SCHEMA,
    "crime_updates": f"change_id bigint, published_at timestamp_ntz, change_kind string, {_RECORD_SCHEMA}",
    "count_commands": "command_id bigint, session_id bigint, sent_at timestamp_ntz, kind string, cats array<string>",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table, inferring the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream that processes each file once."""
    path = f"{data_dir}/{table}.parquet"
    if Location(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_crime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``crimes`` table, trimming values, filling nulls and dropping header rows."""
    return clean_records(read_table(spark, data_dir, "crimes"), STANDARD_HEADER[0])


def read_crime_export(spark: SparkSession, data_dir: str) -> CsvDataset:
    """Read the ``crime_lines`` table as a CSV dataset. An empty table yields an empty dataset."""
    return CsvDataset.from_lines(
        read_table(spark, data_dir, "crime_lines"), header_if_empty=STANDARD_HEADER
    )


def clean_changes(updates: DataFrame) -> DataFrame:
    """Trim values and fill nulls in the record columns of a ``crime_updates`` batch or stream, as for ``crimes``."""
    return trim_fields(updates, COLUMNS, null_as_empty=True)


def with_column_names(df: DataFrame) -> DataFrame:
    """Rename columns from their standard CSV header names to their names in ``crimes``."""
    header_to_column = {
        header_name: column for column, header_name in HEADER_NAMES.items()
    }
    return df.toDF(*(header_to_column.get(name, name) for name in df.columns))
