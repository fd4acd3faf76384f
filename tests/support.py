"""Shared test helpers: DataFrame builders, Python reference implementations and result assertions."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PADDING_CHARS = "".join(map(chr, range(33)))


def get_tables_dir(scale_factor: str) -> str:
    """The folder of the shared tables at a scale such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def reference_records(data_dir: str) -> pd.DataFrame:
    """Read and clean the ``crimes`` table with pandas, independently of Spark."""
    cleaned_df = pd.read_parquet(f"{data_dir}/crimes.parquet").map(
        lambda value: (value or "").strip(PADDING_CHARS)
    )
    return cleaned_df[cleaned_df["id"] != "ID"]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    fields, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)
    return pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(fields)
        ],
        schema=fields,
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_lines_df(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    """Build a DataFrame of numbered lines. Each keyword argument maps a file name to its lines."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, "file_name string, line_no bigint, line string")


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def reference_split_line(line: str) -> list[str]:
    """Split a CSV line at each comma followed by an even number of quotes, using a brute-force count."""
    offsets = [
        i for i, char in enumerate(line) if char == "," and line.count('"', i) % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in zip([-1, *offsets], [*offsets, len(line)])
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    rows = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_arrow_type(arrow_type: pa.DataType) -> str:
    return str(arrow_type).partition("<")[0]


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
