"""Read CSV text into DataFrames of string columns, using the header for column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    btrim,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    transform,
)

from tallyframe.categories import validate_categories
from tallyframe.functions.csv import split_fields
from tallyframe.functions.literals import array_literal
from tallyframe.functions.text import is_blank, trim_array_elements
from tallyframe.operators.multiline import join_multiline_records
from tallyframe.operators.parsing import decode_records, parse_records
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize
from tallyframe.plans.settings import session_settings

_ONE_TASK_PER_FILE = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
)


class MissingHeader(ValueError):
    """Raised when the source is empty or starts with a blank line."""


class MixedHeaders(ValueError):
    """Raised when a file's header differs from the dataset header."""


@dataclass(frozen=True)
class CsvDataset:
    """Raw CSV lines, held in a ``line`` column, and their shared header.

    Opening a dataset reads only the start of each file. For files with different layouts, use
    :mod:`tallyframe.operators.layouts`.
    """

    lines: DataFrame
    header: Sequence[str]

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, multi_line: bool = False
    ) -> CsvDataset:
        """Open a CSV file or folder, reading the header from the first non-empty file in name order.

        Every other file must have the same header or none. With ``multi_line``, quoted values may span multiple
        lines, at the cost of materializing the numbered lines.
        """
        lines = spark.read.text(str(path)).select(
            col("value").alias("line"), "_metadata.file_path"
        )
        files = (
            spark.read.format("binaryFile")
            .load(str(path))
            .filter("length > 0")
            .select("_metadata.file_path")
        )
        header, file_path = None, ""
        # A compressed file can have a non-zero size but contain no lines.
        while not header:
            file_path, n_files = (
                files.filter(col("file_path") > file_path)
                .agg(F.min("file_path"), count("*"))
                .first()
            )
            if not n_files:
                raise MissingHeader(f"{path} has no header line")
            header = _extract_header(lines.filter(col("file_path") == file_path))
        if n_files > 1:
            validate_file_headers(_read_first_lines(lines), header)
        if multi_line:
            lines = join_multiline_records(read_lines(spark, path)).withColumnRenamed(
                "record_text", "line"
            )
        return cls(lines, header)

    @classmethod
    def numbered(cls, spark: SparkSession, path: str) -> CsvDataset:
        """Like :meth:`from_path`, but include the ``file_name`` and ``line_no`` columns used by :meth:`from_lines`."""
        header = cls.from_path(spark, path).header
        return cls(read_lines(spark, path), header)

    @classmethod
    def from_lines(
        cls, lines: DataFrame, header_if_empty: Sequence[str] | None = None
    ) -> CsvDataset:
        """Open a table of ``file_name``, ``line_no`` and ``line``. The line with the lowest number is the header."""
        sorted_lines = lines.orderBy("line_no", "file_name")
        # The header is almost always line 1, which Parquet predicate pushdown finds without a full scan.
        header = (
            _extract_header(sorted_lines.filter(col("line_no") <= 1))
            or _extract_header(sorted_lines)
            or header_if_empty
        )
        if not header:
            raise MissingHeader("the table of lines has no header line")
        return cls(lines, header)

    def records(self, categories: Iterable[str] | None = None) -> DataFrame:
        """Parse one row per record, preserving quotes. Pass ``categories`` to avoid splitting unneeded fields."""
        names = list(self.header if categories is None else categories)
        validate_categories(names, self.header)
        return parse_records(self.lines.select("line"), self.header, names)

    def decoded_header(self) -> list[str]:
        """Return the unquoted header names."""
        return [
            name[1:-1].replace('""', '"') if name[:1] == name[-1:] == '"' else name
            for name in self.header
        ]

    def decoded_records(self) -> DataFrame:
        """Parse one row per record, with unquoted values and column names and a leading ``well_formed`` column."""
        return decode_records(self.lines.select("line"), self.decoded_header())


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file or folder as trimmed strings, without blank lines and repeated headers."""
    return CsvDataset.from_path(spark, path, multi_line).records()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line`` columns.

    Large files are read in parallel splits; a line's number is its position in its split plus the line counts
    of the preceding splits. The lines are materialized first, since a second scan may split differently.
    """
    lines = materialize(
        spark.read.text(str(path)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize_lookup(
        splits.select(
            "file_name", "split", (cumulative_lines - col("last")).alias("shift")
        )
    )
    lines_with_offsets = lookup_join(lines, offsets, ["file_name", "split"])
    return lines_with_offsets.select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def validate_file_headers(first_lines: DataFrame, header: Sequence[str]) -> None:
    """Raise if a file's first line contains a header name (case-insensitive) but does not match the header.

    ``first_lines`` has ``file_name`` and ``line`` columns. A file whose first line contains none of the names
    is treated as a headerless part file.
    """
    names = trim_array_elements(split_fields(col("line")))
    normalized_names = transform(names, lambda name: lower(btrim(name, lit('"'))))
    expected_names = array_literal({name.strip('"').lower() for name in header} - {""})
    mismatches = first_lines.filter(
        arrays_overlap(normalized_names, expected_names)
        & (names != array_literal(header))
    )
    mismatch = mismatches.agg(F.min(struct("file_name", "line"))).first()[0]
    if mismatch:
        raise MixedHeaders(
            f"{mismatch.file_name} has the header {mismatch.line!r}, not {','.join(header)!r}"
        )


def _read_first_lines(lines: DataFrame) -> DataFrame:
    """Read each file's first line. Uses the RDD API because no DataFrame operation stops a partition scan early."""
    spark = lines.sparkSession
    with session_settings(spark, _ONE_TASK_PER_FILE):
        first_lines_rdd = lines.select("file_path", "line").rdd.mapPartitions(
            lambda rows: islice(rows, 1)
        )
    return spark.createDataFrame(first_lines_rdd, "file_name string, line string")


def _extract_header(lines: DataFrame) -> tuple[str, ...] | None:
    line = col("line")
    first_row = lines.select(
        is_blank(line).alias("blank"),
        trim_array_elements(split_fields(line)).alias("names"),
    ).first()
    if first_row is None:
        return None
    if first_row.blank:
        raise MissingHeader("the first line is blank, so there is no header")
    return tuple(first_row.names)
