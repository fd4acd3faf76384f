"""Process CSV files with differing headers, given as a DataFrame of ``file_name``, ``line_no`` and ``line``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_position,
    col,
    count,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from tallyframe.categories import CategorySet, Request
from tallyframe.functions.csv import is_header_line, split_fields
from tallyframe.functions.literals import array_literal
from tallyframe.functions.text import is_blank, trim_array_elements, trim_padding
from tallyframe.operators.counts import VALUE_COLUMNS
from tallyframe.operators.multiline import (
    joined_records,
    place_lines,
    single_records,
    without_needless_tails,
)
from tallyframe.operators.parsing import with_fields
from tallyframe.plans.joins import LookupTable, lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize


class LayoutCounts(NamedTuple):
    """Counts across files with different layouts, and the files skipped for missing columns."""

    counts: DataFrame
    skipped_files: DataFrame


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the trimmed column ``names`` from its lowest-numbered line.

    The first line numbers are computed without reading ``line``. Their maximum then bounds the header scan.
    """
    first_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    min_line_no, max_line_no = first_line_nos.agg(
        F.min("line_no"), F.max("line_no")
    ).first()
    first_lines = lines.filter(col("line_no") <= lit(max_line_no))
    if min_line_no != max_line_no:
        first_lines = first_lines.join(
            first_line_nos, ["file_name", "line_no"], "left_semi"
        )
    return first_lines.select(
        "file_name", trim_array_elements(split_fields(col("line"))).alias("names")
    )


def list_file_categories(lines: DataFrame) -> DataFrame:
    """List each file's header columns as ``file_name``, ``pos`` (1-based) and ``category``."""
    exploded = extract_file_headers(lines).select(
        "file_name", posexplode_outer("names").alias("place", "category")
    )
    return exploded.select(
        "file_name", (col("place") + 1).cast("bigint").alias("pos"), "category"
    )


def audit_headers(lines: DataFrame, expected_header: Sequence[str]) -> DataFrame:
    """How each file's header departs from the standard one: missing, unknown and repeated names."""
    names = col("names")
    expected = array_literal(expected_header)
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return extract_file_headers(lines).select(
        "file_name",
        size(names).cast("bigint").alias("n_names"),
        sort_array(array_except(expected, names)).alias("missing_names"),
        sort_array(array_except(names, expected)).alias("unknown_names"),
        sort_array(array_distinct(duplicates)).alias("repeated_names"),
        (names == expected).alias("is_standard"),
    )


def parse_lines_to_maps(lines: DataFrame) -> DataFrame:
    """Parse each record line into a ``record_map`` from its file's header names to its trimmed fields.

    Names and fields are truncated to the shorter of the two. For a duplicate name, the last paired field is used.
    """
    records = _filter_record_lines(
        lines, materialize_lookup(extract_file_headers(lines))
    )
    parsed = with_fields(records).withColumn(
        "fields", trim_array_elements(col("fields"))
    )
    n_pairs = least(size("names"), size("fields"))
    truncated = parsed.withColumns(
        {name: F.slice(name, 1, n_pairs) for name in ("names", "fields")}
    )
    keyed = truncated.withColumn("keys", array_distinct("names"))
    last_fields = transform(
        "keys", lambda key: get("fields", _find_last_index(col("names"), key))
    )
    values = when(size("keys") == size("names"), col("fields")).otherwise(last_fields)
    return keyed.select(
        "file_name", "line_no", map_from_arrays("keys", values).alias("record_map")
    )


def count_across_layouts(lines: DataFrame, categories: Request) -> LayoutCounts:
    """Count records, including multiline ones, by categories whose column positions vary between files.

    The counts contain the key columns, ``cnt`` and ``n_files``. Files whose header lacks a category are
    skipped and reported with their ``missing_names``.
    """
    category_set = CategorySet.of(categories)
    value_columns = VALUE_COLUMNS[: len(category_set.names)]
    annotated_lines = place_lines(lines)
    multiline_parts = materialize(annotated_lines.filter("span IS NOT NULL"))

    def assemble_records(parts: DataFrame) -> DataFrame:
        assembled = single_records(annotated_lines).union(joined_records(parts))
        return assembled.selectExpr(
            "file_name", "first_line_no AS line_no", "record_text AS line"
        )

    layouts = materialize(
        extract_file_headers(assemble_records(multiline_parts)).select(
            "file_name",
            F.slice("names", 1, 1).alias("names"),
            array(
                *(_find_last_index(col("names"), lit(name)) for name in category_set)
            ).alias("places"),
            array_except(array_literal(category_set), "names").alias("missing_names"),
        )
    )
    has_all_categories = size("missing_names") == 0
    max_field_index = (
        layouts.filter(has_all_categories).agg(F.max(array_max("places"))).first()[0]
        or 0
    )
    records = assemble_records(
        without_needless_tails(multiline_parts, max_field_index + 1)
    )
    parsed = with_fields(
        _filter_record_lines(records, layouts.filter(has_all_categories))
    )
    raw = parsed.withColumns(
        {
            column: get("fields", col("places")[index])
            for index, column in enumerate(value_columns)
        }
    )
    per_file = raw.groupBy(
        "file_name",
        *(
            trim_padding(column, null_as_empty=True).alias(column)
            for column in value_columns
        ),
    )
    counts = per_file.count().groupBy(*value_columns).agg(F.sum("count"), count("*"))
    return LayoutCounts(
        counts=counts.toDF(*category_set.columns, "cnt", "n_files"),
        skipped_files=layouts.filter(~has_all_categories).select(
            "file_name", "missing_names"
        ),
    )


def _filter_record_lines(
    lines: DataFrame, headers: LookupTable | DataFrame
) -> DataFrame:
    """Join lines to ``headers`` on ``file_name``, dropping blank lines and header lines."""
    line = col("line")
    joined = lookup_join(lines.filter(~is_blank(line)), headers, ["file_name"])
    return joined.filter(~is_header_line(line, col("names")[0]))


def _find_last_index(names: Column, name: Column) -> Column:
    return (size(names) - array_position(reverse(names), name)).cast("int")
