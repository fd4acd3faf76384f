"""Parse a ``line`` column of CSV text into fields. All other columns are passed through."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from tallyframe.functions.csv import (
    decodable_fields,
    has_odd_quotes,
    is_header_line,
    split_fields,
    unquote,
)
from tallyframe.functions.text import PADDING, is_blank, quote_name, trim_array_elements
from tallyframe.operators.cleaning import trim_fields

MALFORMED_STATUSES = ("odd_quotes", "short", "long")


def with_fields(lines: DataFrame, first: int | None = None) -> DataFrame:
    """Add each line's raw ``fields``. If ``first`` is set, only that many leading fields are reliably split."""
    return _split_with_fast_path(lines, split_fields, size("_parts") % 2 == 1, first)


def split_lines(lines: DataFrame, width: int) -> DataFrame:
    """Replace ``line`` with its raw ``fields``, the field count ``n_fields`` and a ``right_width`` flag."""
    n_fields = size("fields").cast("bigint")
    return (
        with_fields(lines)
        .drop("line")
        .withColumns({"n_fields": n_fields, "right_width": n_fields == width})
    )


def parse_records(
    lines: DataFrame, header: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``line`` with one trimmed string column per header name, or per name in ``columns``.

    Blank lines and lines that repeat the first header name are dropped. Missing fields become ``""`` and
    extra fields are ignored. For duplicate header names, the last occurrence is used.
    """
    line = col("line")
    passthrough_columns = _columns_except(lines, "line")
    field_indices = {name: index for index, name in enumerate(header)}
    if columns is not None:
        field_indices = {name: field_indices[name] for name in columns}
    records = lines.filter(~is_blank(line) & ~is_header_line(line, lit(header[0])))
    if not field_indices:
        return records.drop("line")

    parsed = with_fields(records, first=max(field_indices.values()) + 1)
    field_exprs = [
        f"coalesce(get(fields, {index}), '') AS _{index}"
        for index in field_indices.values()
    ]
    # A generator starts a new method in the generated code. A single method that both splits and trims
    # would be too large for the JVM to compile.
    raw = parsed.selectExpr(
        f"inline(array(struct({', '.join([*map(quote_name, passthrough_columns), *field_exprs])})))"
    )
    return trim_fields(raw, raw.columns[len(passthrough_columns) :]).toDF(
        *passthrough_columns, *field_indices
    )


def decode_records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse lines like :func:`parse_records`, but also unquote the fields and add a ``well_formed`` flag.

    A line is malformed if a quoted field is unterminated or followed by anything but padding. All parsed
    values of a malformed line are null.
    """
    line = col("line")
    parsed = _prevent_split_inlining(
        _split_with_fast_path(
            lines.filter(~is_blank(line)), decodable_fields, lit(True)
        )
    )
    flagged = parsed.withColumn("well_formed", concat_ws(",", "fields") == line).drop(
        "line"
    )
    is_header = unquote(btrim(get("fields", 0), lit(PADDING))).eqNullSafe(
        header[0]
    ) & col("well_formed")
    decoded = when(
        col("well_formed"), transform(trim_array_elements(col("fields")), unquote)
    )
    return fields_to_columns(
        flagged.filter(~is_header).withColumn("fields", decoded), header
    )


def classify_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Add each line's raw ``fields`` and its ``status``: blank, header, odd_quotes, short, long or ok."""
    line, n_fields = col("line"), size("fields")
    status = (
        when(is_blank(line), "blank")
        .when(is_header_line(line, lit(header[0])), "header")
        .when(has_odd_quotes(line), "odd_quotes")
        .when(n_fields < len(header), "short")
        .when(n_fields > len(header), "long")
        .otherwise("ok")
    )
    return _prevent_split_inlining(with_fields(lines)).withColumn("status", status)


def fields_to_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``fields`` array with one column per name. Missing fields are ``""``; a null array gives nulls."""
    passthrough_columns = _columns_except(df, "fields")
    field_exprs = [
        f"nvl2(fields, coalesce(get(fields, {index}), ''), NULL)"
        for index in range(len(names))
    ]
    return df.selectExpr(*map(quote_name, passthrough_columns), *field_exprs).toDF(
        *passthrough_columns, *names
    )


def _split_with_fast_path(
    lines: DataFrame,
    split_remainder: Callable[[Column], Column],
    use_fast_path: Column,
    first: int | None = None,
) -> DataFrame:
    """Split on commas up to the first quote, then fall back to the much slower ``split_remainder``."""
    parts = col("_parts")
    leading_fields = col("_lead")
    unquoted_fields = split(parts[0], ",", first + 1 if first else -1)
    remainder = concat_ws(
        '"', element_at(leading_fields, -1), F.slice(parts, 2, size(parts))
    )
    fields = concat(
        F.slice(leading_fields, 1, size(leading_fields) - 1), split_remainder(remainder)
    )
    return (
        lines.withColumn("_parts", split("line", '"'))
        .withColumn(
            "_lead", when(use_fast_path, unquoted_fields).otherwise(array(parts[0]))
        )
        .withColumn(
            "fields",
            (
                when(size(leading_fields) > first, leading_fields).otherwise(fields)
                if first
                else fields
            ),
        )
        .drop("_parts", "_lead")
    )


def _prevent_split_inlining(df: DataFrame) -> DataFrame:
    """Wrap ``fields`` in a generator so Spark evaluates it once instead of inlining it into every filter on it."""
    return df.withColumn("fields", explode(array("fields")))


def _columns_except(df: DataFrame, excluded: str) -> list[str]:
    return [column for column in df.columns if column != excluded]
