"""Two ways to split a CSV line into fields.

*Raw* splitting splits on each comma that has an even number of double quotes to its right and leaves the
quotes in the values. It accepts every line and is used for counting. *Decoding* parses left to right,
unquotes fields, and detects malformed lines. Spark's CSV reader does neither: it silently repairs bad
quoting and trims a different set of characters.

Every pattern here scans a line once, without recursion, so it runs in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from tallyframe.functions.text import PADDING, PADDING_PATTERN

_RAW_FIELD = r'[^,"]*(?:"[^"]*"[^,"]*)*+'
# If a line has an odd number of quotes, commas before the first quote are not delimiters.
_THROUGH_FIRST_QUOTE = r'[^"]*"'
_QUOTED_FIELD = rf'(?:"[^"]*")++{PADDING_PATTERN}*+'
_DECODABLE_FIELD = rf'{PADDING_PATTERN}*+(?:{_QUOTED_FIELD}|(?!")[^,]*)'


def has_odd_quotes(line: Column) -> Column:
    """Return whether the line contains an odd number of double quotes."""
    return size(split(line, '"')) % 2 == 0


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Joining them with commas reproduces the line."""
    return when(
        has_odd_quotes(line),
        _extract_fields(line, f"(?:^{_THROUGH_FIRST_QUOTE})?{_RAW_FIELD}"),
    ).otherwise(_extract_fields(line, _RAW_FIELD))


def is_header_line(line: Column, first_column_name: Column) -> Column:
    """Return whether the line's trimmed first field equals the header's first column name."""
    is_candidate = line.startswith(first_column_name) | (line < "!")
    return when(
        is_candidate, btrim(split_fields(line)[0], lit(PADDING)) == first_column_name
    ).otherwise(False)


def decodable_fields(line: Column) -> Column:
    """Return the line's fields, still encoded, stopping before the first malformed field."""
    return _extract_fields(line, _DECODABLE_FIELD)


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a trimmed, well-formed field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _extract_fields(line: Column, field_pattern: str) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({field_pattern}),"))
