"""SQL fragments shared by the queries' ``*_SQL`` statements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from tallyframe.sources.crime_tables import COLUMNS, STANDARD_HEADER

COLUMN_LIST = ", ".join(COLUMNS)
HEADER_LIST = str(list(STANDARD_HEADER))


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def raw_fields_sql(line: str) -> str:
    """Return SQL that splits a CSV line into raw fields.

    Delimiter commas are first replaced with carriage returns, which never occur within a line.
    """
    parts = f"""string_split({line}, '"')"""
    is_outside_quotes = f"(len({parts}) - n) % 2 = 0"
    delimited_parts = f"list_transform({parts}, lambda part, n: if({is_outside_quotes}, replace(part, ',', chr(13)), part))"
    return f"""string_split(list_aggregate({delimited_parts}, 'string_agg', '"'), chr(13))"""


def trimmed_fields_sql(line: str) -> str:
    """Return SQL that splits a CSV line into trimmed fields."""
    return f"list_transform({raw_fields_sql(line)}, lambda field: {trim_sql('field')})"


def quote_count_sql(line: str) -> str:
    """Return SQL that counts the double quotes in a string."""
    return f"""(length({line}) - length(replace({line}, '"', '')))"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string, yielding null if it is invalid."""
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND substr({expr}, 7, 4) <> '0000'
        THEN try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p') END"""


def flag(expr: str) -> str:
    """Return SQL that parses ``true`` or ``false`` (ASCII case-insensitive) as a boolean, yielding null otherwise."""
    return f"CASE translate({expr}, 'TRUEFALS', 'truefals') WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses one to nine digits as an integer, yielding null otherwise."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{1,9}}') THEN CAST({expr} AS INTEGER) END"


def union_all(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(selects)


def value_counts(columns: Iterable[str]) -> str:
    """Return SQL that counts ``records`` by each column, as ``category``, ``val`` and ``cnt``."""
    return union_all(
        f"SELECT '{column}' AS category, {column} AS val, count(*) AS cnt FROM records GROUP BY {column}"
        for column in columns
    )


def pair_counts_sql(columns: Iterable[str]) -> str:
    """Return SQL that counts ``records`` by every pair of the given columns, in long format."""
    return union_all(
        f"""SELECT '{a}' AS category_a, '{b}' AS category_b, {a} AS val_a, {b} AS val_b, count(*) AS cnt
        FROM records GROUP BY {a}, {b}"""
        for a, b in combinations(sorted(columns), 2)
    )


def labeled_counts_sql(grouping_sets: Iterable[Sequence[str]]) -> str:
    """Return SQL that counts ``records`` by each grouping set, as ``categories``, ``label`` and ``cnt``."""
    return union_all(
        f"""SELECT '{" ".join(columns)}' AS categories, concat_ws(', ', {", ".join(columns)}) AS label, count(*) AS cnt
        FROM records GROUP BY {", ".join(columns)}"""
        for columns in map(sorted, grouping_sets)
    )


_CLEANED_COLUMNS = ", ".join(
    f"coalesce({trim_sql(column)}, '') AS {column}" for column in COLUMNS
)
_COLUMNS_BY_POSITION = ", ".join(
    f"coalesce(fields[{position}], '') AS {column}"
    for position, column in enumerate(COLUMNS, start=1)
)

# ``records``: the cleaned rows of ``crimes``.
RECORDS_CTE = f"records AS (SELECT * FROM (SELECT {_CLEANED_COLUMNS} FROM crimes) WHERE id <> 'ID')"

# ``dated``: the records with a valid event timestamp, parsed as ``happened_at``.
DATED_RECORDS_CTE = f"""{RECORDS_CTE},
dated AS (
    SELECT * FROM (SELECT *, {parse_timestamp_sql("crime_date")} AS happened_at FROM records) WHERE happened_at IS NOT NULL)"""

# ``records``: the data lines of ``crime_lines``, parsed into a ``fields`` array and named columns.
LINE_RECORDS_CTE = f"""records AS (
    SELECT file_name, line_no, fields, {_COLUMNS_BY_POSITION}
    FROM (SELECT *, {trimmed_fields_sql("line")} AS fields FROM crime_lines WHERE {trim_sql("line")} <> '')
    WHERE fields[1] <> 'ID')"""

# ``changes``: the cleaned, deduplicated change feed; ``winners``: the latest valid upsert or delete per ID.
CHANGES_CTE = f"""changes AS (SELECT DISTINCT change_id, published_at, change_kind, {_CLEANED_COLUMNS} FROM crime_updates),
winners AS (
    SELECT * FROM changes WHERE change_kind IN ('upsert', 'delete') AND id NOT IN ('', 'ID')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC, change_id DESC) = 1)"""

# ``commands``: all commands, with a per-session sequence number ``turn``; ``requests``: the valid count commands.
REQUESTS_CTE = f"""commands AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sent_at, command_id) AS turn FROM count_commands),
requests AS (
    SELECT *, list_sort(cats) AS names, array_to_string(list_sort(cats), ' ') AS categories FROM commands
    WHERE kind = 'count' AND len(cats) IN (1, 2)
      AND len(list_filter(cats, lambda name: list_contains({HEADER_LIST}, name))) = len(cats))"""

# ``results``: counts over ``crime_lines`` for each requested grouping set; ``sizes``: the number of groups per set.
REQUESTED_RESULTS_CTE = f"""{REQUESTS_CTE}, {LINE_RECORDS_CTE},
cells AS (
    SELECT file_name, line_no, unnest({HEADER_LIST}) AS name, unnest([{COLUMN_LIST}]) AS val FROM records),
keyed AS (
    SELECT names, categories, list(val ORDER BY name) AS vals
    FROM (SELECT *, unnest(names) AS name FROM (SELECT DISTINCT names, categories FROM requests))
    JOIN cells USING (name)
    GROUP BY names, categories, file_name, line_no),
results AS (
    SELECT names, categories, concat_ws(', ', vals[1], vals[2]) AS label, count(*) AS cnt
    FROM keyed GROUP BY names, categories, vals),
sizes AS (SELECT categories, count(*) AS n_groups FROM results GROUP BY categories)"""
