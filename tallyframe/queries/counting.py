"""Queries that count records by one or two categories and rank the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators import rankings
from tallyframe.operators.counts import (
    count_by,
    count_sets,
    build_label,
    rank_counts,
    with_labels,
)
from tallyframe.operators.reports import build_titled_reports
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import read_crime_records, read_table

LABELED_REQUESTS = (
    ("arrest",),
    ("location_description", "description"),
    ("ward", "ward"),
)
MAIN_REQUEST = ("primary_type", "location_description")


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by street block."""
    return count_by(read_crime_records(spark, data_dir), "block")


COUNT_BY_CATEGORY_SQL = f"WITH {clauses.RECORDS_CTE} SELECT block, count(*) AS cnt FROM records GROUP BY block"


def count_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each observed pair of offense code and street block."""
    return count_by(read_crime_records(spark, data_dir), ["iucr", "block"])


COUNT_BY_PAIR_SQL = f"WITH {clauses.RECORDS_CTE} SELECT block, iucr, count(*) AS cnt FROM records GROUP BY block, iucr"


def labeled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one- and two-column grouping sets together, returning a label and a count per group."""
    return with_labels(
        count_sets(read_crime_records(spark, data_dir), LABELED_REQUESTS)
    )


LABELED_COUNTS_SQL = (
    f"WITH {clauses.RECORDS_CTE} {clauses.labeled_counts_sql(LABELED_REQUESTS)}"
)


def typed_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labeled counts by return flag and supplier on ``lineitem``, a table with typed columns."""
    counts_df = count_by(
        read_table(spark, data_dir, "lineitem"), ["l_suppkey", "l_returnflag"]
    )
    group_columns = counts_df.columns[:-1]
    return counts_df.select(*group_columns, build_label(group_columns), "cnt")


TYPED_TABLE_COUNTS_SQL = """
SELECT l_returnflag, l_suppkey, l_returnflag || ', ' || l_suppkey AS label, count(*) AS cnt
FROM (SELECT coalesce(l_returnflag, '') AS l_returnflag, coalesce(CAST(l_suppkey AS VARCHAR), '') AS l_suppkey
      FROM lineitem)
GROUP BY l_returnflag, l_suppkey"""


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank case numbers by descending count. This high-cardinality key is nearly unique per record."""
    return rank_counts(count_by(read_crime_records(spark, data_dir), "case_number"))


SORT_COUNTS_SQL = f"""
WITH {clauses.RECORDS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, case_number) AS pos, case_number, count(*) AS cnt
FROM records GROUP BY case_number"""


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the main report as numbered lines: a title, then counts by location type and offense type."""
    return build_titled_reports(
        count_sets(read_crime_records(spark, data_dir), [MAIN_REQUEST])
    ).drop("categories")


REPORT_LINES_SQL = f"""
WITH {clauses.RECORDS_CTE}, counts AS ({clauses.labeled_counts_sql([MAIN_REQUEST])})
SELECT 1 + row_number() OVER (ORDER BY cnt DESC, label) AS pos, label || ': ' || cnt AS line FROM counts
UNION ALL SELECT DISTINCT 1, 'location_description x primary_type' FROM counts"""


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent pairs of exact location and offense code."""
    return rankings.top_groups(
        count_by(read_crime_records(spark, data_dir), ["crime_location", "iucr"]), k=100
    )


TOP_GROUPS_SQL = f"""
WITH {clauses.RECORDS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, crime_location, iucr) AS pos, crime_location, iucr,
       count(*) AS cnt, rank() OVER (ORDER BY count(*) DESC) AS cnt_rank
FROM records GROUP BY crime_location, iucr QUALIFY pos <= 100"""


def top_values_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five blocks by count for each offense type, plus one row aggregating its remaining blocks."""
    counts_df = count_by(read_crime_records(spark, data_dir), ["primary_type", "block"])
    return rankings.top_values_per_group(
        counts_df, "primary_type", "block", k=5
    ).withColumnRenamed("n_values", "n_blocks")


TOP_VALUES_PER_GROUP_SQL = f"""
WITH {clauses.RECORDS_CTE},
ranked AS (
    SELECT primary_type, block, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY primary_type) AS type_cnt,
           least(row_number() OVER (PARTITION BY primary_type ORDER BY count(*) DESC, block), 6) AS pos
    FROM records GROUP BY primary_type, block)
SELECT primary_type, pos, if(pos <= 5, min(block), NULL) AS block, count(*) AS n_blocks,
       CAST(sum(cnt) AS BIGINT) AS cnt, sum(cnt) / min(type_cnt) AS share
FROM ranked GROUP BY primary_type, pos"""


def cumulative_count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exact location's share and cumulative share by descending count, excluding empty locations."""
    counts_df = count_by(read_crime_records(spark, data_dir), "crime_location")
    return rankings.compute_cumulative_shares(
        counts_df.filter(col("crime_location") != "")
    )


CUMULATIVE_COUNT_SHARES_SQL = f"""
WITH {clauses.RECORDS_CTE},
counts AS (SELECT crime_location, count(*) AS cnt FROM records WHERE crime_location <> '' GROUP BY ALL)
SELECT row_number() OVER busiest AS pos, crime_location, cnt, CAST(sum(cnt) OVER busiest AS BIGINT) AS running_cnt,
       cnt / sum(cnt) OVER () AS share, sum(cnt) OVER busiest / sum(cnt) OVER () AS running_share
FROM counts WINDOW busiest AS (ORDER BY cnt DESC, crime_location)"""
