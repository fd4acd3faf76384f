"""Time series of counts by offense type. Records with invalid dates are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import parse_date, to_local_time
from tallyframe.operators import trends
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import read_crime_records


def monthly_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by offense type and month, with month-over-month and year-over-year changes."""
    return trends.compute_monthly_trend(
        read_crime_records(spark, data_dir),
        "primary_type",
        parse_date(col("crime_date")),
    )


MONTHLY_COUNT_TREND_SQL = f"""
WITH {clauses.DATED_RECORDS_CTE},
counts AS (SELECT primary_type, date_trunc('month', happened_at) AS month_start, count(*) AS n FROM dated GROUP BY ALL),
span AS (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months FROM counts),
grid AS (
    SELECT primary_type, unnest((SELECT span.months FROM span)) AS month_start
    FROM (SELECT DISTINCT primary_type FROM counts)),
filled AS (
    SELECT primary_type, CAST(month_start AS DATE) AS month_start, coalesce(n, 0) AS cnt
    FROM grid LEFT JOIN counts USING (primary_type, month_start))
SELECT *, cnt - lag(cnt, 1) OVER history AS month_change, cnt - lag(cnt, 12) OVER history AS year_change,
       CAST(sum(cnt) OVER (PARTITION BY primary_type, year(month_start) ORDER BY month_start) AS BIGINT) AS year_to_date
FROM filled WINDOW history AS (PARTITION BY primary_type ORDER BY month_start)"""


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by offense type, day of week and hour of day."""
    event_time = to_local_time(col("crime_date"))
    return trends.count_by_weekday_hour(
        read_crime_records(spark, data_dir), "primary_type", event_time
    )


WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH {clauses.DATED_RECORDS_CTE}
SELECT *, cnt / sum(cnt) OVER (PARTITION BY primary_type) AS share
FROM (SELECT primary_type, CAST(isodow(happened_at) AS INTEGER) AS day_of_week,
             CAST(hour(happened_at) AS INTEGER) AS hour_of_day, count(*) AS cnt
      FROM dated GROUP BY ALL)"""


def daily_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by offense type and day, flagging spikes relative to the trailing 28-day average."""
    spikes = trends.detect_daily_spikes(
        read_crime_records(spark, data_dir),
        "primary_type",
        parse_date(col("crime_date")),
    )
    return spikes.withColumnRenamed("day", "crime_day")


DAILY_COUNT_SPIKES_SQL = f"""
WITH {clauses.DATED_RECORDS_CTE},
counts AS (SELECT primary_type, CAST(happened_at AS DATE) AS crime_day, count(*) AS cnt FROM dated GROUP BY ALL),
summed AS (
    SELECT today.primary_type, today.crime_day, today.cnt, coalesce(sum(past.cnt), 0) AS earlier
    FROM counts AS today LEFT JOIN counts AS past
      ON past.primary_type = today.primary_type AND today.crime_day - past.crime_day BETWEEN 1 AND 28
    GROUP BY ALL)
SELECT primary_type, crime_day, cnt, CASE WHEN has_baseline THEN earlier / 28 END AS baseline,
       has_baseline AND cnt >= 5 AND cnt * 28 > 3 * earlier AS is_spike
FROM (SELECT *, crime_day - 28 >= min(crime_day) OVER () AS has_baseline FROM summed)"""
