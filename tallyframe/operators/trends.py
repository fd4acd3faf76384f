"""Time series of counts.

Dates and timestamps are passed as column expressions; records where they are null are excluded. Window
functions run over daily or monthly counts, so window size is bounded by the date range, not the record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    hour,
    lag,
    lit,
    make_date,
    month,
    sequence,
    unix_date,
    weekday,
    when,
)

from tallyframe.categories import validate_categories
from tallyframe.functions.text import as_key_text


def count_per_period(records: DataFrame, category: str, period: Column) -> DataFrame:
    """Count records per category value and non-null period, as ``val``, ``period`` and ``cnt``."""
    validate_categories([category], records.columns)
    keyed = records.select(as_key_text(category).alias("val"), period.alias("period"))
    # Drop null periods after aggregating; filtering first would parse each timestamp twice.
    return (
        keyed.groupBy("val", "period")
        .agg(count("period").alias("cnt"))
        .filter(col("cnt") > 0)
    )


def compute_monthly_trend(records: DataFrame, category: str, date: Column) -> DataFrame:
    """Return each value's monthly counts over the full date range, filling missing months with zero.

    ``month_change`` and ``year_change`` are the month-over-month and year-over-year differences.
    ``year_to_date`` is the running total within the calendar year.
    """
    counts = count_per_period(
        records.withColumn("_day", date),
        category,
        F.year("_day") * 12 + month("_day") - 1,
    )
    months = counts.agg(sequence(F.min("period"), F.max("period"))).scalar()
    zeros = (
        counts.select("val")
        .distinct()
        .withColumn("months", months)
        .select("val", explode("months"), lit(0))
    )
    filled = (
        counts.union(zeros)
        .repartition("val")
        .groupBy("val", "period")
        .agg(F.sum("cnt").alias("cnt"))
    )

    cnt = col("cnt")
    year = floor(col("period") / 12)
    lag_window = Window.partitionBy("val").orderBy("period")
    return filled.select(
        col("val").alias(category),
        make_date(year, col("period") % 12 + 1, lit(1)).alias("month_start"),
        cnt,
        (cnt - lag(cnt, 1).over(lag_window)).alias("month_change"),
        (cnt - lag(cnt, 12).over(lag_window)).alias("year_change"),
        F.sum(cnt)
        .over(Window.partitionBy("val", year).orderBy("period"))
        .alias("year_to_date"),
    )


def count_by_weekday_hour(
    records: DataFrame, category: str, timestamp: Column
) -> DataFrame:
    """Return each value's count and ``share`` per ``day_of_week`` (1 is Monday) and ``hour_of_day``."""
    timestamped = records.withColumn("_time", timestamp)
    counts = count_per_period(
        timestamped, category, weekday("_time") * 24 + hour("_time")
    )
    return counts.select(
        col("val").alias(category),
        (floor(col("period") / 24) + 1).cast("int").alias("day_of_week"),
        (col("period") % 24).alias("hour_of_day"),
        "cnt",
        (col("cnt") / F.sum("cnt").over(Window.partitionBy("val"))).alias("share"),
    )


def detect_daily_spikes(
    records: DataFrame,
    category: str,
    date: Column,
    baseline_days: int = 28,
    factor: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return each value's count per ``day`` and its ``baseline``, the mean over the previous ``baseline_days`` days.

    ``is_spike`` flags counts of at least ``min_count`` and more than ``factor`` times the baseline. The
    baseline is null if its window starts before the earliest date in the data.
    """
    counts = count_per_period(records, category, unix_date(date))
    cnt, epoch_day = col("cnt"), col("period")
    baseline_window = (
        Window.partitionBy("val").orderBy(epoch_day).rangeBetween(-baseline_days, -1)
    )
    rolling_sums = counts.withColumn(
        "earlier", coalesce(F.sum(cnt).over(baseline_window), lit(0))
    )
    has_baseline = epoch_day - baseline_days >= counts.agg(F.min(epoch_day)).scalar()
    return rolling_sums.select(
        col("val").alias(category),
        date_from_unix_date(epoch_day).alias("day"),
        cnt,
        when(has_baseline, col("earlier") / baseline_days).alias("baseline"),
        (
            has_baseline
            & (cnt >= min_count)
            & (cnt * baseline_days > factor * col("earlier"))
        ).alias("is_spike"),
    )
