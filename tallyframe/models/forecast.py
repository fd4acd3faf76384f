"""Forecast daily counts as a level per value, multiplied by weekday and seasonal factors shared by all values.

The forecast must be robust to gaps and spikes in the history. Rates are computed per *covered* day, so a missing export
is not read as low activity. Shared factors are medians over values and years, with each value weighted by its active
days rather than its record count. Backtests on the history then set how the model is blended with the recent mean.
"""

from __future__ import annotations

from collections.abc import Set
from functools import reduce
from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sqrt,
    unix_date,
    when,
)

from tallyframe.functions.literals import array_literal
from tallyframe.operators.trends import count_per_period
from tallyframe.plans.scratch import materialize

_WEEK_DAYS = 7
_YEAR_DAYS = 52 * _WEEK_DAYS
_SEASON_YEARS = 5
# Pseudocount added to each factor's numerator and denominator, so factors stay near 1 when data is sparse.
_PRIOR_RECORDS = 20
# The level estimated from a value's last year is clamped to within this many standard errors of its recent count.
_LEVEL_TOLERANCE = 1.5
# A recent peak above this multiple of (the other days' mean + 1) is an outlier and is excluded from the level.
_BURST = 10


def backtest_forecast(
    records: DataFrame, category: str, day: Column, horizon: int = 28
) -> DataFrame:
    """Hold out the last ``horizon`` days and forecast them from the preceding history.

    Returns one row per value with earlier records and held-out ``day``, with the actual ``cnt`` and the ``forecast``.
    """
    daily_counts = materialize(count_per_period(records, category, unix_date(day)))
    start = (daily_counts.agg(F.max("period")).first()[0] or 0) - horizon + 1
    forecasts = forecast_counts(
        daily_counts.filter(col("period") < start), start, horizon
    )
    return forecasts.join(
        daily_counts.filter(col("period") >= start), ["val", "period"], "left"
    ).select(
        col("val").alias(category),
        date_from_unix_date("period").alias("day"),
        coalesce("cnt", lit(0)).alias("cnt"),
        "forecast",
    )


def forecast_counts(history: DataFrame, start: int, horizon: int) -> DataFrame:
    """Return a ``forecast`` per value for ``horizon`` days from ``start``.

    ``history`` holds ``val``, ``period`` and ``cnt`` for earlier days; days are numbered from 1970-01-01.
    """
    covered_days = _get_covered_days(history)
    model_weight = _estimate_model_weight(
        history,
        covered_days,
        [start - horizon, start - 2 * horizon, start - _YEAR_DAYS],
        horizon,
    )
    blended = model_weight * col("model") + (1 - model_weight) * col("baseline")
    return _forecast_model_and_baseline(history, covered_days, start, horizon).select(
        "val", "period", blended.alias("forecast")
    )


def _get_covered_days(history: DataFrame) -> set[int]:
    """Return the days with records, plus those in gaps of under a week. The date range bounds the collected rows."""
    days = sorted(row.period for row in history.select("period").distinct().collect())
    return {*days}.union(
        *(
            range(day, next_day)
            for day, next_day in pairwise(days)
            if next_day - day <= _WEEK_DAYS
        )
    )


def _estimate_model_weight(
    history: DataFrame, covered_days: Set[int], starts: list[int], horizon: int
) -> float:
    """Return the weighted median of the optimal model weights per value and backtest start, clamped to [0, 1]."""
    backtests = (
        _forecast_model_and_baseline(history, covered_days, start, horizon).withColumn(
            "start", lit(start)
        )
        for start in starts
    )
    evaluation_days = [
        day
        for start in starts
        for day in range(start, start + horizon)
        if day in covered_days
    ]
    forecasts = reduce(DataFrame.union, backtests).filter(
        col("period").isin(evaluation_days)
    )
    optimal_weight = expr(
        "try_divide(sum((model - baseline) * (zeroifnull(cnt) - baseline)), sum(pow(model - baseline, 2)))"
    )
    by_backtest = forecasts.join(history, ["val", "period"], "left").groupBy(
        "val", "start"
    )
    weights = by_backtest.agg(optimal_weight.alias("best"), count("cnt").alias("days"))
    return min(
        max(weights.agg(percentile("best", 0.5, col("days"))).first()[0] or 0.0, 0.0),
        1.0,
    )


def _forecast_model_and_baseline(
    history: DataFrame, covered_days: Set[int], start: int, horizon: int
) -> DataFrame:
    """Return the ``model`` forecast and the recent mean as ``baseline``, per value and day from ``start``."""
    # Lookback windows to compare, as ranges of days before the start.
    windows = {
        "recent": range(1, horizon + 1),
        "year": range(1, _YEAR_DAYS + 1),
        "weeks": range(1, _SEASON_YEARS * _YEAR_DAYS + 1),
    }
    windows |= {
        f"weekday_{offset}": windows["weeks"][_WEEK_DAYS - 1 - offset :: _WEEK_DAYS]
        for offset in range(_WEEK_DAYS)
    }
    for lag in range(_YEAR_DAYS, _SEASON_YEARS * _YEAR_DAYS + 1, _YEAR_DAYS):
        windows[f"after_{lag}"] = range(lag - horizon + 1, lag + 1)
        windows[f"before_{lag}"] = range(lag + 1, lag + horizon + 1)
    day_counts = {
        name: sum(age > 0 and start - age in covered_days for age in window)
        for name, window in windows.items()
    }
    sum_exprs = [
        f"sum(IF(age BETWEEN {window[0]} AND {window[-1]} AND (age - {window[0]}) % {window.step} = 0, cnt, 0))"
        f" AS {name}"
        for name, window in windows.items()
    ]
    train_df = history.filter(col("period") < start).withColumn(
        "age", start - col("period")
    )
    peak_expr = f"max(IF(age <= {horizon}, cnt, 0)) AS peak"
    totals = train_df.groupBy("val").agg(
        *map(expr, [*sum_exprs, peak_expr, "count(*) AS active_days"])
    )

    def estimate_factor(name: str, reference: str) -> Column:
        expected = col(reference) * (day_counts[name] / max(day_counts[reference], 1))
        ratio = (col(name) + _PRIOR_RECORDS) / (expected + _PRIOR_RECORDS)
        return coalesce(percentile(ratio, 0.5, col("active_days")), lit(1.0))

    # Seasonality: the change in counts from the weeks before this date to the weeks after it, in previous years.
    window_pairs = [
        (name, name.replace("after", "before"))
        for name in windows
        if name.startswith("after")
    ]
    seasonal_factors = [
        estimate_factor(*pair)
        for pair in window_pairs
        if 2 * min(map(day_counts.get, pair)) > horizon
    ] or [lit(1.0)]
    weekday_factors = [
        estimate_factor(f"weekday_{offset}", "weeks") for offset in range(_WEEK_DAYS)
    ]
    seasonal_factors, weekday_factors, trend = totals.agg(
        array(*seasonal_factors),
        array(*weekday_factors),
        estimate_factor("recent", "year"),
    ).first()
    factors = array_literal(
        (
            median(seasonal_factors) * weekday_factors[offset % _WEEK_DAYS]
            for offset in range(horizon)
        ),
        "double",
    )

    levels = totals.select(
        "val",
        _estimate_level(day_counts["recent"], day_counts["year"], trend).alias("level"),
        "recent",
    )
    return levels.select("*", posexplode(factors).alias("ahead", "factor")).selectExpr(
        "val",
        f"ahead + {start} AS period",
        "level * factor AS model",
        f"recent / {horizon} AS baseline",
    )


def _estimate_level(recent_days: int, year_days: int, trend: float) -> Column:
    """Estimate a value's daily rate as its past year's rate times the shared trend, clamped around its recent rate."""
    non_peak_count = col("recent") - col("peak")
    has_burst = (
        col("peak") > _BURST * (non_peak_count / max(recent_days - 1, 1) + 1)
    ) & lit(recent_days > 1)
    recent_count = when(
        has_burst, non_peak_count * (recent_days / max(recent_days - 1, 1))
    ).otherwise(col("recent"))
    long_run_rate = (col("year") - col("recent") + recent_count) * (
        trend / max(year_days, 1)
    )
    if not recent_days:
        return long_run_rate
    tolerance = _LEVEL_TOLERANCE * sqrt(recent_count)
    return (
        greatest(
            least(long_run_rate * recent_days, recent_count + tolerance),
            recent_count - tolerance,
        )
        / recent_days
    )
