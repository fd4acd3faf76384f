"""Queries that apply count-based models for imputation, classification, clustering and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import parse_date, to_flag
from tallyframe.models.clusters import cluster_profiles
from tallyframe.models.forecast import backtest_forecast
from tallyframe.models.imputation import predict_missing
from tallyframe.models.outcomes import predict_held_out
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import read_crime_records

LOCATION_FEATURES = ("arrest", "domestic", "primary_type")
ARREST_FEATURES = (
    "district",
    "domestic",
    "iucr",
    "location_description",
    "primary_type",
)


def fill_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely location type for records where it is missing, using naive Bayes."""
    return predict_missing(
        read_crime_records(spark, data_dir), "location_description", LOCATION_FEATURES
    )


FILL_MISSING_LOCATION_SQL = f"""
WITH {clauses.RECORDS_CTE},
items AS (
    SELECT *, unnest({list(LOCATION_FEATURES)}) AS feature, unnest([arrest, domestic, primary_type]) AS val
    FROM (SELECT arrest, domestic, primary_type, location_description AS place, count(*) AS cnt
          FROM records GROUP BY ALL)),
matches AS (SELECT place, feature, val, sum(cnt) AS m FROM items WHERE place <> '' GROUP BY ALL),
classes AS (SELECT place, feature, sum(m) AS n FROM matches GROUP BY ALL),
features AS (SELECT feature, count(DISTINCT val) AS v FROM matches GROUP BY ALL),
scores AS (
    SELECT arrest, domestic, primary_type, cnt, place, min(n) * product((coalesce(m, 0) + 1) / (n + v)) AS score
    FROM (SELECT * EXCLUDE (place) FROM items WHERE place = '')
    JOIN features USING (feature) JOIN classes USING (feature) LEFT JOIN matches USING (place, feature, val)
    GROUP BY ALL),
best AS (
    SELECT *, score / sum(score) OVER combination AS share FROM scores
    WINDOW combination AS (PARTITION BY arrest, domestic, primary_type)
    QUALIFY score >= max(score) OVER combination * (1 - 1e-9))
SELECT arrest, domestic, primary_type, cnt, min(place) AS predicted, arg_min(share, place) AS probability
FROM best GROUP BY ALL"""


def arrest_probability_model(
    spark: SparkSession, data_dir: str, held_out_year: str = "2016"
) -> DataFrame:
    """Predict arrest probabilities for the held-out year's feature combinations, training on the other years."""
    is_arrest = to_flag(col("arrest"))
    is_held_out = col("crime_year") == held_out_year
    predictions_df = predict_held_out(
        read_crime_records(spark, data_dir),
        ARREST_FEATURES,
        is_arrest,
        is_held_out,
        baseline="iucr",
    )
    return predictions_df.withColumnRenamed("n_true", "n_arrests")


def beat_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patrol beats into five clusters by their distribution of offense types."""
    return cluster_profiles(
        read_crime_records(spark, data_dir), unit="beat", category="primary_type", k=5
    )


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each district's daily count forecast against actual counts for the last 28 days."""
    forecast_df = backtest_forecast(
        read_crime_records(spark, data_dir),
        "district",
        parse_date(col("crime_date")),
        horizon=28,
    )
    return forecast_df.withColumnRenamed("day", "crime_day")
