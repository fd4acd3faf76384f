"""Queries for contingency tables and for category distribution and association metrics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import to_flag, to_year
from tallyframe.operators import crosstabs, profiles
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import COLUMNS, read_crime_records

SUBTOTAL_COLUMNS = ("crime_year", "district", "primary_type")
THREE_WAY_COLUMNS = ("district", "location_description", "primary_type")
FITTING_PASSES = 10
ASSOCIATION_COLUMNS = (
    "arrest",
    "beat",
    "crime_year",
    "district",
    "domestic",
    "location_description",
    "primary_type",
    "ward",
)
DRIFT_COLUMNS = (
    "arrest",
    "block",
    "district",
    "iucr",
    "location_description",
    "primary_type",
)


def dense_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate district and offense type with shares and lift, including zero-count cells."""
    crosstab_df = crosstabs.build_dense_crosstab(
        read_crime_records(spark, data_dir), rows="district", columns="primary_type"
    )
    return crosstab_df.withColumnsRenamed(
        {"share_of_row": "share_of_district", "share_of_column": "share_of_type"}
    )


DENSE_CROSSTAB_SQL = f"""
WITH {clauses.RECORDS_CTE},
grid AS (SELECT district, unnest((SELECT list(DISTINCT primary_type) FROM records)) AS primary_type
         FROM (SELECT DISTINCT district FROM records)),
cells AS (SELECT district, primary_type, count(id) AS cnt FROM grid LEFT JOIN records USING (district, primary_type)
          GROUP BY ALL)
SELECT district, primary_type, cnt, cnt / sum(cnt) OVER by_district AS share_of_district,
       cnt / sum(cnt) OVER by_type AS share_of_type,
       sum(cnt) OVER by_district * sum(cnt) OVER by_type / sum(cnt) OVER () AS expected, cnt / expected AS lift
FROM cells WINDOW by_district AS (PARTITION BY district), by_type AS (PARTITION BY primary_type)"""


def count_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by year, district and offense type, including all subtotals and the grand total."""
    return crosstabs.count_subtotals(
        read_crime_records(spark, data_dir), SUBTOTAL_COLUMNS
    )


COUNT_SUBTOTALS_SQL = f"""
WITH {clauses.RECORDS_CTE}
SELECT concat_ws(' ', {", ".join(f"if(grouping({column}) = 0, '{column}', NULL)" for column in SUBTOTAL_COLUMNS)}) AS categories,
       crime_year, district, primary_type, count(*) AS cnt
FROM records GROUP BY CUBE (crime_year, district, primary_type) HAVING count(*) > 0"""


def arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrest rates by location type and offense type, alongside each offense type's overall rate."""
    is_arrest = to_flag(col("arrest"))
    rates_df = crosstabs.compute_outcome_rates(
        read_crime_records(spark, data_dir),
        "primary_type",
        "location_description",
        is_arrest,
    )
    return rates_df.select(
        "location_description",
        "primary_type",
        "cnt",
        "n_known",
        col("n_true").alias("n_arrests"),
        col("rate").alias("arrest_rate"),
        col("group_rate").alias("type_rate"),
    )


ARREST_RATES_SQL = f"""
WITH {clauses.RECORDS_CTE},
cells AS (
    SELECT location_description, primary_type, count(*) AS cnt, count(arrested) AS n_known,
           count(*) FILTER (arrested) AS n_arrests
    FROM (SELECT *, {clauses.flag("arrest")} AS arrested FROM records) GROUP BY ALL)
SELECT *, n_arrests / nullif(n_known, 0) AS arrest_rate,
       sum(n_arrests) OVER by_type / nullif(sum(n_known) OVER by_type, 0) AS type_rate
FROM cells WINDOW by_type AS (PARTITION BY primary_type)"""


def three_way_counts_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted counts by district, location type and offense type.

    Fitted counts are estimated from the two-way marginals by iterative proportional fitting.
    """
    return crosstabs.fit_three_way(
        read_crime_records(spark, data_dir), THREE_WAY_COLUMNS, FITTING_PASSES
    )


_FITTING_STEPS = [
    ", ".join(pair) for pair in combinations(THREE_WAY_COLUMNS, 2)
] * FITTING_PASSES
_FITTING_CTES = ",\n".join(f"""step_{step + 1} AS (
    SELECT * REPLACE (fitted * sum(cnt) OVER (PARTITION BY {pair}) / sum(fitted) OVER (PARTITION BY {pair}) AS fitted)
    FROM step_{step})""" for step, pair in enumerate(_FITTING_STEPS))
THREE_WAY_COUNTS_FROM_PAIRS_SQL = f"""
WITH {clauses.RECORDS_CTE},
step_0 AS (
    SELECT district, location_description, primary_type, count(id) AS cnt, CAST(1 AS DOUBLE) AS fitted
    FROM (SELECT DISTINCT district, location_description FROM records)
    JOIN (SELECT DISTINCT district, primary_type FROM records) USING (district)
    JOIN (SELECT DISTINCT location_description, primary_type FROM records) USING (location_description, primary_type)
    LEFT JOIN records USING (district, location_description, primary_type)
    GROUP BY ALL),
{_FITTING_CTES}
SELECT * FROM step_{len(_FITTING_STEPS)}"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and entropy of each of the 22 categories."""
    return profiles.profile_categories(read_crime_records(spark, data_dir))


CATEGORY_PROFILE_SQL = f"""
WITH {clauses.RECORDS_CTE},
shares AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY category) AS p FROM ({clauses.value_counts(COLUMNS)}))
SELECT category, CAST(sum(cnt) AS BIGINT) AS n_records, CAST(sum(if(val = '', cnt, 0)) AS BIGINT) AS n_empty,
       count(*) AS n_values, count(*) FILTER (cnt = 1) AS n_singletons, first(val ORDER BY cnt DESC, val) AS top_val,
       max(cnt) AS top_cnt, max(length(val)) AS max_length, sum(-p * log2(p)) AS entropy
FROM shares GROUP BY category"""


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square, Cramer's V and mutual information for each pair of the main categories."""
    return profiles.compute_category_association(
        read_crime_records(spark, data_dir), ASSOCIATION_COLUMNS
    )


CATEGORY_ASSOCIATION_SQL = f"""
WITH {clauses.RECORDS_CTE},
observed AS ({clauses.pair_counts_sql(ASSOCIATION_COLUMNS)}),
side_a AS (SELECT category_a, category_b, val_a, sum(cnt) AS cnt_a FROM observed GROUP BY ALL),
side_b AS (SELECT category_a, category_b, val_b, sum(cnt) AS cnt_b FROM observed GROUP BY ALL),
cells AS (
    SELECT category_a, category_b, val_a, val_b, coalesce(cnt, 0) AS cnt,
           cnt_a * cnt_b / (SELECT count(*) FROM records) AS expected
    FROM side_a JOIN side_b USING (category_a, category_b)
    LEFT JOIN observed USING (category_a, category_b, val_a, val_b))
SELECT category_a, category_b, sum(pow(cnt - expected, 2) / expected) AS chi_square,
       (count(DISTINCT val_a) - 1) * (count(DISTINCT val_b) - 1) AS dof,
       sqrt(chi_square / nullif(sum(cnt) * (least(count(DISTINCT val_a), count(DISTINCT val_b)) - 1), 0)) AS cramers_v,
       sum(cnt * log2(nullif(cnt, 0) / expected)) / sum(cnt) AS mutual_info
FROM cells GROUP BY category_a, category_b"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each main category's year-over-year distribution drift as total variation distance."""
    drift_df = profiles.compute_category_drift(
        read_crime_records(spark, data_dir), DRIFT_COLUMNS, to_year(col("crime_year"))
    )
    return drift_df.withColumnRenamed("period", "crime_year")


CATEGORY_DRIFT_SQL = rf"""
WITH {clauses.RECORDS_CTE},
yearly AS (
    SELECT CAST(crime_year AS INTEGER) AS crime_year, unnest({list(DRIFT_COLUMNS)}) AS category,
           unnest([{", ".join(DRIFT_COLUMNS)}]) AS val
    FROM records WHERE regexp_full_match(crime_year, '\d\d\d\d')),
shares AS (
    SELECT category, crime_year, val, count(*) / sum(count(*)) OVER (PARTITION BY category, crime_year) AS share
    FROM yearly GROUP BY category, crime_year, val),
earlier AS (SELECT category, crime_year + 1 AS crime_year, val, share AS share_before FROM shares)
SELECT category, crime_year, count(*) FILTER (share_before IS NULL) AS n_new, count(*) FILTER (share IS NULL) AS n_gone,
       sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS distance
FROM shares FULL JOIN earlier USING (category, crime_year, val)
GROUP BY category, crime_year HAVING count(share) > 0 AND count(share_before) > 0"""
