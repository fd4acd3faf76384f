"""Queries for patterns that two-way counts miss: frequent itemsets, linked incidents and hot spots."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.values import to_whole_number
from tallyframe.operators import itemsets, linking
from tallyframe.queries import clauses
from tallyframe.sources.crime_tables import read_crime_records

ITEMSET_COLUMNS = (
    "arrest",
    "description",
    "district",
    "domestic",
    "location_description",
    "primary_type",
)
MIN_SUPPORT = Fraction(1, 200)
MIN_CONFIDENCE = Fraction(3, 5)

_ITEM_EXPRS = ", ".join(f"'{column}=' || {column}" for column in ITEMSET_COLUMNS)
_ITEMSETS_CTE = f"""{clauses.RECORDS_CTE},
value_sets AS (
    SELECT list_sort(list_filter([{_ITEM_EXPRS}], lambda item: item IS NOT NULL)) AS value_set, len(value_set) AS n_items,
           cnt, cnt / (SELECT count(*) FROM records) AS support
    FROM (SELECT {", ".join(ITEMSET_COLUMNS)}, count(*) AS cnt FROM records GROUP BY CUBE ({", ".join(ITEMSET_COLUMNS)}))
    WHERE cnt * 200 >= (SELECT count(*) FROM records) AND least({", ".join(ITEMSET_COLUMNS)}) <> '')"""


def frequent_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of category values with at least 0.5% support."""
    return itemsets.find_frequent_itemsets(
        read_crime_records(spark, data_dir), ITEMSET_COLUMNS, MIN_SUPPORT
    )


FREQUENT_VALUE_SETS_SQL = f"WITH {_ITEMSETS_CTE} SELECT * FROM value_sets"


def value_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with at least 60% confidence from the frequent itemsets."""
    return itemsets.generate_association_rules(
        frequent_value_sets(spark, data_dir), MIN_CONFIDENCE
    )


VALUE_ASSOCIATION_RULES_SQL = f"""
WITH {_ITEMSETS_CTE},
splits AS (
    SELECT list_filter(value_set, lambda item: item <> consequent) AS antecedent, consequent, cnt
    FROM (SELECT value_set, cnt, unnest(value_set) AS consequent FROM value_sets))
SELECT antecedent, consequent, splits.cnt, splits.cnt / given.cnt AS confidence, confidence / alone.support AS lift
FROM splits
JOIN value_sets AS given ON given.value_set = antecedent
JOIN value_sets AS alone ON alone.value_set = [consequent]
WHERE splits.cnt * 5 >= given.cnt * 3"""


def linked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record ID to an incident: a connected component of IDs linked by shared or changed case numbers."""
    return linking.link_incidents(
        read_crime_records(spark, data_dir), "id", "case_number"
    )


LINKED_INCIDENTS_SQL = f"""
WITH RECURSIVE {clauses.RECORDS_CTE},
ids AS (SELECT id, count(*) AS own_rows FROM records WHERE id <> '' GROUP BY id),
filings AS (SELECT DISTINCT id, case_number FROM records WHERE id <> '' AND case_number <> ''),
spokes AS (SELECT id, min(id) OVER (PARTITION BY case_number) AS other FROM filings),
links AS (SELECT id, other FROM spokes UNION SELECT other, id FROM spokes),
reached AS (
    SELECT id, id AS origin FROM ids WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin)
SELECT id, incident_id, count(*) OVER incident AS n_ids, CAST(sum(own_rows) OVER incident AS BIGINT) AS n_rows
FROM (SELECT id, min(origin) AS incident_id FROM reached GROUP BY id) JOIN ids USING (id)
WINDOW incident AS (PARTITION BY incident_id)"""


def hot_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 1,000-foot grid cells with at least twice the mean count and group adjacent ones into regions."""
    x, y = (to_whole_number(col(column)) for column in ("x_coordinate", "y_coordinate"))
    return linking.find_hot_spot_regions(
        read_crime_records(spark, data_dir), x, y, cell_size=1000, factor=2
    )


HOT_SPOT_REGIONS_SQL = f"""
WITH RECURSIVE {clauses.RECORDS_CTE},
placed AS (
    SELECT {clauses.parse_integer_sql("x_coordinate")} AS x, {clauses.parse_integer_sql("y_coordinate")} AS y FROM records),
cells AS (
    SELECT x // 1000 AS cell_x, y // 1000 AS cell_y, count(*) AS cnt FROM placed WHERE x > 0 AND y > 0 GROUP BY ALL),
dense AS (SELECT * FROM cells QUALIFY cnt * count(*) OVER () >= 2 * sum(cnt) OVER ()),
reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM dense
    UNION
    SELECT dense.cell_x, dense.cell_y, origin FROM reached JOIN dense
      ON dense.cell_x BETWEEN reached.cell_x - 1 AND reached.cell_x + 1
     AND dense.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1
    WHERE [dense.cell_x, dense.cell_y] > origin)
SELECT cell_x, cell_y, cnt, region[1] AS region_x, region[2] AS region_y, count(*) OVER same AS region_cells,
       CAST(sum(cnt) OVER same AS BIGINT) AS region_cnt
FROM (SELECT cell_x, cell_y, min(origin) AS region FROM reached GROUP BY ALL) JOIN dense USING (cell_x, cell_y)
WINDOW same AS (PARTITION BY region)"""
