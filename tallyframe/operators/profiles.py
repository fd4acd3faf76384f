"""Profile categorical columns: value distributions, pairwise association and drift."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    log2,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from tallyframe.categories import validate_categories
from tallyframe.functions.text import as_key_text
from tallyframe.operators.counts import SET_COLUMNS, count_sets, count_values
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

# Wide enough for the product of two counts.
_EXACT_DECIMAL_TYPE = "decimal(18, 0)"


def profile_categories(
    records: DataFrame, categories: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per category with completeness and cardinality statistics and the entropy in bits."""
    val = col("val")
    cnt = col("cnt")
    n_records = F.sum("cnt")
    mode = F.min(struct((-cnt).alias("fewer"), val))
    # With p = cnt / n, the sum of -p log p is log n - (sum of cnt log cnt) / n, which needs no second pass.
    entropy = log2(n_records) - F.sum(cnt * log2(cnt)) / n_records
    counts = count_values(
        records, records.columns if categories is None else categories
    )
    return counts.groupBy("category").agg(
        n_records.alias("n_records"),
        F.sum(when(val == "", cnt).otherwise(0)).alias("n_empty"),
        count("*").alias("n_values"),
        count_if(cnt == 1).alias("n_singletons"),
        mode["val"].alias("top_val"),
        F.max(cnt).alias("top_cnt"),
        F.max(length(val)).cast("bigint").alias("max_length"),
        when(count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
    )


def compute_category_association(
    records: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """Compute ``chi_square``, its ``dof``, ``cramers_v`` and ``mutual_info`` (in bits) for each category pair.

    Only observed cells are processed. Each unobserved cell contributes its expected count to chi-square, and
    these sum to the total count minus the expected counts of the observed cells.
    """
    cells = materialize(count_sets(records, combinations(categories, 2)))
    totals_a = cells.groupBy(*SET_COLUMNS, "val_a").agg(F.sum("cnt").alias("cnt_a"))
    totals_b = cells.groupBy(*SET_COLUMNS, "val_b").agg(F.sum("cnt").alias("cnt_b"))
    sizes_a = totals_a.groupBy(*SET_COLUMNS).agg(
        count("*").alias("n_a"), F.sum("cnt_a").alias("n")
    )
    sizes_b = totals_b.groupBy(*SET_COLUMNS).agg(count("*").alias("n_b"))
    # Safe to broadcast: the size tables have only one row per category pair.
    table = (
        cells.join(totals_a, [*SET_COLUMNS, "val_a"])
        .join(totals_b, [*SET_COLUMNS, "val_b"])
        .join(broadcast(sizes_a.join(sizes_b, list(SET_COLUMNS))), list(SET_COLUMNS))
    )

    cnt, n, n_a, n_b = map(col, ("cnt", "n", "n_a", "n_b"))
    marginal_product = col("cnt_a").cast(_EXACT_DECIMAL_TYPE) * col("cnt_b").cast(
        _EXACT_DECIMAL_TYPE
    )
    expected = marginal_product.cast("double") / n
    unobserved_expected = (
        n.cast(_EXACT_DECIMAL_TYPE) * n.cast(_EXACT_DECIMAL_TYPE)
        - F.sum(marginal_product)
    ).cast("double") / n
    chi_square = F.sum((cnt - expected) ** 2 / expected) + unobserved_expected
    metrics = table.groupBy(*SET_COLUMNS, n, n_a, n_b).agg(
        chi_square.alias("chi_square"),
        ((n_a - 1) * (n_b - 1)).alias("dof"),
        sqrt(try_divide(chi_square, n.cast("double") * (least(n_a, n_b) - 1))).alias(
            "cramers_v"
        ),
        F.sum(cnt / n * log2(cnt / expected)).alias("mutual_info"),
    )
    return metrics.drop("n", "n_a", "n_b")


def compute_category_drift(
    records: DataFrame, categories: Sequence[str], period: Column
) -> DataFrame:
    """Measure each category's distribution drift from one integer ``period``, such as the year, to the next.

    ``n_new`` and ``n_gone`` count the values that appeared and disappeared. ``distance`` is the total variation
    distance between the two distributions, from 0 (identical) to 1 (disjoint). A period is reported only if
    both it and the previous period have records.
    """
    validate_categories(categories, records.columns)
    stack_expr = stack(
        lit(len(categories)),
        *(arg for name in categories for arg in (lit(name), as_key_text(name))),
    )
    stacked = records.withColumn("_period", period).select(
        "_period", stack_expr.alias("category", "val")
    )
    counts = materialize(
        stacked.groupBy("category", "val", col("_period").alias("period")).count()
    )
    totals = counts.groupBy("category", "period").agg(F.sum("count").alias("total"))
    previous_period_window = (
        Window.partitionBy("category").orderBy("period").rangeBetween(-1, -1)
    )
    totals = totals.withColumn(
        "total_before", F.sum("total").over(previous_period_window)
    ).dropna()

    current_df = counts.select(
        "category", "val", "period", col("count").alias("now"), lit(0).alias("before")
    )
    previous_df = counts.select("category", "val", col("period") + 1, lit(0), "count")
    current_cnt = col("now")
    previous_cnt = col("before")
    by_value = current_df.union(previous_df).groupBy("category", "period", "val")
    paired_counts = by_value.agg(
        F.sum(current_cnt).alias("now"), F.sum(previous_cnt).alias("before")
    )
    distance = (
        F.sum(F.abs(current_cnt / col("total") - previous_cnt / col("total_before")))
        / 2
    )
    return (
        lookup_join(paired_counts, materialize_lookup(totals), ["category", "period"])
        .groupBy("category", "period")
        .agg(
            count_if(previous_cnt == 0).alias("n_new"),
            count_if(current_cnt == 0).alias("n_gone"),
            least(distance, lit(1.0)).alias("distance"),
        )
    )
