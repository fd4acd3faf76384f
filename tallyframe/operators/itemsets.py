"""Frequent itemset mining and association rules.

A record's *items* are the strings ``<category>=<value>`` for its non-empty values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    when,
)

from tallyframe.operators.counts import count_groups
from tallyframe.plans.scratch import materialize


def find_frequent_itemsets(
    records: DataFrame, categories: Sequence[str], min_support: Fraction
) -> DataFrame:
    """Find all itemsets with a support of at least ``min_support``.

    Returns the sorted ``value_set``, ``n_items``, ``cnt`` and ``support``. Records are pre-aggregated and
    infrequent values replaced with ``""``, since a frequent itemset cannot contain an infrequent item. The result
    is small, and a cube over it counts all subsets at once. Suitable for up to about a dozen categories.
    """
    names_by_alias = {f"key_{index}": name for index, name in enumerate(categories)}
    group_counts = materialize(count_groups(records, **names_by_alias))
    total = group_counts.agg(F.sum("cnt")).first()[0] or 0
    cnt = F.sum("cnt").alias("cnt")
    is_frequent = col("cnt") >= ceil(min_support * total)

    items = group_counts.unpivot("cnt", list(names_by_alias), "key", "val").filter(
        col("val") != ""
    )
    # Safe to collect: a category has at most 1 / min_support frequent values.
    frequent_items = items.groupBy("key", "val").agg(cnt).filter(is_frequent).collect()
    pruned = group_counts.withColumns(
        {
            key: when(
                col(key).isin([row.val for row in frequent_items if row.key == key]),
                col(key),
            )
            for key in names_by_alias
        }
    ).fillna("")
    subset_counts = (
        pruned.groupBy(*names_by_alias).agg(cnt).cube(*names_by_alias).agg(cnt)
    )
    # Columns outside a subset are null, which least() skips. This drops the empty subset and any containing "".
    is_valid_itemset = least(*names_by_alias, lit(None)) != ""

    itemset = array_compact(
        array(*(concat(lit(f"{name}="), key) for key, name in names_by_alias.items()))
    )
    return (
        subset_counts.filter(is_valid_itemset & is_frequent)
        .withColumn("value_set", sort_array(itemset))
        .select(
            "value_set",
            size("value_set").cast("bigint").alias("n_items"),
            "cnt",
            (col("cnt") / total).alias("support"),
        )
    )


def generate_association_rules(
    frequent_itemsets: DataFrame, min_confidence: Fraction
) -> DataFrame:
    """Generate ``antecedent`` -> ``consequent`` rules from itemsets, with ``cnt``, ``confidence`` and ``lift``."""
    itemsets = materialize(frequent_itemsets)
    candidate_rules = itemsets.filter(col("n_items") > 1).select(
        "value_set", "cnt", explode("value_set").alias("consequent")
    )
    antecedents = itemsets.select(
        col("value_set").alias("antecedent"), col("cnt").alias("antecedent_cnt")
    )
    consequents = itemsets.filter(col("n_items") == 1).select(
        get("value_set", 0).alias("consequent"), "support"
    )
    confidence = col("cnt") / col("antecedent_cnt")
    return (
        candidate_rules.withColumn(
            "antecedent", array_remove("value_set", col("consequent"))
        )
        .join(antecedents, "antecedent")
        .filter(
            col("cnt") * min_confidence.denominator
            >= col("antecedent_cnt") * min_confidence.numerator
        )
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "cnt",
            confidence.alias("confidence"),
            (confidence / col("support")).alias("lift"),
        )
    )
