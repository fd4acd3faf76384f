"""Contingency tables: dense crosstabs, subtotals, rates and fitted three-way counts.

The records are aggregated once; all later steps operate on the aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyframe.categories import NAME_SEPARATOR, validate_categories
from tallyframe.functions.text import as_key_text
from tallyframe.operators.counts import count_groups
from tallyframe.plans.joins import (
    lookup_join,
    get_shuffle_partitions,
    materialize_lookup,
)
from tallyframe.plans.ordering import with_position
from tallyframe.plans.scratch import materialize

# Planning time grows superlinearly with plan size, so intermediate results are materialized at this interval.
_STEPS_PER_PLAN = 10


def build_dense_crosstab(records: DataFrame, rows: str, columns: str) -> DataFrame:
    """Count every combination of observed row and column values, including zero counts.

    Adds ``share_of_row``, ``share_of_column``, the ``expected`` count under independence, and
    ``lift``. The column values are indexed and each row value is exploded over those indices, so the
    grid is built with equi-joins and neither side has to fit in memory.
    """
    cells = materialize(count_groups(records, row=rows, column=columns))
    row_totals = cells.groupBy("row").agg(F.sum("cnt").alias("row_cnt"))
    column_totals = with_position(
        cells.groupBy("column").agg(F.sum("cnt").alias("column_cnt")), ["column"]
    )
    n_columns, total = column_totals.agg(count("*"), F.sum("column_cnt")).first()
    grid = row_totals.withColumn("pos", explode(sequence(lit(1), lit(n_columns)))).join(
        column_totals, "pos"
    )

    cnt = coalesce("cnt", lit(0))
    expected = col("row_cnt").cast("double") * col("column_cnt") / lit(total)
    return grid.join(cells, ["row", "column"], "left").select(
        col("row").alias(rows),
        col("column").alias(columns),
        cnt.alias("cnt"),
        (cnt / col("row_cnt")).alias("share_of_row"),
        (cnt / col("column_cnt")).alias("share_of_column"),
        expected.alias("expected"),
        (cnt / expected).alias("lift"),
    )


def count_subtotals(records: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Count by every subset of the categories. The ``categories`` column names the subset; other keys are null.

    The cube runs on pre-aggregated counts to avoid replicating every record once per subset.
    """
    names_by_alias = {
        f"key_{index}": name for index, name in enumerate(sorted(categories))
    }
    subset_name = concat_ws(
        NAME_SEPARATOR,
        *(when(grouping(key) == 0, name) for key, name in names_by_alias.items()),
    )
    cube = (
        count_groups(records, **names_by_alias)
        .cube(*names_by_alias)
        .agg(subset_name.alias("subset"), F.sum("cnt").alias("cnt"))
    )
    return cube.select("subset", *names_by_alias, "cnt").toDF(
        "categories", *names_by_alias.values(), "cnt"
    )


def compute_outcome_rates(
    records: DataFrame, group: str, subgroup: str, outcome: Column
) -> DataFrame:
    """Compute the rate of a boolean outcome per subgroup (``rate``) and per parent group (``group_rate``).

    Of the subgroup's ``cnt`` records, ``n_known`` have a non-null outcome and ``n_true`` a true one. A rate
    is null if all of its outcomes are null.
    """
    validate_categories([group, subgroup], records.columns)
    cells = materialize(
        records.groupBy(
            as_key_text(group).alias("group"), as_key_text(subgroup).alias("subgroup")
        ).agg(
            count("*").alias("cnt"),
            count(outcome).alias("n_known"),
            count_if(outcome).alias("n_true"),
        )
    )
    group_rates = cells.groupBy("group").agg(
        try_divide(F.sum("n_true"), F.sum("n_known")).alias("group_rate")
    )
    rates = lookup_join(
        cells.withColumn("rate", try_divide("n_true", "n_known")),
        materialize_lookup(group_rates),
        ["group"],
    )
    return rates.toDF(group, subgroup, *rates.columns[2:])


def fit_three_way(
    records: DataFrame, categories: Sequence[str], passes: int = 10
) -> DataFrame:
    """Return observed three-way counts (``cnt``) and estimates from the two-way marginals alone (``fitted``).

    Covers each triple whose three pairs are all observed. Uses iterative proportional fitting
    (Deming and Stephan, 1940): a pass rescales the table to each of the three marginals in turn. Rows are always
    partitioned by two columns, since a single column may have low cardinality.
    """
    axes = dict(zip("abc", categories, strict=True))
    pairs = ["".join(pair) for pair in combinations(axes, 2)]
    observed = materialize(count_groups(records, **axes))
    ab, ac, bc = (
        observed.groupBy(*pair).agg(F.sum("cnt").alias(pair)) for pair in pairs
    )
    candidate_triples = lookup_join(
        ab.repartition(get_shuffle_partitions(ab), "a", "b"),
        materialize_lookup(ac),
        ["a"],
    )
    cells = candidate_triples.join(bc, ["b", "c"]).join(observed, list(axes), "left")

    table = cells.withColumn("fitted", lit(1.0))
    for step, pair in enumerate(pairs * passes):
        if step % _STEPS_PER_PLAN == 0:
            table = materialize(table)
        fitted_marginal = F.sum("fitted").over(Window.partitionBy(*pair))
        table = table.withColumn("fitted", col("fitted") * col(pair) / fitted_marginal)
    return table.select(*axes, coalesce("cnt", lit(0)), "fitted").toDF(
        *categories, "cnt", "fitted"
    )
