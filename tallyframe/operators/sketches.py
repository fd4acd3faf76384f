"""Approximate counts using sketches whose size is independent of the input.

Each task sketches its own rows, so only sketches are shuffled. Table-wide sketches are merged in two stages,
which keeps the final task's input small regardless of the number of upstream tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    lit,
    pmod,
    spark_partition_id,
    split,
    substr,
    xxhash64,
)

from tallyframe.categories import (
    CategorySet,
    Request,
    get_distinct_category_sets,
    get_category_names,
)
from tallyframe.functions.literals import array_literal
from tallyframe.functions.text import quote_name
from tallyframe.operators.counts import VALUE_COLUMNS, count_by
from tallyframe.operators.records import select_categories_as_strings

# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14
_NUM_MERGE_TASKS = 256
# A frequent-items sketch tracking m items over n records has an error below this factor times n / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 4


def estimate_result_sizes(records: DataFrame, requests: Iterable[Request]) -> DataFrame:
    """Estimate the number of groups each request would return, as ``categories`` and ``est_groups``."""
    category_sets = get_distinct_category_sets(requests, records.columns)
    aliases = {
        name: f"key_{i}" for i, name in enumerate(get_category_names(category_sets))
    }
    hashes = {
        f"set_{i}": f"xxhash64({', '.join(aliases[name] for name in keys)})"
        for i, keys in enumerate(category_sets)
    }
    sketches = _group_by_merge_task(
        select_categories_as_strings(records, aliases, aliases.values())
    ).agg(
        *(
            expr(f"hll_sketch_agg({hash_expr}, {_HLL_BITS}) AS {name}")
            for name, hash_expr in hashes.items()
        )
    )
    estimates = sketches.agg(
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in hashes
        )
    )
    named_estimates = arrays_zip(
        array_literal(keys.name for keys in category_sets), array(*hashes)
    )
    return estimates.select(inline(named_estimates).alias("categories", "est_groups"))


def find_frequent_groups(
    records: DataFrame, categories: Request, one_in: int = 1000
) -> DataFrame:
    """Return the key columns and ``est_cnt`` of every group with at least ``1 / one_in`` of the records.

    Counts are never underestimated and are overestimated by less than half of that threshold, so groups
    slightly below it may also be returned.
    """
    keys = CategorySet.of(categories, records.columns)
    max_tracked = 2 * _FREQUENT_ITEMS_ERROR_FACTOR * one_in
    values = select_categories_as_strings(records, keys, VALUE_COLUMNS)
    # Prefix the first value's length so the composite key can be decoded whatever characters the values contain.
    items = values.select(
        concat(F.length("val_a").cast("string"), lit(":"), *values.columns).alias(
            "item"
        )
    )
    sketches = _group_by_merge_task(items).agg(
        expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("summary"),
        count("*").alias("n"),
    )
    # Spark fails when combining zero sketches. Grouping by a constant avoids this on empty input.
    merged = sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {2 * one_in})"
        ).alias("top"),
        F.sum("n").alias("n"),
    )
    frequent = merged.select(inline("top"), "n").filter(
        col("count") * one_in >= col("n")
    )
    parts = split("item", ":", 2)
    length, text = parts[0].cast("int"), parts[1]
    key_values = [left(text, length), substr(text, length + 1)][: len(keys.names)]
    return frequent.select(*key_values, "count").toDF(*keys.columns, "est_cnt")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of ``cell`` and ``cnt``.

    Each record increments one cell in each of ``depth`` rows, and a group's estimate is the minimum of its
    cells. Counts are never underestimated. With the defaults, fewer than one estimate in 10,000 is too high
    by more than 0.01% of the total record count.
    """

    depth: int = 5
    width: int = 65_536

    def summarize(self, records: DataFrame, categories: Request) -> DataFrame:
        """Build a sketch of the group counts, with at most ``depth * width`` rows."""
        values = select_categories_as_strings(
            records, CategorySet.of(categories), VALUE_COLUMNS
        )
        cells = values.select(xxhash64(*values.columns).alias("_hash")).select(
            explode(self._cells()).alias("cell")
        )
        return cells.groupBy("cell").agg(count("*").alias("cnt"))

    def look_up(
        self, sketch: DataFrame, probes: DataFrame, categories: Request
    ) -> DataFrame:
        """Return ``est_cnt`` for each distinct group in ``probes``, using only the sketch."""
        keys = CategorySet.of(categories)
        groups = select_categories_as_strings(probes, keys, VALUE_COLUMNS).distinct()
        cells = groups.withColumn("_hash", xxhash64(*groups.columns)).withColumn(
            "cell", explode(self._cells())
        )
        cell_counts = cells.join(broadcast(sketch), "cell", "left")
        return (
            cell_counts.groupBy(groups.columns)
            .agg(F.min(coalesce("cnt", lit(0))))
            .toDF(*keys.columns, "est_cnt")
        )

    def _cells(self) -> Column:
        buckets = (
            pmod(xxhash64("_hash", lit(row)), lit(self.width))
            for row in range(self.depth)
        )
        return array(*(bucket + row * self.width for row, bucket in enumerate(buckets)))


def build_distinct_sketches(
    records: DataFrame, value_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Build a mergeable ``sketch`` of the distinct non-empty values of ``value_column`` per ``group_by`` key."""
    keys = [f"key_{i}" for i in range(len(group_by))]
    values = select_categories_as_strings(
        records, [*group_by, value_column], [*keys, "counted"]
    ).filter(col("counted") != "")
    return (
        values.groupBy(*keys)
        .agg(hll_sketch_agg(xxhash64("counted"), _HLL_BITS))
        .toDF(*group_by, "sketch")
    )


def estimate_distinct_totals(sketches: DataFrame) -> DataFrame:
    """Compute ``est_distinct`` over the cube of the sketches' key columns. Rolled-up keys are null."""
    keys = [quote_name(column) for column in sketches.columns if column != "sketch"]
    return sketches.cube(*keys).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct")
    )


def sample_rows(df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample a table read from Parquet, keeping each row independently with probability ``1 / one_in``.

    Sampling hashes the row's index within its file. Unlike ``DataFrame.sample``, it therefore returns the
    same rows regardless of input splits or cluster size.
    """
    row_hash = xxhash64(
        lit(seed).cast("bigint"),
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    return df.filter(pmod(row_hash, lit(one_in)) == 0)


def scale_up_counts(sample: DataFrame, categories: Request, one_in: int) -> DataFrame:
    """Count a sample's groups as ``sample_cnt`` and extrapolate to the full table as ``est_cnt``."""
    return count_by(sample, categories, "sample_cnt").withColumn(
        "est_cnt", col("sample_cnt") * one_in
    )


def _group_by_merge_task(df: DataFrame) -> GroupedData:
    return df.withColumn("_merger", spark_partition_id() % _NUM_MERGE_TASKS).groupBy(
        "_merger"
    )
