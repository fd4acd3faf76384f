"""Lookup joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyframe.functions.text import as_key_text, quote_name
from tallyframe.plans.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tallyframe.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Estimated size of a row in a hash table, excluding variable-length data.
_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
# A key is hot if its row count exceeds this fraction of the average rows per shuffle partition.
_HOT_KEY_LOAD_THRESHOLD = 0.5


@dataclass(frozen=True)
class LookupTable:
    """A table with its row count and uncompressed size. The size on disk can be a hundred times smaller."""

    table: DataFrame
    rows: int
    size: int

    def renamed(self, *names: str) -> LookupTable:
        return replace(self, table=self.table.toDF(*names))


def materialize_lookup(df: DataFrame) -> LookupTable:
    """Materialize a DataFrame as a scratch table with a row size column, so measuring it reads only that column."""
    # An Observation would avoid that read, but in Spark 4.1 it breaks serialization of the session's MLlib models.
    return _measure_lookup(materialize(_with_row_sizes(df)))


def lookup_join(
    df: DataFrame,
    lookup: LookupTable | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is not itself skewed: inner, left, left_semi or left_anti.

    A lookup whose measured size is within the broadcast limit is broadcast, which avoids shuffling ``df``.
    Otherwise both sides are shuffled; hot keys are salted across all partitions and only their lookup rows
    are replicated. Measuring a plain DataFrame takes an extra scan, so pass any lookup that is not already
    materialized through :func:`materialize_lookup`.
    """
    if isinstance(lookup, DataFrame):
        lookup = _measure_lookup(_with_row_sizes(lookup))
    if lookup.size <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    ):
        return df.join(broadcast(lookup.table), list(keys), how)

    num_salts = get_shuffle_partitions(df)
    # Hash keys as strings so both sides match even if their integer types differ in width.
    key_hash = xxhash64(*map(as_key_text, keys))
    is_hot = has_hot_key(df, key_hash)
    # Salting by input partition also distributes identical rows, and is stable across task retries.
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    lookup_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return salted.join(
        lookup.table.withColumn("_salt", lookup_salt).hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def has_hot_key(df: DataFrame, key_hash: Column) -> Column:
    """Return a predicate matching rows with a hot key. Sampling finds at most two such keys per shuffle partition."""
    num_partitions = get_shuffle_partitions(df)
    sample = df.select(key_hash.alias("key")).sample(
        fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total has a null key and sorts first.
    counts = (
        sample.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(1 + int(num_partitions / _HOT_KEY_LOAD_THRESHOLD))
    )
    return key_hash.isin(
        [
            key
            for key, count in counts[1:]
            if count
            > max(1, _HOT_KEY_LOAD_THRESHOLD * counts[0]["count"] / num_partitions)
        ]
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_row_sizes(df: DataFrame) -> DataFrame:
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quote_name(field.name)} AS STRING)), 0)"
            )
    return df.selectExpr("*", f"{' + '.join(size_exprs)} AS _bytes")


def _measure_lookup(sized_df: DataFrame) -> LookupTable:
    return LookupTable(
        sized_df.drop("_bytes"),
        *sized_df.selectExpr("count(*)", "coalesce(sum(_bytes), 0)").first(),
    )
