"""Helpers for embedding small Python values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def array_literal(values: Iterable[Any], element_type: str = "string") -> Column:
    """Build a typed array literal, sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as write confirmations, without needing a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(rows, f"struct<{schema_ddl}>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
