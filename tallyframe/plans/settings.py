"""Temporary overrides of Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a block. Overrides are visible to other threads, so they must not affect results."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    changed = [name for name in values if original_values[name] != values[name]]
    for name in changed:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in changed:
            if original_values[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_values[name])
