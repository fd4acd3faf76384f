"""Helpers for code that runs on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    mapper_factory: Callable[[], Callable[[bytes], Any]], text: Column, result_type: str
) -> Column:
    """Apply a mapper to the UTF-8 bytes of each text. ``mapper_factory`` creates the mapper once per task."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            yield pa.array([mapper(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(apply, spark_type)(text.cast("binary"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``max_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        starts = find_run_starts(offsets[:-1] // max_bytes)
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        # Workers are reused and would otherwise retain the memory of their largest batch indefinitely.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and return the non-empty tokens as bytes."""
    parts = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = parts.values.view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return build_list_array(
        lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
        words.filter(is_nonempty),
    )


def lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is not found."""
    return pc.index_in(values, table).fill_null(-1).to_numpy().copy()


def lookup_indices_in_large_table(
    distinct_values: pa.Array, table: pa.Array
) -> np.ndarray:
    """Like :func:`lookup_indices`, for distinct values and a much larger table. Avoids hashing the table in memory."""
    value_indices = lookup_indices(table, distinct_values)
    table_indices = np.full(len(distinct_values), -1, np.int32)
    table_indices[value_indices[value_indices >= 0]] = np.flatnonzero(
        value_indices >= 0
    )
    return table_indices


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
