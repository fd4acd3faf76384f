"""Count words across a corpus and select a bounded subset that fits in task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from tallyframe.llm.batches import slice_batches
from tallyframe.plans.scratch import materialize

MAX_FREQUENT_WORD_BYTES = 48

_SLICE_BYTES = 12 * 1024 * 1024


def count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], pa.ListArray]
) -> DataFrame:
    """Materialize each distinct ``word``, as bytes, with its count ``n``. Tasks pre-aggregate before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                tokenize(batch["text"]).values.value_counts().flatten(), ["word", "n"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def get_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words of at most :data:`MAX_FREQUENT_WORD_BYTES` bytes.

    The cutoff comes from a histogram of the counts, so the words are never sorted or moved to a single partition.
    """
    short_words = counts.filter(length("word") <= MAX_FREQUENT_WORD_BYTES)
    cumulative_words = 0
    for frequency, n_words in (
        short_words.groupBy("n").count().orderBy(desc("n")).take(limit + 1)
    ):
        cumulative_words += n_words
        if cumulative_words > limit:
            return short_words.filter(col("n") > frequency)
    return short_words
