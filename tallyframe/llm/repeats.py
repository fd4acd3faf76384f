"""Exact substring deduplication: remove long substrings that occur earlier in the corpus (Lee et al., ACL 2022).

A whole corpus is too large to index in one task, but finding a match only requires both occurrences in one index.

1. Texts are split into short overlapping *passages*, and each window gets an *anchor*: a minimizer that depends
   only on its bytes. A window whose anchor occurs nowhere else cannot be a duplicate.
2. Each remaining anchor gets a routing key, ``home``: one of the passages that contain it. Windows are shuffled by
   this key, so identical windows are always co-located and a copied span usually stays contiguous.
3. Routing keys are hashed into shards, which are small and highly repetitive. Each shard builds a run-length
   Burrows-Wheeler index, computes its matching statistics and marks the long matches.
4. A key with too much data for one shard, such as that of a boilerplate line, is salted across several. Each
   shard's first occurrences are then reprocessed with longer, more selective anchors.

Hashes only determine partitioning. Duplicates are identified by comparing the actual bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyframe.llm.batches import lengths_to_offsets, find_run_starts, slice_batches
from tallyframe.llm.corpus import select_texts
from tallyframe.llm.minimizers import find_minimizer_runs
from tallyframe.llm.run_index import find_first_occurrences
from tallyframe.llm.spans import SPANS_SCHEMA, merge_spans
from tallyframe.plans.joins import has_hot_key, lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize, create_scratch_folder, scratch_scope
from tallyframe.plans.settings import session_settings

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SLICE_BYTES = 64 * 1024
# Each additional pass divides the number of candidate anchors per window by this factor.
_NARROWING = 8

# Document sort key: the id, then a text hash as the tiebreaker for different texts with the same id.
_PLACE = ["place", "tie"]
_PIECES = "place bigint, tie bigint, start bigint, stop bigint, text binary"
_FIRST, _REPEATED, _NO_WINDOW = range(3)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 512 * 1024
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per row, with the removed UTF-8 byte ranges and the remaining bytes.

    A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier, either in a document
    with a smaller id or in the same document. Substrings never cross documents and are matched against the original
    input. ``kept`` is binary because a span boundary can split a character. Null text is treated as empty and null
    ids sort last. Duplicate rows count as one document and all get the same result; different texts with the same
    id are ordered by their hash.

    ``shard_bytes`` is the amount of text per index; a task needs about 150 times that much memory.
    """
    if not 0 < min_bytes <= shard_bytes // 8:
        raise ValueError(
            "min_bytes must be positive and at most an eighth of shard_bytes"
        )
    texts = select_texts(docs).selectExpr(
        "doc_id",
        f"coalesce(doc_id, {2**63 - 1}) AS place",
        "xxhash64(text) AS tie",
        "CAST(text AS BINARY) AS text",
    )
    with session_settings(docs.sparkSession, _PROMPT_CLEANUP):
        duplicate_spans = _find_duplicate_spans(texts, min_bytes, shard_bytes)
        spans_by_doc = materialize_lookup(
            duplicate_spans.groupBy(_PLACE).agg(
                collect_list(struct("start", "stop")).alias("marks")
            )
        )
    marked_texts = lookup_join(texts, spans_by_doc, _PLACE, "left").select(
        "doc_id", "text", "marks"
    )
    return marked_texts.mapInArrow(
        _remove_marked_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary",
    )


def _find_duplicate_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return byte ranges whose union covers exactly the duplicate windows."""
    spark = texts.sparkSession
    # Once anchors span whole windows, a routing key has no more distinct windows than a passage. At most a quarter
    # of a shard then carries over from each pass, which guarantees termination.
    windows_per_passage = shard_bytes // (4 * width)
    pending_spans = texts.withColumn("start", lit(0).cast("bigint"))
    n_candidates = ceil(width * 0.6)
    duplicate_dfs = []
    while True:
        passages = _split_passages(pending_spans, width, windows_per_passage)
        output_dir = create_scratch_folder(spark)
        with scratch_scope():
            routes = _assign_shards(
                passages, width, anchor_bytes=width - n_candidates + 1
            )
            shards = _shards(passages, routes, shard_bytes).groupBy("shard")
            shards.applyInArrow(
                lambda shard: _find_shard_duplicates(shard, width), _PIECES
            ).write.mode("append").parquet(output_dir)
        spans = spark.read.schema(_PIECES).parquet(output_dir)
        duplicate_dfs.append(spans.filter("text IS NULL"))
        pending_spans = spans.filter("text IS NOT NULL")
        n_candidates = ceil(n_candidates / _NARROWING)
        if pending_spans.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)


def _split_passages(
    spans: DataFrame, width: int, windows_per_passage: int
) -> DataFrame:
    """Split text spans into overlapping passages so that each window is fully contained in exactly one."""
    offsets = expr(
        f"explode(IF(length(text) >= {width}, sequence(0, length(text) - {width}, {windows_per_passage}), NULL))"
    )
    return spans.select(*_PLACE, "start", "text", offsets.alias("skip")).selectExpr(
        "xxhash64(place, tie, start + skip) AS passage",
        *_PLACE,
        "start + skip AS start",
        f"substring(text, skip + 1, {windows_per_passage + width - 1}) AS text",
    )


def _assign_shards(passages: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return ``passage, home, skip, size``: the candidate duplicate spans and their routing keys."""
    compute_minimizers = partial(
        _compute_minimizer_batches, width=width, anchor_bytes=anchor_bytes
    )
    schema = "anchor bigint, passage bigint, start int, stop int, recurs boolean"
    runs = materialize(
        passages.select("passage", "text").mapInArrow(compute_minimizers, schema)
    )
    # A hot anchor is its own routing key, so its runs need not be co-located and are spread across tasks to avoid skew.
    runs = runs.withColumn("hot", has_hot_key(runs, col("anchor")))
    by_anchor = Window.partitionBy("anchor", when(col("hot"), col("passage")))
    is_shared = F.sum(col("recurs").cast("int") + 1).over(by_anchor) > 1
    routing_key = when(col("hot"), col("anchor")).when(
        is_shared, F.min("passage").over(by_anchor)
    )
    return materialize(
        _merge_adjacent_runs(
            runs.withColumn("home", routing_key).dropna(subset="home"), width
        )
    )


def _merge_adjacent_runs(routed_runs: DataFrame, width: int) -> DataFrame:
    """Merge adjacent runs with the same passage and routing key into a single span."""
    grouped_runs = routed_runs.groupBy("passage", "home")
    boundaries = grouped_runs.agg(
        collect_set("start").alias("starts"), collect_set("stop").alias("stops")
    )

    def sorted_difference(left_col: str, right_col: str) -> Column:
        return sort_array(array_except(left_col, right_col))

    spans = arrays_zip(
        sorted_difference("starts", "stops").alias("skip"),
        sorted_difference("stops", "starts").alias("stop"),
    )
    return boundaries.select("passage", "home", inline(spans)).selectExpr(
        "passage", "home", "skip", f"stop - skip + {width - 1} AS size"
    )


def _shards(passages: DataFrame, routes: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the routed spans with their text and ``shard``. ``spread`` flags keys salted across several shards."""
    n_shards = ceil((routes.agg(F.sum("size")).first()[0] or 1) / shard_bytes)
    shards_per_key = routes.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    routes_with_counts = lookup_join(
        routes, materialize_lookup(shards_per_key.filter("parts > 1")), ["home"], "left"
    )
    spans = passages.join(
        routes_with_counts.hint("shuffle_hash"), "passage"
    ).selectExpr(
        "passage",
        f"pmod(xxhash64(home) % {n_shards} + pmod(passage, coalesce(parts, 1)), {n_shards}) AS shard",
        "parts IS NOT NULL AS spread",
        *_PLACE,
        "start + skip AS start",
        "substring(text, skip + 1, size) AS text",
    )
    return spans.distinct().drop("passage")


def _compute_minimizer_batches(
    batches: Iterator[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        rows, starts, counts, anchors, recurs = find_minimizer_runs(
            data, offsets, width, anchor_bytes
        )
        boundaries = {
            "start": starts.astype(np.int32),
            "stop": (starts + counts).astype(np.int32),
        }
        yield pa.record_batch(
            {
                "anchor": anchors,
                "passage": batch["passage"].take(rows),
                **boundaries,
                "recurs": recurs,
            }
        )


def _find_shard_duplicates(shard: pa.Table, width: int) -> pa.Table:
    """Index a shard and return its duplicate spans (null text) and the spans that need another pass (with text)."""
    shard = shard.sort_by([(name, "ascending") for name in (*_PLACE, "start")])
    texts = shard["text"].to_pylist()
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    states = (find_first_occurrences(texts, width) < np.arange(offsets[-1])).astype(
        np.int8
    )
    states[offsets[1:, None] - 1 - np.arange(width)] = _NO_WINDOW

    starts = find_run_starts(states)
    sizes = np.diff(starts, append=len(states)) + width - 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    pending_mask = (states[starts] == _FIRST) & shard["spread"].to_numpy()[rows]
    output_mask = pending_mask | (states[starts] == _REPEATED)
    rows, local_offsets, sizes = (
        rows[output_mask],
        (starts - offsets[rows])[output_mask],
        sizes[output_mask],
    )
    spans = zip(
        rows.tolist(),
        local_offsets.tolist(),
        sizes.tolist(),
        pending_mask[output_mask].tolist(),
    )
    pending_texts = [
        texts[row][offset : offset + size] if is_pending else None
        for row, offset, size, is_pending in spans
    ]
    starts = shard["start"].to_numpy()[rows] + local_offsets
    doc_keys = {name: shard[name].take(rows) for name in _PLACE}
    return pa.table(
        {
            **doc_keys,
            "start": starts,
            "stop": starts + sizes,
            "text": pa.array(pending_texts, pa.binary()),
        }
    )


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 64 * _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        spans = []
        deduplicated_texts = []
        for text, marked_spans in zip(texts, batch["marks"]):
            merged = (
                merge_spans(*map(np.asarray, marked_spans.values.flatten()))
                if marked_spans.is_valid
                else np.empty((2, 0))
            )
            starts, stops = (boundaries.tolist() for boundaries in merged)
            spans.append(list(zip(starts, stops)))
            deduplicated_texts.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip([0, *stops], [*starts, len(text)])
                )
            )
        columns = {
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, batch["marks"].type),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
