"""Detect test-set contamination in a corpus with an Aho-Corasick automaton.

Texts are compared by word: a run of ASCII digits, case-insensitive ASCII letters and non-ASCII characters. Every
sliding window of words (n-gram) in a test item is a pattern. An automaton normalises and scans each document once,
regardless of the number of patterns, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    explode,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
)

from tallyframe.llm.batches import map_texts, lengths_to_offsets
from tallyframe.llm.corpus import (
    ROW_KEY,
    filter_by_text,
    select_keyed_texts,
    select_and_cast,
)
from tallyframe.llm.spans import merge_spans
from tallyframe.operators.records import rename_by_position
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.ordering import with_position
from tallyframe.plans.scratch import materialize

# An automaton takes about 400 times the memory of the texts it is built from.
AUTOMATON_TEXT_BYTES = 512 * 1024

_WINDOWS_PER_CHUNK = 256
_WORD_BYTES_PATTERN = r"[0-9A-Za-z\x80-\xFF]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SPAN_SCHEMA = (
    "struct<first_word: bigint, stop_word: bigint, start: bigint, stop: bigint>"
)
_MATCHES_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: array<{_SPAN_SCHEMA}>>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` per row, including duplicates and null ids.

    ``items`` has an ``item_id`` and the text ``fields``, such as a question and its answer. A field shorter than
    ``window_words`` forms one window; a field that is null or has no words forms none. ``n_hit`` counts the words
    covered by any matching window. ``item_ids`` holds the distinct ids of the matched items as sorted strings, with
    null ids as empty strings. ``spans`` holds the maximal runs of matched words, as zero-based, end-exclusive word
    indices and character offsets into the original text.

    Items are deduplicated, and long ones are split into overlapping chunks. Each automaton holds at most
    ``automaton_bytes`` of ids and text plus one chunk. Each extra automaton adds a scan but does not change the result.
    """
    texts_df = select_keyed_texts(docs)
    matches_df, *extra_match_dfs = (
        texts_df.withColumn("found", scanner(col("text"))).select(
            "doc_id", *ROW_KEY, "found.*"
        )
        for scanner in _build_scanners(items, window_words, fields, automaton_bytes)
    )
    if extra_match_dfs:
        matches_df = _merge_matches(materialize(matches_df), extra_match_dfs)
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.stop_word - span.first_word) AS n_hit",
        "item_ids",
        "spans",
        "size(spans) > 0 AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""

    def drop_matching_rows(
        df: DataFrame, scanner: Callable[[Column], Column]
    ) -> DataFrame:
        return filter_by_text(df, lambda text: size(scanner(text)["spans"]) == 0)

    first_scanner, *extra_scanners = _build_scanners(
        items, window_words, fields, automaton_bytes
    )
    clean_df = drop_matching_rows(docs, first_scanner)
    for scanner in extra_scanners:
        # Materialize between scans, so that no task holds two automata in memory.
        clean_df = drop_matching_rows(
            materialize(rename_by_position(clean_df)).toDF(*docs.columns), scanner
        )
    return clean_df


class WindowScanner:
    """An Aho-Corasick matcher for all word windows of the given items. Call it with a text's UTF-8 bytes."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window_words: int) -> None:
        item_ids_by_window = defaultdict(set)
        for item_id, text in items:
            words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
            for start in range(max(len(words) - window_words + 1, bool(words))):
                item_ids_by_window[
                    _join_with_word_boundaries(words[start : start + window_words])
                ].add(item_id)
        self._owners = list(item_ids_by_window.values())
        self._widths = np.array(
            [window.count(" ") - 1 for window in item_ids_by_window], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(item_ids_by_window):
            self._automaton.add_word(window, window_id)
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> dict:
        normalized = text.translate(_BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = (
            self._automaton.iter(_join_with_word_boundaries(words))
            if self._owners
            else ()
        )
        match_ends, window_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        if not len(window_ids):
            return {"n_words": len(words), "item_ids": [], "spans": []}

        # A match ends on the space after its last word.
        space_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        stops = np.searchsorted(space_offsets, match_ends)
        starts, stops = merge_spans(stops - self._widths[window_ids], stops)
        char_starts, char_stops = _find_word_offsets(normalized)
        spans = np.column_stack(
            [starts, stops, char_starts[starts], char_stops[stops - 1]]
        )
        item_ids = set().union(
            *(self._owners[window_id] for window_id in np.unique(window_ids))
        )
        return {
            "n_words": len(words),
            "item_ids": sorted(item_ids),
            "spans": list(map(tuple, spans.tolist())),
        }


def _join_with_word_boundaries(words: list[bytes]) -> str:
    """Join and pad words with spaces, so that patterns match whole words only. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_word_offsets(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop character offsets, valid in the original text since normalization moves no bytes."""
    byte_values = np.frombuffer(normalized, np.uint8)
    boundaries = np.flatnonzero(
        np.diff(byte_values != 0x20, prepend=False, append=False)
    )
    boundaries -= np.searchsorted(
        np.flatnonzero(byte_values & 0xC0 == 0x80), boundaries
    )
    return boundaries[::2], boundaries[1::2]


def _build_scanners(
    items: DataFrame, window_words: int, fields: Sequence[str], automaton_bytes: int
) -> list[Callable[[Column], Column]]:
    """Return one function per automaton that maps a text column to its matches."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    return [
        partial(_scan_text, shard_df, window_words)
        for shard_df in _partition_items(items, window_words, fields, automaton_bytes)
    ]


def _partition_items(
    items: DataFrame, window_words: int, fields: Sequence[str], automaton_bytes: int
) -> list[DataFrame]:
    """Split items into distinct chunks covering all windows, and return one ``item_id, text`` shard per automaton."""
    fields_df = select_and_cast(
        items, item_id="string", **dict.fromkeys(fields, "binary")
    )
    texts = (decode(fields_df[1 + i], "ISO-8859-1") for i in range(len(fields)))
    words = explode(
        array(
            *(regexp_extract_all(text, lit(_WORD_BYTES_PATTERN), 0) for text in texts)
        )
    )
    words_df = fields_df.select(
        coalesce("item_id", lit("")).alias("item_id"), words.alias("words")
    )
    chunks_sql = f"""transform(sequence(1, greatest(size(words) - {window_words - 1}, 1), {_WINDOWS_PER_CHUNK}),
        at -> encode(array_join(slice(words, at, {_WINDOWS_PER_CHUNK + window_words - 1}), ' '), 'ISO-8859-1'))"""
    chunks_df = (
        words_df.filter("size(words) > 0")
        .selectExpr("item_id", f"explode({chunks_sql}) AS text")
        .distinct()
    )

    sized_df = chunks_df.withColumn("size", octet_length("item_id") + length("text"))
    cumulative_df = with_position(
        sized_df, ["text", "item_id"], running_sums={"so_far": "size"}
    )
    shard_col = expr(f"(so_far - size) DIV {automaton_bytes}")
    shard_ids = sorted(cumulative_df.agg(collect_set(shard_col)).first()[0]) or [0]
    return [
        cumulative_df.filter(shard_col == shard_id).select("item_id", "text")
        for shard_id in shard_ids
    ]


def _scan_text(patterns: DataFrame, window_words: int, text: Column) -> Column:
    patterns_bc = patterns.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(chunk)) for item_id, chunk in patterns.collect()]
    )
    return map_texts(
        lambda: WindowScanner(patterns_bc.value, window_words), text, _MATCHES_SCHEMA
    )


def _merge_matches(
    matches_df: DataFrame, extra_match_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Combine the matches from all automata, merging overlapping or adjacent spans."""
    hits_df = reduce(
        DataFrame.union,
        (materialize(df).filter("size(spans) > 0") for df in extra_match_dfs),
    ).distinct()
    grouped_hits_df = hits_df.groupBy(ROW_KEY).agg(
        flatten(collect_list("item_ids")).alias("more_ids"),
        flatten(collect_list("spans")).alias("more_spans"),
    )
    merged_spans = f"""aggregate(
        array_sort(concat(spans, coalesce(more_spans, array()))),
        CAST(array() AS array<{_SPAN_SCHEMA}>),
        (done, span) -> IF(
            span.first_word <= get(done, 0).stop_word,
            array_prepend(slice(done, 2, size(done)), named_struct(
                'first_word', done[0].first_word, 'stop_word', greatest(done[0].stop_word, span.stop_word),
                'start', done[0].start, 'stop', greatest(done[0].stop, span.stop))),
            array_prepend(done, span)),
        done -> reverse(done))"""
    merged_ids = "array_sort(array_union(item_ids, coalesce(more_ids, array())))"
    joined_df = lookup_join(
        matches_df, materialize_lookup(grouped_hits_df), ROW_KEY, "left"
    )
    return joined_df.withColumns(
        {"spans": expr(merged_spans), "item_ids": expr(merged_ids)}
    )
