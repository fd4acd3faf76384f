"""Tests for substring deduplication and its run-length BWT index against brute-force references."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries, repeats
from tallyframe.llm.repeats import remove_duplicate_substrings
from tallyframe.llm.run_index import RunLengthBwtIndex, find_first_occurrences
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, random_text, read_table_rows
from tests.support import assert_same_rows, get_tables_dir

TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    seen, result_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result_by_row[row] = (
            row[0],
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return [result_by_row[row] for row in rows]


def assert_matches_reference(spark, rows: list[tuple], width: int, **options) -> None:
    result = remove_duplicate_substrings(
        make_docs_df(spark, rows), width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, width))


@settings(deadline=None)
@given(TEXTS)
def test_matching_statistics_equal_lcp_with_preceding_suffix(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sources, lengths = RunLengthBwtIndex.build(texts).matching_statistics(
        np.array([len(text) for text in texts])
    )
    for previous, position in zip(suffix_array, suffix_array[1:]):
        assert lengths[position] == len(
            commonprefix([suffixes[previous], suffixes[position]])
        )
        assert not lengths[position] or sources[position] == previous


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_first_occurrences(texts, width):
    windows = [
        text[start : start + width]
        for text in 2 * texts
        for start in range(len(text) + 1)
    ]
    expected = [
        windows.index(window) if len(window) == width else i
        for i, window in enumerate(windows)
    ]
    assert find_first_occurrences(2 * texts, width).tolist() == expected


def test_duplicates_add_no_bwt_runs_in_multi_megabyte_corpus():
    text = random_text(1, 20).encode()
    assert len(RunLengthBwtIndex.build([text] * 17_000).symbols) == len(
        RunLengthBwtIndex.build([text]).symbols
    )


def test_removes_min_length_duplicates_and_keeps_shorter_ones(spark):
    rows = [
        (3, "..abcde.."),
        (1, "xabcdey"),
        (2, "-abcd-"),
        (4, "zzzzzz"),
        (5, "qab"),
        (6, "cdeq"),
    ]
    actual = {
        row.doc_id: bytes(row.kept)
        for row in remove_duplicate_substrings(make_docs_df(spark, rows), 5).collect()
    }
    assert actual == {
        1: b"xabcdey",
        2: b"-abcd-",
        3: b"....",
        4: b"z",
        5: b"qab",
        6: b"cdeq",
    }


def test_edge_cases_and_periodic_texts_match_reference(spark, either_join):
    periodic = [
        (20, "a" * 101),
        (21, "é" * 3000),
        (22, "xyz" * 40),
        (23, random_text(9, 5) * 9),
        (24, "b" * 100),
    ]
    assert_matches_reference(
        spark, [*EDGE_CASE_DOCS, *periodic, (30, random_text(5, 3000)[77:])], 100
    )


def test_skewed_keys_split_into_bounded_shards_with_exact_results(spark, monkeypatch):
    rng = random.Random(0)
    shared_text = random_text(1, 9)[:17]
    original = random_text(2, 30)
    rows = [
        (n, f"{random_text(n, 4)}{shared_text}{random_text(-n - 999, 4)}")
        for n in range(500)
    ]
    rows += [
        (n, original.replace(rng.choice(original.split()), str(n % 50)))
        for n in range(500, 900)
    ]
    original_shards = repeats._shards
    max_shard_sizes = []

    def shards_spy(*args):
        sharded = original_shards(*args)
        shard_sizes = (
            sharded.selectExpr("shard", "length(text) AS n")
            .groupBy("shard")
            .sum("n")
            .collect()
        )
        max_shard_sizes.append(max((size for _, size in shard_sizes), default=0))
        return sharded

    monkeypatch.setattr(repeats, "_shards", shards_spy)
    assert_matches_reference(spark, rows, 20, shard_bytes=4000)
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 5 * 4000


def test_query_matches_brute_force(spark):
    data_dir = get_tables_dir("sf0.01")
    reference = reference_remove_repeats(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 100
    )
    expected = [
        (doc_id, n, n - len(deduplicated), len(spans), sha256(deduplicated).hexdigest())
        for doc_id, n, spans, deduplicated in reference
    ]
    assert_same_rows(queries.query_repeated_passages(spark, data_dir), expected)


def test_empty_input_returns_no_rows_and_zero_min_bytes_raises(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(make_docs_df(spark, []), 0)
