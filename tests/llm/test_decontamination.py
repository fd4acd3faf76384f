"""Tests for benchmark contamination detection. The questions and answers are synthetic."""

from __future__ import annotations

import pytest

from tallyframe.llm import decontamination, queries
from tallyframe.llm.decontamination import (
    AUTOMATON_TEXT_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df, get_tables_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark):
    data_dir = get_tables_dir("sf0.01")
    result = queries.query_benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, data_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert not result.filter("contaminated").isEmpty()


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_TEXT_BYTES, 20])
def test_spans_index_original_text_with_one_or_many_automata(spark, automaton_bytes):
    items = [
        (10, "Which river feeds the lake?", "The Öre"),
        (9, "feeds the lake today", None),
        (None, "?!", "hm"),
    ]
    items = make_df(spark, items, "item_id bigint, question string, answer string")
    text = (
        "😀é — WHICH  river, feeds\nthe lake... today; not the örebro but: the Öre! Hm"
    )
    docs = make_docs_df(spark, [(1, text), (1, text), (2, "which river"), (None, None)])
    result = find_contamination(
        docs, items, 3, ["question", "answer"], automaton_bytes
    ).collect()
    actual = [
        (
            *row[:4],
            [text[span.start : span.stop] for span in row.spans],
            row.contaminated,
        )
        for row in result
    ]
    contaminated_row = (
        1,
        15,
        9,
        ["", "10", "9"],
        ["WHICH  river, feeds\nthe lake... today", "the Öre! Hm"],
        True,
    )
    assert_same_rows(
        actual,
        [
            contaminated_row,
            contaminated_row,
            (2, 2, 0, [], [], False),
            (None, 0, 0, [], [], False),
        ],
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_TEXT_BYTES, 120])
def test_drops_only_contaminated_rows(spark, automaton_bytes):
    last_words = random_text(5, 70_000).split()[-10:]
    nine_words = random_text(1, 60).split()[:9]
    items = make_df(
        spark,
        [
            (1, " ".join(last_words)),
            (2, random_text(3, 20)),
            (3, " ".join([*nine_words, "no"])),
        ],
        ITEMS_SCHEMA,
    )
    actual = collect_ids_and_texts(
        drop_contaminated(
            make_docs_df(spark, EDGE_CASE_DOCS), items, automaton_bytes=automaton_bytes
        )
    )
    assert_same_rows(
        actual, [row for row in EDGE_CASE_DOCS[:-1] if row[1] != random_text(3, 60)]
    )


def test_matches_every_ngram_of_long_item_but_not_shorter_spans(spark):
    words = random_text(9, 522).split()
    spans = [
        (start, width) for width in (9, 10) for start in range(len(words) - width + 1)
    ]
    docs = make_docs_df(
        spark,
        [(width, " ".join(words[start : start + width])) for start, width in spans],
    )
    result = find_contamination(
        docs, make_df(spark, [(1, ", ".join(words))], ITEMS_SCHEMA)
    ).select("doc_id", "n_hit")
    assert_same_rows(result, [(width, 10 * (width == 10)) for _, width in spans])


def test_automaton_size_is_bounded_with_duplicate_long_and_empty_items(spark):
    rows = [
        (1, random_text(1, 4000)),
        *[(2, random_text(2, 30))] * 3000,
        *((i, "") for i in range(3000)),
    ]
    partitions = decontamination._partition_items(
        make_df(spark, rows, ITEMS_SCHEMA), 10, ["text"], automaton_bytes=12_000
    )
    sizes = [
        sum(len(item_id) + len(text) for item_id, text in partition.collect())
        for partition in partitions
    ]
    assert len(sizes) == 3 and max(sizes) < 14_500


def test_empty_tables(spark):
    result = find_contamination(
        make_docs_df(spark, EDGE_CASE_DOCS), make_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert [row.contaminated for row in result] == [False] * len(EDGE_CASE_DOCS)
    assert (
        find_contamination(
            make_docs_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
