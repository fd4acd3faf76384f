"""Tests for fuzzy matching, context features and toxicity training. The insults are synthetic and target no one."""

from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.abuse import AbuseMatcher
from tallyframe.llm.lexicon import FuzzyLexicon, get_max_edit_distance
from tallyframe.llm.toxicity import SEED_ENTRIES, ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, get_tables_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORDS = st.text("ab", min_size=3, max_size=11)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.one_of(WORDS, WORDS.map("{}*".format)), max_size=8),
    st.lists(st.one_of(WORDS, st.text("abc"))),
)
def test_automaton_matches_brute_force_search(entries, words):
    lexicon = FuzzyLexicon(entries)
    for word in words:
        candidates = [
            (edit_distance(word[1:stop], entry.rstrip("*")[1:]), entry)
            for entry in entries
            if entry[0] == word[:1]
            for stop in (
                range(1, len(word) + 1) if entry.endswith("*") else [len(word)]
            )
        ]
        assert lexicon.match(word) == min(
            (c for c in candidates if c[0] <= get_max_edit_distance(c[1])), default=None
        )


def test_hits_include_offsets_edit_distance_and_context():
    text = "İé. You utter IDOIT. She said moron"
    targeted, reported = AbuseMatcher(SEED_ENTRIES).hits(text)
    assert targeted == {
        "start": 14,
        "stop": 19,
        "entry": "idiot",
        "edits": 1,
        "aimed": 0.9,
        "mentioned": 0,
    }
    assert (
        text[reported["start"] : reported["stop"]],
        reported["aimed"],
        reported["mentioned"],
    ) == ("moron", 0, 1)


def test_drops_abuse_including_misspellings_and_keeps_quotations(spark):
    abusive = [
        "you are an idiot",
        "what a stpuid plan",
        "m0r0n",
        "st*pid",
        '"Fine", I said. Imbecille!',
    ]
    harmless = [
        'He wrote "you are an idiot" twice.',
        "the word moron is old",
        "> stupid\nPlease stop.",
        "an oxymoron",
    ]
    clean_rows = [*EDGE_CASE_DOCS, *enumerate(harmless, start=100)]
    rows = [
        *clean_rows,
        *enumerate(abusive, start=200),
        (None, f"{random_text(1, 50_000)} you moron"),
    ]
    assert_same_rows(
        collect_ids_and_texts(ToxicityModel().drop_toxic(make_docs_df(spark, rows))),
        clean_rows,
    )


def test_training_learns_stems_and_false_positives_but_not_words_from_duplicated_text(
    spark,
):
    rows = [(n, f"{random_text(n, 40)} {'idiom' * (n % 20 == 0)}") for n in range(300)]
    rows += [
        (
            n,
            f"{random_text(n, 20)} grulm{'aeiou'[n % 5]}{n % 3 * 'x'} {random_text(-n, 20)}",
        )
        for n in range(300, 330)
    ]
    rows += [(n, f"{random_text(7, 200)} turnip grulmo {n}") for n in range(330, 350)]
    labels = [
        *((doc_id, int(doc_id >= 300)) for doc_id, _ in rows),
        (None, 1),
        (1, None),
        (1, 0),
    ]
    model = ToxicityModel().train(
        make_docs_df(spark, [*rows, rows[0]]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert (
        set(model.entries) - set(SEED_ENTRIES) == {"grulm*"}
        and "idiom" in model.harmless
    )
    eval_df = make_docs_df(
        spark, enumerate(["a Grulmish one", "an idiom", "a turnip", "an idoit", None])
    )
    assert [row.score >= 0.5 for row in sorted(model.score(eval_df).collect())] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_training_skips_stem_shared_with_harmless_words(spark):
    rows = [
        (n, f"{random_text(n, 30)} {'snarf' * (n < 60)} {f'snarl{n}' * (n % 6 == 0)}")
        for n in range(400)
    ]
    model = ToxicityModel().train(
        make_docs_df(spark, rows),
        make_df(spark, [(n, int(n < 60)) for n, _ in rows], LABELS_SCHEMA),
    )
    assert set(model.entries) - set(SEED_ENTRIES) == {"snarf"}


def test_term_remains_abusive_when_clean_documents_only_quote_it(spark):
    rows = [
        (n, random_text(n, 30) + (" imbecile" if n < 2 else ' "imbecile"'))
        for n in range(40)
    ]
    model = ToxicityModel().train(
        make_docs_df(spark, rows),
        make_df(spark, [(n, int(n < 2)) for n, _ in rows], LABELS_SCHEMA),
    )
    assert_same_rows(
        collect_ids_and_texts(model.drop_toxic(make_docs_df(spark, rows))), rows[2:]
    )


def test_query_is_accurate_on_held_out_labels(spark):
    data_dir = get_tables_dir("sf0.1")
    is_toxic = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = queries.query_toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in is_toxic]
    true_positives = sum(row.predicted and is_toxic[row.doc_id] for row in held_out)
    assert true_positives > 0.9 * sum(is_toxic[row.doc_id] for row in held_out)
    # Ignore false negatives on corrupted documents: they keep their toxic label even if no abusive words remain.
    is_intact = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    errors = [
        row
        for row in held_out
        if row.predicted != is_toxic[row.doc_id]
        and (row.predicted or is_intact[row.doc_id])
    ]
    assert true_positives > 30 * len(errors)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS])
def test_training_without_labels_leaves_model_unchanged(spark, rows):
    model = ToxicityModel().train(
        make_docs_df(spark, rows), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (set(model.entries), tuple(model.weights)) == (
        set(SEED_ENTRIES),
        ToxicityModel().weights,
    )
    assert model.score(make_docs_df(spark, rows)).count() == len(rows)
