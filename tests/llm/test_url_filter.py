"""Tests for URL filter rules, lexical features and boosted trees. All URLs are synthetic."""

from __future__ import annotations

import random
from math import exp

import pytest

from tallyframe.llm import queries
from tallyframe.llm.boosting import BoostedTrees
from tallyframe.llm.url_filter import (
    UrlModel,
    label_urls,
    with_lexical_features,
    with_url_parts,
)
from tallyframe.plans.scratch import materialize
from tests.support import assert_matches_sql, assert_same_rows, make_df, get_tables_dir

PAGES_SCHEMA = "page_id bigint, url string"
LABELED_URLS_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?y=/z#w",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://counterexample.org/es/",
            "counterexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        ("x://com/de/://a.org/", "com", "/de/://a.org/", "com/de/", "block"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.org:80/\n", "É.org:80", "/\n", None, "allow"),
        (
            "://a.com/fr/" + "x" * 100_000,
            "a.com",
            "/fr/" + "x" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = make_df(spark, [(None, url) for url, *_ in cases], PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS URL", "3 AS rule")
    verdicts_df = UrlModel.train(make_df(spark, [], LABELED_URLS_SCHEMA)).judge(
        pages_df, queries.URL_RULES
    )
    assert_same_rows(verdicts_df, [(None, *expected, 0.5) for _, *expected in cases])


def test_lexical_features(spark):
    row = with_lexical_features(
        with_url_parts(make_df(spark, [("ab://a-.b/12/c?x=1&y#&z",)], "url string"))
    ).first()
    assert (
        row.url_length,
        row.host_length,
        row.path_length,
        row.host_depth,
        row.path_depth,
    ) == (23, 4, 5, 2, 2)
    assert (
        row.digit_ratio,
        row.host_hyphens,
        row.host_entropy,
        row.parameters,
    ) == pytest.approx((3 / 23, 1, 2, 2))


def test_blocklist_matches_only_whole_words_in_host(spark):
    expected = [
        ("a://big-bets.net/", True),
        ("a://alphabets.net/bets", False),
        ("a://x.com/de/", True),
        ("", False),
    ]
    pages_df = make_df(spark, [(url,) for url, _ in expected], "url string")
    assert_same_rows(label_urls(pages_df, queries.URL_RULES, ["bets"]), expected)


def test_single_decision_stump_applies_newton_step(spark):
    train_df = make_df(
        spark,
        [(1.0, False)] * 8 + [(None, True)] * 8 + [(1.0, None)],
        "x double, y boolean",
    )
    model = BoostedTrees.train(
        train_df, ["x"], "y", n_trees=1, depth=1, learning_rate=1
    )
    probabilities_df = train_df.select("x", model.probability()).distinct()
    assert_same_rows(
        probabilities_df, [(1.0, 1 / (1 + exp(4 / 3))), (None, 1 / (1 + exp(-4 / 3)))]
    )


def test_trees_learn_feature_interactions_and_generalize_to_unseen_hosts(spark, capsys):
    rng, rows = random.Random(0), []
    for _ in range(3000):
        suffix = rng.choice(["test", "invalid", "example"])
        depth = rng.randrange(6)
        num_params = rng.randrange(5)
        host = "".join(rng.choices("abcdefgh", k=rng.randint(6, 14)))
        query = "&".join(["k=v"] * num_params)
        blocked = depth > 3 if suffix == "test" else num_params > 2
        rows.append((f"http://{host}.{suffix}{'/p' * depth}?{query}", blocked))
    model = UrlModel.train(make_df(spark, rows[:2500], LABELED_URLS_SCHEMA), n_trees=6)
    verdicts_df = model.judge(
        make_df(
            spark,
            [(page_id, url) for page_id, (url, _) in enumerate(rows)][2500:],
            PAGES_SCHEMA,
        )
    )
    assert (
        sum(
            (row.verdict == "block") == rows[row.page_id][1]
            for row in verdicts_df.collect()
        )
        >= 490
    )
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert model.judge(make_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_applies_rules_and_blocks_unmatched_blocklisted_hosts(spark):
    data_dir = get_tables_dir("sf0.1")
    verdicts_df = materialize(queries.query_url_verdicts(spark, data_dir))
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_matches_df, data_dir, queries.RULED_URLS_SQL)
    unmatched_rows = verdicts_df.filter("rule IS NULL").collect()
    labels = [
        any(word in row.host for word in queries.BLOCKED_HOST_WORDS)
        for row in unmatched_rows
    ]
    assert sum(
        (row.verdict == "block") != label for row, label in zip(unmatched_rows, labels)
    ) < 0.1 * sum(labels)
