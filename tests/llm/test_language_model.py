"""Tests for the log-bilinear model: numerical correctness, exact counts and held-out performance."""

from __future__ import annotations

from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import queries
from tallyframe.llm.language_model import LanguageModel
from tallyframe.llm.log_bilinear import LogBilinear
from tallyframe.plans.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df
from tests.support import assert_matches_sql, get_tables_dir


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(
        np.arange(1.0, 7.0), context_size=2, dimensions=3, seed=0
    )
    return untrained.with_vector(
        np.random.default_rng(1).normal(0, 0.5, len(untrained.as_vector()))
    )


def reference_logits(network: LogBilinear, history) -> np.ndarray:
    predicted = (
        np.concatenate(network.inputs[list(history)]).astype(float) @ network.contexts
    )
    return network.outputs @ predicted + network.biases


def test_probabilities_sum_to_one_for_any_history(network):
    for history in [(0, 0), (5, 2)]:
        assert np.exp(
            network.log_probabilities(np.tile(history, (6, 1)), np.arange(6))
        ).sum() == pytest.approx(1)


def test_contrastive_gradients_match_finite_differences(network):
    histories = np.array([[0, 1], [2, 2], [5, 1], [3, 0]])
    symbols = np.array([1, 4, 4, 0])
    noise = np.array([[1, 2, 2], [5, 0, 3]])

    def objective(vector: np.ndarray) -> float:
        total = 0.0
        for i, (history, symbol) in enumerate(zip(histories, symbols)):
            odds = np.exp(reference_logits(network.with_vector(vector), history)) / 3
            total += (
                log(odds[symbol] / (1 + odds[symbol]))
                - np.log1p(odds[noise[i // 2]]).sum()
            )
        return total

    params = network.as_vector()
    numerical_gradients = [
        (objective(params + step) - objective(params - step)) / 0.002
        for step in 0.001 * np.eye(len(params))
    ]
    gradients = network.contrast_gradients(histories, symbols, noise)
    assert np.concatenate(
        [grad.ravel() for grad in gradients.values()]
    ) == pytest.approx(numerical_gradients, abs=2e-3)


def test_edge_case_scores_match_per_token_reference(spark, either_join):
    training_rows = EDGE_CASE_DOCS[:10]
    model = LanguageModel.train(make_docs_df(spark, training_rows), n_classes=12)
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*(text or "").encode().lower().split(), b""]
    )
    assert (
        model.classes.masses.sum()
        == counts.total() + len(counts) + len(model.classes.endings) + 1
    )

    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        tokens, history, score = (
            [*(text or "").encode().lower().split(), b""],
            (0, 0),
            0.0,
        )
        for token, symbol in zip(tokens, model.classes.of(pa.array(tokens))):
            weights = (
                np.exp(reference_logits(model.network, history))
                * model.network.frequencies
            )
            score += log10(
                weights[symbol]
                / weights.sum()
                * (counts[token] + 1)
                / model.classes.masses[symbol]
            )
            history = (symbol, history[0])
        base_score = sum(log10(counts[token] + 1) for token in tokens) - len(
            tokens
        ) * log10(counts.total() + len(counts) + 1)
        expected.append(
            (
                str(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                base_score,
                score,
            )
        )
    actual = sorted(
        (str(row[0]), *row[1:])
        for row in model.score(make_docs_df(spark, EDGE_CASE_DOCS), 20).collect()
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3]), pytest.approx(row[4], rel=1e-5))
        for row in sorted(expected)
    ]


def test_learns_word_order(spark):
    model = LanguageModel.train(
        make_docs_df(spark, [(i, "red green blue " * 40) for i in range(200)])
    )
    scores = model.score(
        make_docs_df(spark, [(1, "red green blue " * 9), (2, "blue green red " * 9)])
    )
    forward, backward = sorted(scores.collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 2 and backward.score < backward.base_score
    )


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_docs(spark):
    data_dir = get_tables_dir("sf0.01")
    scores = materialize(queries.query_language_model_scores(spark, data_dir))
    assert_matches_sql(scores.drop("score"), data_dir, queries.UNIGRAM_SCORES_SQL)
    gain = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.2


def test_empty_tables(spark):
    model = LanguageModel.train(make_docs_df(spark, []))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert model.score(make_docs_df(spark, [(1, "a b")])).first() == pytest.approx(
        (1, 3, 0, 0.0, 3 * log10(0.5))
    )
