"""Score texts for toxicity from fuzzy lexicon matches (:mod:`.lexicon`) and their context (:mod:`.abuse`)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    explode,
    expr,
    lit,
    xxhash64,
    zip_with,
)

from tallyframe.llm.abuse import HIT_SCHEMA, AbuseMatcher, evidence
from tallyframe.llm.batches import map_texts
from tallyframe.llm.corpus import filter_by_text, select_and_cast, select_texts
from tallyframe.llm.toxic_terms import learn_lexicon_entries
from tallyframe.plans.scratch import materialize, scratch_scope

# Common English insults and obscenities. Training adds entries learned from labelled texts, in any language.
SEED_ENTRIES = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin",
        "dickhead*",
        "dumbass*",
        "fuck*",
        "idiot",
    ),
    *("imbecile", "jackass", "moron", "motherfuck*", "scumbag*", "shithead*", "stupid"),
)
# The intercept (log-odds with no matches), then one coefficient per evidence feature. A single direct use of a term
# flags a text, even if it is misspelled; terms that are only mentioned do not.
PRIOR_WEIGHTS = (-4.0, 8.5, 0.0, 3.0, 0.5, 0.0)
THRESHOLD = 0.5

_PRIOR_PRECISION = 0.1
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of its false-positive matches, and logistic regression weights."""

    entries: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_ENTRIES, 1.0)
    )
    harmless: Sequence[str] = ()
    weights: Sequence[float] = PRIOR_WEIGHTS

    def train(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Return a copy of this model trained further on ``docs`` and ``labels`` (``doc_id``, ``toxic`` as 1 or 0).

        At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Null ids and labels are
        ignored, an id with conflicting labels counts as toxic, and duplicate ids resolve to the greatest text.
        With no examples the model is unchanged.
        """
        with scratch_scope():
            examples = _examples(docs, labels, max_examples)
            model = replace(
                self, entries={**learn_lexicon_entries(examples), **self.entries}
            )
            model = replace(
                model,
                harmless=sorted(
                    {*self.harmless, *model._mostly_clean_matches(examples)}
                ),
            )
            return replace(model, weights=model._fit_weights(examples))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, hits`` for every row, including duplicates and null ids.

        The score ranges from 0 to 1 and depends only on the text. Null or empty texts score like texts with no hits.
        """
        analyzed = select_texts(docs).select(
            "doc_id", self._judge(col("text")).alias("judged")
        )
        return analyzed.select(
            "doc_id",
            self._probability(col("judged.evidence")).alias("score"),
            "judged.hits",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return filter_by_text(
            docs,
            lambda text: self._probability(self._judge(text)["evidence"]) < threshold,
        )

    def _find(
        self,
        text: Column,
        result_type: str,
        extract: Callable[[AbuseMatcher, str], object],
    ) -> Column:
        entries = sorted(self.entries)
        harmless = self.harmless

        def create_mapper() -> Callable[[bytes], object]:
            matcher = AbuseMatcher(entries, harmless)
            return lambda encoded: extract(matcher, encoded.decode(errors="replace"))

        return map_texts(create_mapper, text, result_type)

    def _judge(self, text: Column) -> Column:
        entries = self.entries

        def analyze_text(matcher: AbuseMatcher, decoded: str) -> dict:
            hits = matcher.hits(decoded)
            return {"hits": hits, "evidence": evidence(hits, entries, len(decoded))}

        return self._find(
            text,
            f"struct<hits: array<{HIT_SCHEMA}>, evidence: array<double>>",
            analyze_text,
        )

    def _probability(self, features: Column) -> Column:
        bias, *weights = map(lit, map(float, self.weights))
        terms = zip_with(
            features, array(*weights), lambda value, weight: value * weight
        )
        return 1 / (1 + exp(-aggregate(terms, bias, lambda acc, term: acc + term)))

    def _mostly_clean_matches(self, examples: DataFrame) -> list[str]:
        def extract_used_words(matcher: AbuseMatcher, text: str) -> list[str]:
            return list(
                {
                    text[hit["start"] : hit["stop"]].lower()
                    for hit in matcher.hits(text)
                    if not hit["mentioned"]
                }
            )

        matches = self._find(col("text"), "array<string>", extract_used_words)
        by_word = examples.select("toxic", explode(matches).alias("word")).groupBy(
            "word"
        )
        return [
            row.word
            for row in by_word.agg(expr("avg(int(toxic)) AS share"))
            .filter("share < 0.5")
            .collect()
        ]

    def _fit_weights(self, examples: DataFrame) -> list[float]:
        """Fit a logistic regression with a Gaussian prior centred on the current weights."""
        groups = (
            examples.groupBy(
                self._judge(col("text"))["evidence"].alias("found"), "toxic"
            )
            .count()
            .collect()
        )
        prior = np.array(self.weights)
        features = np.array([[1.0, *group.found] for group in sorted(groups)]).reshape(
            -1, len(prior)
        )
        labels, counts = (
            np.array([group[name] for group in sorted(groups)], float)
            for name in ("toxic", "count")
        )
        weights = prior.copy()
        for _ in range(_NEWTON_STEPS):
            probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            hessian = (
                features.T * (counts * probs * (1 - probs))
            ) @ features + _PRIOR_PRECISION * np.eye(len(prior))
            gradient = features.T @ (counts * (labels - probs)) + _PRIOR_PRECISION * (
                prior - weights
            )
            step = np.linalg.solve(hessian, gradient)
            weights += step / max(1, 2 * np.abs(step).max())
        return weights.tolist()


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    deduplicated_labels = (
        select_and_cast(labels, doc_id="bigint", toxic="boolean")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        limit
    )
    labelled_docs = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return materialize(
        labelled_docs.groupBy(col("doc_id").alias("row"), "toxic").agg(
            F.max("text").alias("text")
        )
    )
