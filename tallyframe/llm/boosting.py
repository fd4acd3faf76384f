"""Gradient-boosted trees for binary classification (Friedman, 2001; Chen and Guestrin, KDD 2016) on DataFrames.

Features are binned by quantile. Each tree level takes one aggregation that sums gradients by node, feature and
bin; only that histogram is collected to the driver. Trained trees compile to SQL CASE expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from tallyframe.functions.text import quote_name
from tallyframe.plans.scratch import materialize, scratch_scope

_L2_PENALTY = 1.0
_MIN_GAIN = 1.0

# Maps each feature to its bins in ascending order, as (upper edge, residual sum, Hessian sum).
_Histogram = Mapping[str, Sequence[tuple[float, float, float]]]


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def node_sql(self) -> str:
        return self._sql({node: str(node) for node in [1, *self.values]})

    def value_sql(self) -> str:
        return self._sql({node: f"{value!r}D" for node, value in self.values.items()})

    def _sql(self, leaf_exprs: Mapping[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        left_sql = self._sql(leaf_exprs, 2 * node)
        right_sql = self._sql(leaf_exprs, 2 * node + 1)
        return f"CASE WHEN {quote_name(feature)} <= {threshold!r}D THEN {left_sql} ELSE {right_sql} END"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as a bias plus one leaf value from each tree."""

    bias: float
    trees: Sequence[Tree] = ()

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
        n_bins: int = 32,
    ) -> BoostedTrees:
        """Fit a model to all labelled rows using logistic loss. Null features are treated as larger than any value.

        Training stops early when no split exceeds the minimum gain. With no examples, the model always predicts 0.5.
        """
        with scratch_scope():
            binned_df = _cells(
                examples.filter(col(quote_name(label)).isNotNull()),
                features,
                label,
                n_bins,
            )
            n_rows, n_positives = (
                total or 0
                for total in binned_df.agg(F.sum("_rows"), F.sum("_positives")).first()
            )
            model = cls(log((n_positives + 1) / (n_rows - n_positives + 1)))
            while len(model.trees) < n_trees and 0 < n_positives < n_rows:
                tree = _grow_tree(
                    binned_df.withColumn("_chance", model.probability()),
                    features,
                    depth,
                    learning_rate,
                )
                if not tree.splits:
                    break
                model = cls(model.bias, (*model.trees, tree))
        return model

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, computed from the feature columns."""
        log_odds = " + ".join(
            [f"{self.bias!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def _cells(
    examples: DataFrame, features: Sequence[str], label: str, n_bins: int
) -> DataFrame:
    """Round each feature up to a quantile bin edge, then count rows and positive labels per combination of bins."""
    feature_cols = {name: col(quote_name(name)).cast("double") for name in features}
    percentiles = [i / n_bins for i in range(1, n_bins)]
    quantiles = examples.agg(
        *(percentile_approx(column, percentiles) for column in feature_cols.values())
    ).first()
    binned_cols = []
    for name, edges in zip(features, quantiles):
        cases = "".join(
            f" WHEN {quote_name(name)} <= {edge!r}D THEN {edge!r}D"
            for edge in sorted({*(edges or [0.0])})
        )
        binned_cols.append(expr(f"CASE{cases} ELSE double('inf') END").alias(name))
    positive_count = count_if(col(quote_name(label)).cast("boolean")).alias(
        "_positives"
    )
    return materialize(
        examples.groupBy(*binned_cols).agg(count("*").alias("_rows"), positive_count)
    )


def _grow_tree(
    binned_df: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    for level in range(depth):
        n_splits_before = len(tree.splits)
        for node, histogram in _build_histograms(
            binned_df, features, tree, level
        ).items():
            gain, split, child_sums = max(
                _iter_candidate_splits(histogram), default=(0, None, ())
            )
            if gain > _MIN_GAIN:
                tree.splits[node] = split
                for child, (residual, hessian) in enumerate(child_sums, start=2 * node):
                    tree.values[child] = (
                        learning_rate * residual / (hessian + _L2_PENALTY)
                    )
        if len(tree.splits) == n_splits_before:
            break
    return tree


def _build_histograms(
    binned_df: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict[int, _Histogram]:
    gradients_df = binned_df.selectExpr(
        f"{tree.node_sql()} AS node",
        "_positives - _rows * _chance AS residual",
        "_rows * _chance * (1 - _chance) AS curvature",
        f"array({', '.join(map(quote_name, features))}) AS edges",
    )
    exploded_df = gradients_df.filter(col("node") >= 2**level).selectExpr(
        "*", "posexplode(edges) AS (feature, edge)"
    )
    bin_sums_df = exploded_df.groupBy("node", "feature", "edge").sum(
        "residual", "curvature"
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_index, edge, *sums in sorted(bin_sums_df.collect()):
        # Round away floating-point noise from the summation order across tasks, so that tied splits stay tied.
        histograms[node][features[feature_index]].append(
            (edge, *(round(total, 6) for total in sums))
        )
    return histograms


def _iter_candidate_splits(histogram: _Histogram) -> Iterator[tuple]:
    """Yield ``gain, (feature, threshold), (left sums, right sums)`` for each candidate split."""
    for feature, bins in histogram.items():
        parent = (sum(entry[1] for entry in bins), sum(entry[2] for entry in bins))
        left = (0.0, 0.0)
        for edge, residual, hessian in bins[:-1]:
            left = (left[0] + residual, left[1] + hessian)
            right = (parent[0] - left[0], parent[1] - left[1])
            yield _compute_leaf_score(*left) + _compute_leaf_score(
                *right
            ) - _compute_leaf_score(*parent), (feature, edge), (left, right)


def _compute_leaf_score(residual: float, hessian: float) -> float:
    return residual**2 / (hessian + _L2_PENALTY)
