"""Estimate the probability of a binary outcome from categorical features whose joint counts are sparse.

A ridge logistic regression learns one coefficient per feature value. Each combination of values may deviate
from the regression, as in a beta-binomial model: the more records it has, the more they influence its own
prediction, and the lower each record's weight in the regression. This keeps one huge group from dominating the fit.

The model is then shrunk towards a baseline, the outcome rate per value of one feature. The amount of shrinkage is
tuned on a quarter of the training records, using the same model fitted to the other three quarters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tallyframe.categories import validate_categories
from tallyframe.functions.literals import create_literal_df
from tallyframe.functions.text import as_key_text
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

# Feature hashing bounds the model size regardless of cardinality.
_NUM_HASHED_FEATURES = 1 << 16
# Precision of the Gaussian prior on each value's effect on the log-odds.
_PRIOR_PRECISION = 2.0
# The regression's prediction carries the same weight as this many of a combination's own records.
_REGRESSION_RECORDS = 200
_MIN_PROBABILITY = 1e-9
_VALIDATION_SPLIT_MODULUS = 4
_MODEL_WEIGHTS = [tenths / 10 for tenths in range(10, -1, -1)]


def predict_held_out(
    records: DataFrame,
    features: Sequence[str],
    outcome: Column,
    held_out: Column,
    baseline: str | None = None,
) -> DataFrame:
    """Train on the records that are not held out, and predict those that are.

    Records with a null outcome are ignored. Returns one row per held-out feature combination, with its ``cnt``,
    ``n_true`` and a ``probability`` strictly between 0 and 1. ``baseline`` names a feature and defaults to the first.
    """
    validate_categories(features, records.columns)
    validate_categories([baseline or features[0]], features)
    keys = [f"key_{i}" for i in range(len(features))]
    key_cols = [as_key_text(name).alias(key) for key, name in zip(keys, features)]
    groups = materialize(
        records.groupBy(*key_cols, held_out.eqNullSafe(True).alias("held_out"))
        .agg(F.count(outcome).alias("cnt"), count_if(outcome).alias("n_true"))
        .filter(col("cnt") > 0)
    )
    train_df = groups.filter(~col("held_out")).drop("held_out")
    baseline_key = keys[features.index(baseline or features[0])]
    probability = _blend_probabilities(_tune_model_weight(train_df, keys, baseline_key))
    predictions = _predict_model_and_baseline(
        train_df, groups.filter("held_out"), keys, baseline_key
    )
    return predictions.select(*keys, "cnt", "n_true", probability).toDF(
        *features, "cnt", "n_true", "probability"
    )


def _tune_model_weight(
    train_df: DataFrame, keys: list[str], baseline_key: str
) -> float:
    """Return the model weight that minimizes log loss on a validation split of the training records."""
    # Stratify the split by outcome, using a hash of the feature combination to round the counts.
    n_true, n_false = (
        floor(
            (count + pmod(xxhash64(*keys, lit(label)), _VALIDATION_SPLIT_MODULUS))
            / _VALIDATION_SPLIT_MODULUS
        )
        for label, count in enumerate([col("n_true"), col("cnt") - col("n_true")])
    )
    validation_df = train_df.withColumns({"cnt": n_true + n_false, "n_true": n_true})
    fit_df = train_df.withColumns(
        {"cnt": col("cnt") - n_true - n_false, "n_true": col("n_true") - n_true}
    )
    predictions = _predict_model_and_baseline(
        fit_df.filter("cnt > 0"), validation_df.filter("cnt > 0"), keys, baseline_key
    )

    grid_predictions = predictions.withColumn(
        "weight", explode(lit(_MODEL_WEIGHTS))
    ).withColumn("p", _blend_probabilities(col("weight")))
    # As in the regression, a group's effective weight is capped at a few hundred records.
    loss = expr(
        f"-sum((n_true * ln(p) + (cnt - n_true) * ln(1 - p)) / ({_REGRESSION_RECORDS} + cnt))"
    )
    losses = dict(grid_predictions.groupBy("weight").agg(F.round(loss, 9)).collect())
    return min(_MODEL_WEIGHTS, key=lambda weight: losses.get(weight, 0))


def _predict_model_and_baseline(
    train_df: DataFrame, test_df: DataFrame, keys: list[str], baseline_key: str
) -> DataFrame:
    """Fit on ``train_df`` and add the ``model`` and ``baseline`` probabilities to each group in ``test_df``."""
    hasher = FeatureHasher(
        inputCols=keys, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    baseline_rates = materialize_lookup(
        train_df.groupBy(baseline_key).agg(
            expr("(sum(n_true) + 1) / (sum(cnt) + 2) AS baseline")
        )
    )
    with_baseline = lookup_join(test_df, baseline_rates, [baseline_key], "left").fillna(
        {"baseline": 0.5}
    )
    scored = _fit_regression(train_df, hasher).transform(
        hasher.transform(with_baseline)
    )
    expected_true = vector_to_array(col("probability"))[1] * _REGRESSION_RECORDS
    probability = (expected_true + zeroifnull("own_true")) / (
        _REGRESSION_RECORDS + zeroifnull("own_cnt")
    )
    return scored.join(
        train_df.toDF(*keys, "own_cnt", "own_true"), keys, "left"
    ).withColumn("model", probability)


def _blend_probabilities(model_weight: Column | float) -> Column:
    probability = model_weight * col("model") + (1 - model_weight) * col("baseline")
    return greatest(
        least(probability, lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY)
    )


def _fit_regression(
    groups: DataFrame, hasher: FeatureHasher
) -> LogisticRegressionModel:
    cnt, n_true = col("cnt"), col("n_true")
    # Add one featureless record per class so the fit is defined even when the data has a single class or is empty.
    prior = create_literal_df(
        groups.sparkSession, [{"cnt": 2, "n_true": 1}], "cnt bigint, n_true bigint"
    )
    examples = materialize(
        hasher.transform(groups.unionByName(prior, allowMissingColumns=True))
        .select(
            "features", cnt, posexplode(array(cnt - n_true, n_true)).alias("label", "n")
        )
        .filter(col("n") > 0)
        .withColumn(
            "weight", col("n") * (_REGRESSION_RECORDS + 1) / (_REGRESSION_RECORDS + cnt)
        )
    )
    reg_param = _PRIOR_PRECISION / examples.agg(F.sum("weight")).first()[0]
    return LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-3
    ).fit(examples)
