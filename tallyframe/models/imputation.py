"""Impute missing values in a categorical column from other columns with naive Bayes."""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    product,
    struct,
    when,
)

from tallyframe.operators.counts import count_groups
from tallyframe.plans.joins import (
    lookup_join,
    get_shuffle_partitions,
    materialize_lookup,
)
from tallyframe.plans.scratch import materialize

# Scores within this relative tolerance of the best score count as ties.
_TIE = 1e-9
_NO_FEATURE = ""


def predict_missing(
    records: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Predict the most likely ``target`` for each feature combination among the records where it is empty.

    Returns the features, ``cnt``, ``predicted`` and its ``probability``. A class with ``n`` training records
    scores ``n`` times the product over features of ``(m + 1) / (n + v)``, where ``m`` of its records have the
    feature's value and ``v`` is the feature's cardinality. Ties go to the smallest class label.

    A class that shares no value with a combination keeps its *base* score, where every ``m`` is 0. So only
    classes that share a value are joined, along with those that have the highest base score.
    """
    keys = {f"key_{i}": name for i, name in enumerate(features)}
    counts = materialize(count_groups(records, label=target, **keys))
    labelled = counts.filter(col("label") != "")
    unlabelled = counts.filter(col("label") == "").drop("label")
    cardinalities = labelled.agg(*(count_distinct(key) for key in keys)).first()
    n = F.sum("cnt").cast("double")
    classes = materialize_lookup(
        labelled.groupBy("label").agg(
            (n / prod(n + v for v in cardinalities)).alias("base")
        )
    )
    total_base_score, max_base_score = classes.table.agg(
        F.sum("base"), F.max("base")
    ).first()

    feature_values = [
        struct(lit(key).alias("feature"), col(key).alias("val")) for key in keys
    ]
    wildcard = struct(lit(_NO_FEATURE).alias("feature"), lit("").alias("val"))
    by_value_and_label = labelled.select(
        inline(array(*feature_values)), "label", "cnt"
    ).groupBy("feature", "val", "label")
    has_max_base_score = col("base") >= lit(max_base_score) * (1 - _TIE)
    fallback_classes = classes.table.filter(has_max_base_score).select(
        inline(array(wildcard)), "label", lit(0)
    )
    feature_counts = materialize_lookup(
        by_value_and_label.agg(F.sum("cnt").alias("m")).union(fallback_classes)
    )

    # Nearly every combination shares a common value with nearly every class. Repartition the combinations first to
    # spread the join fan-out across tasks, whether the feature counts are broadcast or their hot keys are salted.
    exploded = unlabelled.repartition(get_shuffle_partitions(unlabelled), *keys).select(
        "*", inline(array(wildcard, *feature_values))
    )
    by_candidate = lookup_join(exploded, feature_counts, ["feature", "val"]).groupBy(
        *keys, "cnt", "label"
    )
    candidates = lookup_join(
        by_candidate.agg(product(col("m") + 1).alias("boost")), classes, ["label"]
    )
    score = col("base") * col("boost")
    scored = candidates.withColumn("best", F.max(score).over(Window.partitionBy(*keys)))
    best_class = F.min(
        when(score >= col("best") * (1 - _TIE), struct("label", score.alias("score")))
    )
    total_score = lit(total_base_score) + F.sum(score - col("base"))
    predictions = scored.groupBy(*keys, "cnt").agg(
        best_class["label"], best_class["score"] / total_score
    )
    return predictions.toDF(*features, "cnt", "predicted", "probability")
