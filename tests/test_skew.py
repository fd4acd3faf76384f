"""Tests for skewed join keys with broadcast joins disabled: no single task may process most of the joined rows."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyframe.models import imputation
from tallyframe.operators import crosstabs, repair
from tallyframe.plans.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tests.support import settings

SHUFFLE_JOIN_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class JoinLoadMeasured(Exception):
    """Raised to report the join's row count per partition and exit the operator early."""


@pytest.fixture
def largest_share(spark, monkeypatch):
    def measure_skew(module, skewed_keys: list[str], run_operator) -> float:
        def instrumented_join(rows, lookup, keys, how="inner"):
            joined_df = lookup_join(rows, lookup, keys, how)
            if keys == skewed_keys:
                partition_counts_df = (
                    joined_df.select(spark_partition_id().alias("task"))
                    .groupBy("task")
                    .count()
                )
                raise JoinLoadMeasured(
                    *(row_count for _, row_count in partition_counts_df.collect())
                )
            return joined_df

        monkeypatch.setattr(module, "lookup_join", instrumented_join)
        with settings(spark, SHUFFLE_JOIN_CONF), pytest.raises(
            JoinLoadMeasured
        ) as exc_info:
            run_operator()
        return max(exc_info.value.args) / sum(exc_info.value.args)

    return measure_skew


def test_repair_lines_handles_skewed_shape_key(spark, largest_share):
    line_expr = "(100000 + id) || IF(id % 2 = 0, ',a', ',a,b') AS line"
    lines_df = spark.range(8000).selectExpr(
        "'f' AS file_name", "id AS line_no", line_expr
    )
    assert (
        largest_share(
            repair, ["shape"], lambda: repair.repair_lines(lines_df, ["ID", "Kind"])
        )
        < 0.45
    )


def test_predict_missing_handles_skewed_feature_value(spark, largest_share):
    records_df = spark.range(4000).selectExpr(
        "IF(id < 50, string(id), '') AS place", "'false' AS flag", "string(id) AS v"
    )
    predict = partial(imputation.predict_missing, records_df, "place", ["flag", "v"])
    assert largest_share(imputation, ["feature", "val"], predict) < 0.45


def test_fit_three_way_handles_skewed_district(spark, largest_share):
    records_df = spark.range(4000).selectExpr(
        "'d' AS district", "string(id) AS place", "string(id % 20) AS kind"
    )
    assert (
        largest_share(
            crosstabs,
            ["a"],
            lambda: crosstabs.fit_three_way(records_df, records_df.columns),
        )
        < 0.45
    )
