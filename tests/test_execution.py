"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tallyframe.operators.quality import convert_types
from tallyframe.queries import all_queries
from tallyframe.sources.crime_tables import CONVERSIONS, read_crime_records
from tests.support import settings, get_tables_dir

QUERIES = all_queries()
# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def executed_plan(spark, capsys):
    def get_executed_plan(name: str) -> str:
        result = QUERIES[name](spark, get_tables_dir("sf0.001"))
        result.collect()
        result.explain()
        initial_plan_pattern = r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*"
        return re.sub(
            initial_plan_pattern,
            "",
            re.sub(r"\x00[\x01-\x20]+", "", capsys.readouterr().out),
        )

    return get_executed_plan


def test_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    executed_plan,
):
    plan = executed_plan("count_by_pair")
    assert "ReadSchema: struct<id:string,block:string,iucr:string>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


@pytest.mark.parametrize(
    "name",
    [
        "labeled_counts",
        "category_profile",
        "count_subtotals",
        "top_values_per_group",
        "monthly_count_trend",
        "daily_count_spikes",
        "approx_result_sizes",
        "csv_decoded_scan",
    ],
)
def test_query_scans_table_once_without_python_udfs(executed_plan, name):
    plan = executed_plan(name)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|from_json|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize("name", ["list_categories", "header_drift_audit"])
def test_header_lookup_uses_predicate_pushdown_without_sort_or_shuffle(
    executed_plan, name
):
    plan = executed_plan(name)
    assert "LessThanOrEqual(line_no,1)" in plan and not re.search("Sort|Exchange", plan)


def test_latest_record_versions_shuffles_full_rows_once(executed_plan):
    plan = executed_plan("latest_record_versions")
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert (
        len(shuffle_inputs) == 3
        and sum("partial_max" in node for node in shuffle_inputs) == 1
    )
    assert all(
        len(re.findall("#", re.search(r"keys?=\[(.*?)\]", node)[1])) <= 2
        for node in shuffle_inputs
    ), plan
    assert not re.search("Python|from_json|NestedLoop|Cartesian", plan)


def test_only_lines_inside_quotes_are_shuffled(executed_plan):
    _, shuffle_input = executed_plan("csv_multiline_records").split(
        "Exchange hashpartitioning"
    )
    assert "Filter isnotnull(filter(spans" in shuffle_input


def test_top_n_queries_apply_limit_before_shuffle(executed_plan):
    assert "TakeOrderedAndProject" in executed_plan("top_groups")
    assert re.search("WindowGroupLimit.*Partial", executed_plan("top_values_per_group"))


@pytest.mark.parametrize(
    "name", ["sort_counts", "report_lines", "csv_multiline_records"]
)
def test_query_avoids_single_partition_shuffle(executed_plan, name):
    assert "SinglePartition" not in executed_plan(name)


def test_codegen_for_wide_rows_stays_below_huge_method_limit(spark, capsys):
    data_dir = get_tables_dir("sf0.001")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for name in (
            "csv_scan",
            "csv_decoded_scan",
            "trim_fields",
            "project_categories",
            "category_profile",
        ):
            QUERIES[name](spark, data_dir).explain("codegen")
        convert_types(read_crime_records(spark, data_dir), CONVERSIONS).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < HUGE_METHOD_LIMIT
    )
