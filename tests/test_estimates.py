"""Tests that compare sketch and sampling estimates with exact counts computed in pandas."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from tallyframe.operators.sketches import CountMinSketch, find_frequent_groups
from tallyframe.queries import estimates
from tests.support import (
    PADDING_CHARS,
    reference_records,
    settings,
    get_tables_dir,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["sf0.1", "odd rows"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd rows" else get_tables_dir(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    return reference_records(data_dir)


def exact_counts(records: pd.DataFrame, *columns: str) -> Counter:
    return Counter(zip(*(records[column] for column in columns)))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_result_sizes_are_within_tolerance(spark, data_dir, records):
    sizes = dict(collect_tuples(estimates.approx_result_sizes(spark, data_dir)))
    assert len(sizes) == 43
    assert all(
        is_close(size, len(exact_counts(records, *names.split())))
        for names, size in sizes.items()
    )


def test_approx_frequent_groups_are_within_error_bounds(spark, data_dir, records):
    exact = exact_counts(records, "block", "primary_type")
    max_error = len(records) / 2000
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(estimates.approx_frequent_groups(spark, data_dir))
    }
    assert {pair for pair, n in exact.items() if n >= 2 * max_error} <= estimated.keys()
    assert all(
        exact[pair] >= max_error and 0 <= n - exact[pair] <= max_error
        for pair, n in estimated.items()
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("is_frequent", ["id < 200", "id >= 199800", "id % 1000 = 0"])
def test_finds_group_at_threshold_regardless_of_row_distribution(
    spark, is_frequent, adaptive
):
    records = spark.range(200_000, numPartitions=3).selectExpr(
        f"IF({is_frequent}, '1:é', CAST(id AS STRING)) AS v"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        [(value, estimate)] = collect_tuples(find_frequent_groups(records, "v"))
    assert value == "1:é" and 200 <= estimate <= 300


def test_approx_count_lookup_is_within_error_bounds(spark, data_dir, records):
    exact = exact_counts(records, "block", "iucr")
    feed = pd.read_parquet(
        f"{data_dir}/crime_updates.parquet", columns=["block", "iucr"]
    )
    lookup_keys = exact_counts(
        feed.map(lambda value: (value or "").strip(PADDING_CHARS)), "block", "iucr"
    )
    actual = collect_tuples(estimates.approx_count_lookup(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(filter(all, lookup_keys))
    assert all(exact[row[:2]] <= row[2] <= len(records) for row in actual)
    assert sum(
        row[2] - exact[row[:2]] <= len(records) / 10_000 for row in actual
    ) >= int(0.99 * len(actual))


def test_saturated_count_min_sketch_has_bounded_size_and_never_underestimates(spark):
    sketch = CountMinSketch(depth=2, width=16)
    records = spark.range(3000).selectExpr("id % 1000 AS v")
    summary = sketch.summarize(records, "v")
    assert summary.count() == 32
    assert all(
        3 <= estimate <= 3000
        for _, estimate in collect_tuples(sketch.look_up(summary, records, "v"))
    )


def test_approx_distinct_cases_are_within_tolerance(spark, data_dir, records):
    cases_by_group: dict[tuple, set] = {}
    with_case_number = records[records.case_number != ""]
    for year, district, case in exact_counts(
        with_case_number, "crime_year", "district", "case_number"
    ):
        for key in [(year, district), (year, None), (None, district), (None, None)]:
            cases_by_group.setdefault(key, set()).add(case)
    actual = collect_tuples(estimates.approx_distinct_cases(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(cases_by_group.keys())
    assert all(is_close(row[2], len(cases_by_group[row[:2]])) for row in actual)


def test_sample_approximates_counts_and_is_deterministic_per_seed(
    spark, data_dir, records
):
    exact = exact_counts(records, "location_description", "primary_type")
    sample = sorted(collect_tuples(estimates.sampled_pair_counts(spark, data_dir)))
    estimated = Counter({row[:2]: row[3] for row in sample})
    assert all(
        1 <= row[2] <= exact[row[:2]] and row[3] == 10 * row[2] for row in sample
    )
    for estimate, n in [
        (estimated.total(), len(records)),
        *((estimated[pair], n) for pair, n in exact.items()),
    ]:
        assert abs(estimate - n) <= 30 + 18 * math.sqrt(n)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500000"}):
        assert (
            sorted(collect_tuples(estimates.sampled_pair_counts(spark, data_dir)))
            == sample
        )
    assert (
        sorted(collect_tuples(estimates.sampled_pair_counts(spark, data_dir, seed=1)))
        != sample
    )
