"""Tests for the analytic operators, using small hand-checkable tables and column names that require quoting."""

from __future__ import annotations

import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, current_date, lit

from tallyframe import InvalidCategory, count_by
from tallyframe.functions.values import to_flag, to_whole_number
from tallyframe.operators import (
    crosstabs,
    itemsets,
    linking,
    profiles,
    quality,
    rankings,
    trends,
)
from tallyframe.operators.changes import get_latest_versions
from tests.support import assert_same_rows, make_df, collect_tuples

KIND, PLACE = "the.kind", "a place"


@pytest.fixture
def records(spark):
    rows = [("A", "X")] * 3 + [("A", "Y"), ("A", "Z"), ("B", "Y")]
    return make_df(spark, rows, f"`{KIND}` string, `{PLACE}` string")


def test_tied_top_groups_share_a_rank(records):
    top_df = rankings.top_groups(count_by(records, [KIND, PLACE]), k=3)
    assert_same_rows(
        top_df, [(1, "X", "A", 3, 1), (2, "Y", "A", 1, 2), (3, "Y", "B", 1, 2)]
    )


def test_remainder_row_is_added_only_for_groups_with_more_than_k_values(records):
    top_df = rankings.top_values_per_group(
        count_by(records, [KIND, PLACE]), KIND, PLACE, k=1
    )
    assert_same_rows(
        top_df,
        [("A", 1, "X", 1, 3, 0.6), ("A", 2, None, 2, 2, 0.4), ("B", 1, "Y", 1, 1, 1.0)],
    )


def test_cumulative_shares_end_at_one(records):
    shares_df = rankings.compute_cumulative_shares(count_by(records, KIND))
    assert_same_rows(
        shares_df, [(1, "A", 5, 5, 5 / 6, 5 / 6), (2, "B", 1, 6, 1 / 6, 1.0)]
    )


def test_dense_crosstab_includes_unobserved_cells(records):
    crosstab_df = crosstabs.build_dense_crosstab(records, KIND, PLACE).filter(
        col(f"`{KIND}`") == "B"
    )
    expected = [("X", 0, 1 / 2, 0.0), ("Y", 1, 1 / 3, 3.0), ("Z", 0, 1 / 6, 0.0)]
    assert_same_rows(crosstab_df.select(PLACE, "cnt", "expected", "lift"), expected)


def test_subtotals_for_single_category(records):
    assert_same_rows(
        crosstabs.count_subtotals(records, [KIND]),
        [(KIND, "A", 5), (KIND, "B", 1), ("", None, 6)],
    )


def test_rates_keep_null_groups_and_are_null_without_known_outcomes(spark):
    rows = [(None, 1, True), (None, 1, False), (None, 2, None), ("B", None, None)]
    df = make_df(spark, rows, f"`{KIND}` string, `{PLACE}` int, hit boolean")
    assert_same_rows(
        crosstabs.compute_outcome_rates(df, KIND, PLACE, col("hit")),
        [
            ("", "1", 2, 2, 1, 0.5, 0.5),
            ("", "2", 1, 0, 0, None, 0.5),
            ("B", "", 1, 0, 0, None, None),
        ],
    )


def test_pairwise_marginals_cannot_fit_xor(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS c", "id DIV 2 AS a", "(id + id DIV 2) % 2 AS b"
    )
    fitted_df = crosstabs.fit_three_way(df, ["c", "a", "b"], passes=1)
    assert_same_rows(fitted_df.select("cnt", "fitted"), [(0, 0.5)] * 4 + [(1, 0.5)] * 4)


def test_association_for_identical_independent_and_constant_columns(spark):
    df = spark.range(8).selectExpr(
        "id % 2 AS `a.b`", "id % 2 AS copy", "id DIV 4 AS free", "'k' AS same"
    )
    metrics_df = (
        profiles.compute_category_association(df, df.columns)
        .filter("category_a = 'a.b'")
        .drop("category_a")
    )
    assert_same_rows(
        metrics_df,
        [
            ("copy", 8.0, 1, 1.0, 1.0),
            ("free", 0.0, 1, 0.0, 0.0),
            ("same", 0.0, 0, None, 0.0),
        ],
    )


def test_drift_skips_a_period_after_a_gap(spark):
    rows = [(1, "A"), (1, "B"), (2, "A"), (2, None), (4, "A"), (None, "C")]
    drift_df = profiles.compute_category_drift(
        make_df(spark, rows, f"n int, `{KIND}` string"), [KIND], col("n")
    )
    assert collect_tuples(drift_df) == [(KIND, 2, 1, 1, 0.5)]


def test_finds_code_conflicts_in_non_string_columns(spark):
    rows = [(1, "A"), (1, "A"), (1, "B"), (2, "B"), (None, "C")]
    conflicts_df = quality.find_code_conflicts(
        make_df(spark, rows, f"n int, `{KIND}` string"), [("n", KIND), (KIND, "n")]
    )
    assert_same_rows(
        conflicts_df,
        [("n", KIND, "1", "B", "A", 1, 2, 3), (KIND, "n", "B", "2", "1", 1, 1, 2)],
    )


def test_spike_must_exceed_three_times_full_window_baseline(spark):
    days = [date(2016, 2, 27) + timedelta(offset) for offset in range(3)]
    daily_counts = {
        "exactly": [2, 2, 6],
        "above": [2, 2, 7],
        "few": [0, 0, 4],
        "early": [0, 9, 0],
    }
    rows = [
        (kind, day)
        for kind, counts in daily_counts.items()
        for day, n in zip(days, counts)
        for _ in range(n)
    ]
    spikes_df = trends.detect_daily_spikes(
        make_df(spark, rows, f"`{KIND}` string, d date"),
        KIND,
        col("d"),
        baseline_days=2,
    )
    assert collect_tuples(spikes_df.filter("is_spike")) == [
        ("above", days[2], 7, 2.0, True)
    ]


def test_monthly_trend_fills_missing_months_across_year_boundary(spark):
    df = make_df(
        spark,
        [("A", date(2015, 11, 30)), ("A", date(2016, 1, 1))],
        f"`{KIND}` string, d date",
    )
    assert_same_rows(
        trends.compute_monthly_trend(df, KIND, col("d")).select(
            "month_start", "cnt", "month_change", "year_to_date"
        ),
        [
            (date(2015, 11, 1), 1, None, 1),
            (date(2015, 12, 1), 0, -1, 1),
            (date(2016, 1, 1), 1, 1, 1),
        ],
    )


def test_support_and_confidence_thresholds_are_inclusive(records):
    kind_item, place_item = f"{KIND}=A", f"{PLACE}=X"
    assert_same_rows(
        itemsets.find_frequent_itemsets(records, [KIND], Fraction(1, 2)),
        [([kind_item], 1, 5, 5 / 6)],
    )
    itemsets_df = itemsets.find_frequent_itemsets(
        records, [KIND, PLACE], Fraction(1, 2)
    )
    rules_df = itemsets.generate_association_rules(itemsets_df, Fraction(3, 5))
    assert_same_rows(
        rules_df,
        [
            ([kind_item], place_item, 3, 0.6, 1.2),
            ([place_item], kind_item, 3, 1.0, 1.2),
        ],
    )


def test_empty_case_number_does_not_link_records(spark):
    rows = [
        ("9", "c1"),
        ("10", "c1"),
        ("10", "c2"),
        ("11", "c2"),
        ("12", ""),
        ("13", None),
        ("", "c1"),
    ]
    incidents_df = linking.link_incidents(
        make_df(spark, rows, f"`{KIND}` string, `{PLACE}` string"), KIND, PLACE
    )
    assert_same_rows(
        incidents_df,
        [
            ("9", "10", 3, 4),
            ("10", "10", 3, 4),
            ("11", "10", 3, 4),
            ("12", "12", 1, 1),
            ("13", "13", 1, 1),
        ],
    )


def test_regions_merge_diagonal_cells_but_not_non_adjacent_cells(spark):
    df = make_df(spark, [(5, 15), (15, 5), (35, 5), (0, 5), (None, 5)], "x int, y int")
    regions_df = linking.find_hot_spot_regions(
        df, col("x"), col("y"), cell_size=10, factor=1
    )
    assert_same_rows(
        regions_df,
        [(0, 1, 1, 0, 1, 2, 2), (1, 0, 1, 0, 1, 2, 2), (3, 0, 1, 3, 0, 1, 1)],
    )


def test_latest_version_ranks_null_timestamps_last_and_breaks_ties_by_max_row(spark):
    rows = [(1, None, "Z"), (1, 5, "A"), (1, 5, "B"), (1, 5, "B"), (None, 9, "C")]
    latest_df = get_latest_versions(
        make_df(spark, rows, f"`{KIND}` int, t int, v string"), col("t"), id_column=KIND
    )
    assert collect_tuples(latest_df) == [(1, 5, "B", 4, 3)]


@pytest.mark.parametrize(
    "analyse",
    [
        lambda df: crosstabs.build_dense_crosstab(df, KIND, "nope"),
        lambda df: crosstabs.compute_outcome_rates(df, KIND, "nope", lit(True)),
        lambda df: profiles.compute_category_drift(df, ["nope"], lit(1)),
        lambda df: quality.find_code_conflicts(df, [(KIND, "nope")]),
        lambda df: trends.compute_monthly_trend(df, "nope", current_date()),
    ],
)
def test_unknown_category_is_rejected(records, analyse):
    with pytest.raises(InvalidCategory):
        analyse(records)


def test_category_profile_statistics(spark):
    df = make_df(
        spark,
        [("bb", "x"), ("bb", "x"), ("é", "x"), (None, "x")],
        "varied string, constant string",
    )
    assert_same_rows(
        profiles.profile_categories(df),
        [
            ("varied", 4, 1, 3, 2, "bb", 2, 2, 1.5),
            ("constant", 4, 0, 1, 0, "x", 4, 1, 0.0),
        ],
    )


def test_weekday_hour_counts_use_monday_to_sunday_weeks(spark):
    timestamps = [
        "2016-01-04 00:00:00",
        "2016-01-11 00:59:59",
        "2016-01-10 23:59:59",
        "2016-03-13 02:30:00",
        None,
    ]
    df = make_df(
        spark,
        [("A", timestamp) for timestamp in timestamps],
        "kind string, time string",
    )
    counts_df = trends.count_by_weekday_hour(
        df, "kind", col("time").cast("timestamp_ntz")
    )
    assert_same_rows(
        counts_df, [("A", 1, 0, 2, 0.5), ("A", 7, 23, 1, 0.25), ("A", 7, 2, 1, 0.25)]
    )


def test_bad_columns_lists_only_non_empty_values_that_fail_conversion(spark):
    df = make_df(
        spark,
        [("7", "TRUE"), ("", ""), ("12.0", "Y"), ("8", "N")],
        "ward string, arrest string",
    )
    typed_df = quality.convert_types(df, {"arrest": to_flag, "ward": to_whole_number})
    assert_same_rows(
        typed_df,
        [
            (7, True, []),
            (None, None, []),
            (None, None, ["ward", "arrest"]),
            (8, None, ["arrest"]),
        ],
    )


def find_component_min_nodes(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def test_links_incidents_transitively_across_long_case_chains(spark):
    ids, cases = (
        list(map(str, random.Random(seed).sample(range(2000), 2000))) for seed in (1, 2)
    )
    edge_indices = [i for i in range(1999) if i != 1200]
    rows = [*zip(ids, cases), *((ids[i], cases[i + 1]) for i in edge_indices)]
    incidents_df = linking.link_incidents(
        make_df(spark, rows, "id string, c string"), "id", "c"
    )
    expected = find_component_min_nodes([(ids[i], ids[i + 1]) for i in edge_indices])
    assert_same_rows(incidents_df.select("id", "incident_id"), expected.items())


def test_regions_merge_long_chains_of_adjacent_cells(spark):
    cells = [
        (x, y)
        for x in range(1, 41)
        for y in range(1, 41)
        if y % 2 or (y != 30 and x == (1 if y % 4 else 40))
    ]
    adjacent_pairs = [
        (a, b)
        for a in cells
        for b in cells
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    ]
    regions_df = linking.find_hot_spot_regions(
        make_df(spark, cells, "x int, y int"), col("x"), col("y"), 1, factor=1
    )
    expected = [
        (*cell, *min_cell)
        for cell, min_cell in find_component_min_nodes(adjacent_pairs).items()
    ]
    assert_same_rows(
        regions_df.select("cell_x", "cell_y", "region_x", "region_y"), expected
    )
