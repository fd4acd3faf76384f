"""Tests that compare models with simple baselines on held-out records."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, stddev

from tallyframe.models.clusters import cluster_profiles
from tallyframe.models.forecast import backtest_forecast
from tallyframe.models.imputation import predict_missing
from tallyframe.models.outcomes import predict_held_out
from tallyframe.queries import predictions
from tests.support import (
    assert_same_rows,
    make_df,
    reference_records,
    get_tables_dir,
    collect_tuples,
)


def write_skewed_crimes(tmp_path, predicate: str) -> str:
    """Write the shared crimes table with one record duplicated to a third of all rows, and return its directory."""
    crimes = pd.read_parquet(f"{get_tables_dir('sf0.01')}/crimes.parquet")
    duplicates = crimes.loc[[crimes.query(predicate).index[0]] * (len(crimes) // 2)]
    pd.concat([crimes, duplicates]).to_parquet(tmp_path / "crimes.parquet", index=False)
    return str(tmp_path)


@pytest.fixture(params=["sf0.001", "sf0.1", "a third are copies"])
def data_dir(request, tmp_path):
    if request.param.startswith("sf"):
        return get_tables_dir(request.param)
    return write_skewed_crimes(tmp_path, "crime_year == '2015' and arrest == 'true'")


def log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_arrest_model_outperforms_offense_code_baseline(spark, data_dir):
    features = list(predictions.ARREST_FEATURES)
    records = reference_records(data_dir)
    labeled = records[records.arrest.str.lower().isin(["true", "false"])]
    labeled = labeled.assign(arrested=labeled.arrest.str.lower() == "true")
    training = labeled[labeled.crime_year != "2016"]
    held_out = labeled[labeled.crime_year == "2016"]
    result = predictions.arrest_probability_model(spark, data_dir).toArrow().to_pandas()

    exact = held_out.groupby(features).arrested.agg(["count", "sum"]).reset_index()
    assert_same_rows(
        result.drop(columns="probability").values.tolist(), exact.values.tolist()
    )
    assert result.probability.between(0, 1, inclusive="neither").all()
    by_code = training.groupby("iucr").arrested
    scored = held_out.merge(result, on=features)
    baseline = scored.iucr.map((by_code.sum() + 1) / (by_code.count() + 2)).fillna(0.5)
    assert log_loss(scored.arrested, scored.probability) < log_loss(
        scored.arrested, baseline
    )


@pytest.mark.parametrize(
    "training",
    [[], [("a", True)] * 5, [("a", True)] * 9 + [("b", False)] * 9 + [("b", None)]],
)
def test_held_out_labels_do_not_leak_into_training(spark, training):
    def predict_probabilities(held_out_outcome: bool) -> dict[str, float]:
        rows = [(*row, False) for row in training] + [
            (value, held_out_outcome, True) for value in ("a", "b", "new")
        ]
        records = make_df(spark, rows, "v string, outcome boolean, held_out boolean")
        predicted = predict_held_out(records, ["v"], col("outcome"), col("held_out"))
        return dict(collect_tuples(predicted.select("v", "probability")))

    probabilities = predict_probabilities(True)
    assert probabilities == pytest.approx(predict_probabilities(False))
    assert 0 < probabilities["b"] <= probabilities["new"] <= probabilities["a"] < 1


def test_dominant_group_uses_own_rate_without_biasing_similar_groups(spark):
    base_rows = [
        (a, b, i < 10, False)
        for a in "pqrstuvw"
        for b in "pqrstuvw"
        for i in range(100)
    ]
    rows = [
        *base_rows,
        *[("p", "p", True, False)] * 20_000,
        ("p", "p", True, True),
        ("p", "q", False, True),
    ]
    records = make_df(
        spark, rows, "a string, b string, outcome boolean, held_out boolean"
    )
    dominant, similar = sorted(
        predict_held_out(records, ["a", "b"], col("outcome"), col("held_out")).collect()
    )
    assert dominant.probability > 0.98 and similar.probability < 0.25


def test_model_fit_on_noise_shrinks_toward_baseline(spark):
    noise = [f"string(pmod(hash(id, {seed}), 300)) AS n{seed}" for seed in range(4)]
    records = spark.range(6000).selectExpr(
        "'all' AS code", *noise, "hash(id) > 0 AS outcome", "id >= 5000 AS held_out"
    )
    predicted = predict_held_out(
        records, records.columns[:5], col("outcome"), col("held_out")
    )
    assert predicted.agg(stddev("probability")).first()[0] < 0.04


def test_each_beat_is_assigned_to_nearest_centroid(spark, data_dir):
    records = reference_records(data_dir).query("beat != '' and primary_type != ''")
    counts = pd.crosstab(records.beat, records.primary_type)
    result = (
        predictions.beat_profile_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("beat")
        .sort_index()
    )
    assert result.cnt.to_dict() == counts.sum(axis=1).to_dict()
    assert result.cluster_no.drop_duplicates().tolist() == [1, 2, 3, 4, 5]

    def normalize(crosstab: pd.DataFrame) -> np.ndarray:
        return crosstab.div(crosstab.sum(axis=1), axis=0).to_numpy()

    distances = (
        (
            normalize(counts)[:, None]
            - normalize(counts.groupby(result.cluster_no).sum())
        )
        ** 2
    ).sum(axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster_no - 1]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-6).all()


@pytest.mark.parametrize(
    ("mixes", "numbers"),
    [(["ab", "aabb"], [1, 1]), (["b", "ab", "bb", "a"], [1, 2, 1, 3])],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, mixes, numbers):
    rows = [(f"u{i}", value) for i, mix in enumerate(mixes) for value in mix] + [
        ("", "a"),
        ("u0", None),
    ]
    result = sorted(
        collect_tuples(
            cluster_profiles(make_df(spark, rows, "u string, v string"), "u", "v", k=5)
        )
    )
    assert [row[2] for row in result] == numbers
    assert [row[3] for row in result] == pytest.approx([0] * len(mixes))


def test_clustering_supports_high_cardinality_profiles(spark):
    value_expr = "IF(id % 8 < 4, 'usual' || id % 2, string(id)) AS v"
    records = spark.range(240_000).selectExpr("'u' || id % 4 AS u", value_expr)
    result = sorted(collect_tuples(cluster_profiles(records, "u", "v", k=2)))
    assert result == [
        (f"u{i}", 60_000, 1 + i % 2, pytest.approx(1 / 240_000)) for i in range(4)
    ]


def test_forecast_is_comparable_to_trailing_mean_baseline(spark, data_dir):
    assert_forecast_comparable_to_baseline(spark, data_dir)


@pytest.mark.parametrize("month", ["11/../2015", "12/../2015", "11/../2016"])
def test_forecast_is_robust_to_missing_month(spark, tmp_path, month):
    crimes = pd.read_parquet(
        f"{get_tables_dir('sf0.1')}/crimes.parquet",
        columns=["id", "crime_date", "district"],
    )
    crimes[~crimes.crime_date.str.contains(month, na=False)].to_parquet(
        tmp_path / "crimes.parquet", index=False
    )
    assert_forecast_comparable_to_baseline(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("district", "day"),
    [("new", "06/10/2015"), ("001", "12/10/2015"), ("001", "11/20/2016")],
)
def test_forecast_is_robust_to_single_day_spike(spark, tmp_path, district, day):
    crimes = pd.read_parquet(
        f"{get_tables_dir('sf0.01')}/crimes.parquet",
        columns=["id", "crime_date", "district"],
    )
    spike = crimes[: len(crimes) // 2].assign(
        district=district, crime_date=f"{day} 01:00:00 PM"
    )
    pd.concat([crimes, spike]).to_parquet(tmp_path / "crimes.parquet", index=False)
    assert_forecast_comparable_to_baseline(spark, str(tmp_path))


def assert_forecast_comparable_to_baseline(spark, data_dir: str) -> None:
    records = reference_records(data_dir)
    day = pd.to_datetime(
        records.crime_date, format="%m/%d/%Y %I:%M:%S %p", errors="coerce"
    ).dt.normalize()
    records = records.assign(day=day.dt.date, age=(day.max() - day).dt.days)
    result = predictions.daily_count_forecast(spark, data_dir).toArrow().to_pandas()

    exact = records.groupby(["district", "day"]).size().to_dict()
    days = [day.max().date() - timedelta(age) for age in range(28)]
    grid = [
        (district, forecast_day)
        for district in set(records[records.age >= 28].district)
        for forecast_day in days
    ]
    assert_same_rows(
        result.drop(columns="forecast").values.tolist(),
        [(*key, exact.get(key, 0)) for key in grid],
    )
    baseline = result.district.map(
        records[records.age.between(28, 55)].groupby("district").size() / 28
    ).fillna(0)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    assert ((result.forecast - result.cnt) ** 2).sum() <= 1.05 * (
        (baseline - result.cnt) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    days = [date(2016, 1, 4) + timedelta(offset) for offset in range(140)]
    daily_counts = [120 if day.weekday() == 5 else 60 for day in days]
    history = [
        ("d", day) for day, count in zip(days[:-28], daily_counts) for _ in range(count)
    ]

    def run_backtest(held_out: list[tuple]) -> list[tuple]:
        records = make_df(
            spark, [*history, *held_out, ("d", None)], "v string, day date"
        )
        return sorted(
            collect_tuples(backtest_forecast(records, "v", col("day")).drop("cnt"))
        )

    forecasts = run_backtest([("d", days[-1])])
    assert forecasts == run_backtest(
        [(value, day) for day in days[-28:] for value in ("d", "new")] * 9
    )
    assert [row[2] for row in forecasts] == pytest.approx(daily_counts[-28:], rel=0.05)


def test_imputation_predicts_class_for_unseen_feature_value(spark):
    rows = (
        [("big", "x")] * 30
        + [("also big", "x")] * 30
        + [("small", "y"), ("", "unseen"), (None, "unseen")]
    )
    result = predict_missing(
        make_df(spark, rows, "place string, v string"), "place", ["v"]
    )
    assert_same_rows(
        result, [("unseen", 2, "also big", (30 / 32) / (30 / 32 + 30 / 32 + 1 / 3))]
    )
