"""Tests for correlations, approximate column profiles and exact medians."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from marketframe.plans import profiling
from marketframe.sources.frames import ingest_frame
from marketframe.stats.correlation import correlation_matrix
from marketframe.stats.quantiles import attach_daily_median
from marketframe.stats.summaries import describe
from tests.support import assert_same_rows, make_series_df


def pairwise_correlations(pdf):
    columns = {name: pdf[name].to_numpy(float) for name in sorted(pdf)}
    rows = []
    for (name_a, a), (name_b, b) in combinations(columns.items(), 2):
        valid_mask = ~np.isnan(a + b)
        a, b = a[valid_mask], b[valid_mask]
        is_defined = len(a) > 1 and np.ptp(a) > 0 and np.ptp(b) > 0
        rows.append(
            (name_a, name_b, len(a), np.corrcoef(a, b)[0, 1] if is_defined else None)
        )
    return rows


def assert_near_rank(estimate, values, probability, tolerance):
    assert (values < estimate).sum() <= (probability + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - tolerance) * len(values) - 1


def test_correlation_matrix_handles_large_offsets_and_partly_constant_columns(spark):
    noise = np.random.default_rng(0).normal(size=(3, 600))
    mask = np.arange(600) % 3 == 0
    pdf = pd.DataFrame(
        {
            "offset": 1e6 + noise[0],
            "stepped": np.where(mask, 1e9, 0.1),
            "outliers": np.where(mask, 1e12, noise[0] + noise[1]),
            "partial": np.where(mask, np.nan, noise[0] + noise[2]),
            "void": np.nan,
        }
    )
    result = correlation_matrix(ingest_frame(spark, pdf).repartition(7))
    assert_same_rows(result, pairwise_correlations(pdf))


def test_describe_approx(spark, data):
    bars = data.frame("stock_returns").rename(columns={"r": "returns"})
    profiles = profiling.describe_approx(spark, data.path).collect()
    assert len(profiles) == 8
    for profile in profiles:
        values = bars[profile.column_name].dropna()
        exact_stats = (profile.n, profile.mean, profile.std, profile.min, profile.max)
        expected = tuple(values.agg(["count", "mean", "std", "min", "max"]))
        assert exact_stats == pytest.approx(expected, rel=1e-9)
        assert profile.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, probability in (
            (profile.p25, 0.25),
            (profile.p50, 0.5),
            (profile.p75, 0.75),
        ):
            assert_near_rank(estimate, values, probability, 0.001)


def test_daily_return_quantiles_approx(spark, data):
    returns_by_date = dict(
        list(data.frame("stock_returns").dropna(subset="r").groupby("date").r)
    )
    rows = profiling.daily_return_quantiles_approx(spark, data.path).collect()
    assert {row.date: row.n for row in rows} == {
        day: len(returns) for day, returns in returns_by_date.items()
    }
    for day, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, probability in zip(
            estimates, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_rank(
                estimate, returns_by_date[day].to_numpy(), probability, 0.005
            )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_daily_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(0)
    samples = [rng.lognormal(size=size) for size in (*range(1, 30), 20_000, 20_001)]
    samples += [
        rng.integers(3, size=5000),
        np.repeat([1.0, 9.0], 2000),
        np.full(3, np.nan),
    ]
    pdf = pd.concat(
        pd.DataFrame({"date": date.fromordinal(730_000 + index), "value": values})
        for index, values in enumerate(samples)
    ).reset_index(drop=True)
    df = ingest_frame(spark, pdf).repartition(8)
    medians_df = attach_daily_median(df, "value", "median", accuracy=accuracy)
    result = medians_df.groupBy("date", "median").agg(count("*"))
    assert_same_rows(
        result, list(pdf.groupby("date").value.agg(["median", "size"]).itertuples())
    )


def test_describe_interpolates_quartiles_and_keeps_all_null_columns(spark):
    closes_df = make_series_df(
        spark, "close", A=[4, 1, None, 3, 2], B=[None], C=[5], D=[0.1] * 3
    )
    assert_same_rows(
        describe(closes_df),
        [
            ("A", "close", 4, 2.5, np.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("B", "close", 0, *[None] * 7),
            ("C", "close", 1, 5.0, None, *[5.0] * 5),
            ("D", "close", 3, 0.1, 0.0, *[0.1] * 5),
        ],
        tolerance=1e-15,
    )
