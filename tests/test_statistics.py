"""Tests for quantiles, moments, histograms and sketches, compared with NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from modelyard.models.validation import t_critical
from modelyard.operators import quantiles
from modelyard.operators.distributions import histogram
from modelyard.operators.grouping import class_counts, share_of_total
from modelyard.operators.moments import Moments
from modelyard.operators.profiling import describe_distributions
from modelyard.plans.profiling.statistics import approximate_profile
from tests.support import collect_sorted_records

QUANTILE_LEVELS = (0.0, 0.00001, 0.25, 0.5, 0.9, 0.99999, 1.0)


@pytest.fixture(scope="module")
def long_columns():
    rng = np.random.default_rng(3)
    n = 60_001
    return pd.DataFrame(
        {
            "distinct": rng.lognormal(0, 4, n),
            "sorted": np.arange(n, dtype=float),
            "tied": rng.integers(0, 3, n).astype(float),
            "one_third_equal": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
        }
    )


@pytest.mark.parametrize(("accuracy", "max_sorted"), [(10_000, 100_000), (200, 40)])
def test_quantiles_are_exact_regardless_of_scan_count(
    spark, monkeypatch, long_columns, accuracy, max_sorted
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", max_sorted)
    summaries = quantiles.summarize(
        spark.createDataFrame(long_columns).repartition(5),
        list(long_columns),
        QUANTILE_LEVELS,
    )
    for name, summary in summaries.items():
        assert list(summary.quantiles.values()) == pytest.approx(
            np.quantile(long_columns[name], QUANTILE_LEVELS), rel=1e-12
        )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.just(float("nan")),
            st.integers(-3, 3).map(lambda value: value / 4),
        ),
        max_size=9,
    )
)
def test_distribution_statistics_match_pandas(spark, values):
    series = pd.Series(values, dtype=float)
    (actual,) = collect_sorted_records(
        describe_distributions(
            spark.createDataFrame([(value,) for value in values], "x double"), ["x"]
        )
    )
    non_null = series.dropna()
    expected = {
        "mean": non_null.mean(),
        "median": non_null.median(),
        "std": non_null.std(),
    }
    expected |= {
        "skewness": non_null.skew(),
        "kurtosis": non_null.kurt(),
        "total": non_null.sum(),
    }
    for name, value in expected.items():
        assert actual[name] == (
            None if pd.isna(value) else pytest.approx(value, abs=1e-9)
        )


def test_quantiles_outside_the_unit_interval_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.summarize(spark.range(3), ["id"], [50])


def test_merged_moments_are_numerically_stable_for_large_means():
    samples = np.random.default_rng(0).normal(size=(500, 3)) + [0, 1e9, 5]
    samples[:, 2] = 0.1
    merged = (
        Moments.of(samples[:0])
        .merge(Moments.of(samples[:7]))
        .merge(Moments.of(samples[7:]))
    )
    np.testing.assert_allclose(merged.covariance(), np.cov(samples.T), atol=1e-6)
    assert merged.varies.tolist() == [True, True, False]
    assert np.isnan(merged.correlation()[2]).all()


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(1).normal(size=500)
    actual = collect_sorted_records(
        histogram(spark.createDataFrame(pd.DataFrame({"x": values})), "x", 12), "bin"
    )
    density, edges = np.histogram(values, 12, density=True)
    assert [row["density"] for row in actual] == pytest.approx(density)
    assert [row["lower_edge"] for row in actual] == pytest.approx(edges[:-1])


def test_histogram_handles_too_many_groups_to_broadcast(spark):
    df = spark.range(24_000).select(
        (col("id") % 12_000).alias("grp"), col("id").alias("x")
    )
    assert dict(
        histogram(df, "x", 3, by=["grp"]).groupBy("bin").sum("n_rows").collect()
    ) == {
        0: 12_000,
        1: 0,
        2: 12_000,
    }


@pytest.mark.parametrize(
    ("sizes", "balanced"), [([9, 10, 11], False), ([10, 10, 11], True), ([5], False)]
)
def test_class_balance_check_is_exact(spark, sizes, balanced):
    rows = [("set", label) for label, size in enumerate(sizes) for _ in range(size)]
    counts_df = class_counts(
        spark.createDataFrame(rows, "dataset string, label int"), "dataset", "label"
    )
    assert {row.balanced for row in counts_df.collect()} == {balanced}


def test_share_of_total(spark):
    sales_df = spark.createDataFrame(
        [(10, 30, 30), (10, 10, 10)], "tea int, juice int, water int"
    )
    actual = [
        tuple(row) for row in share_of_total(sales_df, sales_df.columns).collect()
    ]
    assert actual == [
        ("tea", 20, 20, False),
        ("juice", 40, 40, True),
        ("water", 40, 40, False),
    ]


def test_approximate_profile_handles_empty_input(spark, empty_tables):
    assert {
        tuple(row[1:]) for row in approximate_profile(spark, empty_tables).collect()
    } == {(0, *[None] * 5, 0)}


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [(1, 12.706205), (4, 2.776445), (9, 2.262157), (120, 1.979930)],
)
def test_t_critical_values(degrees, expected):
    assert t_critical(degrees) == pytest.approx(expected, abs=2e-6)
