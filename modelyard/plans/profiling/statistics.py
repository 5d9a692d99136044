"""Quantiles, moments, correlations and aggregates for distribution plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from modelyard.operators.distributions import (
    gaussian_density,
    histogram,
    pairwise_bin_counts,
)
from modelyard.operators.moments import pairwise_correlations
from modelyard.operators.profiling import (
    quantile_table,
    describe_distributions,
    approx_profile_columns,
)
from modelyard.operators.selection import select_cohorts
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import (
    BIOPSIES,
    FLOWER_FEATURE_COLUMNS,
    read_complete_flowers,
    read_passengers_with_label,
)

CONTINUOUS_COLUMNS = ("age", "fare")


def exact_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (0, 25, 50, 75, 100),
) -> DataFrame:
    """Compute interpolated percentiles of line item price, quantity and discount.

    Results are exact regardless of table size or ties.
    """
    line_items = read_table(spark, data_dir, "lineitem", spread=True)
    return quantile_table(
        line_items, ["l_extendedprice", "l_quantity", "l_discount"], percentiles
    )


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the step log's numeric columns in a single scan, with approximate quartiles and distinct counts."""
    steps = read_table(spark, data_dir, "transitions")
    return approx_profile_columns(
        steps, ["reward", "state_value", "next_value", "log_prob", "new_log_prob"]
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency, dispersion, skewness and kurtosis of passenger age and fare."""
    return describe_distributions(
        read_table(spark, data_dir, "passengers"), CONTINUOUS_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of biopsy features, using the rows where both are present."""
    biopsies = read_table(spark, data_dir, BIOPSIES.table).where(
        size(BIOPSIES.vector) == BIOPSIES.width
    )
    return pairwise_correlations(biopsies, BIOPSIES.vector, BIOPSIES.width)


def histograms_by_class(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute age histograms for all passengers, non-survivors and survivors, each binned over its own range."""
    cohorts = {
        "all": lit(True),
        "died": col("label") == 0,
        "survived": col("label") == 1,
    }
    cohort_df = select_cohorts(read_passengers_with_label(spark, data_dir), cohorts)
    return histogram(cohort_df, "age", bins, by=["cohort"]).drop("upper_edge")


def kernel_density(
    spark: SparkSession, data_dir: str, n_points: int = 1000
) -> DataFrame:
    """Compute Gaussian kernel density estimates of passenger age and fare."""
    return gaussian_density(
        read_table(spark, data_dir, "passengers"), CONTINUOUS_COLUMNS, n_points
    )


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute 2D histograms by species for each pair of flower features.

    The result is a binned scatter matrix that stays small regardless of the input row count.
    """
    return pairwise_bin_counts(
        read_complete_flowers(spark, data_dir), FLOWER_FEATURE_COLUMNS, "species", bins
    )
