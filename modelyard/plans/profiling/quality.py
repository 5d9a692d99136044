"""Data quality checks on the passenger manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.quality import (
    RangeRule,
    check_ranges,
    find_duplicate_groups,
    count_missing_patterns,
    find_outliers,
    rank_duplicate_groups,
)
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput

PASSENGER_RANGE_RULES = (
    RangeRule("age_negative", "age", lambda age: age < 0),
    RangeRule("age_over_100", "age", lambda age: age > 100),
    RangeRule("fare_negative", "fare", lambda fare: fare < 0),
    RangeRule("fare_zero", "fare", lambda fare: fare == 0),
)
# Columns compared for duplicate detection: all except the ID, the name and derived columns.
PASSENGER_ATTRIBUTE_COLUMNS = (
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "deck",
    "alone",
)


def missing_patterns(spark: SparkSession, data_dir: str, top: int = 4) -> DataFrame:
    """Count missing-value patterns across the ``top`` columns with the most missing values."""
    return count_missing_patterns(read_table(spark, data_dir, "passengers"), top)


def range_checks(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[RangeRule] = PASSENGER_RANGE_RULES,
) -> DataFrame:
    """Count the invalid or suspicious ages and fares flagged by each range rule."""
    return check_ranges(read_table(spark, data_dir, "passengers"), rules)


def iqr_outlier_rows(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the ages and fares outside the interquartile range (IQR) fences."""
    return find_outliers(
        read_table(spark, data_dir, "passengers"),
        "passenger_id",
        ["age", "fare"],
        iqr_multiplier,
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return groups of passengers with identical attributes, ranked by group size.

    Writes ``groups`` with each group's attribute values, and ``largest_groups`` with only the ``top`` largest.
    """
    output = JobOutput.create(spark, "duplicate_groups", output_dir)
    passengers = read_table(spark, data_dir, "passengers")
    groups = output.write(
        "groups",
        find_duplicate_groups(passengers, "passenger_id", PASSENGER_ATTRIBUTE_COLUMNS),
    )
    output.write(
        "largest_groups", groups.orderBy(groups.n_rows.desc(), "first_id").limit(top)
    )
    return rank_duplicate_groups(groups.select("first_id", "n_rows"))
