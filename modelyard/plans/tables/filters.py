"""Filter passengers by row-level predicates and table-level statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelyard.operators.quantiles import summarize
from modelyard.operators.selection import (
    drop_missing,
    null_safe_isin,
    matches,
    non_finite_as_null,
    numeric_columns,
    select_cohorts,
    with_condition,
)
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import read_passengers_with_label


def passenger_cohorts(
    spark: SparkSession,
    data_dir: str,
    condition: str = "age >= :min_age AND fare >= :min_fare",
    params: dict[str, object] | None = None,
) -> DataFrame:
    """Select seven cohorts in a single scan, using nested, membership, range and string predicates.

    The ``bound`` cohort is defined by the parameterised SQL ``condition``. ``params`` supplies its named parameters
    and defaults to ``min_age=35`` and ``min_fare=130``.
    """
    passengers = non_finite_as_null(read_table(spark, data_dir, "passengers"))
    bindings = {"min_age": 35, "min_fare": 130} if params is None else params
    age, fare = col("age"), col("fare")
    cohorts = {
        "nested": (col("pclass") == 3)
        & (age > 40)
        & ((fare > 15) | (col("sibsp") > 1)),
        "bound": col("is_bound"),
        "listed": null_safe_isin(age, [45, 52, 58]) & null_safe_isin("deck", ["B"]),
        "not_listed": ~null_safe_isin("deck", ["A"]),
        "between": fare.between(130, 150),
        "contains": matches("full_name", "son", ignore_case=True),
        "prefix": col("full_name").startswith("J"),
    }
    cohort_df = select_cohorts(
        with_condition(passengers, "is_bound", condition, bindings), cohorts
    )
    return cohort_df.select("cohort", "passenger_id", "full_name")


def statistic_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select passengers by fare (above the mean, up to the median, top quartile) and by age (interquartile range)."""
    passengers = non_finite_as_null(read_table(spark, data_dir, "passengers"))
    fare_stats, age_stats = summarize(
        passengers, ["fare", "age"], moments=False
    ).values()
    fare, age = col("fare"), col("age")
    predicates = {
        "above_mean": fare > fare_stats.mean,
        "up_to_median": fare <= fare_stats.quantiles[0.5],
        "top_quartile": fare >= fare_stats.quantiles[0.75],
        "middle_half": age.between(
            age_stats.quantiles[0.25], age_stats.quantiles[0.75]
        ),
    }
    tested_value = (
        when(col("selection") == "middle_half", age)
        .otherwise(fare)
        .alias("tested_value")
    )
    return select_cohorts(passengers, predicates, "selection").select(
        "selection", "passenger_id", tested_value
    )


def complete_passenger_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric passenger columns and label, dropping rows with missing values instead of imputing."""
    passengers = read_passengers_with_label(spark, data_dir)
    columns = numeric_columns(passengers)
    return drop_missing(passengers.select(*columns), columns)
