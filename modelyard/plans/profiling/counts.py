"""Counts, proportions and outcome rates by category."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.functions.text import normalize_category
from modelyard.operators.grouping import (
    class_counts,
    crosstab,
    group_summary,
    outcome_rates,
    pivot_mean,
    value_counts,
)
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import read_labelled_passengers

CLASS_COLUMNS = {
    "flowers": "species",
    "biopsies": "target",
    "garment_images": "label",
    "emotion_texts": "label",
}
DECKS = ("A", "B", "C", "D", "E", "F", "G")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and proportions for each labelled dataset, and whether it is balanced."""
    label_dfs = [
        read_table(spark, data_dir, table).select(
            lit(table), col(label_col).cast("string")
        )
        for table, label_col in CLASS_COLUMNS.items()
    ]
    return class_counts(
        reduce(DataFrame.union, label_dfs).toDF("dataset", "class_name"),
        "dataset",
        "class_name",
    )


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return death counts, survivor counts and survival rates by sex and by ticket class, with the overall rate."""
    passengers = read_labelled_passengers(spark, data_dir).withColumn(
        "sex", normalize_category("sex")
    )
    renames = {
        "n_negative": "n_died",
        "n_positive": "n_survived",
        "rate": "survival_rate",
    }
    return outcome_rates(passengers, ["sex", "pclass"], "label").withColumnsRenamed(
        renames
    )


def survival_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the survival rate to one row per ticket class and one column per sex."""
    passengers = read_labelled_passengers(spark, data_dir).withColumn(
        "sex", normalize_category("sex")
    )
    return pivot_mean(passengers, "pclass", "sex", ["female", "male"], "label").toDF(
        "pclass", "female_rate", "male_rate"
    )


def deck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of passengers per deck, including empty decks."""
    return value_counts(read_table(spark, data_dir, "passengers"), "deck", DECKS)


def fares_by_class_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count and the count, sum and mean of fares by ticket class and port of embarkation."""
    passengers = read_table(spark, data_dir, "passengers").withColumn(
        "embarked", normalize_category("embarked")
    )
    return group_summary(passengers, ["pclass", "embarked"], "fare")


def emotion_split_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts by split and emotion, to check that the splits have similar label distributions."""
    return crosstab(read_table(spark, data_dir, "emotion_texts"), "split", "label")
