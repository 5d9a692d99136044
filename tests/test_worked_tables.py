"""Tests for the table operators, using the example tables and expected results in FIXTURES.md."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pytest import approx

from modelyard.operators.grouping import (
    group_summary,
    argmax_key,
    argmin_key,
    overall,
    share_of_total,
    value_counts,
)
from modelyard.operators.quantiles import summarize
from modelyard.operators.selection import matches, with_condition
from modelyard.operators.sets import set_operations
from modelyard.sources.small import create_local_dataframe

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def values(df: DataFrame, column: str) -> set:
    return {row[column] for row in df.collect()}


def test_exam_score_summary_statistics(spark):
    students_df = create_local_dataframe(
        spark, zip([20, 21, 19, 22, 20], [85, 92, 78, 96, 88]), "age int, score int"
    )
    score_stats = summarize(students_df, ["score"])["score"]
    assert (score_stats.mean, score_stats.quantiles[0.5], score_stats.std) == approx(
        (87.8, 88, 6.8702), abs=1e-4
    )
    age_20_stats = (
        group_summary(students_df, ["age"], "score").where("age = 20").first()
    )
    assert (age_20_stats.n_rows, age_20_stats.mean) == (2, 86.5)


def test_argmax_and_argmin_of_daily_temperatures(spark):
    temperatures_df = create_local_dataframe(
        spark, zip(DAYS, [72, 75, 78, 74, 71, 69, 73]), "day string, degrees int"
    )
    assert temperatures_df.agg(
        argmax_key("day", "degrees"), argmin_key("day", "degrees")
    ).first() == ("Wed", "Sat")


def test_coffee_sales_aggregations(spark):
    cups = {
        "espresso": [25, 30, 28, 35, 45, 60, 40],
        "latte": [40, 45, 42, 50, 65, 80, 55],
        "cappuccino": [20, 25, 23, 30, 35, 45, 32],
    }
    sales_df = create_local_dataframe(
        spark,
        zip(DAYS, *cups.values()),
        "day string, espresso int, latte int, cappuccino int",
    )
    shares = [
        (row.total, round(row.percent, 1), row.is_largest)
        for row in share_of_total(sales_df, list(cups)).collect()
    ]
    assert shares == [(263, 30.9, False), (377, 44.4, True), (210, 24.7, False)]
    daily_df = sales_df.withColumn("cups", sum(map(col, cups)))
    extremes_df = daily_df.agg(
        argmax_key("day", "cups"),
        F.max("cups"),
        argmin_key("day", "cups"),
        F.min("cups"),
    )
    assert extremes_df.first() == ("Sat", 185, "Mon", 85)
    assert values(
        daily_df.where(col("cups") > overall(daily_df, avg("cups"))), "day"
    ) == {"Fri", "Sat", "Sun"}


def test_concat_keeps_all_rows_from_both_tables(spark):
    sales = list(zip(DAYS, [150, 175, 165, 200, 225, 250]))
    input_dfs = [
        create_local_dataframe(spark, rows, "day string, sales int")
        for rows in (sales[:3], sales[3:])
    ]
    assert set_operations(*input_dfs, ["concat"]).agg(
        F.sum("n_copies"), F.sum("sales")
    ).first() == (6, 1165)


def test_patient_filters_and_summaries(spark):
    columns = {
        "id int": range(1, 11),
        "surname string": "Johnson Smith Brown Wilson Davis Miller Lee Taylor Anderson Thomas".split(),
        "age int": [25, 45, 32, 58, 41, 35, 29, 52, 38, 44],
        "pressure int": [120, 145, 118, 165, 138, 122, 115, 158, 132, 142],
        "cholesterol int": [180, 240, 175, 280, 225, 185, 170, 265, 210, 235],
        "treatment string": "AB" * 5,
    }
    patients_df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(columns)
    )
    flagged_df = with_condition(
        patients_df,
        "at_risk",
        "pressure > :p and cholesterol > :c",
        {"p": 140, "c": 220},
    )
    assert values(flagged_df.where("at_risk"), "id") == {2, 4, 8, 10}
    assert values(patients_df.where(matches("surname", "son")), "id") == {1, 4, 9}
    age, cholesterol = summarize(patients_df, ["age", "cholesterol"]).values()
    assert (age.quantiles[0.25], age.quantiles[0.75], cholesterol.quantiles[0.75]) == (
        32.75,
        44.75,
        238.75,
    )
    treatment_counts_df = value_counts(
        patients_df.where("pressure > 135 and age > 40"), "treatment"
    )
    assert dict(treatment_counts_df.select("treatment", "n_rows").collect()) == {
        "A": 1,
        "B": 4,
    }
