"""Tests for column expressions and for DataFrame operators not covered by the SQL comparison tests."""

import operator

import numpy as np
import pytest
import regex
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from modelyard.functions.arrays import elementwise, matrix_slice
from modelyard.functions.numeric import band
from modelyard.functions.text import WHITESPACE
from modelyard.operators.joins import join_one_to_many
from modelyard.operators.selection import apply_to_batches, with_condition
from modelyard.operators.sets import diff_tables
from modelyard.sources.catalog import SchemaError
from tests.support import assert_same_rows, collect_sorted_records


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def expected_name_columns(passenger_id: int, name: str | None) -> dict:
    words = regex.findall(r"\P{White_Space}+", name or "")
    last_word = words[-1] if words else None
    other_words = list(words)
    if words:
        other_words.remove(last_word)
    derived_columns = {
        "words": words,
        "last_word": last_word,
        "upper_name": (name or "").upper(),
        "first_three": (name or "")[:3],
        "slug": "_".join(word.lower() for word in words),
        "badge": last_word and f"{last_word} #{passenger_id}",
        "sorted_words": sorted(words),
        "other_words": other_words,
        "long_lengths": [len(word) for word in words if len(word) > 4],
    }
    return {"passenger_id": passenger_id} | (
        dict.fromkeys(derived_columns) if name is None else derived_columns
    )


def test_whitespace_matches_unicode_property():
    assert list(WHITESPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(0x110000)))
    )


@pytest.mark.parametrize(
    ("rows", "columns"),
    [
        (slice(None), slice(None)),
        (-1, 2),
        (slice(1, None), slice(None, None, -2)),
        (slice(None), -3),
    ],
)
def test_matrix_slice_matches_numpy(spark, rows, columns):
    expected = np.arange(12).reshape(3, 4)[rows, columns].tolist()
    assert (
        evaluate_column(
            spark, matrix_slice(lit(list(range(12))), (3, 4), rows, columns)
        )
        == expected
    )


def test_shape_mismatch_raises(spark):
    for column in (
        matrix_slice(lit([1, 2, 3]), (2, 2)),
        elementwise(lit([1, 2]), lit([1]), operator.add),
    ):
        with pytest.raises(PySparkException, match="shapes do not fit"):
            evaluate_column(spark, column)


def test_band_rejects_mismatched_names_and_thresholds():
    with pytest.raises(ValueError, match="band names"):
        band("score", [90, 80], ["only", "two"])


def test_apply_to_batches_runs_user_function(spark):
    squares_df = apply_to_batches(
        spark.range(5),
        lambda pdf: pdf.assign(square=pdf["id"] ** 2),
        "id long, square long",
    )
    assert [row["square"] for row in collect_sorted_records(squares_df, "id")] == [
        0,
        1,
        4,
        9,
        16,
    ]


def test_bound_parameters_prevent_sql_injection(spark):
    names_df = spark.createDataFrame(
        [("x' OR '1'='1",), ("aa",), ("b",)], "name string"
    )
    flagged_df = with_condition(
        names_df,
        "hit",
        "name = :wanted OR name RLIKE 'a{2}'",
        {"wanted": "x' OR '1'='1"},
    )
    assert [row.hit for row in flagged_df.collect()] == [True, True, False]


@pytest.mark.parametrize("kind", ["inner", "left", "right", "outer"])
def test_join_one_to_many_matches_spark_for_each_join_type(spark, kind):
    one_df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, name string")
    many_df = spark.createDataFrame(
        [(1, 10), (1, 11), (3, 12), (None, 13)], "key int, item int"
    )
    joined_df = join_one_to_many(one_df, many_df, "key", [kind]).select(
        "key", "name", "item"
    )
    assert_same_rows(
        collect_sorted_records(joined_df),
        collect_sorted_records(one_df.join(many_df, "key", kind)),
    )


def test_diff_tables_counts_duplicates_and_is_null_and_nan_safe(spark):
    common_rows = [(1, None), (2, float("nan"))]
    left_df = spark.createDataFrame(
        [*common_rows, (3, 1.0), (3, 1.0), (3, 1.0), (4, 1.0)], "id int, value double"
    )
    right_df = spark.createDataFrame(
        [*common_rows, (3, 1.0), (4, 2.0)], "id int, value double"
    ).select("value", "id")
    actual = sorted(map(tuple, diff_tables(left_df, right_df).collect()))
    assert actual == [("left", 3, 1.0, 2), ("left", 4, 1.0, 1), ("right", 4, 2.0, 1)]
    assert diff_tables(left_df, left_df).isEmpty()
    with pytest.raises(SchemaError, match="value double, value float"):
        diff_tables(left_df, right_df.withColumn("value", col("value").cast("float")))
