"""Tests for indexing, encoding and splitting on columns with too many distinct values to collect to the driver."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import count_if, expr, spark_partition_id

from modelyard.operators.categories import CategoryNumbering
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.quotas import class_quotas, assign_splits_by_quota
from modelyard.operators.splitting import train_test_split
from modelyard.session import clone_session
from modelyard.sources.small import create_local_dataframe
from tests.support import collect_sorted_records


def reference_holdout_counts(class_sizes: Counter, holdout_size: int) -> Counter:
    total = class_sizes.total()
    quotas = Counter(
        {label: size * holdout_size // total for label, size in class_sizes.items()}
    )
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * holdout_size % total), label),
    )
    return quotas + Counter(labels_by_remainder[: holdout_size - quotas.total()])


@pytest.fixture
def no_large_collects(spark, monkeypatch):
    original_collect = type(spark.range(1)).collect

    def guarded_collect(df):
        rows = original_collect(df)
        assert len(rows) < 10
        return rows

    monkeypatch.setattr(type(spark.range(1)), "collect", guarded_collect)


def test_saved_numbering_encodes_new_rows(spark, output_dir):
    schema = "id int, size double, colour string, blank string"
    train_rows = [
        (0, 10.0, "é", None),
        (1, 9.5, " Z ", ""),
        (2, -0.0, "NaN", None),
        (3, math.nan, "a", None),
    ]
    CategoryNumbering.fit(
        create_local_dataframe(spark, train_rows, schema),
        ["colour", "blank", "size"],
        output_dir,
    )
    new_rows = [
        (0, 0.0, "z", "new"),
        (1, 7.0, "É", None),
        (2, 10.0, "b", None),
        (3, None, None, None),
    ]
    numbering = CategoryNumbering.load(spark, output_dir)
    assert numbering.width == 6
    encoded_df = numbering.encode(create_local_dataframe(spark, new_rows, schema), "id")
    assert [row["indices"] for row in collect_sorted_records(encoded_df, "id")] == [
        [1, 3],
        [2],
        [5],
        [],
    ]


def test_encodes_high_cardinality_column_with_hot_key(
    spark, output_dir, no_large_collects
):
    df = spark.range(150_000).selectExpr(
        "id", "if(id < 100000, 7 * id - 50, 20) AS shop", "string(id % 3) AS kind"
    )
    numbering = CategoryNumbering.fit(df, ["kind", "shop"], output_dir)
    assert numbering.width == 100_003
    assert (
        numbering.encode(df, "id")
        .where("indices = array(id % 3, 3 + (shop + 50) div 7)")
        .count()
        == 150_000
    )


def test_stratified_split_is_exact_with_many_classes_and_hot_key(
    spark, no_large_collects
):
    df = spark.range(54_321).selectExpr("id", "if(id < 36000, id % 10000, 77) AS shop")
    split_rows = (
        assign_splits_by_quota(df, "id", class_quotas(df, "shop", {"test": 0.2}))
        .toArrow()
        .to_pylist()
    )
    class_sizes, test_counts = (
        Counter(row["shop"] for row in split_rows if row["split"] in splits)
        for splits in ("test train", "test")
    )
    assert (len(class_sizes), class_sizes.total()) == (
        10_000,
        54_321,
    ) and test_counts == reference_holdout_counts(class_sizes, 10_865)


def test_quota_split_matches_train_test_split(spark):
    df = spark.range(700).selectExpr("id", "nullif(id * id % 11, 3) AS label")
    expected_df = df.withColumn(
        "split", train_test_split(df, "id", "label", 0.2, val_of_rest=0.1).column
    ).dropna()
    actual_df = assign_splits_by_quota(
        df.repartition(5), "id", class_quotas(df, "label", {"test": 0.2, "val": 0.1})
    )
    assert collect_sorted_records(actual_df, "id") == collect_sorted_records(
        expected_df, "id"
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    df = session.range(180_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    joined_df = salted_lookup_join(
        df, session.range(90_000).selectExpr("id AS key", "-id AS value"), "key", ["id"]
    )
    is_correct = expr("value <=> if(key < 90000, -key, NULL)")
    partition_counts = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(count_if(is_correct))
        .collect()
    ]
    assert (
        sum(partition_counts) == joined_df.count() == 180_000
        and max(partition_counts) < 40_000
    )
