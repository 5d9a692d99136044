"""Range-partitioned row numbers, running totals and rolling means must match single-task window results."""

import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnan,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from modelyard.operators.grouping import with_group_stats
from modelyard.operators.ordering import (
    descending_sort_keys,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from modelyard.operators.series import rolling_mean, trailing_mean
from tests.support import assert_same_rows, collect_sorted_records


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: one hot key with half the rows, many tiny groups, a null key, and tied, null and NaN values."""
    rng = random.Random(1)
    groups = ["hot"] * 1000 + [None] * 300 + [f"small {i // 3}" for i in range(700)]
    values = [None, float("nan"), float("inf"), -0.0, 0.0, *range(30)]
    rows = [
        (
            group,
            row_id,
            value if (value := rng.choice(values)) is None else float(value),
        )
        for row_id, group in enumerate(groups)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "grp string, id bigint, value double"
    ).cache()


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_row_numbers_match_window_function(skewed, by):
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*by).orderBy("value", "id"))
    )
    assert_same_rows(
        collect_sorted_records(with_row_number(skewed, by, ["value", "id"], "n")),
        collect_sorted_records(expected),
    )


def test_descending_sort_keys_put_nulls_last(skewed):
    non_nan_df = skewed.where(~isnan("value"))
    expected = non_nan_df.withColumn(
        "n", row_number().over(Window.orderBy(desc_nulls_last("value"), "id"))
    )
    assert_same_rows(
        collect_sorted_records(
            with_row_number(non_nan_df, [], [*descending_sort_keys("value"), "id"], "n")
        ),
        collect_sorted_records(expected),
    )


@pytest.mark.parametrize("sampled", ["true", "grp = 'hot'", "false"])
def test_running_totals_do_not_depend_on_the_sample(skewed, sampled):
    window_spec = Window.partitionBy("grp").orderBy("id")
    expected = skewed.withColumns(
        {
            "ids_so_far": F.sum("id").over(window_spec),
            "ids_total": F.sum("id").over(Window.partitionBy("grp")),
            "next_id": lead("id").over(window_spec),
        }
    )
    actual = with_running_totals(
        skewed,
        ["grp"],
        ["id"],
        {"ids": "id"},
        following="id",
        sample=skewed.where(sampled),
    )
    assert_same_rows(collect_sorted_records(actual), collect_sorted_records(expected))


def test_timestamp_group_keys_keep_microsecond_precision(spark):
    rows = [
        (datetime(2024, 1, 1, 0, 0, 0, 1 + row_id % 2), row_id) for row_id in range(200)
    ]
    numbered_df = with_row_number(
        spark.createDataFrame(rows, "at timestamp, id int"), ["at"], ["id"], "n"
    )
    assert all(
        row["n"] == row["id"] // 2 + 1 for row in collect_sorted_records(numbered_df)
    )


def test_row_numbering_spreads_single_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(session.range(20_000), [], ["id"], "n").withColumn(
        "task", spark_partition_id()
    )
    assert numbered_df.toPandas()["task"].value_counts().max() < 20_000 / 3


def test_group_stats_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(20_000).withColumn("grp", least("id", lit(10)))
    joined_df = with_group_stats(df, ["grp"], ["id"], {"n": F.count("*")}).withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toPandas()
    assert result["n"].value_counts().to_dict() == {19_990: 19_990, 1: 10}
    assert result["task"].value_counts().max() < 20_000 / 2


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(3000).withColumn("grp", col("id") % 2)
    actual = collect_sorted_records(top_n_per_group(df, ["grp"], ["id"], count), "id")
    assert [(row["id"], row["place"]) for row in actual] == [
        (row_id, row_id // 2 + 1) for row_id in range(2 * count)
    ]


@pytest.mark.parametrize("stretch_rows", [1, 7, 4096])
def test_rolling_mean_matches_pandas_across_chunk_boundaries(spark, stretch_rows):
    series = pd.DataFrame(
        {
            "run": 1,
            "step": range(0, 300, 3),
            "value": [float(step**2 % 17) for step in range(100)],
        }
    )
    actual = collect_sorted_records(
        rolling_mean(
            spark.createDataFrame(series), ["run"], "step", "value", 5, stretch_rows
        ),
        "step",
    )
    assert [row["mean"] for row in actual] == pytest.approx(
        series["value"].rolling(5).mean().dropna().tolist()
    )


def test_trailing_mean_uses_last_rows_by_order_column(spark):
    rows = [(1, -(2**63), 100.0), (1, 5, 1.0), (1, 9, 2.0), (2, 0, 7.0)]
    actual = trailing_mean(
        spark.createDataFrame(rows, "run int, step bigint, value double"),
        ["run"],
        "step",
        "value",
        2,
    )
    assert sorted(map(tuple, actual.collect())) == [(1, 9, 2, 1.5), (2, 0, 1, 7.0)]
