"""Tests for the side outputs of the reporting and feature preparation jobs."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.operators.preparation import FeatureEncoder
from modelyard.operators.scaling import MinMaxScaler, StandardScaler
from modelyard.plans.features.preparation import (
    minmax_scale,
    passenger_feature_table,
    standard_scale,
)
from modelyard.plans.profiling.reports import explore_dataset, passenger_profile_report
from modelyard.plans.tables.sales import daily_sales_report
from modelyard.sources.datasets import BIOPSIES
from tests.support import (
    read_complete_vectors,
    read_rows,
    collect_sorted_records,
    read_output_rows,
)


def test_passenger_report_records_table_shape(spark, small_tables, output_dir):
    passenger_profile_report(spark, small_tables, output_dir)
    (shape,) = read_output_rows(output_dir, "shape")
    assert (shape["n_rows"], shape["n_columns"]) == (
        len(read_rows(small_tables, "passengers")),
        14,
    )
    assert dict(shape["column_types"])["age"] == "double"


def test_explore_dataset_profiles_tabular_data(spark, small_tables, output_dir):
    report = collect_sorted_records(
        explore_dataset(
            spark, small_tables, "biopsies", output_dir, top=3, plotted=(4, 7)
        )
    )
    ids, features, labels = (
        array for array in read_complete_vectors(small_tables, BIOPSIES)
    )
    valid_mask = np.isin(labels, [0, 1])
    assert read_output_rows(output_dir, "shape") == [
        {"n_samples": valid_mask.sum(), "n_features": 30, "n_classes": 2}
    ]
    assert [row["sample_id"] for row in read_output_rows(output_dir, "preview")] == ids[
        valid_mask
    ][:8].tolist()
    assert len(read_output_rows(output_dir, "histograms")) == 2 * 2 * 30
    pairs = read_output_rows(output_dir, "top_correlations")
    assert {row["feature_a"] for row in pairs} == {
        row["feature"] for row in report if row["r_rank"] <= 3
    }
    expected = np.corrcoef(features[valid_mask].T)
    assert [row["r"] for row in pairs] == pytest.approx(
        [expected[row["feature_a"], row["feature_b"]] for row in pairs]
    )


def test_explore_dataset_samples_one_image_per_class(spark, small_tables, output_dir):
    explore_dataset(spark, small_tables, "garment_images", output_dir)
    labels = sorted(row["label"] for row in read_output_rows(output_dir, "samples"))
    assert (
        labels
        == sorted(row["label"] for row in read_output_rows(output_dir, "classes"))
        == list(range(10))
    )


def test_explore_dataset_rejects_unknown_dataset(spark, small_tables):
    with pytest.raises(ValueError, match="unknown data set 'pets'"):
        explore_dataset(spark, small_tables, "pets")


def test_sales_report_flags_largest_category(spark, small_tables, output_dir):
    daily_sales_report(spark, small_tables, output_dir)
    shares = read_output_rows(output_dir, "kind_shares")
    assert sum(row["percent"] for row in shares) == pytest.approx(100)
    assert [row for row in shares if row["is_largest"]] == [
        max(shares, key=lambda row: row["total"])
    ]


def test_saved_encoder_transforms_unseen_rows(spark, small_tables, output_dir):
    passenger_feature_table(spark, small_tables, output_dir)
    encoder = FeatureEncoder.from_table(spark.read.parquet(f"{output_dir}/encoder"))
    assert encoder.feature_names() == [
        row["name"] for row in read_output_rows(output_dir, "feature_names")
    ]
    schema = "pclass int, age double, sibsp int, parch int, fare double, sex string, embarked string"
    unseen_df = spark.createDataFrame(
        [(2, float("nan"), 1, 0, 9.5, " FEMALE", "elsewhere")], schema
    )
    assert encoder.transform(unseen_df).first().features == [
        2,
        encoder.medians["age"],
        1,
        0,
        9.5,
        1,
        0,
        0,
        0,
        0,
    ]


def test_each_encoder_is_fitted_only_on_its_subset(spark):
    rows = [(0, 1.0, "b"), (0, 3.0, "a"), (1, 50.0, "c"), (2, None, "nan")]
    df = spark.createDataFrame(rows, "part int, size double, kind string")
    encoders = FeatureEncoder.fit_each(
        df, ["size"], ["kind"], [col("part") == part for part in range(3)]
    )
    assert [(enc.medians["size"], enc.modes["kind"]) for enc in encoders] == [
        (2.0, "a"),
        (50.0, "c"),
        (0.0, "unknown"),
    ]
    assert encoders[0].feature_names(drop_first=True) == ["size", "kind_b"]


def test_saved_scalers_can_be_loaded_and_applied(spark, small_tables, tmp_path):
    scaled_rows = collect_sorted_records(
        standard_scale(spark, small_tables, str(tmp_path / "standard")), "sample_id"
    )
    standard_scaler = StandardScaler.from_table(
        spark.read.parquet(str(tmp_path / "standard" / "scaler"))
    )
    np.testing.assert_allclose(
        standard_scaler.apply(read_complete_vectors(small_tables, BIOPSIES)[1]),
        [row["scaled"] for row in scaled_rows],
    )

    minmax_scale(spark, small_tables, str(tmp_path / "minmax"))
    minmax_scaler = MinMaxScaler.from_table(
        spark.read.parquet(str(tmp_path / "minmax" / "scaler"))
    )
    out_of_range_df = spark.createDataFrame(
        [[2 * high - low for low, high in minmax_scaler.ranges.values()]],
        list(minmax_scaler.ranges),
    )
    assert list(minmax_scaler.transform(out_of_range_df).first()) == pytest.approx(
        [2, 2, 2, 2]
    )
