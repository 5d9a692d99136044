"""Probability calibration metrics: reliability bins, expected calibration error and Brier score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    transform,
)

from modelyard.functions.arrays import vector_sum
from modelyard.operators.metrics import is_correct


def with_confidence(predictions: DataFrame) -> DataFrame:
    """Filter to rows with ``probs`` in [0, 1], and add ``confidence`` (the top probability) and ``squared_error``."""
    squared_errors = transform(
        "probs", lambda p, index: F.pow(p - (index == col("label")).cast("int"), 2)
    )
    valid_df = predictions.where((array_min("probs") >= 0) & (array_max("probs") <= 1))
    return valid_df.withColumns(
        {"confidence": array_max("probs"), "squared_error": vector_sum(squared_errors)}
    )


def reliability_bins(
    predictions: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return the row count, mean confidence and accuracy per group and non-empty, equal-width confidence ``bin``.

    Each group's expected ``calibration_error`` and ``brier`` score are repeated on all of its bins. Rows are
    aggregated into bins before the shuffle, so groups can be arbitrarily large.
    """
    if bins < 1:
        raise ValueError(f"at least one bin is needed, not {bins}")
    bin_col = (
        least(floor(col("confidence") * bins), lit(bins - 1)).cast("int").alias("bin")
    )
    binned_df = predictions.groupBy(*by, bin_col).agg(
        count("*").alias("n_examples"),
        avg("confidence").alias("mean_confidence"),
        avg(is_correct().cast("double")).alias("accuracy"),
        F.sum("squared_error").alias("squared_error"),
    )
    window = Window.partitionBy(*by)
    gap = F.abs(col("accuracy") - col("mean_confidence"))
    bin_totals = {
        "calibration_error": gap * col("n_examples"),
        "brier": col("squared_error"),
    }
    means = {
        name: F.sum(total).over(window) / F.sum("n_examples").over(window)
        for name, total in bin_totals.items()
    }
    return binned_df.withColumns(means).drop("squared_error")
