"""Aggregations for distribution plots: histograms, kernel density estimates and pairwise bin counts."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from modelyard.functions.numeric import bin_index, finite
from modelyard.operators.quantiles import value_ranges
from modelyard.sources.small import broadcast_if_small

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39
VALUES_PER_KERNEL_BLOCK = 256


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range of finite values, including empty bins.

    The last bin is closed, and the range of a constant group is padded by 0.5 on each side. ``weight`` names a count
    column if the input is pre-aggregated. Returns ``by``, ``bin``, ``lower_edge``, ``upper_edge``, ``width``,
    ``n_rows`` and ``density``; groups with a null key are dropped.
    """
    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(
        *by, finite(value_col).alias("_value"), row_weight.alias("n_rows")
    ).dropna()
    padding = when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    range_aggs = {
        "_low": F.min("_value") - padding,
        "_high": F.max("_value") + padding,
        "_total": F.sum("n_rows"),
    }
    ranges_df = broadcast_if_small(
        values_df.groupBy(*by)
        .agg(*[c.alias(name) for name, c in range_aggs.items()])
        .dropna()
    )
    if by:
        with_range_df = values_df.join(ranges_df, list(by))
    else:
        with_range_df = values_df.withColumns(
            dict(zip(range_aggs, map(lit, ranges_df.first() or (0.0, 1.0, 0))))
        )

    binned_df = with_range_df.select(
        *ranges_df.columns,
        bin_index("_value", "_low", "_high", bins).alias("bin"),
        "n_rows",
    )
    empty_bins_df = ranges_df.select(
        "*",
        explode(sequence(lit(0), lit(bins - 1))).alias("bin"),
        lit(0).alias("n_rows"),
    )
    counts_df = (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    width = (col("_high") - col("_low")) / bins
    return counts_df.select(
        *by,
        "bin",
        (col("_low") + col("bin") * width).alias("lower_edge"),
        (col("_low") + (col("bin") + 1) * width).alias("upper_edge"),
        width.alias("width"),
        "n_rows",
        try_divide("n_rows", width * col("_total")).alias("density"),
    )


def element_counts(df: DataFrame, vector_col: str) -> DataFrame:
    """Count the occurrences of each ``value`` across all elements of an array column, as ``n_cells``."""
    return (
        df.select(explode(vector_col).alias("value"))
        .groupBy("value")
        .agg(count("*").alias("n_cells"))
    )


def _kernel_sums(
    values: np.ndarray, counts: np.ndarray, grid: np.ndarray, bandwidth: float
) -> np.ndarray:
    sums = np.zeros(len(grid))
    order = np.argsort(values)
    for start in range(0, len(order), VALUES_PER_KERNEL_BLOCK):
        block = order[start : start + VALUES_PER_KERNEL_BLOCK]
        support = (
            values[block[0]] - KERNEL_CUTOFF_BANDWIDTHS * bandwidth,
            values[block[-1]] + KERNEL_CUTOFF_BANDWIDTHS * bandwidth,
        )
        grid_slice = slice(*np.searchsorted(grid, support))
        sums[grid_slice] += (
            np.exp(-0.5 * ((grid[grid_slice, None] - values[block]) / bandwidth) ** 2)
            @ counts[block]
        )
    return sums


def gaussian_density(
    df: DataFrame, columns: Sequence[str], n_points: int = 1000
) -> DataFrame:
    """Compute each column's Gaussian KDE with Scott's bandwidth, on a grid twice as wide as the column's range.

    Rows are pre-aggregated by value, then each task sums the kernels for its partition. Constant columns produce no rows.
    """
    agg_functions = count, F.min, F.max, stddev_samp
    column_stats = df.agg(
        *[struct(*[agg(finite(name)) for agg in agg_functions]) for name in columns]
    ).first()
    kde_params = [
        (name, n, low, high, std * n**-0.2)
        for name, (n, low, high, std) in zip(columns, column_stats)
        if low != high
    ]

    def compute_partial_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_ids, values, counts = (column.to_numpy() for column in batch.columns)
            for column_id in np.unique(column_ids):
                name, n, low, high, bandwidth = kde_params[column_id]
                grid = np.linspace(
                    low - (high - low) / 2, high + (high - low) / 2, n_points
                )
                mask = column_ids == column_id
                density = _kernel_sums(values[mask], counts[mask], grid, bandwidth) / (
                    n * bandwidth * math.sqrt(math.tau)
                )
                grid_indices = np.arange(n_points, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "column_name": [name] * n_points,
                        "grid_index": grid_indices,
                        "x": grid,
                        "density": density,
                    }
                )

    values = array(*[finite(name) for name, *_ in kde_params]).cast("array<double>")
    return (
        df.select(posexplode(values))
        .dropna()
        .groupBy("pos", "col")
        .count()
        .mapInArrow(
            compute_partial_densities,
            "column_name string, grid_index int, x double, density double",
        )
        .groupBy("column_name", "grid_index", "x")
        .agg(F.sum("density").alias("density"))
    )


def pairwise_bin_counts(
    df: DataFrame, measures: Sequence[str], by: str, bins: int
) -> DataFrame:
    """Compute a ``bins`` x ``bins`` 2-D histogram per group for every pair of measures, omitting empty cells.

    The measures must be finite. Bin ranges are computed over the whole table, not per group.
    """
    ranges = value_ranges(df, measures)
    binned_df = df.withColumns(
        {
            name: bin_index(name, lit(low), lit(high), bins)
            for name, (low, high) in ranges.items()
        }
    )
    pair_structs = [
        struct(
            lit(x).alias("x_measure"),
            lit(y).alias("y_measure"),
            by,
            col(x).alias("x_bin"),
            col(y).alias("y_bin"),
        )
        for x, y in combinations(measures, 2)
    ]
    pairs_df = binned_df.select(inline(array(*pair_structs)))
    return pairs_df.groupBy(*pairs_df.columns).agg(count("*").alias("n_rows"))
