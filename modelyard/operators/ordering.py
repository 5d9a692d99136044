"""Exact row numbers and running totals that scale to skewed groups.

A window partitioned by group sends each group to a single task. This module range-partitions the table into key
ranges of similar size instead, so a large group spans many ranges. Windows run within a range, and only groups at a
range boundary need subtotals from other ranges: at most two small rows per range, which are broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    isnull,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.session import get_shuffle_partitions

RANGES_PER_REDUCER = 4
MAX_RANGE_BITS = 14
SAMPLES_PER_RANGE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def descending_sort_keys(column: ColumnLike) -> list[Column]:
    """Return ascending sort keys that put a numeric column in descending order, nulls last."""
    return [isnull(column), -as_column(column)]


def _to_struct(columns: Sequence[ColumnLike]) -> Column:
    fields = [
        as_column(column).alias(f"k{i}") for i, column in enumerate(columns or [lit(0)])
    ]
    return struct(*fields)


def _range_bounds(keys_df: DataFrame, n_ranges: int) -> list[str]:
    """Return ``n_ranges - 1`` ascending bounds, as JSON, that split the distinct keys into ranges of similar size."""
    sampled_df = keys_df.orderBy(xxhash64("_key")).limit(n_ranges * SAMPLES_PER_RANGE)
    sorted_keys = transform(
        sort_array(collect_list("_key")),
        lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS),
    )
    json_keys = list(dict.fromkeys(sampled_df.agg(sorted_keys).first()[0]))
    return (
        [json_keys[i * len(json_keys) // n_ranges] for i in range(1, n_ranges)]
        if json_keys
        else []
    )


def _with_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    sample: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_group`` and ``_range``, and return all rows plus the subset whose group may span multiple ranges."""
    n_bits = min(
        (get_shuffle_partitions(df.sparkSession) * RANGES_PER_REDUCER - 1).bit_length(),
        MAX_RANGE_BITS,
    )
    key = struct(
        _to_struct(group_by).alias("group"), _to_struct(order_by).alias("order")
    )
    keys_df = sample.select(key.alias("_key"))
    bounds = _range_bounds(keys_df, 2**n_bits)
    bounds_type = ArrayType(keys_df.schema["_key"].dataType)

    def parse_bounds(json_keys: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(json_keys)}]"), bounds_type, _LOSSLESS_JSON_OPTIONS
        )

    # Unroll the binary search into one projection per bit so that it runs in generated code.
    ranged_df = df.withColumns({"_key": key, "_range": lit(0)})
    range_id = col("_range")
    for bit in reversed(range(n_bits)):
        pivot = get(parse_bounds(bounds[2**bit - 1 :: 2 ** (bit + 1)]), range_id)
        ranged_df = ranged_df.withColumn(
            "_range", range_id * 2 + when(col("_key") >= pivot, 1).otherwise(0)
        )

    group = col("_key.group")
    bound_groups = parse_bounds(bounds)["group"]
    on_boundary = group.eqNullSafe(get(bound_groups, range_id - 1)) | group.eqNullSafe(
        get(bound_groups, range_id)
    )
    # Filter by exploding to zero or one row. A plain filter would be pushed down and repeat the binary search.
    return ranged_df.withColumn("_group", group), ranged_df.withColumn(
        "_group", explode(when(on_boundary, array(group)))
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    measures: Mapping[str, ColumnLike],
    *,
    following: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total (``<name>_so_far``) and group total (``<name>_total``).

    Args:
        group_by: Grouping columns. If empty, the whole table is one group.
        order_by: Ascending sort keys that uniquely identify a row within its group. See ``descending_sort_keys``.
        measures: Non-null expressions to sum, keyed by name.
        following: A column that increases with the sort order. Its lead value is added as ``next_<name>``.
        sample: A table with the same keys that is cheaper to scan, such as the input of an aggregation. It is only
            used to choose the range bounds and never affects the result.
    """
    ranged_df, boundary_df = _with_ranges(
        df, group_by, order_by, df if sample is None else sample
    )

    local_window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    local_running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    subtotals, carry_cols, output_cols = [], {}, {}
    for name, measure in measures.items():
        subtotals.append(F.sum(measure).alias(f"_{name}"))
        carry_cols[f"_{name}_before"] = F.sum(f"_{name}").over(preceding_window)
        carry_cols[f"_{name}_all"] = F.sum(f"_{name}").over(group_total_window)
        output_cols[f"{name}_so_far"] = F.sum(measure).over(
            local_running_window
        ) + zeroifnull(f"_{name}_before")
        output_cols[f"{name}_total"] = coalesce(
            f"_{name}_all", F.sum(measure).over(local_total_window)
        )
    if following:
        subtotals.append(F.min(following).alias("_first"))
        carry_cols["_next"] = lead("_first").over(group_window)
        output_cols[f"next_{following}"] = coalesce(
            lead(following).over(local_window), "_next"
        )

    carry_df = (
        boundary_df.groupBy("_range", "_group").agg(*subtotals).withColumns(carry_cols)
    )
    joined_df = ranged_df.join(
        broadcast(carry_df.select("_range", "_group", *carry_cols)),
        ["_range", "_group"],
        "left",
    )
    return joined_df.withColumns(output_cols).select(*df.columns, *output_cols)


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str,
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive 1-based bigint row number within each group. See ``with_running_totals`` for the arguments."""
    numbered_df = with_running_totals(
        df, group_by, order_by, {"rows": lit(1)}, sample=sample
    )
    return numbered_df.select(*df.columns, col("rows_so_far").alias(output_col))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending order, with a 1-based row number in ``rank_col``."""
    # Up to this threshold Spark applies the group limit before the shuffle, so skewed groups cost nothing extra.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_number(df, group_by, order_by, rank_col)
    return ranked_df.where(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )
