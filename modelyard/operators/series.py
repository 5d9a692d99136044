"""Window operations over ordered series, such as rewards by episode. A single series may span the whole table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from modelyard.functions.arrays import euclidean_distance
from modelyard.functions.columns import ColumnLike
from modelyard.functions.numeric import block_index
from modelyard.operators.ordering import top_n_per_group, with_running_totals

ROWS_PER_CHUNK = 4096


def with_trailing_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    size: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add window columns over the current row and up to ``size - 1`` preceding rows, plus ``position`` and ``length``.

    Each series is split into chunks, and the last rows of a chunk are replicated into the next one as overlap.
    """
    chunk_rows = max(chunk_rows, size)
    numbered = with_running_totals(
        df, partition_by, [order_by], {"rows": lit(1)}
    ).withColumnsRenamed({"rows_so_far": "position", "rows_total": "length"})
    primary_chunk = block_index("position", chunk_rows)
    last_chunk = block_index(col("position") + size - 1, chunk_rows)
    replicated = numbered.withColumn(
        "_stretch", explode(sequence(primary_chunk, last_chunk))
    )
    windowed = replicated.withColumns(
        dict(
            build_columns(
                Window.partitionBy(*partition_by, "_stretch").orderBy("position")
            )
        )
    )
    return windowed.where(col("_stretch") == primary_chunk).drop("_stretch")


def rolling_mean(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value_col: str,
    size: int,
    chunk_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return the ``mean`` of each full window of ``size`` rows at its last row. Shorter series are left unsmoothed."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_mean": avg(value_col).over(
                window.rowsBetween(1 - size, Window.currentRow)
            )
        }

    is_short = col("length") < size
    return (
        with_trailing_window(
            df.select(*partition_by, order_by, value_col),
            partition_by,
            order_by,
            size,
            build_columns,
            chunk_rows,
        )
        .where(is_short | (col("position") >= size))
        .select(
            *partition_by,
            order_by,
            when(is_short, 1).otherwise(size).alias("window_size"),
            when(is_short, col(value_col)).otherwise(col("_mean")).alias("mean"),
        )
    )


def step_changes(
    df: DataFrame, partition_by: Sequence[str], order_by: str, vector_col: str
) -> DataFrame:
    """Return each vector's Euclidean distance from the previous one, omitting the first row of each series."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {"_previous": lag(vector_col).over(window)}

    lagged = with_trailing_window(
        df.select(*partition_by, order_by, vector_col),
        partition_by,
        order_by,
        2,
        build_columns,
    )
    step_change = euclidean_distance(vector_col, "_previous").alias("step_change")
    return lagged.where(col("position") > 1).select(
        *partition_by, order_by, step_change
    )


def latest(
    df: DataFrame, partition_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the ``n`` rows of each series with the highest ``order_by``, which must be an integer column."""
    return top_n_per_group(df, partition_by, [bitwise_not(order_by)], n, "_place").drop(
        "_place"
    )


def trailing_mean(
    df: DataFrame, partition_by: Sequence[str], order_by: str, value_col: str, n: int
) -> DataFrame:
    """Aggregate each series' last ``n`` rows into ``last`` (max ``order_by``), ``window_size`` and ``recent_mean``."""
    recent = latest(
        df.select(*partition_by, order_by, value_col), partition_by, order_by, n
    )
    return recent.groupBy(*partition_by).agg(
        F.max(order_by).alias("last"),
        count("*").cast("int").alias("window_size"),
        avg(value_col).alias("recent_mean"),
    )


def cumulative_share(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    value_col: str,
    threshold: float,
) -> DataFrame:
    """Add each row's ``position`` and the ``cumulative_share`` of a non-negative value in its series.

    ``kept`` is true up to and including the first row that reaches ``threshold``.
    """
    totals = with_running_totals(
        df, partition_by, order_by, {"rows": lit(1), "amount": value_col}
    )
    previous_share = try_divide(col("amount_so_far") - col(value_col), "amount_total")
    return totals.select(
        *df.columns,
        col("rows_so_far").alias("position"),
        try_divide("amount_so_far", "amount_total").alias("cumulative_share"),
        (previous_share < threshold).alias("kept"),
    )
