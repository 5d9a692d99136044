"""Column profiling. Each profile takes a fixed number of scans, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from modelyard.functions.numeric import finite
from modelyard.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    ColumnSummary,
    summarize,
)
from modelyard.operators.selection import numeric_columns
from modelyard.session import run_in_parallel
from modelyard.sources.small import create_local_dataframe

STATISTICS_SCHEMA = "mean double, std double, min_value double, q1 double, median double, q3 double, max_value double"
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def aggregate_each(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate same-schema sets of aggregates in one scan and return one row per set, labelled in ``label_col``."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *[column.alias(field) for field, column in fields.items()],
        )
        for label, fields in aggregates.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def get_summary_statistics(summary: ColumnSummary | None) -> tuple[float | None, ...]:
    """Return the statistics in ``STATISTICS_SCHEMA`` order, or all ``None`` for a non-numeric column."""
    if summary is None:
        return (None,) * 7
    return (
        summary.mean,
        summary.std,
        summary.low,
        *(summary.quantiles[p] for p in QUARTILES),
        summary.high,
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_present``, exact ``n_distinct``, ``top_value`` and ``top_count`` for each non-empty column.

    Values are cast to strings. Ties for the most frequent value go to the lowest in code point order.
    """
    numeric_cols = numeric_columns(df)
    # Adding zero normalises -0.0 to 0.0, which would otherwise cast to a different string.
    string_cols = [
        (finite(name) + 0.0 if name in numeric_cols else col(name)).cast("string")
        for name in columns
    ]
    grouped = (
        df.select(posexplode(array(*string_cols)).alias("position", "value"))
        .dropna()
        .groupBy("position", "value")
    )
    most_frequent = F.min(struct(-col("count"), "value"))
    return (
        grouped.count()
        .groupBy(get(lit(list(columns)), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("n_present"),
            count("*").alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's missing and distinct counts, plus summary statistics if numeric and the mode otherwise."""
    spark = df.sparkSession
    n_rows, summaries, frequencies = run_in_parallel(
        spark,
        df.count,
        lambda: summarize(df, numeric_columns(df)),
        value_frequencies(df, df.columns).collect,
    )
    frequencies_by_col = {name: counts for name, *counts in frequencies}

    def build_row(name: str) -> tuple:
        n_present, n_distinct, *top = frequencies_by_col.get(name, (0, 0, None, None))
        n_missing = n_rows - n_present
        missing_pct = 100 * n_missing / n_rows if n_rows else None
        top = (None, None) if name in summaries else top
        return (
            name,
            n_present,
            n_missing,
            missing_pct,
            n_distinct,
            *get_summary_statistics(summaries.get(name)),
            *top,
        )

    schema = (
        "column_name string, n_present bigint, n_missing bigint, missing_pct double, n_distinct bigint, "
        f"{STATISTICS_SCHEMA}, top_value string, top_count bigint"
    )
    return create_local_dataframe(spark, map(build_row, df.columns), schema)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and column types."""
    types = map_from_arrays(lit(df.columns), lit([dtype for _, dtype in df.dtypes]))
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        types.alias("column_types"),
    )


def dataset_shape(
    class_counts_df: DataFrame, label_col: str, n_features: int
) -> DataFrame:
    """Return one row of sample, feature and class counts, given ``n_rows`` per label (a null label if unlabelled)."""
    n_samples = zeroifnull(F.sum("n_rows")).alias("n_samples")
    return class_counts_df.agg(
        n_samples,
        lit(n_features).alias("n_features"),
        count(label_col).alias("n_classes"),
    )


def quantile_table(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact interpolated percentiles of each column's finite values."""
    summaries = summarize(
        df, columns, [pct / 100 for pct in percentiles], moments=False
    )
    rows = [
        (name, pct, summary.n, summary.quantiles[pct / 100])
        for name, summary in summaries.items()
        for pct in percentiles
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, pct int, n bigint, quantile_value double",
    )


def describe_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute central tendency, dispersion and bias-corrected skewness and kurtosis of each column's finite values."""

    def build_row(name: str, summary: ColumnSummary) -> tuple:
        value_range = summary.high - summary.low if summary.n else None
        basic_stats = summary.total or 0.0, summary.mean, summary.quantiles[0.5]
        return (
            name,
            summary.n,
            *basic_stats,
            value_range,
            summary.std,
            summary.skewness,
            summary.kurtosis,
        )

    schema = (
        "column_name string, n bigint, total double, mean double, median double, value_range double, std double, "
        "skewness double, kurtosis double"
    )
    return create_local_dataframe(
        df.sparkSession,
        [build_row(*item) for item in summarize(df, columns, [0.5]).items()],
        schema,
    )


def approx_profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns in one scan: exact count, min and max, and quartiles and cardinality from mergeable sketches."""

    def build_aggregates(name: str) -> dict[str, Column]:
        quartiles = percentile_approx(name, list(QUARTILES), SKETCH_ACCURACY)
        hll_sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return {
            "n": count(name),
            "min_value": F.min(name),
            **{field: quartiles[i] for i, field in enumerate(("q1", "median", "q3"))},
            "max_value": F.max(name),
            "n_distinct": hll_sketch_estimate(hll_sketch),
        }

    finite_df = df.select(*[finite(name).alias(name) for name in columns])
    return aggregate_each(
        finite_df, "column_name", {name: build_aggregates(name) for name in columns}
    )
