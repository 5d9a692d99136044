"""Data quality checks for missing values, range violations, outliers and duplicates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from modelyard.functions.numeric import EDGE_TOLERANCE, finite
from modelyard.operators.grouping import overall
from modelyard.operators.ordering import with_row_number
from modelyard.operators.profiling import (
    STATISTICS_SCHEMA,
    aggregate_each,
    get_summary_statistics,
)
from modelyard.operators.quantiles import ColumnSummary, summarize
from modelyard.operators.selection import nan_as_null


@dataclass(frozen=True)
class RangeRule:
    """A named validation rule that fails if any finite value of ``column`` satisfies ``is_violation``."""

    name: str
    column: str
    is_violation: Callable[[Column], Column]


def count_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the null/NaN count of each column with missing values, highest first."""
    n_rows, *non_null_counts = (
        nan_as_null(df).agg(F.count("*"), *map(F.count, df.columns)).first()
    )
    return n_rows, {
        name: n_rows - count
        for count, name in sorted(zip(non_null_counts, df.columns))
        if count < n_rows
    }


def count_missing_patterns(df: DataFrame, top_n: int = 4) -> DataFrame:
    """Count rows by missingness pattern: a comma-separated list of the ``top_n`` sparsest columns that a row lacks."""
    n_rows, missing_counts = count_missing(df)
    pattern = concat_ws(
        ",", *[when(isnull(name), name) for name in list(missing_counts)[:top_n]]
    )
    patterns_df = (
        nan_as_null(df)
        .groupBy(pattern.alias("pattern"))
        .agg(F.count("*").alias("n_rows"))
    )
    return patterns_df.withColumn("share", try_divide("n_rows", lit(n_rows)))


def check_ranges(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Evaluate each rule and report the number of values checked, their min and max, and the violation count."""

    def build_aggregates(rule: RangeRule) -> dict[str, Column]:
        value = finite(rule.column)
        n_violations = count_if(rule.is_violation(value))
        return {
            "n_checked": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "n_violations": n_violations,
            "passed": n_violations == 0,
        }

    return aggregate_each(
        df, "rule", {rule.name: build_aggregates(rule) for rule in rules}
    )


def _iqr_outlier_columns(
    name: str, summary: ColumnSummary, iqr_multiplier: float
) -> dict[str, Column]:
    lower, upper = (
        lit(fence).cast("double") for fence in summary.fences(iqr_multiplier)
    )
    value = finite(name)
    side = when(value < lower - EDGE_TOLERANCE, "low").when(
        value > upper + EDGE_TOLERANCE, "high"
    )
    return {
        "outlier_value": value,
        "side": side,
        "lower_fence": lower,
        "upper_fence": upper,
    }


def find_outliers(
    df: DataFrame, key_col: str, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per value outside its column's IQR fences. Values on a fence are not outliers."""
    structs = []
    for name, summary in summarize(df, columns, [0.25, 0.75], moments=False).items():
        fields = {
            "column_name": lit(name),
            key_col: col(key_col),
            **_iqr_outlier_columns(name, summary, iqr_multiplier),
        }
        structs.append(
            struct(*[column.alias(field) for field, column in fields.items()])
        )
    return df.select(inline(array(*structs))).where(isnotnull("side"))


def measurement_report(
    df: DataFrame, summaries: Mapping[str, ColumnSummary], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Report each measure's statistics, negative count, IQR fences, and outlier count and percentage of all rows."""
    statistic_names = [field.split()[0] for field in STATISTICS_SCHEMA.split(", ")]

    def build_aggregates(name: str, summary: ColumnSummary) -> dict[str, Column]:
        outlier_cols = _iqr_outlier_columns(name, summary, iqr_multiplier)
        statistics = zip(statistic_names, get_summary_statistics(summary))
        return {
            "n_present": lit(summary.n).cast("bigint"),
            "n_missing": lit(summary.n_rows - summary.n).cast("bigint"),
            **{field: lit(value).cast("double") for field, value in statistics},
            "n_negative": count_if(finite(name) < 0),
            "lower_fence": outlier_cols["lower_fence"],
            "upper_fence": outlier_cols["upper_fence"],
            "n_outliers": F.count(outlier_cols["side"]),
            "outlier_pct": try_divide(
                F.count(outlier_cols["side"]) * 100, F.count("*")
            ),
        }

    return aggregate_each(
        df,
        "measure",
        {name: build_aggregates(name, summary) for name, summary in summaries.items()},
    )


def find_duplicate_groups(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the values, ``first_id`` and ``n_rows`` of each duplicate group on ``columns``, treating NaN as null."""
    groups_df = (
        nan_as_null(df)
        .groupBy(*columns)
        .agg(F.min(key_col).alias("first_id"), F.count("*").alias("n_rows"))
    )
    return groups_df.where(col("n_rows") > 1)


def rank_duplicate_groups(groups_df: DataFrame) -> DataFrame:
    """Add each group's size rank (``place``) and ``total_duplicates``, the number of rows deduplication would drop."""
    ranked_df = with_row_number(groups_df, [], [-col("n_rows"), "first_id"], "place")
    return ranked_df.withColumn(
        "total_duplicates", overall(groups_df, F.sum(col("n_rows") - 1))
    )
