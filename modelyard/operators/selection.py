"""Column selection, row filtering and helpers for applying user-defined Python functions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnan,
    isnotnull,
    lit,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.numeric import finite


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in _floating_columns(df)}
    )


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that they fail every comparison instead of passing ``>``."""
    return df.withColumns({name: finite(name) for name in _floating_columns(df)})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null, NaN or infinite."""
    return non_finite_as_null(df).dropna(subset=list(columns))


def null_safe_isin(column: ColumnLike, values: Iterable[Any]) -> Column:
    """Apply ``isin`` but return false instead of null, so that a negated filter keeps missing values."""
    return coalesce(as_column(column).isin(*values), lit(False))


def matches(text: ColumnLike, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether a regular expression matches anywhere in the text, optionally ignoring ASCII case."""
    return as_column(text).rlike(f"(?i){pattern}" if ignore_case else pattern)


def with_condition(
    df: DataFrame, output_col: str, condition: str, params: Mapping[str, Any]
) -> DataFrame:
    """Add the result of a SQL condition whose ``:name`` parameters are bound from ``params``, never interpolated."""
    escaped_condition = condition.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(
        f"SELECT *, ({escaped_condition}) AS `{output_col}` FROM {{rows}}",
        args=dict(params),
        rows=df,
    )


def select_cohorts(
    df: DataFrame, conditions: Mapping[str, Column], output_col: str = "cohort"
) -> DataFrame:
    """Return one row for each input row and named condition that it satisfies, in a single scan."""
    cohort_names = array(
        *[when(condition, cohort) for cohort, condition in conditions.items()]
    )
    return df.withColumn(output_col, explode(cohort_names)).where(isnotnull(output_col))


def apply_to_rows(
    row_fn: Callable[[pd.Series], Any], columns: Sequence[str], result_type: str
) -> Column:
    """Apply a Python function to each row with an Arrow-batched pandas UDF. Prefer a native column expression."""

    def apply(batch: pd.DataFrame) -> pd.Series:
        return batch.apply(row_fn, axis="columns", result_type="reduce")

    return pandas_udf(apply, result_type)(struct(*columns))


def apply_to_batches(
    df: DataFrame, transform: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to the DataFrame, one batch of rows at a time."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(transform, batches)

    return df.mapInPandas(apply, schema)
