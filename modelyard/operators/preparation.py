"""Feature preprocessing: imputation, category normalisation, one-hot encoding and label encoding.

The output vectors are dense and support up to ``MAX_CATEGORIES`` values. For higher cardinality, see ``categories``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    posexplode,
    raise_error,
    when,
    zeroifnull,
)

from modelyard.functions.arrays import all_finite
from modelyard.functions.columns import ColumnLike, as_column, constant
from modelyard.functions.numeric import finite_or
from modelyard.functions.text import normalize_category
from modelyard.operators.quantiles import summarize
from modelyard.session import run_in_parallel
from modelyard.sources.small import collect_at_most, create_local_dataframe

MAX_CATEGORIES = 10_000
UNKNOWN_CATEGORY = "unknown"
ENCODER_SCHEMA = "position int, column_name string, median double, mode string, categories array<string>"


def class_names(df: DataFrame, label_col: str) -> list[Any]:
    """Return the distinct non-null labels in ascending order (code point order for strings)."""
    rows = collect_at_most(
        df.select(label_col).dropna().distinct(),
        MAX_CATEGORIES,
        f"classes in {label_col}",
    )
    return sorted(name for (name,) in rows)


def class_number(label: ColumnLike, classes: Sequence[str]) -> Column:
    """Encode a label as its 0-based index in ``classes``, or null if it is not found."""
    position = array_position(
        constant(list(classes), "array<string>"), as_column(label)
    )
    return when(position > 0, position - 1).cast("int")


def class_name(index: ColumnLike, classes: Sequence[str]) -> Column:
    """Decode a class index to its label. This is the inverse of ``class_number``."""
    return get(constant(list(classes), "array<string>"), as_column(index).cast("int"))


def balanced_class_weights(
    df: DataFrame, label_col: str, n_classes: int
) -> list[float]:
    """Return a weight per class index that gives every observed class the same total weight. Absent classes get 0."""
    class_counts = dict(
        collect_at_most(
            df.groupBy(label_col).count(), n_classes, f"classes in {label_col}"
        )
    )
    mean_count = sum(class_counts.values()) / max(len(class_counts), 1)
    return [
        mean_count / class_counts[index] if index in class_counts else 0.0
        for index in range(n_classes)
    ]


def one_hot(value: ColumnLike, categories: Sequence[str]) -> Column:
    """One-hot encode a value as an array of 0/1 indicators. A null or unseen value gives all zeros."""
    # Slice a constant array containing a single 1, so the value is looked up only once.
    n = len(categories)
    position = zeroifnull(
        array_position(constant(list(categories), "array<string>"), as_column(value))
    )
    return F.slice(
        constant([0] * (n - 1) + [1] + [0] * n, "array<int>"),
        (n + 1 - position).cast("int"),
        n,
    )


def assert_no_missing(vector_col: str) -> Column:
    """Return the vector unchanged, or fail the job if it contains a missing or non-finite value."""
    return when(all_finite(vector_col), col(vector_col)).otherwise(
        raise_error("a feature value is still missing")
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted imputer and one-hot encoder: exact medians of numeric columns, modes and values of categorical ones."""

    medians: Mapping[str, float]
    modes: Mapping[str, str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "FeatureEncoder":
        """Fit on all rows of ``df``."""
        return cls.fit_each(df, numeric_cols, categorical_cols, [lit(True)])[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        filters: Sequence[Column],
    ) -> list["FeatureEncoder"]:
        """Fit one encoder per row filter, such as each fold's training split, sharing the same scans."""
        masked_cols = {
            f"{i} {name}": when(condition, col(name))
            for i, condition in enumerate(filters)
            for name in numeric_cols
        }
        summaries, category_counts = run_in_parallel(
            df.sparkSession,
            lambda: summarize(df, masked_cols, [0.5], moments=False),
            lambda: _count_categories(df, categorical_cols, filters),
        )

        def build_encoder(index: int) -> FeatureEncoder:
            medians = {
                name: summaries[f"{index} {name}"].quantiles[0.5] or 0.0
                for name in numeric_cols
            }
            observed_counts = {
                name: {
                    value: counts[index]
                    for value, counts in category_counts[name].items()
                    if counts[index]
                }
                or {UNKNOWN_CATEGORY: 0}
                for name in categorical_cols
            }
            modes = {
                name: max(sorted(counts), key=counts.get)
                for name, counts in observed_counts.items()
            }
            return cls(
                medians,
                modes,
                {name: sorted(counts) for name, counts in observed_counts.items()},
            )

        return [build_encoder(i) for i in range(len(filters))]

    def filled(self) -> dict[str, Column]:
        """Return an expression per input column that imputes missing values and normalises categories."""
        numeric_exprs = {
            name: finite_or(name, median) for name, median in self.medians.items()
        }
        return numeric_exprs | {
            name: coalesce(normalize_category(name), lit(mode))
            for name, mode in self.modes.items()
        }

    def feature_names(self, drop_first: bool = False) -> list[str]:
        """Return the name of each element of ``features``."""
        one_hot_names = [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values[drop_first:]
        ]
        return [*self.medians, *one_hot_names]

    def features(self, drop_first: bool = False) -> Column:
        """Assemble the feature vector from raw columns. ``drop_first`` omits each column's first category."""
        imputed_cols = self.filled()
        one_hot_cols = [
            one_hot(imputed_cols[name], values[drop_first:])
            for name, values in self.categories.items()
        ]
        return concat(
            array(*[imputed_cols[name] for name in self.medians]), *one_hot_cols
        ).cast("array<double>")

    def transform(self, df: DataFrame, drop_first: bool = False) -> DataFrame:
        """Impute the input columns, and add ``features`` and a one-hot ``<name>_flags`` per categorical column."""
        one_hot_cols = {
            f"{name}_flags": one_hot(name, values[drop_first:])
            for name, values in self.categories.items()
        }
        encoded_df = df.withColumns(
            {**self.filled(), "features": self.features(drop_first)}
        )
        return encoded_df.withColumns(
            {**one_hot_cols, "features": assert_no_missing("features")}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted values to a DataFrame with one row per input column."""
        rows = [
            (
                position,
                name,
                self.medians.get(name),
                self.modes.get(name),
                self.categories.get(name),
            )
            for position, name in enumerate([*self.medians, *self.modes])
        ]
        return create_local_dataframe(spark, rows, ENCODER_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureEncoder":
        """Restore an encoder from the output of ``to_table``."""
        rows = sorted(df.collect())
        return cls(
            medians={row.column_name: row.median for row in rows if row.mode is None},
            modes={row.column_name: row.mode for row in rows if row.mode},
            categories={row.column_name: row.categories for row in rows if row.mode},
        )


def _count_categories(
    df: DataFrame, columns: Sequence[str], filters: Sequence[Column]
) -> dict[str, dict[str, list[int]]]:
    """Count the rows matching each filter, per column and normalised category."""
    category_counts = {name: {} for name in columns}
    if columns:
        exploded_df = df.select(
            "*",
            posexplode(array(*map(normalize_category, columns))).alias(
                "_column", "_value"
            ),
        )
        counts_df = (
            exploded_df.dropna(subset="_value")
            .groupBy("_column", "_value")
            .agg(array(*map(count_if, filters)))
        )
        for col_index, value, counts in collect_at_most(
            counts_df, MAX_CATEGORIES, "categories to one-hot encode"
        ):
            category_counts[columns[col_index]][value] = counts
    return category_counts
