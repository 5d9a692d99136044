"""Feature scalers that are fitted on one DataFrame and can then be applied to others, saved and reloaded."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit

from modelyard.functions.arrays import elementwise, vector_literal
from modelyard.functions.columns import ColumnLike
from modelyard.functions.numeric import finite
from modelyard.operators.moments import Moments, vector_moments
from modelyard.operators.quantiles import value_ranges
from modelyard.sources.small import create_local_dataframe


@dataclass(frozen=True)
class StandardScaler:
    """Centres vectors and divides by the population standard deviation, or by 1 for a constant feature."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "StandardScaler":
        """Build a scaler from precomputed moments."""
        has_variance = moments.varies
        return cls(
            np.where(has_variance, moments.mean, moments.low),
            np.where(has_variance, moments.std(ddof=0), 1.0),
        )

    @classmethod
    def centring(cls, moments: Moments, scale: float = 1.0) -> "StandardScaler":
        """Build a scaler that centres each feature and divides all of them by the same ``scale``."""
        return cls(moments.mean, np.full_like(moments.mean, scale))

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str) -> "StandardScaler | None":
        """Fit on complete vectors in a single scan. Return ``None`` if there are no rows."""
        moments = vector_moments(df, vector_col, covariance=False)
        return moments and cls.of(moments)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Scale a NumPy array of rows."""
        return (rows - self.mean) / self.scale

    def scaled(self, vector_col: ColumnLike) -> Column:
        """Scale a vector column."""
        feature_stats = arrays_zip(
            vector_literal(self.mean), vector_literal(self.scale)
        )
        return elementwise(
            vector_col,
            feature_stats,
            lambda value, stats: (value - stats["0"]) / stats["1"],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        rows = zip(range(len(self.mean)), self.mean, self.scale)
        return create_local_dataframe(
            spark, rows, "feature int, mean double, scale double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "StandardScaler":
        """Load a scaler from the output of ``to_table``."""
        _, mean, scale = zip(*sorted(table.collect()))
        return cls(np.array(mean), np.array(scale))


@dataclass(frozen=True)
class MinMaxScaler:
    """Maps each column's fitted range to [0, 1]. Constant columns map to 0 and non-finite values to null."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        """Compute each column's minimum and maximum in a single scan."""
        return cls(value_ranges(df, columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(
            {
                name: (finite(name) - lit(low)) / (1.0 if low == high else high - low)
                for name, (low, high) in self.ranges.items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted ranges as a DataFrame with one row per column."""
        rows = [(name, *bounds) for name, bounds in self.ranges.items()]
        return create_local_dataframe(
            spark, rows, "column_name string, low double, high double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "MinMaxScaler":
        """Load a scaler from the output of ``to_table``."""
        return cls({name: (low, high) for name, low, high in table.collect()})
