"""Numeric expressions that treat null, NaN and infinity as missing and never fail on invalid values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    least,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from modelyard.functions.columns import ColumnLike, as_column

# Prevents floating-point error from pushing a value across a bin edge or an outlier threshold.
EDGE_TOLERANCE = 1e-9


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark sorts above infinity), else null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: ColumnLike) -> Column:
    """Cast the value to double, returning null if it is not finite."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def finite_or(value: ColumnLike, default: float) -> Column:
    """Cast the value to double, returning ``default`` if it is not finite."""
    return finite(value).otherwise(float(default))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional for precision, recall and F1."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_divide(value: ColumnLike, divisor: float) -> Column:
    """Compute ``floor(value / divisor)`` as a double, even outside the bigint range that ``floor`` is limited to."""
    quotient = as_column(value) / divisor
    return when(F.abs(quotient) < 2.0**52, floor(quotient).cast("double")).otherwise(
        quotient
    )


def block_index(index: ColumnLike, size: int) -> Column:
    """Compute ``floor(index / size)`` in integer arithmetic, which is exact for negative and very large indexes."""
    index = as_column(index).cast("bigint")
    return call_function("div", index - pmod(index, lit(size)), lit(size))


def round_half_even(value: ColumnLike, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy and pandas."""
    return rint(as_column(value) * 10.0**decimals) / 10.0**decimals


def bin_index(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, bins: int
) -> Column:
    """Return the 0-based equal-width bin of a value in ``[low, high]``. The last bin is closed; zero width gives 0."""
    low = as_column(low)
    position = ratio_or_zero((as_column(value) - low) * bins, as_column(high) - low)
    return least(floor(position + EDGE_TOLERANCE), lit(bins - 1)).cast("int")


def band(
    value: ColumnLike, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold the value meets. Other values, including missing, get the last label."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError(
            f"{len(thresholds)} thresholds need {len(thresholds) + 1} band names, not {len(labels)}"
        )
    cases = [
        when(finite(value) >= threshold, label)
        for threshold, label in zip(thresholds, labels)
    ]
    return coalesce(*cases, lit(labels[-1]))
