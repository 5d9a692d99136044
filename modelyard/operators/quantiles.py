"""Summary statistics with exact quantiles, computed without sorting or shuffling the column.

Spark's exact ``percentile`` holds every distinct value in one buffer. This module uses a sketch only to bracket each
quantile; the next scan counts the values below the bracket and searches within it. Each scan narrows a bracket about
a thousandfold, so two scans are enough for 10^8 values and three for 10^11, for all columns at once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from modelyard.functions.columns import ColumnLike
from modelyard.functions.numeric import finite

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
# Initial bracket half-widths, in units of the sketch error. Small inputs need the wider ones to span a few ranks.
BRACKET_MARGINS = (4, 40, 400, math.inf)
MAX_SORTED_VALUES = 100_000


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics of a column's finite values. A statistic is ``None`` if there are too few values to compute it.

    ``moments`` holds the central moments of order 2, 3 and 4, if requested.
    """

    n_rows: int
    n: int
    total: float | None
    mean: float | None
    low: float | None
    high: float | None
    quantiles: Mapping[float, float | None]
    moments: Sequence[float] | None

    @property
    def std(self) -> float | None:
        """The sample standard deviation."""
        return (
            math.sqrt(self.moments[0] * self.n / (self.n - 1)) if self.n >= 2 else None
        )

    @property
    def skewness(self) -> float | None:
        """The bias-corrected skewness, 0 for a constant column."""
        if self.n < 3:
            return None
        n, (m2, m3, _) = self.n, self.moments
        return m2 and m3 / m2 / math.sqrt(m2) * math.sqrt(n * (n - 1)) / (n - 2)

    @property
    def kurtosis(self) -> float | None:
        """The bias-corrected excess kurtosis, 0 for a constant column."""
        if self.n < 4:
            return None
        n, (m2, _, m4) = self.n, self.moments
        return m2 and ((n + 1) * (m4 / m2 / m2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))

    def fences(self, iqr_multiplier: float = 1.5) -> tuple[float | None, float | None]:
        """Return Tukey's fences, which lie ``iqr_multiplier`` times the IQR below Q1 and above Q3."""
        if not self.n:
            return None, None
        q1 = self.quantiles[0.25]
        q3 = self.quantiles[0.75]
        return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def _approx_percentile_sql(value: str, probabilities: Sequence[float]) -> str:
    literals = ", ".join(f"{min(max(p, 0.0), 1.0)!r}D" for p in probabilities)
    return f"percentile_approx({value}, array({literals}), {SKETCH_ACCURACY})"


@dataclass(frozen=True)
class _Bracket:
    """An interval ``[low, high]`` covering a few adjacent 0-based ranks, with at most ``size`` values strictly inside."""

    column: str
    ranks: tuple[int, ...]
    low: float
    high: float
    size: float

    def aggregate(self) -> str:
        """Build SQL for the interior's start and stop ranks, plus either the target values or a finer sketch."""
        value = self.column
        low = f"{self.low!r}D"
        high = f"{self.high!r}D"
        start = f"count_if({value} <= {low})"
        interior = f"IF({value} > {low} AND {value} < {high}, {value}, NULL)"
        if self.size <= MAX_SORTED_VALUES:
            rank_exprs = [
                f"get(sort_array(collect_list({interior})), try_cast({rank} - {start} AS INT))"
                for rank in self.ranks
            ]
            values_sql = f"array({', '.join(rank_exprs)})"
        else:
            n_bins = SKETCH_ACCURACY // BRACKET_MARGINS[0]
            values_sql = _approx_percentile_sql(
                interior, [i / n_bins for i in range(n_bins + 1)]
            )
        return f"struct({start}, count_if({value} < {high}), {values_sql})"

    def resolve(
        self, rank: int, start: int, stop: int, values: Sequence[float]
    ) -> "float | _Bracket":
        """Return the value at ``rank``, or a narrower bracket around it, given the result of ``aggregate``."""
        if not start <= rank < stop:
            return self.low if rank < start else self.high
        if self.size <= MAX_SORTED_VALUES:
            return values[self.ranks.index(rank)]
        n_bins, count = len(values) - 1, stop - start
        low_idx = max((rank - start - 1) * n_bins // count - 1, 0)
        high_idx = min((rank - start + 2) * n_bins // count + 2, n_bins)
        return _Bracket(
            self.column,
            (rank,),
            values[low_idx],
            values[high_idx],
            (high_idx - low_idx + 2) / n_bins * count,
        )


def _interpolation_ranks(share: float, n: int) -> tuple[int, int]:
    return math.floor(share * (n - 1)), math.ceil(share * (n - 1))


def _bracket_ends(probabilities: Sequence[float]) -> list[tuple[float, float]]:
    return [
        (p, sign * margin)
        for p in probabilities
        for margin in BRACKET_MARGINS
        for sign in (-1, 1)
    ]


def _initial_brackets(
    value: str, stats: Row, probabilities: Sequence[float]
) -> list[_Bracket]:
    """Return the narrowest brackets that cover the sketch error plus three ranks. The min and max need no bracket."""
    n = stats.n
    bounds = dict(zip(_bracket_ends(probabilities), stats.ends))
    margin = next(
        margin for margin in BRACKET_MARGINS if (margin - 1) * n >= 3 * SKETCH_ACCURACY
    )
    size = min(n, 2 * (margin + 1) * n / SKETCH_ACCURACY)
    inner_probs = [p for p in probabilities if 0 < p < 1]
    return [
        _Bracket(
            value,
            _interpolation_ranks(p, n),
            bounds[p, -margin],
            bounds[p, margin],
            size,
        )
        for p in inner_probs
    ]


def _find_values_at_ranks(
    df: DataFrame, brackets: list[_Bracket], extra_aggs: Sequence[str]
) -> tuple[dict, Sequence[Row]]:
    """Return the value at each bracketed ``(column, rank)`` and the ``extra_aggs`` results from the first scan."""
    if not (brackets or extra_aggs):
        return {}, ()
    results = df.selectExpr(
        *[bracket.aggregate() for bracket in brackets], *extra_aggs
    ).first()
    rank_results = {
        (bracket.column, rank): bracket.resolve(rank, *result)
        for bracket, result in zip(brackets, results)
        for rank in bracket.ranks
    }
    unresolved = [
        result for result in rank_results.values() if isinstance(result, _Bracket)
    ]
    return (
        rank_results | _find_values_at_ranks(df, unresolved, ())[0],
        results[len(brackets) :],
    )


def _column_stats_sql(value: str, probabilities: Sequence[float]) -> str:
    """Build SQL for a column's count, sum, min and max, and the approximate bounds of each candidate initial bracket."""
    bound_probs = [
        p + margin / SKETCH_ACCURACY for p, margin in _bracket_ends(probabilities)
    ]
    exact_aggs = f"count({value}) AS n, sum({value}) AS total, min({value}) AS low, max({value}) AS high"
    return f"struct({exact_aggs}, {_approx_percentile_sql(value, bound_probs)} AS ends)"


def _mean(stats: Row) -> float:
    """Return the mean clamped to ``[low, high]``, so rounding cannot give a constant column nonzero variance."""
    return min(max(stats.total / stats.n, stats.low), stats.high)


def _central_moments_sql(value: str, mean: float) -> str:
    deviation = f"({value} - {mean!r}D)"
    squared = f"({deviation} * {deviation})"
    return f"array(avg({squared}), avg({squared} * {deviation}), avg({squared} * {squared}))"


def summarize(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, ColumnLike],
    probabilities: Sequence[float] = QUARTILES,
    moments: bool = True,
) -> dict[str, ColumnSummary]:
    """Compute summary statistics for numeric columns or named expressions.

    The quantile for each ``p`` in ``probabilities`` is linearly interpolated at the 0-based rank ``p * (n - 1)``.
    """
    if not (probabilities and all(0 <= p <= 1 for p in probabilities)):
        raise ValueError(f"quantiles must lie between 0 and 1: {probabilities}")
    if not columns:
        return {}
    named_exprs = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    values_df = df.select(
        *[
            finite(expr).alias(f"value_{i}")
            for i, expr in enumerate(named_exprs.values())
        ]
    )

    n_rows, *col_stats = values_df.selectExpr(
        "count(1)",
        *[_column_stats_sql(value, probabilities) for value in values_df.columns],
    ).first()
    nonempty_stats = {
        value: stats for value, stats in zip(values_df.columns, col_stats) if stats.n
    }
    brackets = [
        bracket
        for value, stats in nonempty_stats.items()
        for bracket in _initial_brackets(value, stats, probabilities)
    ]
    moment_aggs = [
        _central_moments_sql(value, _mean(stats))
        for value, stats in nonempty_stats.items()
        if moments
    ]
    values_by_rank, central_moments = _find_values_at_ranks(
        values_df, brackets, moment_aggs
    )

    def build_summary(value: str) -> ColumnSummary:
        if value not in nonempty_stats:
            return ColumnSummary(
                n_rows, 0, None, None, None, None, dict.fromkeys(probabilities), None
            )
        n, total, low, high, _ = nonempty_stats[value]
        order_stats = values_by_rank | {(value, 0): low, (value, n - 1): high}
        quantiles = {}
        for p in probabilities:
            lower, upper = (
                order_stats[value, rank] for rank in _interpolation_ranks(p, n)
            )
            quantiles[p] = lower + (p * (n - 1) % 1) * (upper - lower)
        col_moments = dict(zip(nonempty_stats, central_moments)).get(value)
        return ColumnSummary(
            n_rows,
            n,
            total,
            _mean(nonempty_stats[value]),
            low,
            high,
            quantiles,
            col_moments,
        )

    return dict(zip(named_exprs, map(build_summary, values_df.columns)))


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum finite value of each column."""
    row = df.agg(
        *[struct(F.min(finite(name)), F.max(finite(name))) for name in columns]
    ).first()
    return {name: tuple(min_max) for name, min_max in zip(columns, row)}
