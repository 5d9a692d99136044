"""Mix sources to target weights by upsampling and downsampling their documents.

Only per-source aggregates are shuffled, never the documents, so skew towards one source adds no extra cost.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from modelyard.functions.columns import (
    DEFAULT_SEED,
    ColumnLike,
    as_column,
    seeded_uniform,
)
from modelyard.llm.columns import unique_column_name, with_struct_fields
from modelyard.operators.ordering import with_row_number
from modelyard.sources.small import broadcast_if_small
from modelyard.sources.workspace import materialize

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [isnull("source"), "source"], "place")
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def _tokens_per_weight(sources: DataFrame, cap: Column, budget_share: float) -> float:
    """Find the tokens per unit weight by water-filling until the budget is met or every source reaches its cap."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return level
        level = next_level


def source_rates(
    docs: DataFrame,
    size: ColumnLike,
    weight_fn: WeightFunction,
    *,
    budget_share: float,
    max_repeats: float,
    source_col: str = "source",
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target`` size in the mix, and sampling ``rate``.

    A budget of ``budget_share`` times the sum of ``size`` is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources. The rate is the target
    divided by the source size. Null is treated as a regular source, and a null size counts as 0. A source with zero
    size, or a null or non-positive weight, gets a rate of 0. Empty input returns no rows.
    """
    sizes = docs.groupBy(col(source_col).alias("source")).agg(
        F.sum(zeroifnull(size)).alias("source_size")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = materialize(
        weight_fn(materialize(sizes, "source-sizes")).select(
            "source", "source_size", weight
        ),
        "weights",
    )
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _tokens_per_weight(sources, cap, budget_share))
    rate = zeroifnull(try_divide(target, col("source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's ``source_size``, ``target`` and ``rate``, and its number of ``copies`` in the mix.

    ``copies`` is the rate's integer part, plus one with probability equal to its fractional part. The random value is
    a hash of the seed and the ID, so it is deterministic across reruns and task retries, and rows with the same ID (or
    a null ID) get the same value. Sources missing from ``rates`` get zero copies. Existing columns with the same names
    are overwritten.
    """
    temp_col = unique_column_name(docs, "rates")
    rate_lookup = broadcast_if_small(rates).select(
        struct("source", "source_size", "target", "rate").alias(temp_col)
    )
    rate_struct = col(temp_col)
    has_extra_copy = seeded_uniform(seed, id_col) < rate_struct["rate"] % 1
    copies = (
        zeroifnull(floor(rate_struct["rate"]) + has_extra_copy.cast("int"))
        .cast("int")
        .alias("copies")
    )
    fields = struct(
        *[
            rate_struct[field].alias(field)
            for field in ("source_size", "target", "rate")
        ],
        copies,
    )
    return with_struct_fields(
        docs.join(
            rate_lookup, as_column(source_col).eqNullSafe(rate_struct["source"]), "left"
        ),
        fields,
    ).drop(temp_col)


def repeat_rows(docs: DataFrame, copies: ColumnLike = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copies = as_column(copies)
    temp_col = unique_column_name(docs, "copy")
    copy_indices = when(copies > 0, sequence(lit(0), copies - 1))
    return (
        docs.withColumn(temp_col, explode(copy_indices))
        .withColumn("copy", col(temp_col))
        .drop(temp_col)
    )
