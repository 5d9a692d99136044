"""Exact stratified splits for any number of classes, such as one per customer.

``splitting`` handles a few classes with a column expression and never shuffles the rows. Here the quotas are a
DataFrame, and rows are ranked within their class by a seeded hash. Both modules produce the same split assignments.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from modelyard.functions.columns import DEFAULT_SEED, seeded_hash
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.ordering import with_row_number
from modelyard.operators.splitting import check_fractions
from modelyard.sources.workspace import materialize


def _allocate_split_quota(
    quotas: DataFrame,
    label: str,
    remaining_split: str,
    split_name: str,
    fraction: float,
) -> DataFrame:
    """Move ``ceil(fraction * n)`` of the ``n`` rows in ``remaining_split`` to ``split_name`` by largest remainder."""
    total = quotas.agg(zeroifnull(F.sum(remaining_split))).first()[0]
    target_count = math.ceil(Fraction(str(fraction)) * total)
    divisor = lit(max(total, 1))
    scaled = col(remaining_split).cast("decimal(38, 0)") * target_count
    floor = call_function("div", scaled, divisor)
    remainder = (scaled % divisor).cast("bigint")
    unallocated = target_count - quotas.agg(zeroifnull(F.sum(floor))).first()[0]
    quota = floor + (col("_place") <= unallocated).cast("int")
    ranked = with_row_number(quotas, [], [-remainder, label], "_place")
    return materialize(
        ranked.withColumns(
            {split_name: quota, remaining_split: col(remaining_split) - quota}
        ).drop("_place"),
        "quotas",
    )


def class_quotas(
    df: DataFrame,
    label: str,
    holdout_fractions: Mapping[str, float],
    remaining_split: str = "train",
) -> DataFrame:
    """Return one row per class with its ``n_rows`` and one column per split holding the class's row quota.

    Each holdout split in turn takes its fraction, rounded up, of the remaining rows. Rows left unallocated by rounding
    come from the classes with the largest remainders, with ties broken by ascending label.
    """
    check_fractions(*holdout_fractions.values())
    class_sizes = df.dropna(subset=label).groupBy(label).agg(count("*").alias("n_rows"))
    quotas = materialize(class_sizes, "class-sizes").withColumn(
        remaining_split, col("n_rows")
    )
    for split_name, fraction in holdout_fractions.items():
        quotas = _allocate_split_quota(
            quotas, label, remaining_split, split_name, fraction
        )
    return quotas.select(label, "n_rows", *holdout_fractions, remaining_split)


def assign_splits_by_quota(
    df: DataFrame, key: str, quotas: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with a ``split`` column that satisfies ``class_quotas``, regardless of input order.

    ``key`` must be unique. Class sizes may be arbitrarily skewed.
    """
    label, _, *split_names = quotas.columns
    cumulative_quotas = [
        sum(map(col, split_names[: i + 1])) for i in range(len(split_names))
    ]
    rank_bounds = quotas.select(label, array(*cumulative_quotas).alias("_ends"))
    labelled = df.dropna(subset=label)
    ranked = with_row_number(labelled, [label], [seeded_hash(seed, key), key], "_rank")
    split = coalesce(
        *[
            when(col("_rank") <= col("_ends")[i], split_name)
            for i, split_name in enumerate(split_names)
        ]
    )
    joined = salted_lookup_join(
        ranked, rank_bounds, label, [key], quotas.select(label, "n_rows")
    )
    return joined.select(*df.columns, split.alias("split"))
