"""Grouped counts, rates and shares, and group statistics attached to rows."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.numeric import finite
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import create_local_dataframe

SALTS_PER_REDUCER = 4


def with_group_stats(
    df: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    stats: Mapping[str, Column],
) -> DataFrame:
    """Attach aggregates of each row's group to the row. Rows with a null in ``by`` belong to no group.

    A window would send a whole group to one task. Instead rows are salted by ``row_key``, and a group's statistics
    are copied once for each salt that it holds: a hot group reaches every reducer and a small one stays small.
    """
    # A shift, unlike a remainder, cannot be null. The join then adds no test to one side, and both share their input.
    bits = (
        SALTS_PER_REDUCER * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    salted = df.withColumn("_salt", shiftright(xxhash64(*row_key), 64 - bits))
    aggregates = [column.alias(name) for name, column in stats.items()]
    groups = salted.groupBy(*by).agg(collect_set("_salt").alias("_salts"), *aggregates)
    copies = groups.select(*by, explode("_salts").alias("_salt"), *stats)
    return salted.join(copies, [*by, "_salt"]).select(*df.columns, *stats)


def overall(df: DataFrame, aggregate: Column) -> Column:
    """An aggregate of the whole table as a scalar subquery, for use on any row without a one-task window."""
    return df.agg(aggregate).scalar()


def argmax_key(key: ColumnLike, value: ColumnLike) -> Column:
    """Aggregate: the key of the largest finite value, the lowest key on a tie."""
    number = finite(value)
    return F.min(
        when(number.isNotNull(), struct(-number, as_column(key).alias("key")))
    )["key"]


def argmin_key(key: ColumnLike, value: ColumnLike) -> Column:
    """Aggregate: the key of the smallest finite value, the lowest key on a tie."""
    return argmax_key(key, -as_column(value))


def group_summary(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group without a null key: ``n_rows``, and ``n_values``, ``total`` and ``mean`` of its finite values."""
    number = finite(value)
    return (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(number).alias("n_values"),
            zeroifnull(F.sum(number)).alias("total"),
            avg(number).alias("mean"),
        )
    )


def value_counts(
    df: DataFrame, column: str, domain: Sequence[Any] | None = None
) -> DataFrame:
    """``n_rows`` and ``share`` of each non-null value; with a ``domain``, of just those values, absent ones too."""
    rows = df.where(isnotnull(column)).select(column, lit(1).alias("n_rows"))
    if domain is not None:
        listed = create_local_dataframe(
            df.sparkSession,
            [(value,) for value in domain],
            StructType([df.schema[column]]),
        )
        rows = rows.where(col(column).isin(*domain)).unionByName(
            listed.withColumn("n_rows", lit(0))
        )
    counts = rows.groupBy(column).agg(F.sum("n_rows").alias("n_rows"))
    return counts.withColumn(
        "share", try_divide("n_rows", overall(counts, F.sum("n_rows")))
    )


def crosstab(df: DataFrame, first: str, second: str) -> DataFrame:
    """``n_rows`` of each pair of non-null values that occurs."""
    return (
        df.dropna(subset=[first, second])
        .groupBy(first, second)
        .agg(F.count("*").alias("n_rows"))
    )


def class_counts(
    classes: DataFrame, by: str, label: str, max_std: int = 1
) -> DataFrame:
    """Count and share of each class within ``by``; ``balanced`` if the counts' sample std is below ``max_std``."""
    # Counts like 9, 10, 11 sit exactly on the limit, so the variance is compared in whole numbers.
    count = col("n_rows").cast("decimal(18, 0)")
    k = F.count("*")
    spread = k * F.sum(count * count) - F.sum(count) * F.sum(count)
    balance = {
        "n_classes": k,
        "smallest": F.min("n_rows"),
        "largest": F.max("n_rows"),
        "balanced": spread < k * (k - 1) * max_std**2,
    }
    described = with_group_stats(
        crosstab(classes, by, label),
        [by],
        [label],
        balance | {"total": F.sum("n_rows")},
    )
    return described.select(
        by, label, "n_rows", (col("n_rows") / col("total")).alias("share"), *balance
    )


def outcome_rates(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Counts and mean of a 0/1 outcome for each factor's categories and for ``overall``/``all``, in one scan."""
    pairs = [lit("overall"), lit("all")]
    for factor in factors:
        pairs += [lit(factor), col(factor).cast("string")]
    rates = (
        df.select(explode(create_map(*pairs)).alias("factor", "category"), outcome)
        .where(isnotnull("category"))
        .groupBy("factor", "category")
        .agg(
            count_if(col(outcome) == 0).alias("n_negative"),
            count_if(col(outcome) == 1).alias("n_positive"),
        )
        .withColumn(
            "rate", try_divide("n_positive", col("n_negative") + col("n_positive"))
        )
    )
    return rates.withColumn(
        "overall_rate",
        overall(rates, F.max(when(col("factor") == "overall", col("rate")))),
    )


def pivot_mean(
    df: DataFrame, row: str, column: str, categories: Sequence[Any], value: str
) -> DataFrame:
    """The mean of ``value`` with one row per non-null ``row`` and one column per listed category."""
    used = df.where(isnotnull(row) & col(column).isin(*categories))
    means = [
        avg(when(col(column) == category, col(value))).alias(str(category))
        for category in categories
    ]
    return used.groupBy(row).agg(*means)


def share_of_total(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Each measure's ``total`` and ``percent`` of the grand total; ``is_largest`` marks the first largest."""
    totals = df.agg(*[zeroifnull(F.sum(finite(name))).alias(name) for name in measures])
    values = array(*measures)
    summary = totals.select(
        posexplode(values).alias("position", "total"),
        sum(map(col, measures)).alias("grand_total"),
        array_position(values, array_max(values)).alias("largest"),
    )
    return summary.select(
        get(lit(list(measures)), "position").alias("measure"),
        "total",
        try_divide(col("total") * 100, "grand_total").alias("percent"),
        (col("position") + 1 == col("largest")).alias("is_largest"),
    )
