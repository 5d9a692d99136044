"""Comparing two tables as sets and as multisets. Null equals null and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from modelyard.operators.selection import select_cohorts
from modelyard.sources.catalog import SchemaError

SET_OPERATIONS = ("concat", "union", "intersect", "except", "symmetric")


def count_on_each_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each distinct row with ``n_left`` and ``n_right``. Copies collapse before the only shuffle."""
    if dict(left.dtypes) != dict(right.dtypes):
        differing = sorted(set(left.dtypes) ^ set(right.dtypes))
        raise SchemaError(
            f"the tables' columns differ: {', '.join(f'{name} {kind}' for name, kind in differing)}"
        )
    stacked = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    is_left = col("_is_left")
    return stacked.groupBy(*left.columns).agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


def set_operations(
    left: DataFrame, right: DataFrame, operations: Sequence[str] = SET_OPERATIONS
) -> DataFrame:
    """The distinct rows of each operation's result, stacked. Only ``concat`` keeps copies, as ``n_copies``."""
    in_left = col("n_left") > 0
    in_right = col("n_right") > 0
    members = {
        "concat": lit(True),
        "union": lit(True),
        "intersect": in_left & in_right,
        "except": ~in_right,
        "symmetric": in_left != in_right,
    }
    rows = select_cohorts(
        count_on_each_side(left, right),
        {name: members[name] for name in operations},
        "operation",
    )
    copies = when(
        col("operation") == "concat", col("n_left") + col("n_right")
    ).otherwise(1)
    return rows.select("operation", *left.columns, copies.alias("n_copies"))


def table_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows that occur more often on one ``side``, with their ``surplus``. Equal tables give no rows."""
    excess = col("n_left") - col("n_right")
    side = when(excess > 0, "left").otherwise("right")
    differing = count_on_each_side(left, right).where(excess != 0)
    return differing.select(
        side.alias("side"), *left.columns, F.abs(excess).alias("surplus")
    )
