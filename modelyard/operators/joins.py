"""Skew-tolerant joins between a table with unique keys and a table that may contain hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from modelyard.operators.selection import select_cohorts
from modelyard.session import get_shuffle_partitions

# Row origins included in each join type: matched ("both"), left-only or right-only.
JOIN_ORIGINS = {
    "inner": ("both",),
    "left": ("both", "left"),
    "right": ("both", "right"),
    "outer": ("both", "left", "right"),
}
ROWS_PER_SALT = 2_000
MAX_HOT_KEYS = 10_000


def join_one_to_many(
    one_df: DataFrame, many_df: DataFrame, key: str, kinds: Sequence[str] = ("inner",)
) -> DataFrame:
    """Union the requested joins of ``one_df`` (left) and ``many_df`` (right), tagging each row with ``join_kind``.

    ``kinds`` may include inner, left, right and outer. Adaptive query execution can split a skewed partition only on
    the preserved side of an outer join, and not at all in a full outer join. ``many_df`` is therefore always on the
    preserved side, and the unmatched rows of ``one_df`` come from an anti join against the distinct keys. Null keys
    never match.
    """
    unknown = [kind for kind in kinds if kind not in JOIN_ORIGINS]
    if unknown:
        raise ValueError(
            f"unknown kinds of join {unknown}; choose from {', '.join(JOIN_ORIGINS)}"
        )
    origins = {origin for kind in kinds for origin in JOIN_ORIGINS[kind]}
    joined = many_df.join(
        one_df.withColumn("_origin", lit("both")),
        key,
        "left" if "right" in origins else "inner",
    )
    if "left" in origins:
        unmatched = one_df.join(
            many_df.select(key).distinct(), key, "left_anti"
        ).withColumn("_origin", lit("left"))
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    origin = coalesce("_origin", lit("right"))
    tagged = select_cohorts(
        joined, {kind: origin.isin(*JOIN_ORIGINS[kind]) for kind in kinds}, "join_kind"
    )
    return tagged.drop("_origin")


def left_join_with_indicator(
    df: DataFrame, lookup: DataFrame, key: str, found: str
) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``, and flag matches in the column named by ``found``."""
    joined = df.join(lookup.withColumn(found, lit(True)), key, "left")
    return joined.withColumn(found, isnotnull(found))


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    row_key: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``, salting hot keys to handle skew in ``df``.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are salted by ``row_key`` in proportion to their row counts, and
    only their ``lookup`` rows are replicated. Pass ``counts`` to reuse precomputed row counts per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = (df.groupBy(keys).count() if counts is None else counts).toDF(
        *keys, "_rows"
    )
    hot_keys = (
        counts.where(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = least(
        ceil(col("_rows") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    salt_counts = broadcast(
        hot_keys.select(struct(*keys).alias("_hot"), n_salts.alias("_salts"))
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        is_hot = [col(name).eqNullSafe(col("_hot")[name]) for name in keys]
        return side.join(salt_counts, is_hot, "left").fillna({"_salts": 1}).drop("_hot")

    salted = with_salt_count(df).withColumn("_salt", pmod(xxhash64(*row_key), "_salts"))
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
