"""Deterministic sampling and mini-batch planning. All randomness comes from a seeded hash of row ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from modelyard.functions.columns import DEFAULT_SEED, seeded_hash
from modelyard.functions.numeric import block_index
from modelyard.operators.ordering import top_n_per_group, with_row_number

# Samples up to this size use a single top-k reduction; larger ones are ranked in parallel.
MAX_TOP_K_ROWS = 100_000


def sample_at_most(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows uniformly without replacement, numbered from 1 in ``slot``."""
    sort_cols = [seeded_hash(seed, key).alias("_draw"), col(key).alias("_key")]
    if size > MAX_TOP_K_ROWS:
        return with_row_number(df, [], sort_cols, "slot").where(col("slot") <= size)
    sampled = df.select(*sort_cols, *df.columns).orderBy("_draw", "_key").limit(size)
    numbered = sampled.agg(sort_array(collect_list(struct("*"))).alias("rows")).select(
        posexplode("rows")
    )
    return numbered.select("col.*", (col("pos") + 1).alias("slot")).drop(
        "_draw", "_key"
    )


def sample_per_class(
    df: DataFrame, key: str, label: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` ids per class, with replacement only if the class has too few rows.

    Returns ``label``, ``slot``, ``key``, ``class_size`` and ``with_replacement``.
    """
    ids = df.select(label, key).dropna()
    candidates = top_n_per_group(ids, [label], [seeded_hash(seed, key), key], size)
    slots = (
        ids.groupBy(label)
        .agg(count("*").alias("class_size"))
        .withColumn("with_replacement", col("class_size") < size)
        .withColumn("slot", explode(sequence(lit(1), lit(size))))
    )
    random_rank = pmod(seeded_hash(seed, label, "slot"), "class_size").cast("int") + 1
    sampled_ranks = slots.withColumn(
        "place", when(col("with_replacement"), random_rank).otherwise(col("slot"))
    )
    return sampled_ranks.join(candidates, [label, "place"]).select(
        label, "slot", key, "class_size", "with_replacement"
    )


def plan_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group all ids into batches, in ascending order for epoch 0 and reshuffled for each of epochs 1 to ``epochs``.

    Returns ``epoch``, ``batch_no``, ``batch_size`` and ``members``. Only an epoch's last batch may be partial.
    """
    epoch_ids = df.select(key, explode(sequence(lit(0), lit(epochs))).alias("epoch"))
    sort_key = when(col("epoch") > 0, seeded_hash(seed, "epoch", key)).otherwise(0)
    members = sort_array(collect_list(struct("position", key)))[key]
    return (
        with_row_number(epoch_ids, ["epoch"], [sort_key, key], "position")
        .groupBy(
            "epoch", block_index(col("position") - 1, batch_size).alias("batch_no")
        )
        .agg(count("*").cast("int").alias("batch_size"), members.alias("members"))
    )
