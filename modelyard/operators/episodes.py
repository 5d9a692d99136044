"""Reconstruct episodes from a raw step log with duplicate, out-of-order and missing rows.

An episode is complete if its steps are contiguous from 0 to a terminated or truncated step; the first such step
ends it. Steps are grouped into chunks (the ``piece`` column) of at most ``STEPS_PER_CHUNK`` consecutive step numbers,
which also deduplicates them before the shuffle. Episode-level aggregation only sees one summary row per chunk, so
episodes can be arbitrarily long.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from modelyard.functions.arrays import vector_sum
from modelyard.functions.numeric import block_index, finite, finite_or
from modelyard.operators.grouping import with_group_stats
from modelyard.operators.series import trailing_mean

EPISODE_KEY = ("run_id", "episode")
STEPS_PER_CHUNK = 1024
# Absolute tolerance for comparing rewards.
REWARD_TOLERANCE = 1e-9
# Lower bound on powers of the discount factor, well above the double-precision underflow threshold.
MIN_DISCOUNT_WEIGHT = 1e-150


def clean_steps(step_log: DataFrame) -> DataFrame:
    """Replace non-finite rewards with 0."""
    return step_log.withColumn("reward", finite_or("reward", 0.0))


def _pieces(steps: DataFrame, fields: Sequence[str], steps_per_chunk: int) -> DataFrame:
    """Return one row per chunk: its sorted, deduplicated ``steps``, first ``ending`` step, and ``kept`` steps up to it."""
    is_end = (col("terminated") | col("truncated")) & (col("step") >= 0)
    end_position = array_position("steps.ends", True).cast("int")
    n_kept = (
        when(col("piece") < 0, 0)
        .when(end_position > 0, end_position)
        .otherwise(size("steps"))
    )
    return (
        steps.withColumn("piece", block_index("step", steps_per_chunk))
        # Joins would otherwise add these null filters to only some branches of the plan, preventing shuffle reuse.
        .where(isnotnull("run_id") & isnotnull("episode") & isnotnull("piece"))
        .groupBy(*EPISODE_KEY, "piece")
        .agg(
            sort_array(
                collect_set(struct("step", is_end.alias("ends"), *fields))
            ).alias("steps")
        )
        .withColumns(
            {
                "ending": get("steps", end_position - 1),
                "kept": F.slice("steps", 1, n_kept),
            }
        )
    )


def _with_episode_end(chunks: DataFrame) -> DataFrame:
    """Flag chunks up to and including the one that ends the episode as ``needed``, and add the episode's ``last_step``."""
    window = Window.partitionBy(*EPISODE_KEY)
    last_chunk = F.min(when(isnotnull("end_step"), col("piece"))).over(window)
    return chunks.withColumns(
        {
            "needed": col("piece") <= last_chunk,
            "last_step": F.min("end_step").over(window),
        }
    )


def summarize_chunks(
    steps: DataFrame, steps_per_chunk: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Summarise each chunk: its end step, if any, and the count and total reward of its kept steps and of all steps."""
    chunks = _pieces(steps, ["reward", "terminated"], steps_per_chunk)
    return chunks.select(
        *EPISODE_KEY,
        "piece",
        col("ending.step").alias("end_step"),
        col("ending.terminated").alias("terminated"),
        col("ending.reward").alias("last_reward"),
        size("kept").alias("n_kept"),
        vector_sum("kept.reward").alias("kept_reward"),
        size("steps").alias("n_all"),
        vector_sum("steps.reward").alias("all_reward"),
    )


def combine_chunks(chunks: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate chunks per episode into ``n_steps``, ``total_reward``, ``outcome``, ``last_reward`` and any ``aggregates``.

    The outcome is ``terminated``, ``truncated`` or ``incomplete``. Totals for incomplete episodes include all steps.
    """
    is_needed = col("needed")
    is_last = col("end_step") == col("last_step")
    n_kept = F.sum(when(is_needed, col("n_kept")))
    is_complete = n_kept - 1 == F.max("last_step")
    end_reason = when(bool_or(is_last & col("terminated")), "terminated").otherwise(
        "truncated"
    )
    total_reward = when(
        is_complete, F.sum(when(is_needed, col("kept_reward")))
    ).otherwise(F.sum("all_reward"))
    return (
        _with_episode_end(chunks)
        .groupBy(*EPISODE_KEY)
        .agg(
            when(is_complete, n_kept).otherwise(F.sum("n_all")).alias("n_steps"),
            total_reward.alias("total_reward"),
            when(is_complete, end_reason).otherwise("incomplete").alias("outcome"),
            when(is_complete, F.max(when(is_last, col("last_reward")))).alias(
                "last_reward"
            ),
            *aggregates,
        )
    )


def summarize_episodes(
    steps: DataFrame, steps_per_chunk: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Return the length, reward and outcome of every episode in a cleaned step log; see ``combine_chunks``."""
    return combine_chunks(summarize_chunks(steps, steps_per_chunk))


def filter_complete_episodes(episodes: DataFrame) -> DataFrame:
    """Filter episode summaries to complete episodes."""
    return episodes.where(col("outcome") != "incomplete")


def _discount_horizon(discount: float) -> float:
    if discount in (0, 1):
        return math.inf if discount else 1
    return max(1, math.log(MIN_DISCOUNT_WEIGHT) // math.log(discount))


def _discounted_carry_over(discount: float, steps_per_chunk: int) -> Column:
    """Compute the discounted sum at the next chunk's first step from the ``head`` sums of later ``needed`` chunks."""
    reverse_window = Window.partitionBy(*EPISODE_KEY).orderBy(desc("piece"))
    if discount == 1:
        return zeroifnull(
            F.sum("head").over(
                reverse_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
    # Beyond three times the discount horizon, weights underflow to 0 in double precision.
    horizon_chunks = 3 * math.ceil((_discount_horizon(discount) + 1) / steps_per_chunk)
    chunk_sums = collect_list("head").over(
        reverse_window.rowsBetween(-min(horizon_chunks, 2**31 - 1), -1)
    )
    return aggregate(
        chunk_sums,
        lit(0.0),
        lambda acc, chunk_sum: acc * discount**steps_per_chunk + chunk_sum,
    )


def discounted_sums(
    steps: DataFrame,
    value_col: str,
    discount: float,
    output_col: str,
    keep: Sequence[str] = (),
    steps_per_chunk: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Compute the discounted sum ``G[t] = value[t] + discount * G[t + 1]`` for each step of each complete episode.

    Within a chunk this is a reverse cumulative sum of weighted values, plus a carry-over from later chunks.
    """
    if not 0 <= discount <= 1:
        raise ValueError(f"the discount must lie between 0 and 1, not {discount}")
    steps_per_chunk = int(min(steps_per_chunk, _discount_horizon(discount)))

    def discount_weight(step: Column) -> Column:
        return F.pow(lit(float(discount)), step % steps_per_chunk)

    chunks = _pieces(steps, [value_col, *keep], steps_per_chunk)
    chunk_sum = aggregate(
        "kept",
        lit(0.0),
        lambda acc, row: acc + row[value_col] * discount_weight(row["step"]),
    )
    summaries_df = chunks.select(
        *EPISODE_KEY,
        "piece",
        col("ending.step").alias("end_step"),
        size("kept").alias("n_kept"),
        chunk_sum.alias("head"),
    )
    carry_df = (
        _with_episode_end(summaries_df)
        .where("needed")
        .withColumn(
            "complete",
            F.sum("n_kept").over(Window.partitionBy(*EPISODE_KEY)) - 1
            == col("last_step"),
        )
        .withColumn("carry", _discounted_carry_over(discount, steps_per_chunk))
        .where("complete")
        .select(*EPISODE_KEY, "piece", "carry")
    )
    chunk_key = [*EPISODE_KEY, "piece"]
    exploded_df = chunks.join(carry_df, chunk_key).select(
        *chunk_key, "carry", inline("kept")
    )
    reverse_window = (
        Window.partitionBy(*chunk_key)
        .orderBy(desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    step_weight = discount_weight(col("step"))
    weighted_sum = (
        F.sum(col(value_col) * step_weight).over(reverse_window)
        + col("carry") * discount**steps_per_chunk
    )
    return exploded_df.select(
        *EPISODE_KEY,
        "step",
        value_col,
        *keep,
        (weighted_sum / step_weight).alias(output_col),
    )


def is_solved(recent_mean_col: str, threshold_col: str) -> Column:
    """Return whether the mean reward reaches the threshold, or null if the threshold is not finite."""
    return col(recent_mean_col) >= finite(threshold_col) - REWARD_TOLERANCE


def summarize_runs(episodes: DataFrame, n_recent: int) -> DataFrame:
    """Summarise each run's complete episodes: reward statistics, success rate, best episode and trailing mean reward."""
    reward = col("total_reward")
    is_best = reward >= col("best_reward") - REWARD_TOLERANCE
    run_stats_df = (
        with_group_stats(
            episodes, ["run_id"], ["episode"], {"best_reward": F.max(reward)}
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_episodes"),
            avg(reward).alias("mean_reward"),
            stddev_pop(reward).alias("std_reward"),
            avg((col("last_reward") > 0).cast("double")).alias("success_rate"),
            F.min(when(is_best, col("episode"))).alias("best_episode"),
        )
    )
    recent_mean_df = trailing_mean(
        episodes, ["run_id"], "episode", "total_reward", n_recent
    )
    return run_stats_df.join(recent_mean_df.select("run_id", "recent_mean"), "run_id")
