"""Episode and run summaries from the raw step log. Rows are deduplicated and non-finite rewards are treated as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when, zeroifnull

from modelyard.functions.numeric import finite
from modelyard.operators.episodes import (
    clean_steps,
    is_solved,
    filter_complete_episodes,
    summarize_episodes,
    summarize_runs,
)
from modelyard.operators.series import rolling_mean
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput, materialize

# Key columns that identify a row within a run, for each log table.
LOG_KEYS = {"transitions": ("episode", "step"), "policy_samples": ("step", "draw")}


def _load_episode_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_episodes(clean_steps(read_table(spark, data_dir, "transitions")))


def episode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, total reward and outcome of each episode.

    An episode that is missing a step or never ended is marked ``incomplete``.
    """
    return _load_episode_summaries(spark, data_dir).drop("last_reward")


def reward_rolling_mean(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Compute each run's smoothed learning curve as the rolling mean reward over its complete episodes."""
    episode_rewards = materialize(
        filter_complete_episodes(_load_episode_summaries(spark, data_dir)).select(
            "run_id", "episode", "total_reward"
        ),
        "episodes",
    )
    return rolling_mean(
        episode_rewards, ["run_id"], "episode", "total_reward", window
    ).withColumnRenamed("mean", "mean_reward")


def agent_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_recent: int = 100,
) -> DataFrame:
    """Report each run's reward, success rate, best episode and whether its recent mean meets the solved threshold.

    Writes ``report`` and the complete ``episodes`` it is computed from.
    """
    output = JobOutput.create(spark, "agent_run_report", output_dir)
    episodes = output.write(
        "episodes", filter_complete_episodes(_load_episode_summaries(spark, data_dir))
    )
    runs = summarize_runs(episodes, n_recent).join(
        read_table(spark, data_dir, "training_runs"), "run_id", "left"
    )
    metric_cols = (
        "n_episodes",
        "mean_reward",
        "std_reward",
        "recent_mean",
        "success_rate",
        "best_episode",
    )
    solved = is_solved("recent_mean", "solved_reward").alias("solved")
    return output.write(
        "report",
        runs.select("run_id", "algorithm", "environment", *metric_cols, solved),
    )


def run_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``training_runs`` with both logs to find runs without logs, unregistered runs and duplicate rows."""
    combined = read_table(spark, data_dir, "training_runs").select(
        "run_id", "algorithm", lit(True).alias("registered")
    )
    for table, key_cols in LOG_KEYS.items():
        row_counts = (
            read_table(spark, data_dir, table)
            .groupBy("run_id", *key_cols, finite("reward").alias("reward"))
            .count()
        )
        run_stats = row_counts.groupBy("run_id").agg(
            F.sum("count").alias("n_rows"),
            F.sum(col("count") - 1).alias("n_repeats"),
            count("reward").alias("n_rewards"),
            F.sum("reward").alias("reward"),
        )
        combined = combined.unionByName(run_stats, allowMissingColumns=True)
    status = (
        when(count("registered") == 0, "unregistered")
        .when(count("n_rows") == 0, "silent")
        .otherwise("matched")
    )
    return combined.groupBy("run_id").agg(
        status.alias("status"),
        F.max("algorithm").alias("algorithm"),
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_rows", "n_repeats", "n_rewards")
        ],
        try_divide(F.sum("reward"), F.sum("n_rewards")).alias("mean_reward"),
    )
