"""Returns, values and advantages from the step log. Rows are deduplicated and missing rewards are treated as 0."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.action_values import mean_returns, solve_action_values
from modelyard.operators.episodes import clean_steps, discounted_sums
from modelyard.operators.policy import actor_critic_summary, smoothed_advantages
from modelyard.operators.q_learning import replay_q_learning
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput

N_ACTIONS = 4


def _read_clean_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_steps(read_table(spark, data_dir, "transitions"))


def discounted_returns(
    spark: SparkSession, data_dir: str, discount: float = 0.99
) -> DataFrame:
    """Compute the discounted return (reward-to-go) at each step of every complete episode."""
    return discounted_sums(
        _read_clean_steps(spark, data_dir), "reward", discount, "discounted_return"
    ).drop("reward")


def value_estimates(
    spark: SparkSession, data_dir: str, discount: float = 0.99
) -> DataFrame:
    """Estimate each run's state and action values as the mean return over all visits (every-visit Monte Carlo)."""
    return mean_returns(_read_clean_steps(spark, data_dir), discount)


def q_learning_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning_rate: float = 0.1,
    discount: float = 0.99,
) -> DataFrame:
    """Replay each run's steps in order and return the learned Q-values and greedy policy. Writes ``policy``."""
    policy = replay_q_learning(
        _read_clean_steps(spark, data_dir), N_ACTIONS, learning_rate, discount
    )
    return JobOutput.create(spark, "q_learning_replay", output_dir).write(
        "policy", policy
    )


def q_iteration(
    spark: SparkSession, data_dir: str, discount: float = 0.99
) -> DataFrame:
    """Compute the optimal Q-values from each run's logged transitions, independent of their order."""
    return solve_action_values(_read_clean_steps(spark, data_dir), N_ACTIONS, discount)


def actor_critic_losses(
    spark: SparkSession, data_dir: str, discount: float = 0.99, clip_range: float = 0.2
) -> DataFrame:
    """Compute each run's mean one-step advantage, actor loss, critic loss and clipped objective."""
    return actor_critic_summary(
        _read_clean_steps(spark, data_dir), discount, clip_range
    )


def generalized_advantages(
    spark: SparkSession,
    data_dir: str,
    discount: float = 0.999,
    gae_lambda: float = 0.98,
) -> DataFrame:
    """Compute the generalised advantage estimate (GAE) for each step from the logged critic values."""
    return smoothed_advantages(_read_clean_steps(spark, data_dir), discount, gae_lambda)
