"""Backfills that replay a stored log through a streaming job in micro-batches and return the job's final table.

The checkpoint and output are written to ``output_dir``. To process files as they arrive, see ``modelyard.streaming``.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import make_scratch_path
from modelyard.streaming.episodes import (
    read_episode_totals,
    read_reward_monitor,
    start_episode_totals,
    start_reward_monitor,
)
from modelyard.streaming.files import backfill
from modelyard.streaming.metrics import read_running_metrics, start_running_metrics
from modelyard.streaming.timeouts import (
    read_abandoned_episodes,
    start_abandoned_episodes,
)


def stream_episode_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Emit each episode's length and total reward once, as soon as all of its steps have arrived."""
    output_path = output_dir or make_scratch_path(spark, "stream_episode_totals")
    backfill(spark, data_dir, "transitions", output_path, batches, start_episode_totals)
    return read_episode_totals(spark, output_path)


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Compute running loss and accuracy per model, split and epoch, updated with each micro-batch."""
    output_path = output_dir or make_scratch_path(spark, "stream_running_metrics")
    backfill(
        spark, data_dir, "model_outputs", output_path, batches, start_running_metrics
    )
    return read_running_metrics(spark, output_path)


def stream_reward_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    window: int = 100,
) -> DataFrame:
    """Compare each run's rolling mean episode reward with its solved threshold, updated as steps arrive."""
    output_path = output_dir or make_scratch_path(spark, "stream_reward_monitor")
    start_query = partial(
        start_reward_monitor,
        runs=read_table(spark, data_dir, "training_runs"),
        window=window,
    )
    backfill(spark, data_dir, "transitions", output_path, batches, start_query)
    return read_reward_monitor(spark, output_path)


def stream_abandoned_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    timeout_hours: float = 12,
) -> DataFrame:
    """Detect incomplete episodes that have been inactive for longer than the timeout, measured in event time.

    These indicate crashed environments (``no_end``) or dropped log records (``lost_step``). Call ``read_state_sizes``
    on ``output_dir`` to get the state size after each micro-batch.
    """
    output_path = output_dir or make_scratch_path(spark, "stream_abandoned_episodes")
    start_query = partial(
        start_abandoned_episodes, timeout=timedelta(hours=timeout_hours)
    )
    backfill(spark, data_dir, "transitions", output_path, batches, start_query)
    return read_abandoned_episodes(spark, output_path)
