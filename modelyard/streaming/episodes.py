"""Assemble episodes from interleaved, duplicate and late steps, and monitor each run's recent rewards.

As in batch mode, episodes are processed in bounded-length chunks, called pieces here. The state holds the steps of
incomplete pieces and the episode IDs of completed ones. A piece is emitted once, when its steps are contiguous from
its start to either an episode-ending step or the last step of the piece.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from modelyard.functions.numeric import block_index
from modelyard.operators.episodes import (
    EPISODE_KEY,
    STEPS_PER_CHUNK,
    clean_steps,
    combine_chunks,
    is_solved,
    filter_complete_episodes,
)
from modelyard.operators.series import latest
from modelyard.sources.batches import BatchStore
from modelyard.sources.keyed import KeyedTable
from modelyard.sources.workspace import JobOutput
from modelyard.streaming.files import get_output_folder, start_batch_writer

PIECE_SCHEMA = "run_id bigint, episode bigint, piece bigint, n_kept int, kept_reward double, ends boolean, terminated boolean"
EPISODE_SCHEMA = (
    "run_id bigint, episode bigint, n_steps bigint, total_reward double, outcome string"
)
MONITOR_SCHEMA = (
    "run_id bigint, last_episode bigint, window_size int, recent_mean double, solved boolean, "
    "recent array<struct<episode: bigint, total_reward: double>>"
)
PENDING_PIECES_TABLE = KeyedTable(
    "waiting_pieces", (*EPISODE_KEY, "piece"), PIECE_SCHEMA, group=EPISODE_KEY
)
MONITORED_RUNS_TABLE = KeyedTable("runs", ("run_id",), MONITOR_SCHEMA)
# Consecutive episodes share a state entry, which amortizes the Python call overhead while keeping the entry bounded.
EPISODES_PER_STATE_ENTRY = 512
_STEP_DTYPE = np.dtype(
    [
        ("episode", "<i8"),
        ("step", "<i4"),
        ("reward", "<f8"),
        ("ends", "?"),
        ("terminated", "?"),
    ]
)


def _emit_completed_pieces(
    piece_steps: int,
    key: tuple[int, int, int],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    run_id, _, piece = key
    steps_bytes, emitted_bytes = state.getOption or (b"", b"")
    steps, emitted_ids = np.frombuffer(steps_bytes, _STEP_DTYPE), np.frombuffer(
        emitted_bytes, "<i8"
    )
    for pdf in arrivals:
        new_steps = np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _STEP_DTYPE.names], dtype=_STEP_DTYPE
        )
        steps = np.concatenate(
            [steps, new_steps[~np.isin(new_steps["episode"], emitted_ids)]]
        )
        dedup_key = (
            steps["episode"] % EPISODES_PER_STATE_ENTRY * piece_steps
            + steps["step"] % piece_steps
        )
        steps = steps[np.unique(dedup_key, return_index=True)[1]]

    episode_ids = steps["episode"]
    offsets = steps["step"] % piece_steps
    is_contiguous = offsets == np.arange(len(steps)) - np.searchsorted(
        episode_ids, episode_ids
    )
    end_candidates = np.flatnonzero(
        is_contiguous & (steps["ends"] | (offsets == piece_steps - 1))
    )
    completed_ids, first_indices = np.unique(
        episode_ids[end_candidates], return_index=True
    )
    end_indices = end_candidates[first_indices]
    state.update(
        (
            steps[~np.isin(episode_ids, completed_ids)].tobytes(),
            np.concatenate([emitted_ids, completed_ids]).tobytes(),
        )
    )
    if len(completed_ids):
        rewards = [
            steps["reward"][end - offsets[end] : end + 1].sum() for end in end_indices
        ]
        summary = {"n_kept": offsets[end_indices] + 1, "kept_reward": rewards}
        flags = {name: steps[name][end_indices] for name in ("ends", "terminated")}
        yield pd.DataFrame(
            {"run_id": run_id, "episode": completed_ids, "piece": piece}
            | summary
            | flags
        )


def stream_completed_pieces(
    log: DataFrame, piece_steps: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Return a stream that emits each piece in the micro-batch that completes it."""
    steps = (
        clean_steps(log)
        .where(col("step") >= 0)
        .withColumn("ends", col("terminated") | col("truncated"))
    )
    state_keys = {
        "entry": block_index("episode", EPISODES_PER_STATE_ENTRY),
        "piece": block_index("step", piece_steps),
    }
    grouped = (
        steps.select("run_id", *_STEP_DTYPE.names)
        .withColumns(state_keys)
        .groupBy("run_id", *state_keys)
    )
    emit_pieces = partial(_emit_completed_pieces, piece_steps)
    return grouped.applyInPandasWithState(
        emit_pieces,
        PIECE_SCHEMA,
        "steps binary, finished binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _aggregate_episodes(pieces: DataFrame, piece_steps: int) -> DataFrame:
    chunks = pieces.withColumns(
        {
            "end_step": when(
                col("ends"), col("piece") * piece_steps + col("n_kept") - 1
            ),
            "last_reward": lit(None).cast("double"),
            "n_all": col("n_kept"),
            "all_reward": col("kept_reward"),
        }
    )
    return filter_complete_episodes(combine_chunks(chunks)).drop("last_reward")


def _assemble_completed_episodes(
    pieces: DataFrame, store: BatchStore, output: JobOutput, piece_steps: int
) -> DataFrame:
    """Return the episodes that a batch of pieces completes. Multi-piece episodes are buffered until complete."""
    is_single_piece = (col("piece") == 0) & col("ends")
    materialized = output.write("pieces", pieces)
    outcome = (
        when(col("terminated"), "terminated").otherwise("truncated").alias("outcome")
    )
    totals = col("n_kept").cast("bigint").alias("n_steps"), col("kept_reward").alias(
        "total_reward"
    )
    short_episodes = materialized.where(is_single_piece).select(
        *EPISODE_KEY, *totals, outcome
    )
    new_pieces = materialized.where(~is_single_piece)
    pending = PENDING_PIECES_TABLE.at(store)
    if new_pieces.isEmpty():
        pending.write(output)
        return short_episodes
    buffered_pieces = pending.lookup(new_pieces)
    long_episodes = output.write(
        "long_episodes",
        _aggregate_episodes(buffered_pieces.unionByName(new_pieces), piece_steps),
    )
    pending.write(
        output,
        new_pieces.join(long_episodes, list(EPISODE_KEY), "left_anti"),
        buffered_pieces.join(long_episodes, list(EPISODE_KEY), "left_semi"),
    )
    return short_episodes.unionByName(long_episodes)


def start_episode_totals(
    log: DataFrame,
    target: str,
    interval: str | None = None,
    piece_steps: int = STEPS_PER_CHUNK,
) -> StreamingQuery:
    """Start a query that appends each episode of a step log to a table, in the micro-batch that completes it."""

    def append_episodes(
        pieces: DataFrame, store: BatchStore, output: JobOutput
    ) -> None:
        output.write(
            "episodes", _assemble_completed_episodes(pieces, store, output, piece_steps)
        )

    return start_batch_writer(
        stream_completed_pieces(log, piece_steps),
        "append",
        target,
        append_episodes,
        interval,
    )


def read_episode_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the totals of all episodes completed so far."""
    return get_output_folder(spark, target).read_all("episodes", EPISODE_SCHEMA)


def start_reward_monitor(
    log: DataFrame,
    target: str,
    runs: DataFrame,
    window: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each run's rolling mean reward and compares it with ``solved_reward`` in ``runs``."""

    def update_reward_windows(
        episodes: DataFrame, previous_state: DataFrame
    ) -> DataFrame:
        previous_episodes = previous_state.select("run_id", inline("recent"))
        candidates = previous_episodes.unionByName(
            episodes.select(*previous_episodes.columns)
        )
        windows = (
            latest(candidates, ["run_id"], "episode", window)
            .groupBy("run_id")
            .agg(
                F.max("episode").alias("last_episode"),
                count("*").cast("int").alias("window_size"),
                avg("total_reward").alias("recent_mean"),
                collect_list(struct("episode", "total_reward")).alias("recent"),
            )
        )
        with_thresholds = windows.join(
            runs.select("run_id", "solved_reward"), "run_id", "left"
        )
        return with_thresholds.withColumn(
            "solved", is_solved("recent_mean", "solved_reward")
        )

    def upsert_runs(pieces: DataFrame, store: BatchStore, output: JobOutput) -> None:
        episodes = _assemble_completed_episodes(pieces, store, output, STEPS_PER_CHUNK)
        snapshot = MONITORED_RUNS_TABLE.at(store)
        snapshot.write(
            output, update_reward_windows(episodes, snapshot.lookup(episodes))
        )

    return start_batch_writer(
        stream_completed_pieces(log), "append", target, upsert_runs, interval
    )


def read_reward_monitor(spark: SparkSession, target: str) -> DataFrame:
    """Read each run's state as of the last committed batch."""
    return (
        MONITORED_RUNS_TABLE.at(get_output_folder(spark, target)).read().drop("recent")
    )
