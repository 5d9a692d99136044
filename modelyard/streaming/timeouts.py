"""Streaming detection of incomplete episodes that time out, with state eviction.

The clock is the maximum ``logged_at`` read so far. The state store buffers an episode's steps in pieces of bounded
length until the episode is complete or an event-time timer finds it inactive for longer than the timeout. Evicted
pieces are written to an archive table. Late steps, however late, are merged with the archive and update or delete the
episode's row in the report.
"""

import uuid
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    signum,
    size,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from modelyard.functions.arrays import vector_sum
from modelyard.functions.numeric import block_index
from modelyard.operators.episodes import (
    EPISODE_KEY,
    STEPS_PER_CHUNK,
    clean_steps,
    combine_chunks,
)
from modelyard.session import run_in_parallel
from modelyard.sources.batches import BatchStore
from modelyard.sources.filesystem import create_file
from modelyard.sources.keyed import KeyedTable
from modelyard.sources.workspace import JobOutput
from modelyard.streaming.episodes import EPISODES_PER_STATE_ENTRY
from modelyard.streaming.files import get_output_folder, start_batch_writer

# Times are epoch microseconds; watermarks and timers use whole milliseconds.
MICROS_PER_MILLI = 1_000
NO_END_STEP = -1
PIECE_KEYS = (*EPISODE_KEY, "piece")
_PIECE_FIELDS = (
    "run_id bigint, episode bigint, piece bigint, due bigint, is_live boolean, is_whole boolean, end_step int, "
    "has_end boolean, steps array<int>"
)
PIECE_UPDATE_SCHEMA = (
    f"{_PIECE_FIELDS}, rewards array<double>, held_before int, held_after int"
)
REPORT_SCHEMA = "run_id bigint, episode bigint, n_steps bigint, last_step int, total_reward double, reason string"
STATE_SIZE_SCHEMA = "batch bigint, clock bigint, live_pieces bigint, live_steps bigint, released_pieces bigint"
ARCHIVE_TABLE = KeyedTable(
    "archive", PIECE_KEYS, f"{_PIECE_FIELDS}, reward double", group=EPISODE_KEY
)
REPORT_TABLE = KeyedTable("abandoned", EPISODE_KEY, f"{REPORT_SCHEMA}, due bigint")
_STEP_DTYPE = np.dtype(
    [
        ("episode", "<i8"),
        ("step", "<i4"),
        ("reward", "<f8"),
        ("ends", "?"),
        ("due", "<i8"),
    ]
)


def _compute_piece_updates(
    previous_steps: np.ndarray, steps: np.ndarray, watermark: int
) -> dict[str, np.ndarray]:
    """Compute the status of each episode from the sorted, deduplicated steps of one state entry."""
    episodes, starts, sizes = np.unique(
        steps["episode"], return_index=True, return_counts=True
    )
    is_contiguous = steps["step"] == np.arange(len(steps)) - np.repeat(starts, sizes)
    is_complete = np.logical_or.reduceat(is_contiguous & steps["ends"], starts)
    deadlines = np.maximum.reduceat(steps["due"], starts)
    is_live = ~is_complete & (deadlines // MICROS_PER_MILLI > watermark)
    first_end_step = np.fmin.reduceat(
        np.where(steps["ends"] & (steps["step"] >= 0), steps["step"], np.nan), starts
    )
    previous_sizes = np.searchsorted(
        previous_steps["episode"], episodes, "right"
    ) - np.searchsorted(previous_steps["episode"], episodes)
    return {
        "episode": episodes,
        "due": deadlines,
        "is_live": is_live,
        "is_whole": is_complete,
        "end_step": np.nan_to_num(first_end_step, nan=NO_END_STEP).astype(int),
        "has_end": np.logical_or.reduceat(steps["ends"], starts),
        "held_before": previous_sizes,
        "held_after": sizes * is_live,
        "first": starts,
        "end": starts + sizes * ~(is_live | is_complete),
    }


def _update_piece_state(
    piece_steps: int,
    key: tuple[int, int, int],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit an update for each piece that received steps or was evicted. Only timed-out pieces include their steps."""
    run_id, _, piece = key
    steps = previous_steps = np.frombuffer(
        state.get[0] if state.exists else b"", _STEP_DTYPE
    )
    updated_episodes = np.empty(0, np.int64)
    for pdf in filter(len, arrivals):
        new_steps = np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _STEP_DTYPE.names], dtype=_STEP_DTYPE
        )
        steps, updated_episodes = np.concatenate([steps, new_steps]), np.union1d(
            updated_episodes, new_steps["episode"]
        )
        dedup_key = (
            steps["episode"] % EPISODES_PER_STATE_ENTRY * piece_steps
            + steps["step"] % piece_steps
        )
        steps = steps[np.unique(dedup_key, return_index=True)[1]]

    statuses = pd.DataFrame(
        _compute_piece_updates(previous_steps, steps, state.getCurrentWatermarkMs())
    )
    live_pieces = statuses[statuses["is_live"]]
    if len(live_pieces):
        state.update(
            (steps[np.isin(steps["episode"], live_pieces["episode"])].tobytes(),)
        )
        # Timers fire only after the watermark passes them, so subtract 1 ms to fire at the earliest deadline.
        state.setTimeoutTimestamp(
            max(int(live_pieces["due"].min()) // MICROS_PER_MILLI - 1, 1)
        )
    else:
        state.remove()
    updates = statuses[
        statuses["episode"].isin(updated_episodes) | ~statuses["is_live"]
    ]
    expired_steps = [
        steps[start:end] for start, end in zip(updates.pop("first"), updates.pop("end"))
    ]
    array_columns = {
        f"{name}s": pd.Series(
            [records[name] for records in expired_steps], updates.index, object
        )
        for name in ("step", "reward")
    }
    if len(updates):
        yield updates.assign(run_id=run_id, piece=piece, **array_columns)


def _stream_piece_updates(log: DataFrame, timeout: int, piece_steps: int) -> DataFrame:
    since_epoch = col("logged_at") - lit("1970-01-01").cast("timestamp_ntz")
    logged_micros = zeroifnull(
        (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
    )
    steps = clean_steps(log).withColumns(
        {"ends": col("terminated") | col("truncated"), "due": logged_micros + timeout}
    )
    # Spark drops late rows, so duplicate each step: one copy advances the watermark, the other has no event time and is kept.
    event_time = explode(array(timestamp_micros(logged_micros), lit(None))).alias(
        "tick"
    )
    untimed_steps = (
        steps.select("run_id", *_STEP_DTYPE.names, event_time)
        .withWatermark("tick", "0 seconds")
        .where(isnull("tick"))
    )
    state_keys = {
        "entry": block_index("episode", EPISODES_PER_STATE_ENTRY),
        "piece": block_index("step", piece_steps),
    }
    grouped = untimed_steps.withColumns(state_keys).groupBy("run_id", *state_keys)
    update_state = partial(_update_piece_state, piece_steps)
    updates = grouped.applyInPandasWithState(
        update_state,
        PIECE_UPDATE_SCHEMA,
        "steps binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return updates.withColumn("end_step", nullif("end_step", lit(NO_END_STEP)))


def _merge_piece_updates(archived_pieces: DataFrame, notices: DataFrame) -> DataFrame:
    """Merge updates into their episodes' archived pieces, deduplicating steps. ``is_changed`` marks updated pieces."""
    old = col("old")
    new = col("new")
    empty_steps = array().cast("array<int>")
    join_inputs = [
        df.select(*PIECE_KEYS, struct("*").alias(name))
        for df, name in ((archived_pieces, "old"), (notices, "new"))
    ]

    def merge_max(name: str) -> Column:
        return greatest(old[name], new[name]).alias(name)

    archived_steps = coalesce(old["steps"], empty_steps)
    unseen_rewards = F.filter(
        new["rewards"], lambda _, i: ~array_contains(archived_steps, new["steps"][i])
    )
    steps = when(merge_max("is_whole"), empty_steps).otherwise(
        array_union(archived_steps, coalesce(new["steps"], empty_steps))
    )
    return DataFrame.join(*join_inputs, list(PIECE_KEYS), "full").select(
        *PIECE_KEYS,
        *map(merge_max, ["due", "is_whole", "has_end"]),
        coalesce(new["is_live"], old["is_live"]).alias("is_live"),
        least(old["end_step"], new["end_step"]).alias("end_step"),
        steps.alias("steps"),
        (zeroifnull(old["reward"]) + zeroifnull(vector_sum(unseen_rewards))).alias(
            "reward"
        ),
        new.isNotNull().alias("is_changed"),
        (~old["is_live"] & ~old["is_whole"]).alias("was_silent"),
    )


def _classify_episodes(pieces: DataFrame) -> DataFrame:
    """Build one report row per episode, flagged ``is_abandoned`` and ``was_silent`` (may already be in the report)."""
    valid_steps = F.filter(
        "steps", lambda step: step.between(0, coalesce("end_step", step))
    )
    metrics = {
        "n_kept": size(valid_steps),
        "n_all": size("steps"),
        "all_reward": col("reward"),
    }
    placeholders = {
        "kept_reward": lit(0.0),
        "last_reward": lit(0.0),
        "terminated": lit(False),
    }
    episodes = combine_chunks(
        pieces.withColumns(metrics | placeholders | {"highest": array_max("steps")}),
        F.max("highest").alias("last_step"),
        when(bool_or("has_end"), "lost_step").otherwise("no_end").alias("reason"),
        F.max("due").alias("due"),
        bool_and(~col("is_live") & ~col("is_whole")).alias("is_silent"),
        bool_and("was_silent").alias("was_silent"),
    )
    return episodes.withColumn(
        "is_abandoned", col("is_silent") & (col("outcome") == "incomplete")
    )


def _compute_state_size(
    notices: DataFrame, earlier: BatchStore, timeout: int
) -> DataFrame:
    """Compute this batch's ``STATE_SIZE_SCHEMA`` row by applying its deltas to the previous row."""
    size_before = col("held_before")
    size_after = col("held_after")
    deltas = notices.select(
        (col("due") - timeout).alias("clock"),
        (signum(size_after) - signum(size_before)).cast("bigint").alias("live_pieces"),
        (size_after - size_before).alias("live_steps"),
        ((size_before > 0) & (size_after == 0)).cast("bigint").alias("released_pieces"),
    )
    previous_totals = (
        earlier.read_latest("state_size", STATE_SIZE_SCHEMA)
        .withColumn("released_pieces", lit(0))
        .drop("batch")
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in deltas.columns[1:]]
    batch_number = lit(earlier.next_number()).cast("bigint").alias("batch")
    return previous_totals.unionByName(deltas).agg(
        batch_number, F.max("clock").alias("clock"), *totals
    )


def _process_batch(
    timeout: int, notices: DataFrame, earlier: BatchStore, output: JobOutput
) -> None:
    notices = output.write("notices", notices)
    archive = ARCHIVE_TABLE.at(earlier)
    report = REPORT_TABLE.at(earlier)
    pieces = _merge_piece_updates(archive.lookup(notices), notices).persist()
    episodes = _classify_episodes(pieces)
    retractions = episodes.where("was_silent AND NOT is_abandoned")
    try:
        run_in_parallel(
            output.spark,
            partial(archive.write, output, pieces.where("is_changed")),
            partial(report.write, output, episodes.where("is_abandoned"), retractions),
            partial(
                output.write,
                "state_size",
                _compute_state_size(notices, earlier, timeout),
            ),
        )
    finally:
        pieces.unpersist()


def _with_trigger_file(log: DataFrame, folder: str) -> DataFrame:
    """Union the log with a new empty file to force a micro-batch.

    Timers fire only during a batch, and a restart without new input does not trigger one.
    """
    create_file(log.sparkSession, f"{folder}/{uuid.uuid4().hex}")
    return log.union(log.sparkSession.readStream.schema(log.schema).json(folder))


def start_abandoned_episodes(
    log: DataFrame,
    target: str,
    timeout: timedelta = timedelta(hours=12),
    interval: str | None = None,
    piece_steps: int = STEPS_PER_CHUNK,
) -> StreamingQuery:
    """Start a query that maintains a table of incomplete episodes inactive for more than ``timeout`` in event time."""
    timeout_micros = timeout // timedelta(microseconds=1)
    if timeout_micros < 0:
        raise ValueError(f"the timeout must not be negative: {timeout}")
    updates = _stream_piece_updates(
        _with_trigger_file(log, f"{target}/starts"), timeout_micros, piece_steps
    )
    return start_batch_writer(
        updates, "append", target, partial(_process_batch, timeout_micros), interval
    )


def read_abandoned_episodes(spark: SparkSession, target: str) -> DataFrame:
    """Read the report as of the latest batch. ``reason`` is ``lost_step`` if an end step was seen, else ``no_end``."""
    batches = get_output_folder(spark, target)
    report = REPORT_TABLE.at(batches).read()
    state_size = batches.read_latest("state_size", STATE_SIZE_SCHEMA).first()
    # Timers may fire a fraction of a millisecond early.
    return report.where(col("due") < lit(state_size and state_size.clock)).drop("due")


def read_state_sizes(spark: SparkSession, target: str) -> DataFrame:
    """Read per-batch state metrics: the ``clock``, the pieces and steps left in state, and the pieces evicted."""
    sizes = get_output_folder(spark, target).read_all("state_size", STATE_SIZE_SCHEMA)
    return sizes.withColumn("clock", timestamp_micros("clock"))
