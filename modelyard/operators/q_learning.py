"""Offline Q-learning that replays each run's logged steps in order, in parallel even within one very long run.

Every update depends on the previous ones, so a long run is split into segments that are replayed in parallel from an
estimated initial Q-table. Each segment yields an affine map ``end = decay * start + offset`` per value, and composing
these maps improves the estimates (the parareal method; Lions, Maday and Turinici, 2001). Segments whose initial values
changed are replayed until none change, which gives the sequential result. This takes at most one pass per segment,
and far fewer for a run with many segments, because the influence of the initial Q-values decays geometrically.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    max_by,
    struct,
    transform,
    zeroifnull,
)

from modelyard.functions.numeric import block_index
from modelyard.operators.action_values import select_tabular_steps
from modelyard.operators.blocks import to_numpy, to_table
from modelyard.operators.ordering import with_running_totals
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import arrow_schema
from modelyard.sources.workspace import VersionedScratchTable, materialize

STEPS_PER_SEGMENT = 1_000_000
SEGMENT_KEY = ("run_id", "segment")
SEGMENT_EFFECT_SCHEMA = (
    "run_id bigint, segment bigint, state int, n_updates bigint, assumed array<double>, decay array<double>, "
    "offset array<double>"
)
CHAIN_SCHEMA = (
    f"{SEGMENT_EFFECT_SCHEMA}, start array<double>, q array<double>, is_stale boolean"
)
# Replay a segment if its initial Q-values differ from the assumed ones by more than this relative tolerance.
START_TOLERANCE = 1e-12
# Q-values within this relative tolerance of the maximum count as ties.
TIE_TOLERANCE = 1e-9
_STEP_DTYPE = np.dtype(
    [
        ("state", "<i4"),
        ("action", "<i4"),
        ("reward", "<f8"),
        ("next_state", "<i4"),
        ("terminated", "?"),
    ]
)


@dataclass(frozen=True)
class _QLearner:
    """The Q-learning update rule and the two parareal phases that run on executors."""

    n_actions: int
    rate: float
    discount: float
    effect_schema: pa.Schema
    chain_schema: pa.Schema

    def replay(
        self,
        segment_key: Sequence[int],
        steps: np.ndarray,
        initial_q: Mapping[int, list[float]],
    ) -> pa.Table:
        """Replay a segment from ``initial_q`` (zeros by default) and return its effect on each state read or updated."""
        zeros = [0.0] * self.n_actions
        learning_rate = self.rate
        discount = self.discount
        q = defaultdict(
            zeros.copy,
            {state: q_values.copy() for state, q_values in initial_q.items()},
        )
        offsets = defaultdict(zeros.copy)
        states, actions, rewards, next_states, terminals = (
            steps[name].tolist() for name in _STEP_DTYPE.names
        )
        for state, action, reward, next_state, terminated in zip(
            states, actions, rewards, next_states, terminals
        ):
            target = reward if terminated else reward + discount * max(q[next_state])
            q_values, state_offsets = q[state], offsets[state]
            q_values[action] += learning_rate * (target - q_values[action])
            state_offsets[action] += learning_rate * (target - state_offsets[action])

        visit_counts = Counter(zip(states, actions))
        update_counts = np.array(
            [
                [visit_counts[state, action] for action in range(self.n_actions)]
                for state in q
            ]
        )
        return to_table(
            self.effect_schema,
            *[np.full(len(q), key) for key in segment_key],
            np.array(list(q)),
            update_counts.sum(axis=1),
            np.array([initial_q.get(state, zeros) for state in q]),
            (1.0 - learning_rate) ** update_counts,
            np.array([offsets[state] for state in q]),
        )

    def chain(self, effects: pa.Table) -> pa.Table:
        """Compose one state's segment effects in order to get its Q-values before and after each segment."""
        effects = effects.select(self.effect_schema.names).sort_by("segment")
        *keys, assumed_q, decay, offset = map(to_numpy, effects.columns)
        q_values = np.zeros((len(decay) + 1, self.n_actions))
        for i in range(len(decay)):
            q_values[i + 1] = decay[i] * q_values[i] + offset[i]
        initial_q = q_values[:-1]
        is_stale = np.abs(initial_q - assumed_q).max(axis=1) > START_TOLERANCE * np.abs(
            initial_q
        ).max(axis=1)
        return to_table(
            self.chain_schema,
            *keys,
            assumed_q,
            decay,
            offset,
            initial_q,
            q_values[1:],
            is_stale,
        )


def _to_sorted_records(steps: pa.Table) -> np.ndarray:
    sorted_steps = steps.sort_by([("episode", "ascending"), ("step", "ascending")])
    return np.rec.fromarrays(
        [sorted_steps[name].to_numpy() for name in _STEP_DTYPE.names], dtype=_STEP_DTYPE
    )


def _repartition_by_segment(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *SEGMENT_KEY)


def _solve_single_segment_runs(segments_df: DataFrame, learner: _QLearner) -> DataFrame:
    """Solve single-segment runs in one pass. They start from zeros, so their offsets are the final Q-values."""

    def replay_segment(steps: pa.Table) -> pa.Table:
        return learner.replay(
            [steps[name][0].as_py() for name in SEGMENT_KEY],
            _to_sorted_records(steps),
            {},
        )

    effects_df = (
        _repartition_by_segment(segments_df)
        .groupBy(*SEGMENT_KEY)
        .applyInArrow(replay_segment, SEGMENT_EFFECT_SCHEMA)
    )
    return effects_df.select("run_id", "state", col("offset").alias("q"), "n_updates")


def _pack_segments(segments_df: DataFrame) -> DataFrame:
    """Serialise each segment's sorted steps into a single binary ``steps`` value, partitioned by segment."""

    def pack(steps: pa.Table) -> pa.Table:
        return (
            steps.select(SEGMENT_KEY)
            .slice(0, 1)
            .append_column("steps", [[_to_sorted_records(steps).tobytes()]])
        )

    packed_df = (
        _repartition_by_segment(segments_df)
        .groupBy(*SEGMENT_KEY)
        .applyInArrow(pack, "run_id bigint, segment bigint, steps binary")
    )
    return _repartition_by_segment(packed_df)


def _replay_segments(packed_df: DataFrame, learner: _QLearner) -> DataFrame:
    """Replay each packed segment from the initial Q-values in its ``starts`` map and return the effects."""

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            steps = np.frombuffer(row["steps"], _STEP_DTYPE)
            yield from learner.replay(
                [row[name] for name in SEGMENT_KEY], steps, dict(row["starts"])
            ).to_batches()

    return packed_df.mapInArrow(replay_batches, SEGMENT_EFFECT_SCHEMA)


def _solve_multi_segment_runs(segments_df: DataFrame, learner: _QLearner) -> DataFrame:
    """Replay stale segments until convergence. Steps are packed and cached once, so passes never reshuffle them."""
    packed_df = _pack_segments(segments_df).persist()
    scratch_table = VersionedScratchTable("effects")
    try:
        effects_df = _replay_segments(
            packed_df.withColumn(
                "starts", create_map().cast("map<int, array<double>>")
            ),
            learner,
        )
        while True:
            by_state = effects_df.groupBy("run_id", "state")
            chained_df = scratch_table.materialize(
                by_state.applyInArrow(
                    lambda effects: learner.chain(effects), CHAIN_SCHEMA
                )
            )
            stale_df = chained_df.where("is_stale").select(*SEGMENT_KEY).distinct()
            if stale_df.isEmpty():
                final_aggs = max_by("q", "segment").alias("q"), F.sum(
                    "n_updates"
                ).alias("n_updates")
                return chained_df.groupBy("run_id", "state").agg(*final_aggs)
            by_segment = _repartition_by_segment(
                chained_df.join(stale_df, list(SEGMENT_KEY), "left_semi")
            ).groupBy(*SEGMENT_KEY)
            initial_q_df = by_segment.agg(
                map_from_entries(collect_list(struct("state", "start"))).alias("starts")
            )
            replayed_df = _replay_segments(
                packed_df.join(initial_q_df.hint("shuffle_hash"), list(SEGMENT_KEY)),
                learner,
            )
            effects_df = replayed_df.unionByName(
                chained_df.join(stale_df, list(SEGMENT_KEY), "left_anti").select(
                    *replayed_df.columns
                )
            )
    finally:
        packed_df.unpersist()


def replay_q_learning(
    steps_df: DataFrame,
    n_actions: int,
    learning_rate: float,
    discount: float,
    segment_size: int = STEPS_PER_SEGMENT,
) -> DataFrame:
    """Replay steps in (episode, step) order and return ``q``, ``best_action`` and ``n_updates`` per run and state."""
    learner = _QLearner(
        n_actions,
        learning_rate,
        discount,
        arrow_schema(SEGMENT_EFFECT_SCHEMA),
        arrow_schema(CHAIN_SCHEMA),
    )
    valid_df = select_tabular_steps(steps_df, n_actions)
    max_run_length = (
        valid_df.groupBy("run_id").count().agg(zeroifnull(F.max("count"))).first()[0]
    )
    if max_run_length <= segment_size:
        q_df = _solve_single_segment_runs(
            valid_df.distinct().withColumn("segment", lit(0)), learner
        )
    else:
        numbered_df = with_running_totals(
            valid_df.distinct(),
            ["run_id"],
            ["episode", "step"],
            {"rows": lit(1)},
            sample=valid_df,
        )
        segment = block_index(col("rows_so_far") - 1, segment_size)
        is_long = col("rows_total") > segment_size
        segments_df = materialize(
            numbered_df.select(
                *valid_df.columns, segment.alias("segment"), is_long.alias("is_long")
            ),
            "steps",
        )
        q_df = _solve_single_segment_runs(segments_df.where(~col("is_long")), learner)
        q_df = q_df.unionByName(
            _solve_multi_segment_runs(segments_df.where("is_long"), learner)
        )
    max_q = array_max("q")
    is_tied = transform(
        "q", lambda value: value >= max_q - F.abs(max_q) * TIE_TOLERANCE
    )
    best_action = (array_position(is_tied, True) - 1).cast("int").alias("best_action")
    return q_df.where(col("n_updates") > 0).select(
        "run_id", "state", "q", best_action, "n_updates"
    )
