"""State and action values computed from logged steps, by Monte Carlo estimation and by value iteration."""

import logging
import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from modelyard.operators.blocks import to_table
from modelyard.operators.episodes import discounted_sums
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.state_order import state_parts, strongly_connected_components
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import (
    arrow_schema,
    broadcast_if_small,
    collect_at_most,
    create_local_dataframe,
)
from modelyard.sources.workspace import (
    VersionedScratchTable,
    materialize,
    make_scratch_path,
    materialize_to_parquet,
)

logger = logging.getLogger(__name__)

TABULAR_COLUMNS = (
    "run_id",
    "episode",
    "step",
    "state",
    "action",
    "reward",
    "next_state",
    "terminated",
)
SOLUTION_SCHEMA = "run_id bigint, state int, action int, n_steps bigint, q double, best_action int, value double"
SOLUTION_TOLERANCE = 1e-8
# Relative changes this small are floating-point rounding error, regardless of the value's magnitude.
ROUNDING_TOLERANCE = 2e-15
EDGES_PER_SHARD = 500_000
MAX_PART_LINKS = 1_000_000


def select_tabular_steps(steps: DataFrame, n_actions: int) -> DataFrame:
    """Select ``TABULAR_COLUMNS`` for steps with non-null states and a valid action. Does not deduplicate."""
    is_valid = (
        isnotnull("state")
        & isnotnull("next_state")
        & col("action").between(0, n_actions - 1)
    )
    return steps.where(is_valid).select(*TABULAR_COLUMNS)


def mean_returns(steps: DataFrame, discount: float) -> DataFrame:
    """Compute every-visit Monte Carlo estimates: the mean return per state-action pair and per state in each run."""
    state_window = Window.partitionBy("run_id", "state")
    return (
        discounted_sums(steps, "reward", discount, "gain", keep=["state", "action"])
        .dropna(subset="state")
        .groupBy("run_id", "state", "action")
        .agg(F.count("*").alias("n_visits"), F.sum("gain").alias("gain"))
        .withColumn("action_value", col("gain") / col("n_visits"))
        .withColumn(
            "mean_state_value",
            F.sum("gain").over(state_window) / F.sum("n_visits").over(state_window),
        )
        .drop("gain")
    )


def _aggregate_transitions(steps: DataFrame, n_actions: int) -> DataFrame:
    """Deduplicate steps and aggregate them by run and ``(state, action, next_state)``.

    Returns the step count, non-terminal step count, total reward and earliest step of each transition.
    """
    return (
        select_tabular_steps(steps, n_actions)
        .distinct()
        .groupBy("run_id", "state", "action", "next_state")
        .agg(
            F.count("*").alias("n_steps"),
            count_if(~col("terminated")).alias("n_continuing"),
            F.sum("reward").alias("reward"),
            F.min("step").alias("first_step"),
        )
    )


@dataclass(frozen=True)
class _ValueIterationSolver:
    """Value iteration on edges sharded by run and ``part``. All outgoing edges of a state are in the same shard."""

    n_actions: int
    discount: float
    n_shards: int
    schema: pa.Schema

    @property
    def settled_change(self) -> float:
        """The convergence threshold: if a sweep changes no value by more than this, all values are within tolerance."""
        return SOLUTION_TOLERANCE * (1 - self.discount)

    def solve(self, edges: DataFrame) -> DataFrame:
        """Solve each shard in its own task. Next states in other shards stay fixed at the edge's ``known_value``."""
        sharded_edges = edges.withColumn(
            "shard", pmod(F.hash("run_id", "part"), lit(self.n_shards))
        )
        shards = sharded_edges.repartitionById(self.n_shards, "shard").groupBy("shard")
        return shards.applyInArrow(
            lambda table: self._solve_shard(table), SOLUTION_SCHEMA
        )

    def _solve_shard(self, table: pa.Table) -> pa.Table:
        edges = {name: table[name].to_numpy() for name in table.column_names}
        # Assign dense indices to the states and logged state-action pairs across all runs in the shard.
        run_index = np.unique(edges["run_id"], return_inverse=True)[1]
        endpoint_keys = [
            (run_index << 32) + edges[name].astype(np.uint32)
            for name in ("state", "next_state")
        ]
        states, state_indices = np.unique(
            np.concatenate(endpoint_keys), return_inverse=True
        )
        source, target = np.split(state_indices, 2)
        q_indices, first_edge, pair_index = np.unique(
            edges["action"] * len(states) + source,
            return_index=True,
            return_inverse=True,
        )

        n_steps = np.bincount(pair_index, edges["n_steps"])
        mean_reward = np.bincount(pair_index, edges["reward"]) / n_steps
        discounted_prob = self.discount * edges["n_continuing"] / n_steps[pair_index]
        q = np.zeros((self.n_actions, len(states)))
        value = np.zeros(len(states))
        is_local = np.zeros(len(states), bool)
        value[target], is_local[source] = edges["known_value"], True
        has_changed = True
        while has_changed:
            q.flat[q_indices] = mean_reward + np.bincount(
                pair_index, discounted_prob * value[target]
            )
            prev_value = value
            value = np.where(is_local, q.max(axis=0), value)
            has_changed = (
                np.abs(value - prev_value)
                > self.settled_change + ROUNDING_TOLERANCE * np.abs(value)
            ).any()

        keys = [edges[name][first_edge] for name in ("run_id", "state", "action")]
        pair_state = source[first_edge]
        return to_table(
            self.schema,
            *keys,
            n_steps,
            q.flat[q_indices],
            q.argmax(axis=0)[pair_state],
            value[pair_state],
        )


def _state_values(solution: DataFrame) -> DataFrame:
    return solution.select(
        "run_id", "state", col("value").alias("known_value")
    ).distinct()


def _with_known_values(edges: DataFrame, solutions: list[DataFrame]) -> DataFrame:
    if not solutions:
        return edges.withColumn("known_value", lit(0.0))
    known_values = _state_values(reduce(DataFrame.union, solutions)).withColumnRenamed(
        "state", "next_state"
    )
    return salted_lookup_join(
        edges, known_values, ["run_id", "next_state"], ["state"]
    ).fillna(0.0, "known_value")


def _solve_level(
    edges: DataFrame,
    lower_solutions: list[DataFrame],
    is_cyclic: bool,
    solver: _ValueIterationSolver,
) -> tuple[DataFrame, int]:
    """Solve one level of partitions and return its solution and pass count. Cyclic levels iterate to convergence."""
    has_changed = F.abs(
        col("value") - col("known_value")
    ) > solver.settled_change + ROUNDING_TOLERANCE * F.abs("value")
    scratch_table, prev_solutions = VersionedScratchTable("values", keep=2), []
    for n_passes in count(1):
        solution = scratch_table.materialize(
            solver.solve(_with_known_values(edges, lower_solutions + prev_solutions))
        )
        changed_dfs = (
            solution.join(_state_values(prev), ["run_id", "state"]).where(has_changed)
            for prev in prev_solutions
        )
        if not is_cyclic or any(changed_df.isEmpty() for changed_df in changed_dfs):
            return solution, n_passes
        prev_solutions = [solution]


def _topological_levels(links: list[tuple[tuple, tuple]]) -> dict[tuple, int]:
    """Assign each partition the lowest level above its dependencies. Partitions in the same cycle share a level."""
    part_indices = {
        part: index
        for index, part in enumerate(sorted({part for link in links for part in link}))
    }
    endpoints = np.array([[part_indices[part] for part in link] for link in links])
    components = strongly_connected_components(*endpoints.T, len(part_indices))
    levels = [0] * len(part_indices)
    for source, target in sorted(components[endpoints].tolist()):
        levels[source] = max(levels[source], levels[target] + (source != target))
    return {part: levels[components[index]] for part, index in part_indices.items()}


def _solve_in_topological_order(
    edges: DataFrame, solver: _ValueIterationSolver, edges_per_shard: int
) -> DataFrame:
    """Partition large runs and solve them level by level, using the converged values of lower levels."""
    spark = edges.sparkSession
    parts = state_parts(edges, edges_per_shard)
    with_next_part = salted_lookup_join(
        edges,
        parts.toDF("run_id", "next_state", "next_part"),
        ["run_id", "next_state"],
        ["state"],
    )
    dependency_part = coalesce(when(col("n_continuing") > 0, col("next_part")), "part")
    links_df = (
        with_next_part.join(parts, ["run_id", "state"])
        .select("run_id", "part", dependency_part)
        .distinct()
    )
    links = [
        ((run, part), (run, dependency))
        for run, part, dependency in collect_at_most(
            links_df, MAX_PART_LINKS, "linked parts"
        )
    ]
    levels = _topological_levels(links)
    level_deps = defaultdict(set)
    for part, dependency in links:
        level_deps[levels[part]] |= (
            {levels[dependency]} if part != dependency else set()
        )
    levels_df = create_local_dataframe(
        spark,
        [(*part, level) for part, level in levels.items()],
        "run_id bigint, part bigint, level int",
    )
    with_level = edges.join(parts, ["run_id", "state"]).join(
        broadcast(levels_df), ["run_id", "part"]
    )
    edges_by_level, solutions, n_passes = (
        materialize_to_parquet(
            with_level, make_scratch_path(spark, "edges"), ["level"]
        ),
        [],
        0,
    )
    for level in range(len(level_deps)):
        level_edges = edges_by_level.where(col("level") == level)
        lower_solutions = [solutions[lower] for lower in level_deps[level] - {level}]
        solution, level_passes = _solve_level(
            level_edges, lower_solutions, level in level_deps[level], solver
        )
        solutions, n_passes = [*solutions, solution], n_passes + level_passes
    logger.info(
        "solved %d parts in %d levels and %d passes",
        len(levels),
        len(solutions),
        n_passes,
    )
    return reduce(DataFrame.union, solutions)


def solve_action_values(
    steps: DataFrame,
    n_actions: int,
    discount: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the optimal ``q`` of every logged state-action pair under each run's empirical transition model.

    Steps are first aggregated into weighted edges, whose number does not grow with the length of a run. Edges are
    distributed into shards of about ``edges_per_shard``, and only runs above that size span multiple shards. Those
    runs are partitioned by strongly connected component and solved in reverse topological order. Each partition is
    solved once, unless a cycle is too large to fit in one partition.
    """
    if not 0 <= discount < 1:
        raise ValueError(f"the discount must be at least 0 and below 1, not {discount}")
    edges = materialize(_aggregate_transitions(steps, n_actions), "edges")
    edge_counts = edges.groupBy("run_id").count()
    n_edges, max_run_edges = edge_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    n_shards = max(
        get_shuffle_partitions(steps.sparkSession), math.ceil(n_edges / edges_per_shard)
    )
    solver = _ValueIterationSolver(
        n_actions, discount, n_shards, arrow_schema(SOLUTION_SCHEMA)
    )
    single_part_cols = {"part": lit(0), "known_value": lit(0.0)}
    if max_run_edges <= edges_per_shard:
        return solver.solve(edges.withColumns(single_part_cols)).drop("value")
    large_runs = broadcast_if_small(
        edge_counts.where(col("count") > edges_per_shard).select("run_id")
    )
    small_run_edges, large_run_edges = (
        edges.join(large_runs, "run_id", join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return (
        solver.solve(small_run_edges.withColumns(single_part_cols))
        .union(_solve_in_topological_order(large_run_edges, solver, edges_per_shard))
        .drop("value")
    )
