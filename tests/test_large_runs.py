"""Tests for optimal action values of runs whose edges span multiple shards, using synthetic random walks."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.operators.action_values import TABULAR_COLUMNS, solve_action_values
from modelyard.operators.state_order import strongly_connected_components
from modelyard.sources.catalog import read_table
from tests.support import write_table


def generate_random_walks(
    n_rooms: int, cells_per_room: int, slip: float
) -> list[tuple]:
    """Generate random walks through rooms (cycles of cells) chained by one-way transitions. State ids are random."""
    rng, transitions = random.Random(0), []
    state_ids = rng.sample(range(-500, 500), (n_rooms + 1) * cells_per_room)
    for episode in range(25):
        room = cell = step = 0
        while room < n_rooms:
            state = state_ids[room * cells_per_room + cell]
            action = rng.randrange(2)
            cell = (
                cell + (rng.choice([-1, 1]) if rng.random() < slip else 2 * action - 1)
            ) % cells_per_room
            room, cell = (
                (room + 1, 0)
                if cell == cells_per_room // 2 and rng.random() > slip
                else (room, cell)
            )
            next_state = state_ids[room * cells_per_room + cell]
            transitions.append(
                (
                    1,
                    episode,
                    step,
                    state,
                    action,
                    50.0 if room == n_rooms else 0.0,
                    next_state,
                    room == n_rooms,
                )
            )
            step += 1
    return [*transitions, (2, 0, 0, 5, 1, 1.0, 5, False)]


def solve_and_verify(
    spark, folder, transitions: list[tuple], shard_edges: int, caplog
) -> list[int]:
    """Assert that the solution satisfies the Bellman equation and return the logged part, level and pass counts."""
    write_table(
        folder,
        "transitions",
        [dict(zip(TABULAR_COLUMNS, transition)) for transition in transitions],
    )
    with caplog.at_level("INFO", "modelyard"):
        rows = solve_action_values(
            read_table(spark, str(folder), "transitions"), 2, 0.99, shard_edges
        ).collect()
    q = defaultdict(lambda: [0.0, 0.0])
    targets = defaultdict(list)
    for row in rows:
        q[row.run_id, row.state][row.action] = row.q
    for run_id, _, _, state, action, reward, next_state, is_terminal in transitions:
        targets[run_id, state, action].append(
            reward + (0 if is_terminal else 0.99 * max(q[run_id, next_state]))
        )
    assert len(rows) == len(targets)
    assert all(
        row.q == pytest.approx(np.mean(targets[row[:3]]), abs=1e-8) for row in rows
    )
    return list(
        map(
            int,
            re.search(
                r"(\d+) parts in (\d+) levels and (\d+) passes", caplog.text
            ).groups(),
        )
    )


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=25))
def test_components_match_mutual_reachability_in_reverse_topological_order(edges):
    sources, targets = np.array(edges, int).reshape(-1, 2).T
    reachable = np.eye(10, dtype=bool)
    reachable[sources, targets] = True
    reachable = np.linalg.matrix_power(reachable, 10)
    component_ids = strongly_connected_components(sources, targets, 10)
    assert (
        (component_ids[:, None] == component_ids) == reachable & reachable.T
    ).all() and (component_ids[sources] >= component_ids[targets]).all()


def test_cycles_within_one_shard_are_each_solved_in_one_pass(spark, tmp_path, caplog):
    n_parts, n_levels, n_passes = solve_and_verify(
        spark, tmp_path, generate_random_walks(5, 8, slip=0.5), 50, caplog
    )
    assert 3 <= n_parts == n_levels == n_passes <= 5


def test_cycle_spanning_multiple_shards_iterates_until_convergence(
    spark, tmp_path, caplog
):
    n_parts, n_levels, n_passes = solve_and_verify(
        spark, tmp_path, generate_random_walks(1, 16, slip=0.0), 12, caplog
    )
    assert (n_parts, n_levels) == (3, 1) and 2 < n_passes < 8
