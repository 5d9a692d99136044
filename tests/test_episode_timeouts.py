"""Tests for abandoned episode detection across micro-batches and query restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from modelyard.session import SHUFFLE_PARTITIONS_KEY, clone_session
from modelyard.streaming.files import read_file_stream
from modelyard.streaming.timeouts import (
    read_abandoned_episodes,
    read_state_sizes,
    start_abandoned_episodes,
)
from tests.test_streaming import publish_input_file, step

START = datetime(2024, 3, 9, 20, 0, 0, 400)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def at(elapsed: timedelta, *steps: dict) -> list[dict]:
    return [record | {"logged_at": START + elapsed} for record in steps]


@pytest.fixture
def catch_up(spark, tmp_path, output_dir):
    """Return a function that publishes steps, reruns the query to completion and returns the report by episode."""

    def run_query(
        steps: list[dict], conf_overrides: dict | None = None, **options
    ) -> dict[int, tuple]:
        if steps:
            publish_input_file(tmp_path / "inbox", "transitions", steps)
        # Daylight saving time starts in this time zone during the period the test data covers.
        conf = {
            SHUFFLE_PARTITIONS_KEY: "2",
            "spark.sql.session.timeZone": "America/New_York",
        } | (conf_overrides or {})
        stream_df = read_file_stream(
            clone_session(spark, conf), str(tmp_path / "inbox"), "transitions"
        )
        run_query.query = start_abandoned_episodes(stream_df, output_dir, **options)
        run_query.query.awaitTermination()
        return {
            row.episode: row[2:]
            for row in read_abandoned_episodes(spark, output_dir).collect()
        }

    return run_query


def test_inactive_episodes_are_reported_and_evicted_after_timeout(
    spark, catch_up, output_dir
):
    unfinished_steps = [
        step(episode, step_index)
        for episode in range(0, 3_000, 600)
        for step_index in (0, 2)
    ]
    assert (
        catch_up(
            at(
                0 * HOUR,
                *unfinished_steps,
                step(0, 3, float("nan"), ends=True),
                step(1, 0, ends=True),
            )
        )
        == {}
    )
    assert catch_up.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 5
    assert catch_up(at(12 * HOUR, step(2, 0))) == {}
    expected = dict.fromkeys(range(0, 3_000, 600), (2, 2, 2.0, "no_end")) | {
        0: (3, 3, 2.0, "lost_step")
    }
    assert catch_up(at(12 * HOUR + MICROSECOND, step(2, 1))) == expected
    assert catch_up.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    first, *_, last = state_sizes = sorted(
        read_state_sizes(spark, output_dir).collect()
    )
    assert [(row.live_pieces, row.live_steps) for row in (first, last)] == [
        (5, 11),
        (1, 2),
    ]
    assert sum(row.released_pieces for row in state_sizes) == 5


@pytest.mark.parametrize("piece_steps", [2, 1024])
def test_late_steps_update_or_retract_timed_out_episodes(catch_up, piece_steps):
    steps_with_gaps = at(
        0 * HOUR,
        *[
            step(episode, step_index, ends=step_index == 3)
            for episode in range(4)
            for step_index in (0, 3)
        ],
    )
    complete_episode = at(
        0 * HOUR,
        *[step(8, step_index, ends=step_index == 2) for step_index in range(3)],
    )
    first_report = catch_up(
        [*steps_with_gaps, *complete_episode, *at(20 * HOUR, step(9, 0, ends=True))],
        piece_steps=piece_steps,
    )
    assert first_report == dict.fromkeys(range(4), (2, 3, 2.0, "lost_step"))
    completing_steps = at(HOUR, step(0, 1), step(0, 2))
    updating_steps = at(HOUR, step(1, 1, 5.0))
    reactivating_steps = at(19 * HOUR, step(2, 1))
    second_report = catch_up(
        [
            *completing_steps,
            *updating_steps,
            *reactivating_steps,
            *steps_with_gaps,
            complete_episode[1],
        ],
        piece_steps=piece_steps,
    )
    assert second_report == {1: (3, 3, 7.0, "lost_step"), 3: first_report[3]}
    third_report = catch_up(
        at(40 * HOUR, step(10, 0, ends=True)), piece_steps=piece_steps
    )
    assert third_report == second_report | {2: (3, 3, 3.0, "lost_step")}


def test_expired_timers_fire_after_restart_without_new_data(catch_up, output_dir):
    steps = [*at(0 * HOUR, step(0, 0)), *at(13 * HOUR, step(1, 0))]
    assert (
        catch_up(steps, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
        == {}
    )
    assert catch_up([]) == {0: (1, 0, 1.0, "no_end")}
    assert len(list(Path(output_dir).glob("output/*/abandoned/*/*.parquet"))) == 1
