"""Tests for the streaming jobs under restarts, failures, late data and duplicate delivery."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelyard.plans.monitoring.backfills import stream_episode_totals
from modelyard.sources import batches
from modelyard.sources.catalog import SCHEMAS
from modelyard.sources.filesystem import create_file
from modelyard.sources.small import arrow_schema
from modelyard.streaming.episodes import (
    read_episode_totals,
    read_reward_monitor,
    start_episode_totals,
    start_reward_monitor,
)
from modelyard.streaming.files import read_file_stream
from modelyard.streaming.metrics import read_running_metrics, start_running_metrics
from tests.support import count_parquet_rows, write_table


def publish_input_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically write the rows to a new Parquet file in the input directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name])),
        input_dir / ".arriving",
    )
    (input_dir / ".arriving").rename(input_dir / f"{uuid.uuid4().hex}.parquet")


def step(episode: int, index: int, reward: float = 1.0, ends: bool = False) -> dict:
    return {
        "run_id": 1,
        "episode": episode,
        "step": index,
        "reward": reward,
        "terminated": ends,
        "truncated": False,
    }


def output(example_id: int, label: int) -> dict:
    key = {
        "experiment_id": 1,
        "model": "m",
        "split": "val",
        "epoch": 1,
        "example_id": example_id,
    }
    return key | {"label": label, "probs": [0.25, 0.75]}


@pytest.mark.parametrize("piece_steps", [2, 1024])
def test_episodes_are_emitted_exactly_once_when_complete(
    spark, tmp_path, output_dir, piece_steps
):
    def publish_and_process(*steps: dict) -> list[tuple]:
        publish_input_file(tmp_path / "inbox", "transitions", list(steps))
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "transitions")
        start_episode_totals(
            stream_df, output_dir, piece_steps=piece_steps
        ).awaitTermination()
        return sorted(
            (row.episode, row.n_steps, row.total_reward)
            for row in read_episode_totals(spark, output_dir).collect()
        )

    short_episode = step(0, 0, 5.0, ends=True)
    long_episode = [step(1, i, ends=i == 4) for i in range(5)]
    assert publish_and_process(
        short_episode,
        long_episode[4],
        long_episode[0],
        long_episode[1],
        long_episode[3],
        step(2, 1, ends=True),
    ) == [(0, 1, 5.0)]
    assert publish_and_process(long_episode[2], short_episode) == [
        (0, 1, 5.0),
        (1, 5, 5.0),
    ]
    post_terminal_steps = [step(1, 5), step(1, 6, ends=True), step(0, 2, ends=True)]
    assert publish_and_process(*long_episode, *post_terminal_steps) == [
        (0, 1, 5.0),
        (1, 5, 5.0),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_metrics_recover_from_failure_before_or_after_commit(
    spark, tmp_path, output_dir, monkeypatch, committed
):
    def publish_and_process(*outputs: dict) -> tuple[int, int]:
        publish_input_file(tmp_path / "inbox", "model_outputs", list(outputs))
        start_running_metrics(
            read_file_stream(spark, str(tmp_path / "inbox"), "model_outputs"),
            output_dir,
        ).awaitTermination()
        (row,) = read_running_metrics(spark, output_dir).collect()
        return row.n_examples, row.n_correct

    def failing_create_file(*args):
        if committed:
            create_file(*args)
        raise OSError("simulated outage")

    assert publish_and_process(output(1, 1), output(1, 1)) == (1, 1)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="simulated outage"
    ):
        patcher.setattr(batches, "create_file", failing_create_file)
        publish_and_process(output(2, 0))
    assert publish_and_process(output(1, 1), output(2, 0), output(3, 1)) == (3, 2)


def test_reward_monitor_keeps_latest_episodes_regardless_of_arrival_order(
    spark, tmp_path, output_dir
):
    runs_df = spark.createDataFrame([(1, 5.0)], "run_id bigint, solved_reward double")

    def publish_and_process(rewards: dict[int, float]) -> tuple:
        publish_input_file(
            tmp_path / "inbox",
            "transitions",
            [step(episode, 0, reward, True) for episode, reward in rewards.items()],
        )
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "transitions")
        start_reward_monitor(
            stream_df, output_dir, runs_df, window=2
        ).awaitTermination()
        return tuple(read_reward_monitor(spark, output_dir).first())

    assert publish_and_process({5: 1.0, 900: 6.0}) == (1, 900, 2, 3.5, False)
    assert publish_and_process({1: 99.0, 7: 4.0}) == (1, 900, 2, 5.0, True)


def test_micro_batch_writes_only_updated_runs(spark, tmp_path, output_dir):
    runs_df = spark.createDataFrame([], "run_id bigint, solved_reward double")
    for episode, updated_run_ids in enumerate([range(60), range(0, 60, 3), [1]]):
        steps = [
            step(episode, 0, 2.0 * episode, ends=True) | {"run_id": run_id}
            for run_id in updated_run_ids
        ]
        publish_input_file(tmp_path / "inbox", "transitions", steps)
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "transitions")
        start_reward_monitor(stream_df, output_dir, runs_df).awaitTermination()
    assert [
        count_parquet_rows(batch_dir)
        for batch_dir in sorted(Path(output_dir).glob("output/*/runs"))
    ] == [60, 20, 1]
    means = {
        row.run_id: row.recent_mean
        for row in read_reward_monitor(spark, output_dir).collect()
    }
    assert means == {run_id: float(run_id % 3 == 0) for run_id in range(60)} | {1: 2.0}


def test_multi_file_backfill_streams_without_staging_and_resumes(
    spark, tmp_path, output_dir
):
    for episode in range(3):
        publish_input_file(
            tmp_path / f"transitions.parquet/day={episode}",
            "transitions",
            [step(episode, 0, ends=True)],
        )
    assert stream_episode_totals(spark, str(tmp_path), output_dir).count() == 3
    publish_input_file(
        tmp_path / "transitions.parquet/day=3",
        "transitions",
        [step(3, 0, ends=True), step(0, 0, ends=True)],
    )
    assert stream_episode_totals(spark, str(tmp_path), output_dir).count() == 4
    assert not Path(output_dir, "arrivals").exists()


def test_single_file_backfill_picks_up_new_rows_on_rerun(spark, tmp_path, output_dir):
    steps = [step(episode, 0, ends=True) for episode in range(3)]
    for size in (2, 3):
        data_dir = write_table(tmp_path, "transitions", steps[:size])
        assert (
            stream_episode_totals(spark, data_dir, output_dir, batches=2).count()
            == size
        )


def test_running_query_picks_up_new_files(spark, tmp_path, output_dir):
    publish_input_file(tmp_path / "inbox", "model_outputs", [output(1, 1)])
    query = start_running_metrics(
        read_file_stream(spark, str(tmp_path / "inbox"), "model_outputs"),
        output_dir,
        "1 second",
    )
    try:
        query.processAllAvailable()
        publish_input_file(tmp_path / "inbox", "model_outputs", [output(2, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_running_metrics(spark, output_dir).first().accuracy == 0.5
