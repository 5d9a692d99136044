"""Tests for schema validation, CSV, directory ingestion, job output and the CLI."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from modelyard.cli import main
from modelyard.plans.images.ingestion import ingest_folder_tree, lesion_folder_ingest
from modelyard.sources.batches import BatchStore
from modelyard.sources.catalog import SchemaError, check_schema
from modelyard.sources.datasets import as_labelled_dataset
from modelyard.sources.small import TooLargeError, collect_at_most
from modelyard.sources.workspace import (
    JobOutput,
    VersionedScratchTable,
    make_scratch_path,
)
from tests.support import collect_sorted_records, write_table, read_output_rows


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="quality should be int but is string; toxic should be int but is absent",
    ):
        check_schema(
            spark.createDataFrame([], "doc_id bigint, quality string, extra int"),
            "labels",
        )


def test_labelled_dataset_rejects_missing_or_non_numeric_columns(spark):
    df = spark.createDataFrame([], "id int, size double, colour string, kind string")
    with pytest.raises(SchemaError, match="absent columns: weight"):
        as_labelled_dataset(df, "id", ["weight"], "kind", {"a": 0})
    with pytest.raises(SchemaError, match="not numeric: colour"):
        as_labelled_dataset(df, "id", ["size", "colour"], "kind", {"a": 0})


def test_ingests_existing_directory_tree(spark, tmp_path):
    for path in (
        "cat/1.png",
        "cat/2 (copy).png",
        "big dog/50%.png",
        "cat/old/3.png",
        "notes.txt",
        "cat/.hidden",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"abc")
    actual = collect_sorted_records(ingest_folder_tree(spark, str(tmp_path)), "path")
    assert [(row["path"], row["label"]) for row in actual] == [
        ("big dog/50%.png", 0),
        ("cat/1.png", 1),
        ("cat/2 (copy).png", 1),
    ]


def test_ingestion_keeps_files_with_special_or_long_names(spark, tmp_path):
    paths = [
        "a/_DSC0001.jpg",
        "_other/y.jpg",
        f"a/{'界' * 80}",
        f"{'é' * 120}/z.jpg",
        f"a/%{'0' * 64}",
    ]
    for path in paths:
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_bytes(b"abc")
    assert [
        row["path"]
        for row in collect_sorted_records(
            ingest_folder_tree(spark, str(tmp_path / "tree")), "path"
        )
    ] == sorted(paths)

    paths += [f"{'界' * 90}/{'x' * 300}", "a/nul\0byte"]
    data_dir = write_table(
        tmp_path, "lesion_images", [{"path": path, "pixels": b"abc"} for path in paths]
    )
    assert [
        row["path"]
        for row in collect_sorted_records(lesion_folder_ingest(spark, data_dir), "path")
    ] == sorted(paths)


def test_output_is_never_overwritten(spark, output_dir):
    output = JobOutput.create(spark, "job", output_dir)
    output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="already exists"):
        output.write("numbers", spark.range(5))
    assert len(read_output_rows(output_dir, "numbers")) == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_table_retains_only_latest_versions(spark):
    scratch_table, df = VersionedScratchTable("doubled", keep=2), spark.range(3)
    for _ in range(4):
        df = scratch_table.materialize(df.selectExpr("2 * id AS id"))
    assert sorted(row.id for row in df.collect()) == [0, 16, 32]
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("doubled-*"))) == 2
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_uncommitted_batch_is_never_read(spark, output_dir):
    store = BatchStore(spark, output_dir)
    with pytest.raises(KeyboardInterrupt), store.batch(0) as output:
        output.write("numbers", spark.range(9))
        raise KeyboardInterrupt
    assert store.read_all("numbers", "id bigint").isEmpty()
    for size in (2, 3):
        with store.batch(store.next_number()) as output:
            output.write("numbers", spark.range(size))
    assert store.read_all("numbers", "id bigint").count() == 5
    assert store.read_latest("numbers", "id bigint").count() == 3


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "ids")) == 5
    with pytest.raises(TooLargeError, match="more than 4 ids"):
        collect_at_most(spark.range(5), 4, "ids")


def test_cli_lists_describes_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    main(["list"])
    main(["describe", "capped_sample"])
    stdout = capsys.readouterr().out
    assert "model_leaderboard" in stdout and "size: int = 2500" in stdout
    main(
        [
            "run",
            "capped_sample",
            "--data",
            small_tables,
            "--set",
            "size=7",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert len(read_output_rows(tmp_path, "result")) == 7
    with pytest.raises(SystemExit):
        main(["run", "capped_sample", "--data", small_tables, "--set", "colour=red"])
