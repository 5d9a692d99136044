"""Tests for keyed tables: correctness against a reference dict, and read and write amplification."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from modelyard.sources.batches import BatchStore
from modelyard.sources.keyed import GROWTH_FACTOR, KeyedTable, count_files_to_keep
from modelyard.sources.small import create_local_dataframe

COUNTS_TABLE = KeyedTable("counts", ("id",), "id bigint, value int", bucket_rows=400)
PIECES_TABLE = KeyedTable(
    "pieces",
    ("name", "piece"),
    "name string, piece int, value int",
    group=("name",),
    bucket_rows=4,
)


@pytest.fixture
def folder(spark, output_dir) -> BatchStore:
    return BatchStore(spark, output_dir)


def commit_batch(
    table: KeyedTable, folder: BatchStore, upserted=(), removed=()
) -> None:
    dfs = [
        create_local_dataframe(folder.spark, rows, table.schema) if rows else None
        for rows in (upserted, removed)
    ]
    with folder.batch(folder.next_number()) as output:
        table.at(folder).write(output, *dfs)


def test_write_amplification_is_bounded_over_fifty_batches(folder):
    rng, expected = random.Random(0), {}
    for batch_id in range(50):
        keys = [
            *range(150 * batch_id, 150 * (batch_id + 1)),
            *rng.sample(sorted(expected), min(50, len(expected))),
        ]
        expected |= dict.fromkeys(keys, batch_id)
        commit_batch(COUNTS_TABLE, folder, [(key, batch_id) for key in keys])
    table = COUNTS_TABLE.at(folder)
    assert sorted(table.read().collect()) == sorted(expected.items())
    # Rewriting the full table on every batch would give 19x write amplification.
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(folder.root).rglob("*.parquet")
        )
        < 3 * 50 * 200
    )
    assert len(table.buckets) >= 8 and max(map(len, table.buckets.values())) <= 12
    assert (
        max(sum(file.n_rows for file in files) for files in table.buckets.values())
        <= GROWTH_FACTOR * COUNTS_TABLE.bucket_rows
    )


@pytest.mark.parametrize(
    "size_of",
    [
        lambda batch_id: 100,
        lambda batch_id: batch_id + 1,
        lambda batch_id: 3 ** (batch_id * 7 % 11),
    ],
)
def test_file_count_and_write_amplification_grow_logarithmically(size_of):
    file_sizes, rows_written, max_files = [], 0, 0
    for batch_size in map(size_of, range(10_000)):
        n_kept = count_files_to_keep(file_sizes, batch_size)
        file_sizes = [*file_sizes[:n_kept], sum(file_sizes[n_kept:]) + batch_size]
        rows_written = rows_written + file_sizes[-1]
        max_files = max(max_files, len(file_sizes))
    assert rows_written < 8 * sum(file_sizes) and max_files < 40


def test_deletes_survive_compaction_and_bucket_splits_until_reinserted(spark, folder):
    rng, expected = random.Random(1), {}
    for batch_id in range(8):
        # Skew the data so that one group holds a third of the keys.
        keys = rng.sample(
            [
                (name, piece)
                for name in "aéBcdefgh"
                for piece in range(12 if name == "a" else 3)
            ],
            14,
        )
        expected = {
            key: value
            for key, value in (expected | dict.fromkeys(keys, batch_id)).items()
            if key not in keys[9:]
        }
        commit_batch(
            PIECES_TABLE,
            folder,
            [(*key, batch_id) for key in keys[:9]],
            [(*key, None) for key in keys[9:]],
        )
        assert sorted(PIECES_TABLE.at(folder).read().collect()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    commit_batch(PIECES_TABLE, folder)
    actual = (
        PIECES_TABLE.at(folder)
        .lookup(
            create_local_dataframe(
                spark, [["a"], ["é"], ["é"], ["z"], [None]], "name string"
            )
        )
        .collect()
    )
    assert sorted(actual) == sorted(
        (*key, value) for key, value in expected.items() if key[0] in "aé"
    )


def test_lookup_prunes_files_by_key_range(spark, folder):
    assert (
        COUNTS_TABLE.at(folder).lookup(spark.range(9)).isEmpty()
        and COUNTS_TABLE.at(folder).read().isEmpty()
    )
    for start_key in (0, 100, 200):
        commit_batch(
            COUNTS_TABLE,
            folder,
            [(key, 1) for key in range(start_key, start_key + 100)],
        )
    in_range_df, out_of_range_df = map(
        COUNTS_TABLE.at(folder).lookup,
        [spark.range(120, 130).selectExpr("int(id)"), spark.range(300, 900)],
    )
    assert (len(in_range_df.inputFiles()), in_range_df.count()) == (1, 10)
    assert (len(out_of_range_df.inputFiles()), out_of_range_df.count()) == (0, 0)


def test_deleting_all_rows_leaves_empty_table(folder):
    commit_batch(COUNTS_TABLE, folder, [(1, 1)])
    commit_batch(COUNTS_TABLE, folder, removed=[(key, None) for key in range(5)])
    assert (
        COUNTS_TABLE.at(folder).buckets == {1: []}
        and COUNTS_TABLE.at(folder).read().isEmpty()
    )
