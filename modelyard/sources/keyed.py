"""Keyed tables in a ``BatchStore``, with upserts and deletes whose cost scales with the changes, not the table size.

Rows are hash-bucketed by key. A batch adds one delta file to each bucket that it touches, and readers merge on read,
taking the latest version of each key. A file is compacted only once the newer files total several times its size, so
each row is rewritten a logarithmic number of times and each bucket has few files. A full compaction also splits the
bucket as many times as its size requires. Each batch writes a manifest of all live files and their key ranges.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from modelyard.sources.batches import BatchStore, read_parquet_dirs
from modelyard.sources.filesystem import create_file, read_bytes
from modelyard.sources.workspace import JobOutput

# A file is compacted with all newer files once their combined row count is at least this multiple of its own.
GROWTH_FACTOR = 4
MAX_DEPTH = 62
BUCKET_COLUMN = "key_bucket"
METADATA_SCHEMA = "_version bigint, _removed boolean"


class StoredFile(NamedTuple):
    """Manifest entry for the rows that one batch wrote to one bucket, with the min and max of the first key column."""

    n_rows: int
    low: Any
    high: Any
    folder: str = ""

    def overlaps(self, other: "StoredFile") -> bool:
        """Return whether the key ranges of the two files overlap."""
        return (
            None not in (self.low, other.low)
            and self.low <= other.high
            and other.low <= self.high
        )


@dataclass(frozen=True)
class KeyedTable:
    """Definition of a keyed table: its name, primary key, schema and bucketing.

    Attributes:
        key: The primary key columns. The first must be an integer or string; lookups use its range to skip files.
        group: The key prefix used for lookups, by default the full key. Rows with the same prefix share a bucket.
        bucket_rows: The target rows per bucket after a split. A bucket grows to at most ``GROWTH_FACTOR`` times that.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    group: tuple[str, ...] = ()
    bucket_rows: int = 500_000

    def at(self, batches: BatchStore) -> "Snapshot":
        """Return a snapshot of the table as of the last committed batch."""
        version, folder = batches.last()
        manifest = (
            json.loads(read_bytes(batches.spark, f"{folder}/{self.name}.json"))
            if folder
            else {1: []}
        )
        buckets = {
            int(bucket): [StoredFile(*file) for file in files]
            for bucket, files in manifest.items()
        }
        return Snapshot(self, batches, version, buckets)


def count_files_to_keep(file_sizes: Sequence[int], n_incoming: int) -> int:
    """Return how many of a bucket's oldest files stay unchanged. The rest are compacted with the incoming rows."""
    candidates = (
        i
        for i, size in enumerate(file_sizes)
        if sum(file_sizes[i:]) + n_incoming >= GROWTH_FACTOR * size
    )
    return next(candidates, len(file_sizes))


@dataclass(frozen=True)
class Snapshot:
    """One version of a keyed table. Buckets use binary heap numbering: ``n`` splits into ``2n`` and ``2n + 1``."""

    table: KeyedTable
    batches: BatchStore
    version: int
    buckets: Mapping[int, Sequence[StoredFile]]

    @property
    def _group(self) -> list[str]:
        return list(self.table.group or self.table.key)

    def _bucket(self, bucket_ids: Iterable[int]) -> Column:
        """Build a column that assigns each row to the bucket whose ID is a bit prefix of the row's key hash."""
        key_hash = f"(shiftrightunsigned(xxhash64({', '.join(self._group)}), {64 - MAX_DEPTH}) | {2**MAX_DEPTH}L)"
        cases = []
        for n_bits, ids in groupby(sorted(bucket_ids), int.bit_length):
            prefix = f"shiftright({key_hash}, {MAX_DEPTH + 1 - n_bits})"
            cases.append(
                f"WHEN {prefix} IN ({', '.join(f'{bucket}L' for bucket in ids)}) THEN {prefix}"
            )
        return expr(f"CASE {' '.join(cases)} END").alias(BUCKET_COLUMN)

    def _typed(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Select ``columns`` and cast them to the table's schema, because a key's hash depends on its type."""
        schema = StructType.fromDDL(self.table.schema)
        return df.select(*[col(name).cast(schema[name].dataType) for name in columns])

    def _extents(
        self, df: DataFrame, bucket_ids: Iterable[int]
    ) -> dict[int, StoredFile]:
        first_key = self.table.key[0]
        bucket_stats = df.groupBy(self._bucket(bucket_ids)).agg(
            count("*"), F.min(first_key), F.max(first_key)
        )
        return {bucket: StoredFile(*stats) for bucket, *stats in bucket_stats.collect()}

    def _versions(self, files: Iterable[StoredFile]) -> DataFrame:
        folders = [f"{self.batches.root}/{file.folder}" for file in files]
        return read_parquet_dirs(
            self.batches.spark, folders, f"{self.table.schema}, {METADATA_SCHEMA}"
        )

    def _newest(self, versions: DataFrame, *partition_by: str) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*partition_by, *self.table.key).orderBy(desc("_version"))
        )
        return versions.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _current(self, versions: DataFrame) -> DataFrame:
        return self._newest(versions).where("NOT _removed").drop("_version", "_removed")

    def read(self) -> DataFrame:
        """Return the latest version of every row, excluding deleted rows."""
        return self._current(
            self._versions(file for files in self.buckets.values() for file in files)
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose group occurs in ``keys``, pruning files by bucket and key range."""
        keys = self._typed(keys, self._group)
        key_stats = (
            self._extents(keys, self.buckets) if any(self.buckets.values()) else {}
        )
        matches = [
            (file, stats)
            for bucket, stats in key_stats.items()
            for file in self.buckets[bucket]
            if file.overlaps(stats)
        ]
        versions = self._versions(file for file, _ in matches)
        if matches:
            low = min(stats.low for _, stats in matches)
            high = max(stats.high for _, stats in matches)
            in_range = col(self.table.key[0]).between(low, high)
            versions = versions.where(in_range).join(
                keys.distinct(), self._group, "left_semi"
            )
        return self._current(versions)

    def _children(self, bucket: int, n_rows: int) -> range:
        split_depth = (math.ceil(n_rows / self.table.bucket_rows) - 1).bit_length()
        split_depth = min(split_depth, MAX_DEPTH + 1 - bucket.bit_length())
        return range(bucket << split_depth, (bucket + 1) << split_depth)

    def _stored(
        self, output: JobOutput, changes: DataFrame
    ) -> dict[int, list[StoredFile]]:
        """Write the changes, merged with any files that are due for compaction, and return the new manifest."""
        buckets = {bucket: list(files) for bucket, files in self.buckets.items()}
        bucket_stats, files_to_compact = self._extents(changes, buckets), []
        if not bucket_stats:
            return buckets
        for bucket, incoming in bucket_stats.items():
            file_sizes = [file.n_rows for file in buckets[bucket]]
            n_kept, files = count_files_to_keep(
                file_sizes, incoming.n_rows
            ), buckets.pop(bucket)
            target_buckets = (
                [bucket]
                if n_kept
                else self._children(bucket, sum(file_sizes) + incoming.n_rows)
            )
            buckets |= {
                target_bucket: files[:n_kept] for target_bucket in target_buckets
            }
            files_to_compact += files[n_kept:]

        bucketed = changes.unionByName(self._versions(files_to_compact)).select(
            "*", self._bucket(buckets)
        )
        n_partitions = len(buckets) - len(self.buckets) + len(bucket_stats)
        # A tombstone is needed only while an older file may still contain the deleted row.
        non_empty_buckets = (
            ", ".join(f"{bucket}L" for bucket, files in buckets.items() if files) or "0"
        )
        merged = self._newest(
            bucketed.repartition(n_partitions, BUCKET_COLUMN), BUCKET_COLUMN
        )
        folder = output.path(self.table.name)
        merged.where(
            f"NOT _removed OR {BUCKET_COLUMN} IN ({non_empty_buckets})"
        ).write.parquet(folder, partitionBy=BUCKET_COLUMN)

        is_append_only = not files_to_compact and all(
            self.buckets[bucket] for bucket in bucket_stats
        )
        if not is_append_only:
            bucket_stats = self._extents(
                read_parquet_dirs(output.spark, [folder], self.table.schema), buckets
            )
        for bucket, file in bucket_stats.items():
            relative_path = f"{folder}/{BUCKET_COLUMN}={bucket}".removeprefix(
                f"{self.batches.root}/"
            )
            buckets[bucket].append(file._replace(folder=relative_path))
        return buckets

    def write(
        self,
        output: JobOutput,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Write the next version to a new batch. Every batch must call this exactly once, even without changes.

        Rows in ``upserts`` are inserted or replace the rows with the same key, and the keys in ``deletes`` are
        deleted. Keys must be unique across both inputs.
        """
        changes = self._versions([]).drop("_version")
        buckets = self.buckets
        data_columns = changes.drop("_removed").columns
        for df, columns, is_delete in (
            (upserts, data_columns, False),
            (deletes, self.table.key, True),
        ):
            if df is not None:
                flagged = self._typed(df, columns).withColumn(
                    "_removed", lit(is_delete)
                )
                changes = changes.unionByName(flagged, allowMissingColumns=True)
        if upserts is not None or deletes is not None:
            changes = changes.withColumn(
                "_version", lit(self.version + 1).cast("bigint")
            ).persist()
            try:
                buckets = self._stored(output, changes)
            finally:
                changes.unpersist()
        create_file(
            output.spark,
            output.path(f"{self.table.name}.json"),
            json.dumps(buckets).encode(),
        )
