"""Incremental output written as numbered, atomically committed batches that are safe to retry after a failure."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.filesystem import create_file, list_directory
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

MARKERS_PER_GROUP = 1_000


@dataclass(frozen=True)
class BatchStore:
    """A single-writer store of Parquet tables under ``root``.

    Each batch attempt writes to its own subdirectory and becomes visible only once its commit marker exists in
    ``committed/``. All tables in a batch are therefore committed atomically, and interrupted attempts are never read.
    """

    spark: SparkSession
    root: str

    def _markers(self, group: str) -> dict[int, str]:
        names = list_directory(self.spark, f"{self.root}/committed/{group}")
        return {int(name.split("-")[0]): f"{self.root}/{name}" for name in names}

    def committed(self) -> dict[int, str]:
        """Return a mapping of batch ID to directory for all committed batches, oldest first."""
        groups = list_directory(self.spark, f"{self.root}/committed")
        return {
            batch_id: batch_dir
            for group in groups
            for batch_id, batch_dir in self._markers(group).items()
        }

    def last(self) -> tuple[int, str | None]:
        """Return the ID and directory of the latest committed batch, or ``(-1, None)`` if there is none.

        Lists only the most recent commit markers.
        """
        for group in reversed(list_directory(self.spark, f"{self.root}/committed")):
            if markers := self._markers(group):
                return max(markers.items())
        return -1, None

    def next_number(self) -> int:
        """Return the batch ID that follows the latest committed batch."""
        return self.last()[0] + 1

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[JobOutput]:
        """Yield a ``JobOutput`` for the batch, and commit it if the ``with`` block exits without an error."""
        attempt_name = f"{batch_id:010d}-{uuid.uuid4().hex}"
        yield JobOutput(self.spark, f"{self.root}/{attempt_name}")
        create_file(
            self.spark,
            f"{self.root}/committed/{batch_id // MARKERS_PER_GROUP:07d}/{attempt_name}",
        )

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read a snapshot table from the latest committed batch. The result is empty before the first commit."""
        _, batch_dir = self.last()
        return read_parquet_dirs(
            self.spark, [f"{batch_dir}/{table}"] if batch_dir else [], schema
        )

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table across all committed batches. The result is empty before the first commit."""
        return read_parquet_dirs(
            self.spark,
            [f"{batch_dir}/{table}" for batch_dir in self.committed().values()],
            schema,
        )


def read_parquet_dirs(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read the Parquet directories in ``paths``, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )
