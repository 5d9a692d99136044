"""Output and scratch locations for jobs. Caller-supplied paths are never overwritten or deleted."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from modelyard.session import run_in_parallel
from modelyard.sources.filesystem import list_directory, delete_directory

_ROOT_LOCK = threading.Lock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    with _ROOT_LOCK:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="modelyard-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure that a shared checkpoint directory is set for ``checkpoint()``."""
    root = _get_checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder for the life of the process.
    """
    return f"{_get_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize_to_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    output_df = df.coalesce(1) if df.isLocal() else df
    output_df.write.options(**(options or {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if partition_by else materialized


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage, which survives executor loss."""
    return materialize_to_parquet(df, make_scratch_path(df.sparkSession, name))


class VersionedScratchTable:
    """An intermediate table in an iterative algorithm that retains only its latest ``keep`` versions."""

    def __init__(self, name: str, keep: int = 1):
        self._name = name
        self._keep = keep
        self._paths = []

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize the next version, then delete the oldest if more than ``keep`` are stored."""
        self._paths.append(make_scratch_path(df.sparkSession, self._name))
        materialized = materialize_to_parquet(df, self._paths[-1])
        if len(self._paths) > self._keep:
            delete_directory(df.sparkSession, self._paths.pop(0))
        return materialized

    def latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest version in the given session, which need not be the one that wrote it."""
        return spark.read.parquet(self._paths[-1])


@dataclass(frozen=True)
class JobOutput:
    """The output folder of one job run, with one subfolder per table."""

    spark: SparkSession
    root: str

    @classmethod
    def create(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> "JobOutput":
        """Create an output at ``output_dir``, defaulting to a new folder in the shared scratch space."""
        return cls(spark, output_dir or make_scratch_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write one table and return a DataFrame that reads from it."""
        return materialize_to_parquet(df, self.path(name), partition_by, options)

    def without(self, *names: str) -> "JobOutput":
        """Return the first of this folder and its ``rerun-<n>`` subfolders with none of these tables, even partial ones."""
        candidates = (
            f"{self.root}/rerun-{attempt}" if attempt else self.root
            for attempt in count()
        )
        return JobOutput(
            self.spark,
            next(
                path
                for path in candidates
                if not set(names) & set(list_directory(self.spark, path))
            ),
        )

    def write_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several tables in parallel. Pass a callable for any table whose construction triggers Spark jobs."""

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, *[partial(write_table, name) for name in tables]
                ),
            )
        )
