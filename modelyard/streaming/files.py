"""File stream sources, an exactly-once sink, and backfills that replay a stored table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelyard.session import SHUFFLE_PARTITIONS_KEY, core_count, clone_session
from modelyard.sources.batches import BatchStore
from modelyard.sources.catalog import SCHEMAS, read_table
from modelyard.sources.filesystem import list_directory
from modelyard.sources.workspace import JobOutput

ROWS_PER_STATE_PARTITION = 1_000_000


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def _count_files(df: DataFrame, folder: str) -> int:
    """Count the input files at any depth under ``folder``. Return 0 if that path is itself a single file."""
    return sum(
        not file.endswith(f"/{folder.rpartition('/')[2]}") for file in df.inputFiles()
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str,
    n_batches: int,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Run ``start_query(stream, target)`` over a stored log in about ``n_batches`` micro-batches, until caught up.

    A table with enough files is streamed in place. Otherwise it is staged in ``<target>/arrivals`` as several files,
    preserving its stored order. A later backfill stages it again, and the jobs handle those rows like any duplicates.
    """
    log = read_table(spark, data_dir, table)
    folder = f"{data_dir}/{table}.parquet"
    staging_dir = f"{target}/arrivals"
    n_rows = log.count()
    # A checkpoint is tied to its original source folder.
    has_checkpoint = bool(list_directory(spark, f"{target}/checkpoint"))
    if list_directory(spark, staging_dir) or not (
        has_checkpoint or _count_files(log, folder) >= n_batches
    ):
        log.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches)).parquet(
            staging_dir, mode="append"
        )
        log = spark.read.schema(log.schema).parquet(staging_dir)
        folder = staging_dir

    # Adaptive query execution cannot coalesce state partitions, and each one writes files in every micro-batch, so
    # use fewer partitions for a small log.
    n_partitions = max(core_count(spark), math.ceil(n_rows / ROWS_PER_STATE_PARTITION))
    session = clone_session(
        spark,
        {
            SHUFFLE_PARTITIONS_KEY: str(
                min(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), n_partitions)
            )
        },
    )
    start_query(
        read_file_stream(
            session, folder, table, math.ceil(_count_files(log, folder) / n_batches)
        ),
        target,
    ).awaitTermination()


def get_output_folder(spark: SparkSession, target: str) -> BatchStore:
    """Return the batch store that holds a job's output tables under ``target``."""
    return BatchStore(spark, f"{target}/output")


def start_batch_writer(
    stream: DataFrame,
    output_mode: str,
    target: str,
    write_batch: Callable[[DataFrame, BatchStore, JobOutput], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, store, output)`` exactly once per micro-batch.

    ``store`` holds the previously committed batches, and ``output`` receives the new one. With an ``interval`` such
    as ``"1 minute"`` the query keeps running; without one it stops after processing all available data.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        store = get_output_folder(batch_df.sparkSession, target)
        if batch_id < store.next_number():
            # This batch was committed just before a failure, but it must still be computed for the state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch(batch_id) as output:
            write_batch(batch_df, store, output)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    return writer.foreachBatch(write_once).trigger(**trigger).start()
