"""File operations that Spark has no API for, on any file system configured for the cluster."""

import uuid
from contextlib import closing
from urllib.parse import quote

import pyarrow.fs as arrow_fs
from pyspark import Broadcast
from pyspark.sql import SparkSession

from modelyard.sources.small import TooLargeError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which is the upper bound on its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(
        _resolve_hadoop_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file by writing a temp file and renaming it, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder}/{name} already exists")
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    create_file(spark, temp_path, content)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"{folder}/{name} could not be created")


def delete_directory(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format used by Spark's file sources."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and a path within it, both usable from Python workers."""
    uri = qualify_path(spark, path).replace("s3a://", "s3://", 1)
    return arrow_fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def broadcast_file(spark: SparkSession, path: str, max_bytes: int) -> Broadcast:
    """Broadcast a file of at most ``max_bytes`` so that executors do not need a local copy."""
    fs, fs_path = resolve_arrow_filesystem(spark, path)
    with fs.open_input_file(fs_path) as file:
        if file.size() > max_bytes:
            raise TooLargeError(f"{path} has more than {max_bytes:,} bytes")
        return spark.sparkContext.broadcast(file.read())
