"""Read and write directory trees with one folder per class.

Spark's file sources skip names that start with an underscore, which many cameras produce, so this module lists and
reads the files directly in executor tasks.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, substring_index

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.session import get_shuffle_partitions
from modelyard.sources.filesystem import resolve_arrow_filesystem

MAX_NAME_BYTES = 255
# Names that a file system may reject are stored under an alias. A hidden sidecar file holds the original name.
ALIAS_PATTERN = re.compile(r"%[0-9a-f]{64}")
FORBIDDEN_CHARACTERS = frozenset("\x00:")
INVALID_PATH_FOLDER = ".stray"
BYTES_PER_BATCH = 32 * 1024 * 1024
NAMES_PER_BATCH = 10_000
ENTRY_SCHEMA = "path string, location string"


def is_class_file(path: ColumnLike) -> Column:
    """Check that a relative path has the form ``folder/file`` and that neither name starts with a dot."""
    return as_column(path).rlike(r"\A[^/.][^/]*/[^/.][^/]*\z")


def extract_class_name(path: ColumnLike) -> Column:
    """Return the folder component of a ``folder/file`` path."""
    return substring_index(path, "/", 1)


def _read_bytes(system: arrow_fs.FileSystem, location: str) -> bytes:
    with system.open_input_stream(location, compression=None) as stream:
        return stream.read()


def _iter_entry_names(
    system: arrow_fs.FileSystem, folder: str, want_files: bool
) -> Iterator[str]:
    """Yield the names of a folder's files or subfolders. Only locally mounted file systems are listed lazily."""
    if isinstance(system, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                entry.name
                for entry in entries
                if (entry.is_file() if want_files else entry.is_dir())
            )
    else:
        file_type = (
            arrow_fs.FileType.File if want_files else arrow_fs.FileType.Directory
        )
        yield from (
            info.base_name
            for info in system.get_file_info(arrow_fs.FileSelector(folder))
            if info.type == file_type
        )


def iter_visible_entries(
    system: arrow_fs.FileSystem, folder: str, want_files: bool
) -> Iterator[tuple[str, str]]:
    """Yield the original name and the location of each non-hidden file or subfolder, resolving aliases."""
    for name in _iter_entry_names(system, folder, want_files):
        if not name.startswith("."):
            sidecar_path = f"{folder}/.{name}"
            has_sidecar = (
                ALIAS_PATTERN.fullmatch(name)
                and system.get_file_info(sidecar_path).is_file
            )
            yield (
                _read_bytes(system, sidecar_path).decode() if has_sidecar else name
            ), f"{folder}/{name}"


def _children(
    folders: DataFrame, system: arrow_fs.FileSystem, want_files: bool
) -> DataFrame:
    """List the non-hidden files or subfolders of each folder. A folder's ``path`` ends with a slash."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix = "" if want_files else "/"
        for folder in (folder for batch in batches for folder in batch.to_pylist()):
            entries = iter_visible_entries(system, folder["location"], want_files)
            while page := {
                folder["path"] + name + suffix: location
                for name, location in islice(entries, NAMES_PER_BATCH)
            }:
                yield pa.record_batch(
                    {"path": list(page), "location": list(page.values())}
                )

    return folders.mapInArrow(list_folders, ENTRY_SCHEMA).repartition(
        get_shuffle_partitions(folders.sparkSession), "path"
    )


def read_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in ``root/<class>/`` as ``(path, class_name, n_bytes, content)``, with relative paths.

    Only names that start with a dot are skipped. A single task lists each class folder and emits the names in
    batches, which are repartitioned so that the files are read in parallel. On an object store, the listing of a
    class folder must fit in that task's memory.
    """
    system, base_path = resolve_arrow_filesystem(spark, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_read, location in enumerate(batch["location"].to_pylist(), start=1):
                contents.append(_read_bytes(system, location))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or n_read == len(batch):
                    yield pa.record_batch(
                        {
                            "path": batch["path"][n_read - len(contents) : n_read],
                            "content": contents,
                        }
                    )
                    contents, buffered_bytes = [], 0

    root_df = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(base_path).alias("location")
    )
    files = _children(
        _children(root_df, system, want_files=False), system, want_files=True
    )
    return files.mapInArrow(read_files, "path string, content binary").select(
        "path",
        extract_class_name("path").alias("class_name"),
        length("content").cast("bigint").alias("n_bytes"),
        "content",
    )


def _write(
    system: arrow_fs.FileSystem, location: str, content: bytes | pa.Buffer
) -> None:
    with system.open_output_stream(location, compression=None) as stream:
        stream.write(content)


def _make_alias(name: str) -> str:
    return f"%{hashlib.sha256(name.encode()).hexdigest()}"


def _place(system: arrow_fs.FileSystem, folder: str, name: str) -> str:
    """Return the storage path for ``name`` in ``folder``, writing a sidecar file if the name needs an alias."""
    if (
        len(name.encode()) <= MAX_NAME_BYTES
        and FORBIDDEN_CHARACTERS.isdisjoint(name)
        and not ALIAS_PATTERN.fullmatch(name)
    ):
        return f"{folder}/{name}"
    _write(system, f"{folder}/.{_make_alias(name)}", name.encode())
    return f"{folder}/{_make_alias(name)}"


def write_folder_tree(
    files: DataFrame, root: str, path: str = "path", content: str = "content"
) -> None:
    """Write each row's bytes to its relative path under ``root``, from the executors.

    Rows with null or empty content are skipped. A path that fails ``is_class_file`` could escape the root or collide
    with a folder, so its file goes to the hidden ``INVALID_PATH_FOLDER``. Task retries are idempotent.
    """
    system, base_path = resolve_arrow_filesystem(files.sparkSession, root)
    if system.get_file_info(base_path).type != arrow_fs.FileType.NotFound:
        raise FileExistsError(f"{root} already exists")
    system.create_dir(base_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_paths = {}
        for batch in batches:
            for relative_path, is_valid, data in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                folder, name = (
                    relative_path.split("/")
                    if is_valid
                    else (INVALID_PATH_FOLDER, _make_alias(relative_path))
                )
                if folder not in folder_paths:
                    folder_paths[folder] = _place(system, base_path, folder)
                    system.create_dir(folder_paths[folder])
                _write(
                    system, _place(system, folder_paths[folder], name), data.as_buffer()
                )
            yield pa.record_batch({"n_files": [batch.num_rows]})

    non_empty_files = files.where(length(content) > 0).select(
        path, is_class_file(path).alias("_in_class"), content
    )
    non_empty_files.mapInArrow(write_files, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()
