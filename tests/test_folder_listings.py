"""Tests for listing class folders with more files than fit in one batch."""

import pyarrow.fs as arrow_fs

from modelyard.sources.folders import (
    read_class_folders,
    iter_visible_entries,
    write_folder_tree,
)
from modelyard.sources.small import create_local_dataframe


def test_large_class_folder_is_fully_listed_on_local_and_non_local_filesystems(
    spark, monkeypatch, output_dir
):
    names = [*map(str, range(25)), "a:b", "x" * 300, "_camera"]
    files = sorted(
        (path, path.encode())
        for path in ["rare/1", *[f"crowded/{name}" for name in names]]
    )
    write_folder_tree(
        create_local_dataframe(spark, files, "path string, content binary"), output_dir
    )
    monkeypatch.setattr("modelyard.sources.folders.NAMES_PER_BATCH", 4)
    assert (
        sorted(
            map(
                tuple,
                read_class_folders(spark, output_dir)
                .select("path", "content")
                .collect(),
            )
        )
        == files
    )

    non_local_fs = arrow_fs.SubTreeFileSystem(output_dir, arrow_fs.LocalFileSystem())
    assert sorted(
        name
        for name, _ in iter_visible_entries(non_local_fs, "crowded", want_files=True)
    ) == sorted(names)
