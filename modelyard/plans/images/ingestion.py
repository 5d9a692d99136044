"""Ingest a directory tree of image files into a labelled, split dataset, and derive catalogue metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    element_at,
    least,
    lit,
    size,
    split,
    translate,
)

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.functions.text import strip, title_case, remove_parentheticals
from modelyard.operators.images import MAX_ROTATION, rotation_canvas
from modelyard.operators.ingestion import ingest_class_folders
from modelyard.sources.catalog import read_table
from modelyard.sources.folders import write_folder_tree
from modelyard.sources.workspace import JobOutput


def lesion_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the lesion images to class folders, then ingest them: index the classes and split 70/15/15.

    Writes the directory tree as ``files``, the ``dataset`` partitioned by split, and ``classes``.
    """
    output = JobOutput.create(spark, "lesion_folder_ingest", output_dir)
    write_folder_tree(
        read_table(spark, data_dir, "lesion_images"),
        output.path("files"),
        content="pixels",
    )
    return ingest_class_folders(output.path("files"), output, seed).drop("content")


def ingest_folder_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ingest an existing ``<data_dir>/<class>/<file>`` tree. Writes ``classes`` and ``dataset`` partitioned by split."""
    output = JobOutput.create(spark, "ingest_folder_tree", output_dir)
    return ingest_class_folders(data_dir, output, seed).drop("content")


def lesion_catalog_columns(
    spark: SparkSession, data_dir: str, degrees: float = MAX_ROTATION
) -> DataFrame:
    """Derive the display title, file name, preview folders and rotated size of every image, even if unreadable."""
    path_parts = split("path", "/")
    folders = F.slice(path_parts, 1, size(path_parts) - 1)
    return read_table(spark, data_dir, "lesion_images").select(
        "path",
        title_case(strip(translate(remove_parentheticals("path"), "_", " "))).alias(
            "title"
        ),
        element_at(path_parts, -1).alias("file_name"),
        array_insert(folders, least(size(path_parts), lit(2)), "previews").alias(
            "preview_folders"
        ),
        *[column.alias(name) for name, column in rotation_canvas(degrees).items()],
    )
