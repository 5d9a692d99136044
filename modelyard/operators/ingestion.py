"""Ingest a directory of class folders as a labelled dataset, and read back individual splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.operators.preparation import class_names, class_number
from modelyard.operators.splitting import ratio_split
from modelyard.session import run_in_parallel
from modelyard.sources.folders import read_class_folders
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput, materialize

SPLITS = ("train", "val", "test")
DATASET_SCHEMA = "path string, class_name string, label int, n_bytes bigint, content binary, split string"


def ingest_class_folders(root: str, output: JobOutput, seed: int) -> DataFrame:
    """Write the ``dataset`` (every file with its label and split) and ``classes`` tables, and return ``dataset``."""
    spark = output.spark
    # Opening small files dominates the cost, so read them once and compact them into a few large files.
    files = materialize(read_class_folders(spark, root), "files")
    classes, split = run_in_parallel(
        spark,
        lambda: class_names(files, "class_name"),
        lambda: ratio_split(files, "path", seed=seed),
    )
    label = class_number("class_name", classes).alias("label")
    dataset = files.select(
        "path", "class_name", label, "n_bytes", "content", split.column.alias("split")
    )
    label_mapping = create_local_dataframe(
        spark, enumerate(classes), "label int, class_name string"
    )
    written_dataset, _ = run_in_parallel(
        spark,
        lambda: output.write("dataset", dataset, partition_by=["split"]),
        lambda: output.write("classes", label_mapping),
    )
    return written_dataset


def read_split(spark: SparkSession, output_dir: str, split: str) -> DataFrame:
    """Read one split of an ingested dataset. Partition pruning skips the files of the other splits."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose from {', '.join(SPLITS)}")
    return (
        spark.read.schema(DATASET_SCHEMA)
        .parquet(f"{output_dir}/dataset")
        .where(col("split") == split)
    )
