"""Lesion image preprocessing: channel statistics, normalised tensors and augmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from modelyard.functions.columns import DEFAULT_SEED, ColumnLike
from modelyard.operators.images import (
    augment,
    channel_statistics,
    is_readable,
    to_tensors,
)
from modelyard.session import run_in_parallel
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput


def _image_parquet_options(column: str) -> dict[str, str]:
    """Return Parquet write options for an image column: small row groups, no dictionary encoding or statistics."""
    return {
        "parquet.block.size": str(32 * 1024 * 1024),
        "parquet.page.size.row.check.min": "4",
        f"parquet.enable.dictionary#{column}": "false",
        f"parquet.column.statistics.enabled#{column}": "false",
    }


def image_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each RGB channel over all readable images, for normalisation."""
    return channel_statistics(read_table(spark, data_dir, "lesion_images"))


def image_eval_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 128
) -> DataFrame:
    """Convert the images to normalised, fixed-size, channel-first tensors, and return a summary of each channel.

    Writes ``tensors`` (decode with ``unpack_tensor``) and quarantines unreadable images in ``unreadable``.
    """
    output = JobOutput.create(spark, "image_eval_transform", output_dir)
    images = read_table(spark, data_dir, "lesion_images", spread=True)
    tensors, _ = run_in_parallel(
        spark,
        lambda: output.write(
            "tensors",
            to_tensors(images, size),
            options=_image_parquet_options("tensor"),
        ),
        lambda: output.write("unreadable", images.where(~is_readable())),
    )
    return tensors.select(
        "path", posexplode("planes").alias("channel", "plane")
    ).select("path", "channel", "plane.*")


def image_augment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 128,
    seed: int = DEFAULT_SEED,
    epoch: int = 1,
    split: ColumnLike | None = None,
) -> DataFrame:
    """Apply one epoch's random flips, rotations and colour jitter, and return the sampled augmentation parameters.

    Writes ``augmented``. If a ``split`` column or expression is given, images outside ``train`` are only resized.
    """
    images = augment(
        read_table(spark, data_dir, "lesion_images", spread=True),
        "path",
        size,
        seed,
        epoch,
        split,
    )
    output = JobOutput.create(spark, "image_augment", output_dir)
    return output.write(
        "augmented", images, options=_image_parquet_options("image")
    ).drop("image")
