"""Splits, folds, samples and batches. Results depend only on the seed and ids, never on partitioning or row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.operators.grouping import overall
from modelyard.operators.ordering import top_n_per_group
from modelyard.operators.sampling import plan_batches, sample_at_most, sample_per_class
from modelyard.operators.splitting import stratified_kfold_split, three_way_split
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import GARMENTS, read_labelled_passengers
from modelyard.sources.workspace import JobOutput


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out: float = 0.3,
    test_of_held_out: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled passengers 70/15/15 with exact sizes, stratified by label. Writes ``class_shares``."""
    passengers = read_labelled_passengers(spark, data_dir)
    split = three_way_split(
        passengers, "passenger_id", "label", held_out, test_of_held_out, seed
    )
    JobOutput.create(spark, "stratified_split", output_dir).write(
        "class_shares", split.report(spark)
    )
    return passengers.select("passenger_id", "label", split.column.alias("split"))


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled texts to equal-sized folds, stratified by label."""
    texts = read_table(spark, data_dir, "emotion_texts").where(isnotnull("label"))
    return texts.select(
        "text_id",
        "label",
        stratified_kfold_split(texts, "text_id", "label", folds, seed).column.alias(
            "fold"
        ),
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, per_class: int = 80, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``per_class`` garment images from each class, with replacement only if the class is too small."""
    return sample_per_class(
        GARMENTS.complete(spark, data_dir), "image_id", "label", per_class, seed
    )


def capped_sample(
    spark: SparkSession, data_dir: str, size: int = 2500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` passengers uniformly without replacement, and add the source table's row count."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name"
    )
    n_source = overall(passengers, F.count("*")).alias("n_source")
    sampled = sample_at_most(passengers, "passenger_id", size, seed)
    return sampled.select(
        col("slot").cast("int"), "passenger_id", "full_name", n_source
    )


def first_examples_per_class(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return the ``count`` garment images with the lowest ids in each class."""
    images = GARMENTS.complete(spark, data_dir).where(isnotnull("label"))
    return top_n_per_group(images, ["label"], ["image_id"], count).select(
        "label", "place", "image_id", "pixels"
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 10,
    epochs: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign lesion images to mini-batches: in path order for evaluation (epoch 0), reshuffled per training epoch."""
    images = read_table(spark, data_dir, "lesion_images", spread=True)
    return plan_batches(images, "path", batch_size, epochs, seed).withColumnRenamed(
        "members", "paths"
    )
