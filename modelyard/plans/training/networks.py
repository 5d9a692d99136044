"""Multilayer perceptron training on the garment image dataset."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import predict, split_view, make_feature_mapper
from modelyard.models.network import Network
from modelyard.models.network_training import (
    HISTORY_SCHEMA,
    NetworkSettings,
    TrainingLog,
    network_trainer,
)
from modelyard.operators.blocks import CachedBlocks
from modelyard.operators.moments import cached_moments
from modelyard.operators.scaling import StandardScaler
from modelyard.operators.splitting import train_test_split
from modelyard.sources.datasets import GARMENTS
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

HIDDEN_LAYERS = (128, 64)


def mlp_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 80,
    patience: int = 10,
    batch_size: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an MLP on standardised pixels with early stopping on validation accuracy, then score all labelled images.

    Scoring uses the best epoch's weights. Writes those weights as ``network``, along with the training ``history``.
    If ``output_dir`` is set, checkpoints are saved under ``progress`` so that an interrupted run resumes on restart.
    """
    examples = GARMENTS.examples(spark, data_dir)
    split = train_test_split(
        examples, "id", "label", test=0.2, seed=seed, val_of_rest=0.1
    ).require_training_rows()
    df = examples.withColumn("split", split.column)
    train_view = split_view("train")
    network = Network.dense(GARMENTS.width, HIDDEN_LAYERS, GARMENTS.n_classes, seed)
    settings = NetworkSettings(
        epochs, patience=patience, batch_size=batch_size, seed=seed
    )
    train_val_df = df.where(col("split") != "test")
    with CachedBlocks.shuffled(
        train_val_df, "id", split.size() * GARMENTS.width, seed
    ) as blocks:
        scaler = StandardScaler.of(
            cached_moments(
                blocks, covariance=False, rows=lambda block: train_view(block)[0]
            )
        )
        with blocks.map(
            make_feature_mapper(lambda pixels: scaler.apply(pixels).astype(np.float32))
        ) as scaled:
            training_log = output_dir and TrainingLog(
                f"{output_dir}/progress", blocks, network, settings
            )
            (result,) = scaled.fit(
                network_trainer(
                    network, train_view, split_view("val"), settings, training_log
                )
            )

    JobOutput.create(spark, "mlp_early_stopping", output_dir).without(
        "history"
    ).write_all(
        history=create_local_dataframe(spark, result.history, HISTORY_SCHEMA),
        network=result.best.to_table(spark),
        scaler=scaler.to_table(spark),
    )
    return predict(df, result.best, ["id", "label", "split"], scaler.apply).select(
        col("id").alias("image_id"),
        "label",
        "split",
        "prediction",
        array_max("probs").alias("confidence"),
        lit(result.best_epoch).alias("best_epoch"),
        lit(len(result.history)).alias("epochs_run"),
    )
