"""Train convolutional networks on the lesion images: from scratch, with class weighting, or by fine-tuning.

Each job writes ``history`` and ``checkpoints`` after every epoch. Restarted with the same ``output_dir``, it resumes
from the last checkpoint and gives the same result as an uninterrupted run. On completion it writes ``best_network``
(by validation loss), ``classes``, and the test ``predictions``, ``confusion``, ``class_metrics``, ``metrics`` and
one-vs-rest ``auc``. If an earlier run already wrote these, the new tables go to ``rerun-<n>``.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, get, length, lit

from modelyard.functions.arrays import argmax, vector_literal
from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import View, softmax, split_view
from modelyard.models.convolutions import ConvolutionStack
from modelyard.models.network import Network, Trainable
from modelyard.models.network_training import (
    Epoch,
    NetworkSettings,
    TrainedNetwork,
    TrainingLog,
    network_trainer,
)
from modelyard.operators.blocks import Block, CachedBlocks, map_blocks, take_rows
from modelyard.operators.images import (
    IMAGE_COLUMNS,
    ImageRows,
    distort_features,
    is_readable,
    normalize,
    to_features,
)
from modelyard.operators.metrics import (
    averaged_metrics,
    class_report,
    confusion_cells,
    is_correct,
    with_predictions,
)
from modelyard.operators.preparation import (
    balanced_class_weights,
    class_name,
    class_names,
    class_number,
)
from modelyard.operators.roc import one_vs_rest_areas
from modelyard.operators.splitting import Split, ratio_split
from modelyard.session import run_in_parallel
from modelyard.sources.catalog import read_model_release, read_table
from modelyard.sources.folders import extract_class_name, is_class_file
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput, materialize

logger = logging.getLogger(__name__)

INPUT_SIZE = 16
PRETRAINED_INPUT_SIZE = 128
FILTERS = 16
HIDDEN_LAYERS = (64,)
BATCH_SIZE = 10
CURVE_SCHEMA = "split string, epoch int, n_images bigint, loss double, accuracy double"
LABELLED_COLUMNS = ("path", "split", "label")


@dataclass(frozen=True)
class _Lesions:
    """The lesion dataset: valid images with ``label`` and ``split``, class names by label, and total value count."""

    rows: DataFrame
    split: Split
    classes: list[str]
    n_cells: int

    @classmethod
    def of(cls, images: DataFrame, n_values: Column, seed: int) -> "_Lesions":
        inputs = materialize(
            images.withColumn("folder", extract_class_name("path")), "inputs"
        )
        classes, split, n_cells = run_in_parallel(
            images.sparkSession,
            lambda: class_names(inputs, "folder"),
            lambda: ratio_split(inputs, "path", seed=seed),
            lambda: inputs.agg(F.sum(n_values)).first()[0],
        )
        labelled_df = inputs.withColumns(
            {"label": class_number("folder", classes), "split": split.column}
        ).drop("folder")
        return cls(labelled_df, split, classes, n_cells)

    def train(
        self,
        network: Trainable,
        settings: NetworkSettings,
        output: JobOutput,
        views: list[View] | None = None,
    ) -> TrainedNetwork:
        if not self.split.size("train"):
            logger.warning(
                "there are no images to train on, so the network stays as it is"
            )
            history = [
                Epoch(epoch, settings.rate_in(epoch), *[None] * 4)
                for epoch in range(1, settings.epochs + 1)
            ]
            return TrainedNetwork(
                network, settings.epochs, network, history, stopped_early=False
            )
        views = views or [split_view("train"), split_view("val")]
        train_val_df = self.rows.where(col("split") != "test")
        with CachedBlocks.shuffled(
            train_val_df, "path", self.n_cells, settings.seed
        ) as blocks:
            log = TrainingLog(output.root, blocks, network, settings, every=1)
            return blocks.fit(network_trainer(network, *views, settings, log))[0]

    def scored(self, df: DataFrame, network: Network) -> DataFrame:
        """Compute ``probs`` and ``prediction``, one row at a time so that equal inputs get bit-identical results."""
        n_classes = len(self.classes)

        def predict_proba(features: np.ndarray) -> list[np.ndarray]:
            return [
                softmax(
                    np.concatenate(
                        [network.logits(row[None])[:, :n_classes] for row in features]
                    )
                )
            ]

        scored = map_blocks(
            df, LABELLED_COLUMNS, ["features"], predict_proba, "probs array<double>"
        )
        return scored.withColumn("prediction", argmax("probs"))

    def report(
        self,
        scored: DataFrame,
        trained: TrainedNetwork,
        output: JobOutput,
        **extra_tables: DataFrame,
    ) -> DataFrame:
        """Write the run's output tables and return the persisted predictions."""
        spark = output.spark
        output = output.without("predictions")
        predictions = output.write("predictions", scored)
        test_predictions = predictions.where(col("split") == "test")
        output.write_all(
            auc=lambda: one_vs_rest_areas(test_predictions, ["split"]),
            confusion=lambda: confusion_cells(test_predictions, ["split"]),
            class_metrics=lambda: class_report(test_predictions, ["split"]),
            metrics=lambda: averaged_metrics(test_predictions, ["split"]),
            best_network=trained.best.to_table(spark),
            classes=create_local_dataframe(
                spark, enumerate(self.classes), "label int, class_name string"
            ),
            **extra_tables,
        )
        return predictions

    def named(self, predictions: DataFrame) -> DataFrame:
        """Add the ``class_name``, ``predicted_class`` and ``confidence`` columns."""
        index_columns = {"class_name": "label", "predicted_class": "prediction"}
        name_columns = {
            name: class_name(index_column, self.classes)
            for name, index_column in index_columns.items()
        }
        return predictions.withColumns(
            name_columns | {"confidence": array_max("probs")}
        )


def _read_class_images(spark: SparkSession, data_dir: str) -> DataFrame:
    images = read_table(spark, data_dir, "lesion_images", spread=True).select(
        "path", *IMAGE_COLUMNS
    )
    return images.where(is_class_file("path") & is_readable())


def _load_resized_lesions(
    spark: SparkSession, data_dir: str, size: int, seed: int
) -> _Lesions:
    return _Lesions.of(
        to_features(_read_class_images(spark, data_dir), size), F.size("features"), seed
    )


def _build_network_settings(
    epochs: int, augment: bool, **kwargs: Any
) -> NetworkSettings:
    augment_fn = distort_features if augment else None
    return NetworkSettings(
        epochs,
        monitor="val_loss",
        patience=math.inf,
        l2=0.0,
        distort=augment_fn,
        **kwargs,
    )


def lesion_network_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 50,
    size: int = INPUT_SIZE,
    batch_size: int = BATCH_SIZE,
    augment: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the lesion images, and return loss and accuracy per epoch and split, with one final test row.

    With ``augment``, training images get new random flips, rotations and colour jitter in every epoch. Test images
    are scored with the final epoch's network. To resume a run, restart it with the same ``output_dir``.
    """
    lesions = _load_resized_lesions(spark, data_dir, size, seed)
    network = Network.convolutional(
        size, FILTERS, HIDDEN_LAYERS, len(lesions.classes), seed
    )
    output = JobOutput.create(spark, "lesion_network_training", output_dir)
    trained = lesions.train(
        network,
        _build_network_settings(epochs, augment, batch_size=batch_size, seed=seed),
        output,
    )
    scored = lesions.scored(lesions.rows.where(col("split") == "test"), trained.last)
    predictions = with_predictions(lesions.report(scored, trained, output))

    n_train = lesions.split.size("train")
    n_val = lesions.split.size("val")
    curves = [
        ("train", row.epoch, n_train, row.train_loss, row.train_accuracy)
        for row in trained.history
    ]
    curves += [
        ("val", row.epoch, n_val, row.val_loss, row.val_accuracy)
        for row in trained.history
    ]
    test_metrics = predictions.agg(
        lit("test"),
        lit(epochs),
        count("*"),
        avg("loss"),
        avg(is_correct().cast("double")),
    )
    return create_local_dataframe(spark, curves, CURVE_SCHEMA).union(test_metrics)


def lesion_imbalanced_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 50,
    class_weights: Mapping[str, float] | None = None,
    dropout: float = 0.5,
    decay_every: int = 20,
    decay_factor: float = 0.5,
    size: int = INPUT_SIZE,
    batch_size: int = BATCH_SIZE,
    augment: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the lesion images with class weights to offset class imbalance, and score every image.

    Each class is weighted by its inverse frequency in the training split, unless overridden in ``class_weights``. The
    learning rate is multiplied by ``decay_factor`` every ``decay_every`` epochs. Scoring uses the epoch with the lowest
    weighted validation loss. Evaluate the result using per-class recall in ``class_metrics`` and balanced accuracy
    in ``metrics``. To resume a run, restart it with the same ``output_dir``.
    """
    lesions = _load_resized_lesions(spark, data_dir, size, seed)
    overrides = class_weights or {}
    if unknown := sorted(set(overrides) - set(lesions.classes)):
        raise ValueError(f"there are no such classes to weight: {', '.join(unknown)}")
    balanced_weights = balanced_class_weights(
        lesions.rows.where(col("split") == "train"), "label", len(lesions.classes)
    )
    weights = [
        float(overrides.get(name, weight))
        for name, weight in zip(lesions.classes, balanced_weights)
    ]
    schedule = {
        "decay_every": decay_every,
        "decay_factor": decay_factor,
        "batch_size": batch_size,
        "seed": seed,
    }
    settings = _build_network_settings(
        epochs, augment, class_weights=weights, dropout=dropout, **schedule
    )

    network = Network.convolutional(
        size, FILTERS, HIDDEN_LAYERS, len(lesions.classes), seed
    )
    output = JobOutput.create(spark, "lesion_imbalanced_training", output_dir)
    trained = lesions.train(network, settings, output)
    predictions = lesions.named(
        lesions.report(lesions.scored(lesions.rows, trained.best), trained, output)
    )
    weight = get(vector_literal(weights), "label").alias("class_weight")
    best_epoch = lit(trained.best_epoch).alias("best_epoch")
    return predictions.select(
        "path",
        "class_name",
        "split",
        weight,
        "predicted_class",
        "confidence",
        best_epoch,
    )


def _tensor_view(part: str, size: int, block: Block) -> tuple[ImageRows, np.ndarray]:
    split_rows = take_rows(block, block["split"] == part)
    return ImageRows(split_rows, size, normalize), split_rows["label"]


def classify_images(
    images: DataFrame, network: ConvolutionStack, size: int = PRETRAINED_INPUT_SIZE
) -> DataFrame:
    """Score readable images, replacing the image columns with ``probs`` and ``prediction`` (argmax, first on ties)."""

    def predict_proba(*columns: np.ndarray) -> list[np.ndarray]:
        return [
            network.probabilities(
                ImageRows(dict(zip(IMAGE_COLUMNS, columns)), size, normalize)
            )
        ]

    passthrough_columns = [name for name in images.columns if name not in IMAGE_COLUMNS]
    scored = map_blocks(
        images.where(is_readable()),
        passthrough_columns,
        IMAGE_COLUMNS,
        predict_proba,
        "probs array<double>",
    )
    return scored.withColumn("prediction", argmax("probs"))


def lesion_pretrained_finetune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    network_id: int | None = None,
    epochs: int = 50,
    size: int = PRETRAINED_INPUT_SIZE,
    batch_size: int = BATCH_SIZE,
    augment: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace a pretrained network's output layer, fine-tune all layers on the lesion images, and score every image.

    Loads release ``network_id`` (default: the latest) from the ``image_networks`` table in ``models_dir`` (default:
    ``data_dir``). Scoring uses the final epoch's weights, which are written as ``network`` in the release format for
    use with ``classify_images``. To resume a run, restart it with the same ``output_dir``.
    """
    release = read_model_release(
        spark, models_dir or data_dir, "image_networks", network_id
    )
    lesions = _Lesions.of(_read_class_images(spark, data_dir), length("pixels"), seed)
    network = ConvolutionStack.from_layers(release.layers).with_new_output(
        max(len(lesions.classes), 1), seed
    )
    output = JobOutput.create(spark, "lesion_pretrained_finetune", output_dir)
    views = [partial(_tensor_view, split_name, size) for split_name in ("train", "val")]
    trained = lesions.train(
        network,
        _build_network_settings(epochs, augment, batch_size=batch_size, seed=seed),
        output,
        views,
    )
    scored = classify_images(lesions.rows, trained.last, size)
    predictions = lesions.named(
        lesions.report(scored, trained, output, network=trained.last.to_table(spark))
    )
    return predictions.select(
        "path", "class_name", "split", "predicted_class", "confidence", "probs"
    )
