"""Shared classifier utilities: training block views, softmax, and DataFrame scoring."""

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from modelyard.functions.arrays import argmax
from modelyard.operators.blocks import Block, map_blocks

# Selects one model's rows and features from a block and returns them with their class indices.
View = Callable[[Block], tuple[np.ndarray, np.ndarray]]
Transform = Callable[[np.ndarray], np.ndarray]


class Classifier(Protocol):
    """A fitted model that is small enough to send to every task."""

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""


def all_rows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of every row in the block."""
    return block["features"], block["label"]


def make_feature_mapper(transform: Transform) -> Callable[[Block], Block]:
    """Return a function that applies ``transform`` to a block's features."""
    return lambda block: block | {"features": transform(block["features"])}


def split_view(split_name: str, features_col: str = "features") -> View:
    """Return a view that selects the rows whose ``split`` equals ``split_name``."""

    def view(block: Block) -> tuple[np.ndarray, np.ndarray]:
        mask = block["split"] == split_name
        return block[features_col][mask], block["label"][mask]

    return view


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute row-wise log probabilities. Numerically stable even when the logits are far apart."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(log_softmax(logits))


def predict(
    df: DataFrame,
    model: Classifier,
    keep_cols: Sequence[str],
    preprocess: Transform = np.asarray,
) -> DataFrame:
    """Return ``keep_cols`` with ``probs`` and the most probable class as ``prediction``. Ties go to the first class."""

    def score(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = model.probabilities(preprocess(features))
        return probs, probs.argmax(axis=1)

    return map_blocks(
        df, keep_cols, ["features"], score, "probs array<double>, prediction int"
    )


def predict_with_models(
    df: DataFrame,
    models: Mapping[str, tuple[Transform, Classifier]],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like ``predict``, but score several (preprocessor, model) pairs in one scan. Results are unpivoted by ``model``."""

    def score(features: np.ndarray) -> list[np.ndarray]:
        return [
            model.probabilities(preprocess(features))
            for preprocess, model in models.values()
        ]

    wide_df = map_blocks(
        df,
        keep_cols,
        ["features"],
        score,
        ", ".join(f"`{name}` array<double>" for name in models),
    )
    return wide_df.unpivot(list(keep_cols), list(models), "model", "probs").withColumn(
        "prediction", argmax("probs")
    )
