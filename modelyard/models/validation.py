"""Cross-validation and confidence intervals for fold scores."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, stddev_samp

from modelyard.models.base import View
from modelyard.models.linear import (
    LinearModel,
    fit_wide_logistic,
    fits_newton,
    logistic_trainer,
)
from modelyard.operators.blocks import Block, CachedBlocks, map_blocks
from modelyard.operators.preparation import FeatureEncoder
from modelyard.operators.splitting import stratified_kfold_split
from modelyard.session import run_in_parallel


def _training_fold_view(fold: int, features_col: str) -> View:
    def view(block: Block) -> tuple[np.ndarray, np.ndarray]:
        mask = block["fold"] != fold
        return block[features_col][mask], block["label"][mask]

    return view


def cross_validate_logistic(
    df: DataFrame,
    key_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_folds: int,
    c: float,
    max_iter: int,
    seed: int,
) -> DataFrame:
    """Return out-of-fold ``(fold, label, prediction)`` rows. Encoders and models are fitted on the other folds only.

    ``label`` is a class index. All folds are preprocessed in the same scans and, unless there are too many features
    for Newton's method, fitted in the same passes.
    """
    split = stratified_kfold_split(df, key_col, "label", n_folds, seed)
    if split.size() < n_folds:
        raise ValueError(
            f"there are no rows to fit: {split.size()} cannot fill {n_folds} folds"
        )
    folds_df = df.withColumn("fold", split.column)
    encoders = FeatureEncoder.fit_each(
        folds_df,
        numeric_cols,
        categorical_cols,
        [col("fold") != fold for fold in range(n_folds)],
    )
    # Folds often have identical medians and modes, in which case they share one encoded column.
    feature_cols = [f"features_{encoders.index(encoder)}" for encoder in encoders]
    feature_exprs = {
        name: encoder.features(drop_first=True)
        for name, encoder in dict(zip(feature_cols, encoders)).items()
    }
    encoded_df = folds_df.withColumns(feature_exprs).select(
        key_col, "fold", "label", *feature_exprs
    )
    feature_counts = [
        len(encoder.feature_names(drop_first=True)) for encoder in encoders
    ]
    n_classes = max(split.classes) + 1

    def fit_wide(fold: int) -> LinearModel:
        train_df = encoded_df.where(col("fold") != fold).withColumnRenamed(
            feature_cols[fold], "features"
        )
        return fit_wide_logistic(train_df, split.size() - split.size(fold), c, max_iter)

    if fits_newton(max(feature_counts), n_classes):
        views = [
            _training_fold_view(fold, name) for fold, name in enumerate(feature_cols)
        ]
        trainers = [
            logistic_trainer(view, n_features, n_classes, c, max_iter)
            for view, n_features in zip(views, feature_counts)
        ]
        with CachedBlocks.shuffled(
            encoded_df,
            key_col,
            split.size() * max(feature_counts) * len(feature_exprs),
            seed,
        ) as blocks:
            models = blocks.fit(*trainers)
    else:
        models = run_in_parallel(
            df.sparkSession, *[partial(fit_wide, fold) for fold in range(n_folds)]
        )

    def predict_out_of_fold(
        fold_ids: np.ndarray, *features: np.ndarray
    ) -> list[np.ndarray]:
        predictions = np.empty(len(fold_ids), np.int32)
        for fold, model in enumerate(models):
            predictions[fold_ids == fold] = model.logits(
                features[fold][fold_ids == fold]
            ).argmax(axis=1)
        return [predictions]

    return map_blocks(
        encoded_df,
        ["fold", "label"],
        ["fold", *feature_cols],
        predict_out_of_fold,
        "prediction int",
    )


def t_critical(dof: int, confidence: float = 0.95) -> float:
    """Return the two-sided critical value of Student's t-distribution with ``dof`` degrees of freedom."""
    # With t = sqrt(dof) * tan(angle), the density of the angle is proportional to cos(angle)^(dof - 1).
    edges = np.linspace(0, math.pi / 2, 100_001)
    cumulative_mass = np.cumsum(np.cos((edges[:-1] + edges[1:]) / 2) ** (dof - 1))
    return round(
        math.sqrt(dof)
        * math.tan(
            np.interp(confidence * cumulative_mass[-1], cumulative_mass, edges[1:])
        ),
        6,
    )


def with_confidence_interval(
    scores_df: DataFrame,
    group_col: str,
    score_col: str,
    n_folds: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Add each group's mean and sample std of fold scores, and the mean's confidence bounds ``ci_low`` and ``ci_high``."""
    mean, std = (
        agg_fn(score_col).over(Window.partitionBy(group_col))
        for agg_fn in (avg, stddev_samp)
    )
    margin = std * t_critical(n_folds - 1, confidence) / math.sqrt(n_folds)
    return scores_df.withColumns(
        {
            f"mean_{score_col}": mean,
            f"std_{score_col}": std,
            "ci_low": mean - margin,
            "ci_high": mean + margin,
        }
    )
