"""Hyperparameter search across model families on the same training data, with persistence for any candidate."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.models.base import (
    all_rows,
    predict,
    predict_with_models,
    make_feature_mapper,
)
from modelyard.models.boosting import BoostedTrees, BoostingSettings, fit_boosting
from modelyard.models.finished import FinishedFits
from modelyard.models.linear import MAX_ITERATIONS, LinearModel, logistic_trainer
from modelyard.models.trees import DecisionTree
from modelyard.operators.blocks import CachedBlocks
from modelyard.operators.moments import cached_moments
from modelyard.operators.scaling import StandardScaler
from modelyard.session import run_in_parallel
from modelyard.sources.datasets import VectorDataset
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class Candidate:
    """A fitted model that takes raw features. ``setting`` is C, max depth or learning rate, depending on ``family``."""

    family: str
    setting: float
    model: LinearModel | DecisionTree | BoostedTrees

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score ``features`` and return ``keep_cols`` with the ``prediction``."""
        scored_df = (
            self.model.predict(df, keep_cols)
            if self.family == "tree"
            else predict(df, self.model, keep_cols)
        )
        return scored_df.select(*keep_cols, "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its hyperparameter to a new directory."""
        materialize_to_parquet(
            create_local_dataframe(
                spark, [(self.family, self.setting)], "family string, setting double"
            ),
            f"{path}/settings",
        )
        if self.family == "tree":
            self.model.model.save(f"{path}/model")
        else:
            materialize_to_parquet(self.model.to_table(spark), f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str, n_features: int) -> "Candidate":
        """Load a candidate written by ``save``, for data with ``n_features`` features."""
        family, setting = spark.read.parquet(f"{path}/settings").first()
        if family == "tree":
            model = DecisionTree(
                DecisionTreeClassificationModel.load(f"{path}/model"),
                _feature_names(n_features),
            )
        else:
            model_df = spark.read.parquet(f"{path}/model")
            model = (
                LinearModel.from_table(model_df, n_features)
                if family == "logistic"
                else BoostedTrees.from_table(model_df)
            )
        return cls(family, setting, model)


def _feature_names(n_features: int) -> list[str]:
    return list(map(str, range(n_features)))


def _fit_tree(
    train: DataFrame,
    dataset: VectorDataset,
    depth: int,
    seed: int,
    finished: FinishedFits,
) -> DecisionTree:
    feature_names = _feature_names(dataset.width)

    def fit() -> DecisionTreeClassificationModel:
        return DecisionTree.fit(
            train, feature_names, dataset.n_classes, depth, seed
        ).model

    return DecisionTree(
        finished.mllib(f"tree-{depth}", DecisionTreeClassificationModel, fit),
        feature_names,
    )


def _fit_logistic(
    blocks: CachedBlocks,
    dataset: VectorDataset,
    penalties: Sequence[float],
    finished: FinishedFits,
) -> list[LinearModel]:
    """Fit one model per penalty on standardized features in shared passes, and fold the scaling into the weights."""
    scaler = StandardScaler.of(cached_moments(blocks, covariance=False))
    make_trainer = partial(
        logistic_trainer,
        all_rows,
        dataset.width,
        dataset.n_classes,
        max_iter=MAX_ITERATIONS,
    )
    trainers = [
        finished.linear_trainer(f"logistic-{float(c)}", make_trainer(c))
        for c in penalties
    ]
    with blocks.map(make_feature_mapper(scaler.apply)) as scaled_blocks:
        models = [
            replace(model, weights=model.weights / scaler.scale)
            for model in scaled_blocks.fit(*trainers)
        ]
    return [
        replace(model, bias=model.bias - model.weights @ scaler.mean)
        for model in models
    ]


def fit_candidates(
    train: DataFrame,
    n_rows: int,
    dataset: VectorDataset,
    penalties: Sequence[float],
    depths: Sequence[int],
    boosting_settings: Sequence[BoostingSettings],
    seed: int,
    checkpoint_dir: str | None = None,
) -> list[Candidate]:
    """Fit all candidates in parallel on ``(id, features, label)`` rows, and return them in the order given.

    Under ``checkpoint_dir``, boosted models checkpoint their stages and the others are saved once fitted. Later calls
    resume from there, so extending the grid only fits the new candidates.
    """
    finished = FinishedFits.open(
        checkpoint_dir and f"{checkpoint_dir}/finished", train, seed=seed
    )
    boosting_dirs = [
        checkpoint_dir and f"{checkpoint_dir}/rate-{settings.rate}"
        for settings in boosting_settings
    ]
    with CachedBlocks.shuffled(train, "id", n_rows * dataset.width, seed) as blocks:
        linear_models, *tree_models = run_in_parallel(
            train.sparkSession,
            partial(_fit_logistic, blocks, dataset, penalties, finished),
            *[
                partial(_fit_tree, train, dataset, depth, seed, finished)
                for depth in depths
            ],
            *[
                partial(fit_boosting, blocks, all_rows, dataset.n_classes, *args)
                for args in zip(boosting_settings, boosting_dirs)
            ],
        )
    param_grid = {
        "logistic": penalties,
        "tree": depths,
        "boosting": [settings.rate for settings in boosting_settings],
    }
    specs = [
        (family, float(setting))
        for family, settings in param_grid.items()
        for setting in settings
    ]
    return [
        Candidate(*spec, model)
        for spec, model in zip(specs, [*linear_models, *tree_models], strict=True)
    ]


def predict_with_all(
    df: DataFrame, candidates: Sequence[Candidate], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``prediction`` per row and candidate, with the candidate's index in ``model``."""
    by_name = {str(index): candidate for index, candidate in enumerate(candidates)}
    numpy_models = {
        name: (np.asarray, candidate.model)
        for name, candidate in by_name.items()
        if candidate.family != "tree"
    }
    scored_dfs = [
        by_name[name].predict(df, keep_cols).withColumn("model", lit(name))
        for name in by_name
        if name not in numpy_models
    ]
    if numpy_models:
        scored_dfs.append(
            predict_with_models(df, numpy_models, keep_cols).drop("probs")
        )
    return reduce(DataFrame.unionByName, scored_dfs).withColumn(
        "model", col("model").cast("int")
    )
