"""Exact Shapley values for boosted trees (Lundberg et al., "From local explanations to global understanding", 2020).

Each leaf contributes its value times one factor per feature on its path. For a present feature, the factor indicates
whether the row follows the path; for an absent one, it is the fraction of training rows that do. A feature's Shapley
value in this product is the difference between its two factors times the integral of the product of the other factors,
each interpolated linearly from absent to present (Owen, 1972). The integrand is a low-degree polynomial, so
Gauss-Legendre quadrature is exact.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.columns import constant
from modelyard.models.boosting import BoostedTrees, Stage
from modelyard.operators.blocks import Block, CachedBlocks, map_blocks


def _leaf_sizes(model: BoostedTrees, block: Block) -> np.ndarray:
    bins = model.bins(block["features"])
    return np.array(
        [
            np.bincount(stage.leaf_numbers(bins)[0], minlength=stage.leaves.size)
            for stage in model.stages
        ]
    )


def _add_contributions(
    stage: Stage, leaf_sizes: np.ndarray, bins: np.ndarray, contributions: np.ndarray
) -> None:
    (features,), (thresholds,), (leaf_values,) = stage
    goes_right = (bins[:, features] > thresholds).T
    points, weights = np.polynomial.legendre.leggauss(math.ceil(stage.depth / 2))
    for leaf, value in enumerate(leaf_values):
        present, absent = {}, {}
        for level in range(stage.depth):
            sizes = leaf_sizes.reshape(2 ** (level + 1), -1).sum(axis=1)
            child = leaf >> stage.depth - level - 1
            node = 2**level - 1 + child // 2
            parent_size = sizes[child] + sizes[child ^ 1]
            present[features[node]] = present.get(features[node], 1.0) * (
                goes_right[node] == child % 2
            )
            absent[features[node]] = absent.get(features[node], 1.0) * (
                sizes[child] / parent_size if parent_size else 0.5
            )
        deltas = {feature: present[feature] - absent[feature] for feature in present}
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = {
                feature: absent[feature] + point * delta
                for feature, delta in deltas.items()
            }
            for feature, delta in deltas.items():
                product_of_others = math.prod(
                    factor for other, factor in factors.items() if other != feature
                )
                contributions[feature] += value * weight * delta * product_of_others


@dataclass(frozen=True)
class Explainer:
    """SHAP explainer for binary boosted trees. Stores the training row count of every leaf in every stage."""

    model: BoostedTrees
    leaf_sizes: np.ndarray

    @classmethod
    def of(cls, model: BoostedTrees, train_blocks: CachedBlocks) -> "Explainer":
        """Build an explainer by counting the training rows per leaf in one pass."""
        if len(model.prior) != 1:
            raise ValueError(
                "only a model of two classes has a single log odds to explain"
            )
        return cls(model, train_blocks.reduce(partial(_leaf_sizes, model)))

    @property
    def base_value(self) -> float:
        """The mean log odds of the training rows."""
        means = [
            np.average(stage.leaves[0], weights=sizes)
            for stage, sizes in zip(self.model.stages, self.leaf_sizes)
        ]
        return float(self.model.prior[0] + sum(means))

    def _explain(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins = self.model.bins(features)
        contributions = np.zeros(features.T.shape)
        for stage, sizes in zip(self.model.stages, self.leaf_sizes):
            _add_contributions(stage, sizes, bins, contributions)
        return (
            self.model.scores(bins)[0],
            np.full(len(features), self.base_value),
            contributions.T,
        )

    def explain(self, df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` with ``log_odds``, decomposed into ``base_value`` plus per-feature ``contributions``."""
        schema = "log_odds double, base_value double, contributions array<double>"
        return map_blocks(df, keep_cols, ["features"], self._explain, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model and its leaf sizes to a single-row DataFrame."""
        sizes = constant(self.leaf_sizes.tolist(), "array<array<bigint>>")
        return self.model.to_table(spark).withColumn("leaf_sizes", sizes)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Explainer":
        """Deserialize an explainer from the output of ``to_table``."""
        return cls(
            BoostedTrees.from_table(df), np.array(df.select("leaf_sizes").first()[0])
        )
