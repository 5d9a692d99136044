"""Tests for the classifiers: optimality, gradients and agreement with brute-force implementations."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from modelyard.operators.blocks import CachedBlocks
from modelyard.operators.moments import vector_moments
from modelyard.sources.datasets import FLOWER_FEATURE_COLUMNS
from tests.support import write_table

LAYER_SHAPES = (3 * 2 * 2, 4), (4 * 3 * 2, 5), (5, 3)


def make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(labels)), features.tolist(), labels.astype(int).tolist())
    return spark.createDataFrame(
        list(rows), "id bigint, features array<double>, label int"
    )


def make_cached_blocks(spark, features: np.ndarray, labels: np.ndarray) -> CachedBlocks:
    return CachedBlocks.shuffled(
        make_examples_df(spark, features, labels), "id", features.size
    )


@pytest.fixture(scope="module")
def quadrants():
    """Return points labeled by quadrant. Two opposite quadrants share a label, so they are not linearly separable."""
    points = np.random.default_rng(4).uniform(-1, 1, size=(1500, 2))
    return (
        points,
        np.array([[0, 1], [2, 0]])[
            (points[:, 0] > 0.2).astype(int), (points[:, 1] > 0).astype(int)
        ],
    )


def compute_holdout_accuracy(model, points: np.ndarray, labels: np.ndarray) -> float:
    return (model.probabilities(points[1000:]).argmax(axis=1) == labels[1000:]).mean()


def test_vector_moments_tree_merge_across_many_partitions(spark):
    features = np.random.default_rng(5).normal(size=(60, 2))
    moments = vector_moments(
        make_examples_df(spark, features, np.zeros(60)).repartition(70), "features"
    )
    np.testing.assert_allclose(moments.covariance(), np.cov(features.T))


def reference_tree(
    flowers: list[dict], classes: list[str], node: int = 1
) -> list[dict]:
    def gini(rows: list[dict]) -> float:
        return 1 - sum(
            (count / len(rows)) ** 2
            for count in Counter(row["species"] for row in rows).values()
        )

    counts = [sum(row["species"] == name for row in flowers) for name in classes]
    candidates = []
    for feature in FLOWER_FEATURE_COLUMNS if node < 8 and gini(flowers) > 0 else ():
        values = sorted({row[feature] for row in flowers})
        for threshold in [(low + high) / 2 for low, high in zip(values, values[1:])]:
            subsets = [
                [row for row in flowers if (row[feature] > threshold) == is_right]
                for is_right in (False, True)
            ]
            candidates.append(
                (
                    sum(len(subset) * gini(subset) for subset in subsets)
                    / len(flowers),
                    feature,
                    threshold,
                    subsets,
                )
            )
    min_impurity = min((candidate[0] for candidate in candidates), default=0)
    _, feature, threshold, subsets = next(
        (candidate for candidate in candidates if candidate[0] <= min_impurity + 1e-12),
        (0, None, None, []),
    )
    node_record = {
        "node": node,
        "measure": feature,
        "threshold": threshold,
        "n_rows": len(flowers),
        "class_counts": counts,
    }
    node_record |= {
        "gini": gini(flowers),
        "prediction": classes[counts.index(max(counts))],
    }
    return [node_record] + [
        row
        for child, subset in enumerate(subsets)
        for row in reference_tree(subset, classes, 2 * node + child)
    ]
