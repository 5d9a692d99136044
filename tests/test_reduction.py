"""Tests for PCA, nearest-neighbour graphs and 2D embeddings, compared with NumPy on the same data."""

import numpy as np
import pytest
from modelyard.plans.reduction.components import pca_ablation
from modelyard.sources.datasets import BIOPSIES, GARMENTS
from tests.support import (
    compute_pairwise_distances,
    read_complete_vectors,
    collect_sorted_records,
    read_output_rows,
)


def standardize(features: np.ndarray) -> np.ndarray:
    return (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )


def column_to_matrix(rows: list[dict], column: str, n_rows: int) -> np.ndarray:
    return np.array([row[column] for row in rows], float).reshape(n_rows, -1)


def test_pca_reduces_parameter_count_and_preserves_f1(spark, medium_tables, output_dir):
    baseline, pca_2d, pca_95 = collect_sorted_records(
        pca_ablation(spark, medium_tables, output_dir), "variant"
    )
    assert (
        2 == pca_2d["n_features"] < pca_95["n_features"] < baseline["n_features"] == 30
    )
    assert (
        pca_2d["variance_kept"]
        < 0.95
        <= pca_95["variance_kept"]
        < baseline["variance_kept"]
        == 1
    )
    assert all(
        row["n_params"] == 64 * row["n_features"] + 2177 and row["f1"] >= 0.9
        for row in (baseline, pca_2d, pca_95)
    )
    assert (
        sum(row["misclassified"] for row in read_output_rows(output_dir, "test_points"))
        == pca_2d["n_wrong"]
    )
    split_sizes = {
        row["split"]: row["split_size"]
        for row in read_output_rows(output_dir, "class_shares")
    }
    n_samples = np.isin(read_complete_vectors(medium_tables, BIOPSIES)[2], [0, 1]).sum()
    assert split_sizes == {
        "test": pca_2d["n_test"],
        "train": n_samples - pca_2d["n_test"],
    }


@pytest.fixture(scope="module")
def layout_quality(medium_tables):
    """Return a function that scores a 2D embedding by label purity and neighbourhood preservation.

    The scores are the mean fractions of each point's 15 nearest neighbours in the embedding that
    share its label and that are among its nearest 5% in pixel space, respectively.
    """
    _, pixels, labels = read_complete_vectors(medium_tables, GARMENTS)
    distance_ranks = compute_pairwise_distances(pixels).argsort(axis=1).argsort(axis=1)

    def score_embedding(rows: list[dict]) -> tuple[float, float]:
        neighbours = compute_pairwise_distances(
            np.array([[row["x"], row["y"]] for row in rows])
        ).argsort(axis=1)[:, :15]
        return (labels[neighbours] == labels[:, None]).mean(), (
            np.take_along_axis(distance_ranks, neighbours, 1) < len(distance_ranks) / 20
        ).mean()

    return score_embedding
