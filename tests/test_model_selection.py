"""Tests that tuning reports are self-consistent and that Shapley values satisfy their definition."""

import math

import numpy as np
import pytest
from modelyard.models.explanations import Explainer
from modelyard.plans.training.selection import (
    biopsy_model_tuning,
    biopsy_prediction_explanations,
)
from modelyard.sources.datasets import BIOPSIES
from tests.support import (
    read_complete_vectors,
    collect_sorted_records,
    read_output_rows,
)
from tests.test_models import make_examples_df


def test_tuning_ranks_by_validation_accuracy_and_tests_only_best_model(
    spark, medium_tables, output_dir
):
    rows = collect_sorted_records(
        biopsy_model_tuning(spark, medium_tables, output_dir), "place"
    )
    grid_rows = sorted(
        rows,
        key=lambda row: (
            ["logistic", "tree", "boosting"].index(row["family"]),
            row["setting"],
        ),
    )
    assert len(rows) == 11 and rows == sorted(
        grid_rows, key=lambda row: -row["val_accuracy"]
    )
    assert rows[0]["test_accuracy"] >= 0.87 and {
        row["test_accuracy"] for row in rows[1:]
    } == {None}
    assert min(row["val_accuracy"] for row in rows) >= 0.8
    assert all(
        grid_rows[low]["train_accuracy"] < grid_rows[high]["train_accuracy"]
        for low, high in ((4, 7), (8, 10))
    )
    n_train, n_val, n_test = (rows[0][name] for name in ("n_train", "n_val", "n_test"))
    assert n_val + n_test == math.ceil(
        0.3 * (n_train + n_val + n_test)
    ) and n_test - n_val in (0, 1)
    n_correct = sum(
        cell["n_rows"]
        for cell in read_output_rows(output_dir, "confusion")
        if cell["label"] == cell["prediction"]
    )
    assert n_correct / n_test == rows[0]["test_accuracy"]
    assert read_output_rows(output_dir, "winner/settings") == [
        {name: rows[0][name] for name in ("family", "setting")}
    ]


def expected_score(
    stage, row: np.ndarray, coalition: set[int], train_rows: np.ndarray, node: int = 0
) -> float:
    """Return the tree's expected output for ``row``, given only the features in ``coalition``.

    Splits on other features are averaged, weighted by the fraction of training rows in each branch.
    """
    if node >= stage.features.size:
        return stage.leaves[0, node - stage.features.size]
    feature = stage.features[0, node]
    threshold = stage.cuts[0, node]
    child_rows = [
        train_rows[(train_rows[:, feature] > threshold) == is_right]
        for is_right in (False, True)
    ]
    right_weight = (
        float(row[feature] > threshold)
        if feature in coalition
        else len(child_rows[1]) / len(train_rows) if len(train_rows) else 0.5
    )
    left_score, right_score = (
        expected_score(stage, row, coalition, child_rows[child], 2 * node + 1 + child)
        for child in (0, 1)
    )
    return (1 - right_weight) * left_score + right_weight * right_score


def test_shapley_values_are_additive_and_reproduced_by_saved_model(
    spark, medium_tables, output_dir
):
    rows = collect_sorted_records(
        biopsy_prediction_explanations(spark, medium_tables, output_dir), "sample_id"
    )
    ids, features, labels = read_complete_vectors(medium_tables, BIOPSIES)
    actual_ids, splits, log_odds, base_values, contributions = (
        np.array([row[name] for row in rows]) for name in rows[0]
    )
    assert (
        actual_ids.tolist() == ids.tolist()
        and ((splits == "unlabelled") == np.isnan(labels)).all()
    )
    np.testing.assert_allclose(
        base_values, log_odds[splits == "train"].mean(), atol=1e-9
    )
    np.testing.assert_allclose(
        base_values + contributions.sum(axis=1), log_odds, atol=1e-9
    )
    assert ((log_odds > 0) == labels)[splits == "test"].mean() >= 0.85

    top_features = np.argsort(-np.abs(contributions).mean(axis=0))[:3]
    has_label = splits != "unlabelled"
    assert [
        row["feature"] for row in read_output_rows(output_dir, "features")[:3]
    ] == top_features.tolist()
    for feature in top_features:
        direction = np.sign(
            np.corrcoef(features[has_label, feature], labels[has_label])[0, 1]
        )
        assert (
            direction
            * np.corrcoef(features[:, feature], contributions[:, feature])[0, 1]
            > 0.5
        )
    loaded_explainer = Explainer.from_table(spark.read.parquet(f"{output_dir}/model"))
    recomputed_rows = collect_sorted_records(
        loaded_explainer.explain(
            make_examples_df(spark, features[:3], np.zeros(3)).coalesce(1), ["id"]
        ),
        "id",
    )
    assert [row["contributions"] for row in recomputed_rows] == contributions[
        :3
    ].tolist()
