"""End-to-end tests for the training jobs, checking held-out accuracy and the consistency of reported metrics."""

import hashlib
import json
import math
from pathlib import Path

import numpy as np
import pytest
from modelyard.plans.training.linear import (
    cross_validated_f1,
    flower_one_vs_rest_evaluation,
    survival_logistic_evaluation,
)
from modelyard.plans.training.networks import mlp_early_stopping
from modelyard.sources import batches
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import FLOWER_FEATURE_COLUMNS
from tests.support import collect_sorted_records, write_table, read_output_rows

FAST_TRAINING_PARAMS = {
    "rf_n_estimators": 16,
    "rf_max_depth": 8,
    "gb_n_estimators": 20,
    "gb_learning_rate": 0.2,
    "mlp_max_iter": 30,
}


def compute_split_accuracy(rows: list[dict], label_col: str, *splits: str) -> float:
    return np.mean(
        [row[label_col] == row["prediction"] for row in rows if row["split"] in splits]
    )


def test_survival_logistic_metrics_match_predictions(spark, medium_tables, output_dir):
    (metrics,) = collect_sorted_records(
        survival_logistic_evaluation(spark, medium_tables, output_dir)
    )
    predictions = read_output_rows(output_dir, "predictions")
    positives, negatives = (
        np.array([row["score"] for row in predictions if row["label"] == label])
        for label in (1, 0)
    )
    assert (
        metrics["n_test"]
        == len(predictions)
        == math.ceil(0.3 * (metrics["n_train"] + metrics["n_test"]))
    )
    assert (metrics["tp"], metrics["fp"]) == (
        (positives >= 0.5).sum(),
        (negatives >= 0.5).sum(),
    )
    assert metrics["roc_auc"] == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )
    assert metrics["accuracy"] >= 0.74 and metrics["roc_auc"] >= 0.81
    assert (
        len(read_output_rows(output_dir, "roc"))
        == len({row["score"] for row in predictions}) + 1
    )


def test_logistic_jobs_handle_high_cardinality_categoricals(spark, tmp_path):
    passengers = [
        {
            "passenger_id": i,
            "survived": str(i % 2),
            "sex": "mf"[i % 2],
            "embarked": f"port {i // 3}",
        }
        for i in range(3_600)
    ]
    flowers = [
        {
            "flower_id": i,
            "species": "ab"[i % 2],
            **dict.fromkeys(FLOWER_FEATURE_COLUMNS, i % 2),
        }
        for i in range(30)
    ]
    write_table(tmp_path, "flowers", flowers)
    data_dir = write_table(tmp_path, "passengers", passengers)
    assert survival_logistic_evaluation(spark, data_dir).first().accuracy == 1
    assert [
        row.f1 for row in cross_validated_f1(spark, data_dir, folds=3).collect()
    ] == [1] * 6


def test_one_vs_rest_predicts_most_probable_species(spark, medium_tables, output_dir):
    rows = collect_sorted_records(
        flower_one_vs_rest_evaluation(spark, medium_tables, output_dir)
    )
    species = sorted({row["species"] for row in rows})
    assert all(row["prediction"] == species[np.argmax(row["probs"])] for row in rows)
    assert [sum(row["probs"]) for row in rows] == pytest.approx([1] * len(rows))
    assert (
        read_output_rows(output_dir, "metrics")[0]["micro_f1"]
        == compute_split_accuracy(rows, "species", "test")
        >= 0.92
    )


def test_cross_validation(spark, medium_tables):
    rows = collect_sorted_records(
        cross_validated_f1(spark, medium_tables), "dataset", "fold"
    )
    for folds, min_f1 in ((rows[:5], 0.92), (rows[5:], 0.66)):
        scores, n = np.array([row["f1"] for row in folds]), sum(
            row["n_test"] for row in folds
        )
        assert [row["n_test"] for row in folds] == [
            len(range(fold, n, 5)) for fold in range(5)
        ]
        assert scores.mean() >= min_f1
        assert folds[0]["ci_high"] == pytest.approx(
            scores.mean() + 2.776445 * scores.std(ddof=1) / math.sqrt(5), abs=1e-12
        )


def test_early_stopping_restores_best_epoch(spark, medium_tables, output_dir):
    rows = collect_sorted_records(mlp_early_stopping(spark, medium_tables, output_dir))
    scores = [
        epoch["val_accuracy"] for epoch in read_output_rows(output_dir, "history")
    ]
    assert rows[0]["best_epoch"] == np.argmax(scores) + 1
    assert rows[0]["epochs_run"] == len(scores) == min(80, rows[0]["best_epoch"] + 10)
    assert compute_split_accuracy(rows, "label", "val") == pytest.approx(max(scores))
    assert compute_split_accuracy(rows, "label", "test") >= 0.8
