"""Metrics for externally trained models, computed from their logged class probabilities.

An output is valid if its probabilities are finite and its label is a valid class index. Duplicate records are
counted once. The prediction is the argmax of the probabilities, with ties going to the lowest index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count, get, size

from modelyard.operators.calibration import reliability_bins, with_confidence
from modelyard.operators.grouping import with_group_stats
from modelyard.operators.metrics import (
    OUTPUT_KEY,
    averaged_metrics,
    class_report,
    confusion_cells,
    epoch_curves,
    summary_metrics,
    is_correct,
    rank_models,
    with_predictions,
)
from modelyard.operators.roc import (
    binary_report,
    one_vs_rest_areas,
    one_vs_rest_points,
    with_binary_score,
)
from modelyard.sources.catalog import read_table

MODEL_KEY = ("experiment_id", "model")


def _read_raw_predictions(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = ("test",)
) -> DataFrame:
    """Read the valid predictions for the given splits, including duplicates."""
    return with_predictions(
        read_table(spark, data_dir, "model_outputs").where(col("split").isin(*splits))
    )


def _deduplicate_outputs(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate outputs, shuffling only the required columns, which usually exclude the probabilities."""
    return raw_df.select(*OUTPUT_KEY, "label", "prediction", *extra_columns).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix as counts and row proportions, including zero cells."""
    return confusion_cells(
        _deduplicate_outputs(_read_raw_predictions(spark, data_dir)), MODEL_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision, recall, F1 and support per model and class."""
    return class_report(
        _deduplicate_outputs(_read_raw_predictions(spark, data_dir)), MODEL_KEY
    )


def aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro, weighted and micro averages, balanced accuracy and Cohen's kappa per model on the test split."""
    return averaged_metrics(
        _deduplicate_outputs(_read_raw_predictions(spark, data_dir)), MODEL_KEY
    ).drop("micro_precision", "micro_recall")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, precision, recall, F1, exact ROC AUC and log loss for each binary classifier."""
    raw_df = with_binary_score(
        _read_raw_predictions(spark, data_dir).where(size("probs") == 2)
    )
    return binary_report(
        _deduplicate_outputs(raw_df, "score", "positive", "loss"),
        MODEL_KEY,
        sample=raw_df,
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest test ROC curve per model and class."""
    raw_df = _read_raw_predictions(spark, data_dir)
    return one_vs_rest_points(
        _deduplicate_outputs(raw_df, "probs"), MODEL_KEY, sample=raw_df
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest test ROC AUC per class, with each model's macro and weighted averages."""
    raw_df = _read_raw_predictions(spark, data_dir)
    return one_vs_rest_areas(
        _deduplicate_outputs(raw_df, "probs"), MODEL_KEY, sample=raw_df
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation loss and accuracy per epoch, and flag each model's best epoch."""
    return epoch_curves(
        _deduplicate_outputs(
            _read_raw_predictions(spark, data_dir, ["train", "val"]), "loss"
        ),
        MODEL_KEY,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's models by the mean of four test metrics, and identify the best model for each metric."""
    outputs = _deduplicate_outputs(
        _read_raw_predictions(spark, data_dir).withColumn("n_classes", size("probs")),
        "n_classes",
    )
    return rank_models(
        summary_metrics(outputs, *MODEL_KEY, is_multiclass=col("n_classes") != 2),
        *MODEL_KEY
    )


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's misclassified test examples, with the prediction confidence and the model's error count."""
    prob_columns = {
        "confidence": array_max("probs"),
        "label_prob": get("probs", "label"),
    }
    misclassified = _deduplicate_outputs(
        _read_raw_predictions(spark, data_dir)
        .where(~is_correct())
        .withColumns(prob_columns),
        *prob_columns
    )
    return with_group_stats(
        misclassified.drop("split"),
        MODEL_KEY,
        ["epoch", "example_id"],
        {"n_wrong": count("*")},
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute each model's test accuracy per equal-width confidence bin, with its calibration error and Brier score.

    For a well-calibrated model, accuracy is close to confidence. Outputs with a probability outside [0, 1] are
    excluded, and probabilities are not renormalised.
    """
    outputs = _deduplicate_outputs(
        with_confidence(_read_raw_predictions(spark, data_dir)),
        "confidence",
        "squared_error",
    )
    return reliability_bins(outputs, MODEL_KEY, bins)
