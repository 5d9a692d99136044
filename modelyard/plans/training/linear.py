"""Training, evaluation, cross-validation, persistence and scoring for logistic regression and other linear models."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import all_rows, log_softmax, predict, make_feature_mapper
from modelyard.models.linear import (
    MAX_ITERATIONS,
    LinearModel,
    OneVsRest,
    against_rest,
    fit_logistic,
    logistic_trainer,
    nearest_mean_table,
)
from modelyard.models.validation import (
    cross_validate_logistic,
    with_confidence_interval,
)
from modelyard.operators.blocks import Block, CachedBlocks
from modelyard.operators.metrics import (
    averaged_metrics,
    class_report,
    confusion_cells,
    metric_for_class,
    with_predictions,
)
from modelyard.operators.moments import cached_moments
from modelyard.operators.preparation import (
    FeatureEncoder,
    class_name,
    class_names,
    class_number,
)
from modelyard.operators.roc import binary_report, roc_points, with_binary_score
from modelyard.operators.scaling import StandardScaler
from modelyard.operators.splitting import train_test_split
from modelyard.session import run_in_parallel
from modelyard.sources.datasets import (
    BIOPSIES,
    FLOWER_FEATURE_COLUMNS,
    GARMENTS,
    MAX_INTENSITY,
    PASSENGER_CATEGORICAL_COLUMNS,
    PASSENGER_NUMERIC_COLUMNS,
    read_complete_flowers,
    read_labelled_passengers,
)
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput


def _fit_feature_scaler(blocks: CachedBlocks) -> StandardScaler:
    return StandardScaler.of(cached_moments(blocks, covariance=False))


def survival_logistic_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a logistic regression on 70% of the labelled passengers and return its test metrics in one row.

    Writes ``metrics``, the test ``predictions`` with probabilities, the ``roc`` curve and per-split ``class_shares``.
    """
    passengers = read_labelled_passengers(spark, data_dir)
    split = train_test_split(
        passengers, "passenger_id", "label", test=0.3, seed=seed
    ).require_training_rows()
    train_df, test_df = (
        passengers.where(split.column == split_name) for split_name in ("train", "test")
    )
    encoder = FeatureEncoder.fit(
        train_df, PASSENGER_NUMERIC_COLUMNS, PASSENGER_CATEGORICAL_COLUMNS
    )
    n_features = len(encoder.feature_names(drop_first=True))
    encoded_df = encoder.transform(train_df, drop_first=True).select(
        "passenger_id", "features", "label"
    )
    model = fit_logistic(
        encoded_df, "passenger_id", split.size("train"), n_features, 2, c, seed
    )

    output = JobOutput.create(spark, "survival_logistic_evaluation", output_dir)
    scored_df = predict(
        encoder.transform(test_df, drop_first=True), model, ["passenger_id", "label"]
    )
    classified_df = with_binary_score(with_predictions(scored_df)).withColumn(
        "prediction", (col("score") >= 0.5).cast("int")
    )
    predictions = output.write("predictions", classified_df)
    size_cols = [
        lit(split.size(split_name)).cast("bigint").alias(f"n_{split_name}")
        for split_name in ("train", "test")
    ]
    return output.write_all(
        metrics=lambda: binary_report(predictions, [])
        .select(*size_cols, "*")
        .drop("log_loss"),
        roc=lambda: roc_points(predictions, []),
        class_shares=split.report(spark),
    )["metrics"]


def flower_one_vs_rest_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one logistic model per species on 70% of the standardised flowers, and score every flower.

    Writes ``predictions``, plus the test split's ``confusion`` matrix and ``metrics`` (accuracy and all averages).
    """
    flowers = read_complete_flowers(spark, data_dir)
    split = train_test_split(
        flowers, "flower_id", "species", test=0.3, seed=seed
    ).require_training_rows()
    label_col = class_number("species", split.classes)
    n_features = len(FLOWER_FEATURE_COLUMNS)
    df = flowers.withColumns(
        {
            "split": split.column,
            "label": label_col,
            "features": array(*FLOWER_FEATURE_COLUMNS),
        }
    )
    train_df = df.where(col("split") == "train").select(
        "flower_id", "features", "label"
    )
    with CachedBlocks.shuffled(
        train_df, "flower_id", split.size("train") * n_features, seed
    ) as blocks:
        scaler = _fit_feature_scaler(blocks)
        views = [
            against_rest(all_rows, class_index)
            for class_index in range(len(split.classes))
        ]
        with blocks.map(make_feature_mapper(scaler.apply)) as scaled:
            model = OneVsRest(
                scaled.fit(
                    *[
                        logistic_trainer(view, n_features, 2, c, MAX_ITERATIONS)
                        for view in views
                    ]
                )
            )

    output = JobOutput.create(spark, "flower_one_vs_rest_evaluation", output_dir)
    scored_df = output.write(
        "predictions",
        predict(df, model, ["flower_id", "species", "split", "label"], scaler.apply),
    )
    test_df = scored_df.where(col("split") == "test")
    class_name_cols = {
        column: class_name(column, split.classes) for column in ("label", "prediction")
    }
    output.write_all(
        confusion=lambda: confusion_cells(test_df, ["split"]).withColumns(
            class_name_cols
        ),
        metrics=lambda: averaged_metrics(test_df, ["split"]),
    )
    return scored_df.withColumns(class_name_cols).select(
        "flower_id", "species", "split", "prediction", "probs"
    )


def cross_validated_f1(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return cross-validated logistic regression F1 scores with 95% confidence intervals.

    Reports binary F1 for passenger survival and macro F1 for flower species.
    """

    def score_folds(
        dataset_name: str,
        df: DataFrame,
        key: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        f1: Column,
    ) -> DataFrame:
        predictions = cross_validate_logistic(
            df, key, numeric_cols, categorical_cols, folds, c, MAX_ITERATIONS, seed
        )
        scores = (
            class_report(predictions, ["fold"])
            .groupBy("fold")
            .agg(F.sum("support").alias("n_test"), f1.alias("f1"))
        )
        return scores.select(lit(dataset_name).alias("dataset"), "*")

    def score_survival() -> DataFrame:
        df = read_labelled_passengers(spark, data_dir)
        return score_folds(
            "passengers",
            df,
            "passenger_id",
            PASSENGER_NUMERIC_COLUMNS,
            PASSENGER_CATEGORICAL_COLUMNS,
            metric_for_class("f1", 1),
        )

    def score_species() -> DataFrame:
        flowers = read_complete_flowers(spark, data_dir)
        df = flowers.withColumn(
            "label", class_number("species", class_names(flowers, "species"))
        )
        return score_folds(
            "flowers", df, "flower_id", FLOWER_FEATURE_COLUMNS, [], avg("f1")
        )

    return with_confidence_interval(
        DataFrame.unionByName(*run_in_parallel(spark, score_survival, score_species)),
        "dataset",
        "f1",
        folds,
    )


def _loss_and_correct_count(model: LinearModel, block: Block) -> tuple[float, int]:
    logits = model.logits(block["features"])
    labels = block["label"]
    return (
        -log_softmax(logits)[np.arange(len(labels)), labels].sum(),
        ((logits[:, 1] >= 0) == labels).sum(),
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit an L2-regularised logistic regression on all labelled, standardised biopsies and return its coefficients.

    Returns an empty DataFrame unless both classes are present.
    """
    schema = "n bigint, weights array<double>, intercept double, objective double, accuracy double"
    examples = BIOPSIES.examples(spark, data_dir)
    n, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n):
        return create_local_dataframe(spark, [], schema)
    with (
        CachedBlocks.shuffled(examples, "id", n * BIOPSIES.width) as blocks,
        blocks.map(make_feature_mapper(_fit_feature_scaler(blocks).apply)) as scaled,
    ):
        (model,) = scaled.fit(
            logistic_trainer(all_rows, BIOPSIES.width, 2, c, MAX_ITERATIONS)
        )
        loss, n_correct = scaled.reduce(partial(_loss_and_correct_count, model))
    weights = model.weights[1]
    intercept = model.bias[1]
    return create_local_dataframe(
        spark,
        [
            (
                n,
                weights,
                intercept,
                (loss + weights @ weights / (2 * c)) / n,
                n_correct / n,
            )
        ],
        schema,
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Load a saved linear model and compute the probabilities, predicted class and loss for each garment image.

    Without a ``model_path``, first fits a nearest-centroid model and saves it as ``model``. Writes ``predictions``.
    """
    output = JobOutput.create(spark, "saved_model_scoring", output_dir)
    images = GARMENTS.complete(spark, data_dir)
    if model_path:
        model_df = spark.read.parquet(model_path)
    else:
        model_df = output.write(
            "model", nearest_mean_table(images, "pixels", "label", MAX_INTENSITY)
        )
    model = LinearModel.from_table(model_df, GARMENTS.width)
    scorable_df = images if len(model.labels) else images.limit(0)
    return output.write(
        "predictions", model.score(scorable_df, "image_id", "pixels", "label")
    )
