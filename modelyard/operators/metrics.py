"""Classification metrics from a table of predictions, computed for all groups of ``by`` (e.g. model or fold) at once.

The input has integer columns ``label`` and ``prediction``. It is first aggregated to per-class counts, so later steps
scale with the number of classes rather than rows. A zero denominator gives 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    map_from_entries,
    posexplode,
    row_number,
    size,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from modelyard.functions.arrays import all_finite, argmax
from modelyard.functions.columns import matching_condition_names
from modelyard.functions.numeric import ratio_or_zero

# Composite key of a logged model output.
OUTPUT_KEY = ("experiment_id", "model", "split", "epoch", "example_id")
CLASS_METRICS = ("precision", "recall", "f1")
RANKED_METRICS = ("accuracy", *CLASS_METRICS)
OUTCOMES = ("tp", "fp", "fn", "tn")
# Probabilities are clipped to this minimum to avoid log(0).
MIN_PROBABILITY = 1e-15
# Metrics equal to this many decimal places, and losses within this tolerance, count as tied.
RANKING_DECIMALS = 10
LOSS_TOLERANCE = 1e-9


def with_predictions(outputs: DataFrame) -> DataFrame:
    """Keep rows with finite ``probs`` and a ``label`` that indexes into them; add ``prediction`` and log ``loss``."""
    valid_outputs = outputs.where(
        all_finite("probs") & col("label").between(0, size("probs") - 1)
    )
    loss = -log(greatest(get("probs", "label"), lit(MIN_PROBABILITY)))
    return valid_outputs.withColumns({"prediction": argmax("probs"), "loss": loss})


def is_correct() -> Column:
    """Return whether the prediction equals the label."""
    return col("label") == col("prediction")


def accuracy_counts() -> list[Column]:
    """Return the aggregates ``n_labelled``, ``n_correct`` and ``accuracy``. Unlabelled rows are ignored."""
    labelled = count("label")
    correct = count_if(is_correct())
    return [
        labelled.alias("n_labelled"),
        correct.alias("n_correct"),
        try_divide(correct, labelled).alias("accuracy"),
    ]


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``accuracy_counts`` aggregates for each group."""
    return predictions.groupBy(*by).agg(*accuracy_counts())


def confusion_cells(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix in long format, with ``n_rows`` and ``row_share`` per cell.

    Covers every pair of classes that occur as a label or prediction, including pairs with a count of zero.
    """
    counts = predictions.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))
    # A class that only appears as a prediction still needs a row of zeros.
    stacked = stack(
        lit(2), "label", struct("prediction", "n"), "prediction", lit(None)
    ).alias("label", "cell")
    sparse_cells = counts.select(*by, stacked)
    matrix = (
        (sparse_cells.repartition(*by) if by else sparse_cells)
        .groupBy(*by, "label")
        .agg(
            map_from_entries(collect_list("cell")).alias("cells"),
            F.sum("cell.n").alias("support"),
        )
        .withColumn("classes", collect_list("label").over(Window.partitionBy(*by)))
        .withColumn("prediction", explode("classes"))
        .withColumn("n_rows", zeroifnull(try_element_at("cells", "prediction")))
    )
    return matrix.select(
        *by,
        "label",
        "prediction",
        "n_rows",
        ratio_or_zero("n_rows", "support").alias("row_share"),
    )


def class_report(
    predictions: DataFrame, by: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each ``class_index`` that occurs as a label or prediction.

    Each boolean column in ``flags`` is aggregated with a logical OR over the rows that involve the class.
    """
    # Explode each row in two: side 0 counts towards its label and side 1 towards its prediction.
    exploded_classes = posexplode(array("label", "prediction")).alias(
        "side", "class_index"
    )
    is_label = col("side") == 0
    counts = (
        predictions.select(*by, *flags, is_correct().alias("correct"), exploded_classes)
        .groupBy(*by, "class_index")
        .agg(
            count_if(is_label).alias("support"),
            count_if(~is_label).alias("n_predicted"),
            count_if(is_label & col("correct")).alias("n_correct"),
            *[bool_or(flag).alias(flag) for flag in flags],
        )
    )
    return counts.withColumns(
        _class_metrics(col("n_correct"), col("support"), col("n_predicted"))
    )


def _class_metrics(
    n_correct: Column, support: Column, n_predicted: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(n_correct * 2, support + n_predicted),
    }


def weighted_average(metric: str) -> Column:
    """Return an aggregate for the support-weighted mean of a metric in a class report."""
    return F.sum(col(metric) * col("support")) / F.sum("support")


def metric_for_class(metric: str, class_index: int) -> Column:
    """Return an aggregate for one class's metric in a class report, or 0 if the class never occurs."""
    return zeroifnull(F.max(when(col("class_index") == class_index, col(metric))))


def averaged_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy, balanced accuracy, macro, weighted and micro averages, and Cohen's kappa."""
    n = F.sum("support")
    observed_accuracy = F.sum("n_correct") / n
    expected_accuracy = (
        F.sum(col("support").cast("double") * col("n_predicted")) / n / n
    )
    return (
        class_report(predictions, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            observed_accuracy.alias("accuracy"),
            avg(when(col("support") > 0, col("recall"))).alias("balanced_accuracy"),
            *[avg(metric).alias(f"macro_{metric}") for metric in CLASS_METRICS],
            *[
                weighted_average(metric).alias(f"weighted_{metric}")
                for metric in CLASS_METRICS
            ],
            # With one label and one prediction per row, every micro-averaged metric equals accuracy.
            *[observed_accuracy.alias(f"micro_{metric}") for metric in CLASS_METRICS],
            when(
                count("*") > 1,
                try_divide(
                    observed_accuracy - expected_accuracy, 1 - expected_accuracy
                ),
            ).alias("kappa"),
        )
    )


def outcome_counts() -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, with 1 as the positive class."""
    actual = col("label") == 1
    predicted = col("prediction") == 1
    conditions = [
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    ]
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def outcome_metrics() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 expressions over the columns of ``outcome_counts``."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        **_class_metrics(tp, tp + fn, tp + fp),
    }


def summary_metrics(
    predictions: DataFrame, task_col: str, model_col: str, is_multiclass: Column
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model on each task.

    Precision, recall and F1 are weighted by support if any row of the task is multiclass. Otherwise they are reported
    for class 1.
    """
    report = class_report(
        predictions.withColumn("multiclass", is_multiclass),
        [task_col, model_col],
        ["multiclass"],
    )
    metrics = (
        report.repartition(task_col)
        .groupBy(task_col, model_col)
        .agg(
            (F.sum("n_correct") / F.sum("support")).alias("accuracy"),
            bool_or("multiclass").alias("multiclass"),
            struct(
                *[weighted_average(metric).alias(metric) for metric in CLASS_METRICS]
            ).alias("weighted"),
            struct(
                *[metric_for_class(metric, 1).alias(metric) for metric in CLASS_METRICS]
            ).alias("binary"),
        )
    )
    is_multiclass_task = bool_or("multiclass").over(Window.partitionBy(task_col))
    selected = metrics.withColumn(
        "chosen", when(is_multiclass_task, col("weighted")).otherwise(col("binary"))
    )
    return selected.select(task_col, model_col, "accuracy", "chosen.*")


def rank_models(scores: DataFrame, task_col: str, model_col: str) -> DataFrame:
    """Add ``overall`` (mean of the four metrics), ``place`` (rank in the task) and ``best_at`` (metrics ranked first).

    Ties in ``overall`` are broken by model name, and ties in a single metric by ``place``.
    """

    def rank_by(metric: str, tiebreaker: str) -> Column:
        metric_desc = F.round(metric, RANKING_DECIMALS).desc()
        return row_number().over(
            Window.partitionBy(task_col).orderBy(metric_desc, tiebreaker)
        )

    return (
        scores.withColumn(
            "overall", sum(map(col, RANKED_METRICS)) / len(RANKED_METRICS)
        )
        .withColumn("place", rank_by("overall", model_col))
        .withColumn(
            "best_at",
            matching_condition_names(
                {metric: rank_by(metric, "place") == 1 for metric in RANKED_METRICS}
            ),
        )
    )


def epoch_curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean ``loss`` and accuracy per ``epoch``, with the ``train`` and ``val`` splits pivoted into columns.

    ``is_best`` flags each model's earliest epoch with the lowest validation loss.
    """
    measures = {"loss": col("loss"), "accuracy": is_correct().cast("double")}
    means = [
        avg(when(col("split") == split, value)).alias(f"{split}_{name}")
        for name, value in measures.items()
        for split in ("train", "val")
    ]
    model_window = Window.partitionBy(*by)
    is_min_loss = (
        col("val_loss") <= F.min("val_loss").over(model_window) + LOSS_TOLERANCE
    )
    return (
        predictions.groupBy(*by, "epoch")
        .agg(*means)
        .withColumn("is_best", when(is_min_loss, col("epoch")))
        .withColumn(
            "is_best", col("epoch").eqNullSafe(F.min("is_best").over(model_window))
        )
    )
