"""Hyperparameter tuning and model explainability jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, posexplode

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import all_rows
from modelyard.models.boosting import BoostingSettings, fit_boosting
from modelyard.models.explanations import Explainer
from modelyard.models.trees import importance_table
from modelyard.models.tuning import fit_candidates, predict_with_all
from modelyard.operators.blocks import CachedBlocks
from modelyard.operators.metrics import accuracy, confusion_cells
from modelyard.operators.splitting import three_way_split, train_test_split
from modelyard.session import run_in_parallel
from modelyard.sources.datasets import BIOPSIES
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput, materialize

BOOSTING_DEPTH = 3
TUNING_SCHEMA = (
    "family string, setting double, n_train bigint, n_val bigint, n_test bigint, train_accuracy double, "
    "val_accuracy double, test_accuracy double, place int"
)


def biopsy_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = (0.01, 0.1, 1, 10),
    depths: Sequence[int] = (1, 3, 5, 10),
    rates: Sequence[float] = (0.01, 0.05, 0.5),
    stages: int = 250,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank logistic C values, tree depths and boosting learning rates by validation accuracy.

    Only the best model is evaluated on the test split. Ties are broken by parameter order. The gap between a
    candidate's train and validation accuracy indicates overfitting.
    Writes the ``ranking``, the ``winner`` for ``Candidate.load``, and its test ``predictions`` and ``confusion``.
    If ``output_dir`` is set, each candidate is checkpointed under ``progress`` so that the search can be resumed
    after an interruption or extended with more hyperparameter values.
    """
    if not (penalties or depths or rates):
        raise ValueError("there are no settings to choose from")
    examples = BIOPSIES.examples(spark, data_dir)
    split = three_way_split(examples, "id", "label", seed=seed).require_training_rows()
    df = materialize(examples.withColumn("split", split.column), "inputs")
    split_col = col("split")
    sizes = [split.size(split_name) for split_name in ("train", "val", "test")]
    boosting_settings = [
        BoostingSettings(stages, rate, BOOSTING_DEPTH, seed=seed) for rate in rates
    ]
    train_df = df.where(split_col == "train")
    checkpoint_dir = output_dir and f"{output_dir}/progress"
    candidates = fit_candidates(
        train_df,
        sizes[0],
        BIOPSIES,
        penalties,
        depths,
        boosting_settings,
        seed,
        checkpoint_dir,
    )

    accuracy_df = accuracy(
        predict_with_all(df.where(split_col != "test"), candidates, ["split", "label"]),
        ["model", "split"],
    )
    accuracies = {(row.model, row.split): row.accuracy for row in accuracy_df.collect()}
    ranking = sorted(
        range(len(candidates)), key=lambda index: -accuracies.get((index, "val"), 0)
    )

    output = JobOutput.create(spark, "biopsy_model_tuning", output_dir).without(
        "predictions"
    )
    best_model = candidates[ranking[0]]
    test_predictions = output.write(
        "predictions",
        best_model.predict(df.where(split_col == "test"), ["id", "split", "label"]),
    )
    accuracies[ranking[0], "test"], *_ = run_in_parallel(
        spark,
        lambda: accuracy(test_predictions).first().accuracy,
        lambda: output.write("confusion", confusion_cells(test_predictions, ["split"])),
        lambda: best_model.save(spark, output.path("winner")),
    )

    def build_row(rank: int, index: int) -> tuple:
        split_accuracies = [
            accuracies.get((index, split_name))
            for split_name in ("train", "val", "test")
        ]
        return (
            candidates[index].family,
            candidates[index].setting,
            *sizes,
            *split_accuracies,
            rank,
        )

    return output.write(
        "ranking",
        create_local_dataframe(
            spark, [build_row(*entry) for entry in enumerate(ranking, 1)], TUNING_SCHEMA
        ),
    )


def biopsy_prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: int = 300,
    rate: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit gradient-boosted trees on 80% of the labelled biopsies and attribute each biopsy's log odds to its features.

    The contributions are exact Shapley values. Writes the ``explanations``, the ``model`` for ``Explainer.from_table``,
    and ``features``, ranked by mean absolute contribution. If ``output_dir`` is set, checkpoints are saved under
    ``progress`` so that an interrupted fit can resume.
    """
    biopsies = BIOPSIES.complete(spark, data_dir, spread=True)
    split = train_test_split(
        biopsies.where(BIOPSIES.is_labelled()),
        "sample_id",
        "target",
        test=0.2,
        seed=seed,
    )
    split_col = coalesce(split.require_training_rows().column, lit("unlabelled"))
    df = biopsies.select(
        "sample_id", "features", col("target").alias("label"), split_col.alias("split")
    )
    n_cells = split.size("train") * BIOPSIES.width
    settings = BoostingSettings(stages, rate, BOOSTING_DEPTH, seed=seed)
    with CachedBlocks.shuffled(
        df.where(col("split") == "train"), "sample_id", n_cells, seed
    ) as train_blocks:
        model = fit_boosting(
            train_blocks,
            all_rows,
            BIOPSIES.n_classes,
            settings,
            output_dir and f"{output_dir}/progress",
        )
        explainer = Explainer.of(model, train_blocks)

    output = JobOutput.create(
        spark, "biopsy_prediction_explanations", output_dir
    ).without("explanations", "model")
    tables = {
        "explanations": explainer.explain(df, ["sample_id", "split"]),
        "model": explainer.to_table(spark),
    }
    explanations = output.write_all(**tables)["explanations"]
    importances = sorted(
        explanations.select(posexplode("contributions"))
        .groupBy("pos")
        .agg(avg(F.abs("col")))
        .collect()
    )
    output.write(
        "features",
        importance_table(
            spark,
            [str(feature) for feature, _ in importances],
            [value for _, value in importances],
        ),
    )
    return explanations
