"""Running loss and accuracy over a stream of model outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.metrics import OUTPUT_KEY, is_correct, with_predictions
from modelyard.sources.batches import BatchStore
from modelyard.sources.keyed import KeyedTable
from modelyard.sources.workspace import JobOutput
from modelyard.streaming.files import get_output_folder, start_batch_writer

GROUP_KEYS = ("experiment_id", "model", "split", "epoch")
METRICS_SCHEMA = (
    "experiment_id bigint, model string, split string, epoch int, n_examples bigint, n_correct bigint, loss double, "
    "accuracy double"
)
METRICS_TABLE = KeyedTable("metrics", GROUP_KEYS, METRICS_SCHEMA)


def start_running_metrics(
    outputs: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains loss and accuracy per model, split and epoch, ignoring duplicate outputs."""
    n_correct = count_if("correct")
    metrics = (
        with_predictions(outputs)
        .select(*OUTPUT_KEY, "loss", is_correct().alias("correct"))
        .dropDuplicates(list(OUTPUT_KEY))
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("n_examples"),
            n_correct.alias("n_correct"),
            avg("loss").alias("loss"),
            (n_correct / count("*")).alias("accuracy"),
        )
    )

    def upsert_metrics(
        batch_df: DataFrame, store: BatchStore, output: JobOutput
    ) -> None:
        METRICS_TABLE.at(store).write(output, batch_df)

    return start_batch_writer(metrics, "update", target, upsert_metrics, interval)


def read_running_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Read the metrics as of the last committed batch."""
    return METRICS_TABLE.at(get_output_folder(spark, target)).read()
