"""Join and compare tables: attach labels, compare splits and validate a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from modelyard.operators.joins import left_join_with_indicator
from modelyard.operators.sets import set_operations, diff_tables
from modelyard.sources.catalog import read_table
from modelyard.sources.csv_files import LINE_END, blanks_as_null, read_csv, write_csv
from modelyard.sources.workspace import JobOutput


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join documents to their labels, flagging matches in ``has_labels``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    return left_join_with_indicator(documents, labels, "doc_id", found="has_labels")


def split_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply union and other set operations to the train and test texts. The intersection reveals data leakage."""
    texts = read_table(spark, data_dir, "emotion_texts").where(isnotnull("text"))
    train_df, test_df = (
        texts.where(col("split") == split).select("text") for split in ("train", "test")
    )
    return set_operations(train_df, test_df)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passengers to CSV, then read the export back and return it.

    Writes ``csv`` and ``differences``, which holds any rows changed by the round trip and should be empty. NaN and
    empty strings are read back as null, which is expected and not reported.
    """
    output = JobOutput.create(spark, "csv_round_trip", output_dir)
    passengers = read_table(spark, data_dir, "passengers", spread=True)
    write_csv(passengers, output.path("csv"))
    reloaded = read_csv(spark, output.path("csv"), passengers.schema, line_end=LINE_END)
    output.write("differences", diff_tables(blanks_as_null(passengers), reloaded))
    return reloaded
