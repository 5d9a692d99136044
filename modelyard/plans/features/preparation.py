"""Build model inputs from stored tables, and persist the fitted encoders and scalers for reuse on new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from modelyard.operators.preparation import FeatureEncoder
from modelyard.operators.scaling import MinMaxScaler, StandardScaler
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import (
    BIOPSIES,
    FLOWER_FEATURE_COLUMNS,
    PASSENGER_CATEGORICAL_COLUMNS,
    PASSENGER_NUMERIC_COLUMNS,
    as_labelled_dataset,
    read_labelled_passengers,
)
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

SPECIES_TO_INDEX = {"albrisa": 0, "corvella": 1, "tessandra": 2}


def labeled_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each flower as a feature vector of its four measurements, labelled with its species index."""
    flowers = read_table(spark, data_dir, "flowers")
    return as_labelled_dataset(
        flowers, "flower_id", FLOWER_FEATURE_COLUMNS, "species", SPECIES_TO_INDEX
    )


def passenger_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values and encode categorical columns for the labelled passengers.

    Fails if any value is still missing after imputation.
    Writes ``features`` (with the assembled vector), ``feature_names``, and ``encoder`` for ``FeatureEncoder``.
    """
    passengers = read_labelled_passengers(spark, data_dir).select(
        "passenger_id",
        "label",
        *PASSENGER_NUMERIC_COLUMNS,
        *PASSENGER_CATEGORICAL_COLUMNS
    )
    encoder = FeatureEncoder.fit(
        passengers, PASSENGER_NUMERIC_COLUMNS, PASSENGER_CATEGORICAL_COLUMNS
    )
    tables = JobOutput.create(spark, "passenger_feature_table", output_dir).write_all(
        features=encoder.transform(passengers),
        feature_names=create_local_dataframe(
            spark, enumerate(encoder.feature_names()), "feature int, name string"
        ),
        encoder=encoder.to_table(spark),
    )
    return tables["features"].drop("features")


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all complete biopsies with a scaler fitted on the labelled ones. Writes ``scaler``."""
    biopsies = BIOPSIES.complete(spark, data_dir)
    scaler = StandardScaler.fit(biopsies.where(BIOPSIES.is_labelled()), "features")
    if scaler:
        JobOutput.create(spark, "standard_scale", output_dir).write(
            "scaler", scaler.to_table(spark)
        )
    scaled = scaler.scaled("features") if scaler else lit(None).cast("array<double>")
    used_in_fit = coalesce(BIOPSIES.is_labelled(), lit(False))
    return biopsies.select(
        "sample_id", used_in_fit.alias("used_in_fit"), scaled.alias("scaled")
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale each flower measurement to [0, 1]. Writes ``scaler``."""
    flowers = read_table(spark, data_dir, "flowers").select(
        "flower_id", *FLOWER_FEATURE_COLUMNS, "species"
    )
    scaler = MinMaxScaler.fit(flowers, FLOWER_FEATURE_COLUMNS)
    JobOutput.create(spark, "minmax_scale", output_dir).write(
        "scaler", scaler.to_table(spark)
    )
    return scaler.transform(flowers)
