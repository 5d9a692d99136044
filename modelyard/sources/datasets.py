"""Dataset definitions for catalog tables: row validity filters and ID, feature and label columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, size, when
from pyspark.sql.types import IntegralType, NumericType

from modelyard.functions.arrays import all_finite, has_no_missing
from modelyard.functions.numeric import finite
from modelyard.functions.text import parse_binary_label, recode
from modelyard.sources.catalog import SchemaError, read_table

FLOWER_FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
PASSENGER_NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
PASSENGER_CATEGORICAL_COLUMNS = ("sex", "embarked")
MAX_INTENSITY = 255.0


@dataclass(frozen=True)
class VectorDataset:
    """A table with one fixed-length feature vector and an optional class index per row."""

    table: str
    key: str
    vector: str
    label: str
    width: int
    n_classes: int
    image_shape: tuple[int, int] | None = None

    def complete(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Return labelled and unlabelled rows whose vector has the expected length and only finite values."""
        df = read_table(spark, data_dir, self.table, spread)
        is_integral = isinstance(
            df.schema[self.vector].dataType.elementType, IntegralType
        )
        has_valid_values = (
            has_no_missing(self.vector) if is_integral else all_finite(self.vector)
        )
        has_valid_size = size(self.vector) == self.width
        # Spark may combine a downstream filter with this one and evaluate it first, so null out wrong-length vectors.
        return df.where(has_valid_size & has_valid_values).withColumn(
            self.vector, when(has_valid_size, col(self.vector))
        )

    def is_labelled(self) -> Column:
        """Return a predicate that is true if the label is a valid class index, and false or null otherwise."""
        return col(self.label).between(0, self.n_classes - 1)

    def examples(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the complete, labelled rows as ``(id, features, label)``."""
        df = self.complete(spark, data_dir).where(self.is_labelled())
        return df.select(self.key, self.vector, self.label).toDF(
            "id", "features", "label"
        )


BIOPSIES = VectorDataset(
    "biopsies", "sample_id", "features", "target", width=30, n_classes=2
)
GARMENTS = VectorDataset(
    "garment_images",
    "image_id",
    "pixels",
    "label",
    width=784,
    n_classes=10,
    image_shape=(28, 28),
)
EMBEDDINGS = VectorDataset(
    "embeddings", "vec_id", "embedding", "label", width=64, n_classes=10
)
TRAINING_DATASETS = {dataset.table: dataset for dataset in (BIOPSIES, GARMENTS)}


def get_training_dataset(name: str) -> VectorDataset:
    """Look up a dataset for exploration or training by name."""
    if name not in TRAINING_DATASETS:
        raise ValueError(
            f"unknown data set {name!r}; choose from {', '.join(TRAINING_DATASETS)}"
        )
    return TRAINING_DATASETS[name]


def as_labelled_dataset(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    classes: Mapping[Any, int],
) -> DataFrame:
    """Project each row to ``(key, features, label)``. Non-finite values and unmapped classes become null."""
    missing_cols = [name for name in (key, *features, label) if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"absent columns: {', '.join(missing_cols)}")
    non_numeric_cols = [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric_cols:
        raise SchemaError(
            f"features that are not numeric: {', '.join(non_numeric_cols)}"
        )
    return df.select(
        key,
        array(*map(finite, features)).alias("features"),
        recode(label, classes).alias("label"),
    )


def read_passengers_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all passengers, parsing ``survived`` into a ``label`` of 0 or 1, or null for any other value."""
    return read_table(spark, data_dir, "passengers").withColumn(
        "label", parse_binary_label("survived")
    )


def read_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers that have a non-null survival ``label``."""
    return read_passengers_with_label(spark, data_dir).where(isnotnull("label"))


def read_complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flowers that have a non-null species and four finite measurements."""
    flowers = read_table(spark, data_dir, "flowers")
    return flowers.where(
        isnotnull("species") & all_finite(array(*FLOWER_FEATURE_COLUMNS))
    )
