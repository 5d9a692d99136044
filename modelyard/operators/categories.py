"""Category indexing and sparse encoding at any cardinality. The index is a table and is never collected."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from modelyard.functions.numeric import finite
from modelyard.functions.text import normalize_category
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.ordering import with_row_number
from modelyard.sources.workspace import materialize, materialize_to_parquet

MAX_BROADCAST_BYTES = 2**20
BYTES_PER_ENTRY = 64


def _normalize_category(df: DataFrame, name: str) -> Column:
    """Normalize a categorical column: trim and lowercase strings, and convert missing values to null."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero turns -0.0 into 0.0.
        return finite(name) + 0.0
    return normalize_category(name) if isinstance(data_type, StringType) else col(name)


@dataclass(frozen=True)
class CategoryNumbering:
    """A persisted lookup ``table`` of ``column``, ``value`` (as a string) and ``number`` (the category index).

    ``width`` is the total number of categories, and ``column_bytes`` is the estimated lookup size per column. With one
    column this is a label encoding; with several, the indices address their concatenated one-hot vectors.
    """

    table: DataFrame
    width: int
    column_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], path: str
    ) -> "CategoryNumbering":
        """Assign zero-based indices to all distinct values, column by column, and write them to a new table.

        Within a column, numbers sort numerically and strings by code point. Rare values are never dropped or merged.
        """
        fields = {
            f"value_{position}": _normalize_category(df, name)
            for position, name in enumerate(columns)
        }
        positions = explode(
            array_compact(
                array(*[when(isnotnull(name), i) for i, name in enumerate(fields)])
            )
        )
        exploded_df = df.withColumns(fields).select(*fields, positions.alias("place"))
        masked_cols = [
            when(col("place") == position, col(name)).alias(name)
            for position, name in enumerate(fields)
        ]
        distinct_df = materialize(
            exploded_df.select("place", *masked_cols).distinct(), "categories"
        )
        indexed_df = with_row_number(
            distinct_df, [], distinct_df.columns, "number"
        ).select(
            get(lit(list(columns)), "place").alias("column"),
            coalesce(*[col(name).cast("string") for name in fields]).alias("value"),
            (col("number") - 1).alias("number"),
        )
        return cls._of(materialize_to_parquet(indexed_df, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryNumbering":
        """Load a category index written by ``fit``."""
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, table: DataFrame) -> "CategoryNumbering":
        max_index = F.max("number").alias("last")
        size_bytes = F.sum(octet_length("value") + BYTES_PER_ENTRY).alias("size")
        column_stats = sorted(
            table.groupBy("column").agg(max_index, size_bytes).collect(),
            key=lambda row: row.last,
        )
        return cls(
            table,
            column_stats[-1].last + 1 if column_stats else 0,
            {row.column: row.size for row in column_stats},
        )

    def encode(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add ``indices``, each row's category indices in ascending order. Missing and unseen values are skipped.

        Small lookups are broadcast. Larger ones use a join salted by ``row_key`` to handle skew from frequent values.
        """
        encoded_df, index_cols = df, []
        for name, size_bytes in self.column_bytes.items():
            index_cols.append(f"_number_{len(index_cols)}")
            lookup_df = (
                self.table.where(col("column") == name)
                .select("value", "number")
                .toDF("_value", index_cols[-1])
            )
            join_key = _normalize_category(df, name).cast("string").alias("_value")
            if size_bytes <= MAX_BROADCAST_BYTES:
                encoded_df = (
                    encoded_df.select("*", join_key)
                    .join(broadcast(lookup_df), "_value", "left")
                    .drop("_value")
                )
            else:
                counts_df = df.groupBy(join_key).count()
                encoded_df = salted_lookup_join(
                    encoded_df.select("*", join_key),
                    lookup_df,
                    "_value",
                    [row_key],
                    counts_df,
                ).drop("_value")
        return encoded_df.select(
            *df.columns,
            array_compact(array(*index_cols).cast("array<bigint>")).alias("indices"),
        )
