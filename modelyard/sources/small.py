"""Size-checked helpers for small tables such as fitted statistics, class lists and reports."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 10_000


class TooLargeError(ValueError):
    """Raised when data that must be small, such as a class list, exceeds its size limit."""


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_table(rows: Iterable[Sequence[Any]], schema: str | StructType) -> pa.Table:
    """Build an Arrow table from a small collection of rows."""
    fields = arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in fields]
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.table(arrays, schema=fields)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow yields a relation whose size the optimizer knows."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooLargeError`` rather than truncating if there are more than ``limit``."""
    rows = _collect_first_rows(df, limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Prepare a narrow aggregate for a join with a large table.

    A table of up to ``limit`` rows is computed once and broadcast. A larger one is repartitioned, because the extra
    shuffle lets adaptive query execution split skewed keys on the other side of the join.
    """
    rows = _collect_first_rows(df, limit + 1)
    if len(rows) > limit:
        return df.repartition(xxhash64(*df.columns))
    return broadcast(create_local_dataframe(df.sparkSession, rows, df.schema))


def _collect_first_rows(df: DataFrame, n_rows: int) -> list[Row]:
    # A plain limit scans the partitions incrementally over several jobs; orderBy with limit needs only one.
    return df.orderBy(df.columns[0]).limit(n_rows).collect()
