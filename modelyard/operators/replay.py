"""Ordered per-key replay, for stateful updates in which each step depends on the previous one."""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelyard.functions.numeric import block_index
from modelyard.operators.ordering import with_running_totals
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import arrow_schema, create_local_dataframe
from modelyard.sources.workspace import (
    materialize,
    make_scratch_path,
    materialize_to_parquet,
)

ROWS_PER_SEGMENT = 250_000

# Takes a key's output from the previous segment (initially empty) and the sorted rows of the next segment.
FoldFn = Callable[[pa.Table, pa.Table], pa.Table]


def replay_in_order(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    fold_fn: FoldFn,
    schema: str,
    *,
    longest: int,
    segment_rows: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Fold ``fold_fn`` over each key's sorted rows, passing a task at most ``segment_rows`` rows per key.

    Keys run in parallel. If ``longest``, an upper bound on the rows per key, exceeds one segment, large keys are split
    into segments that run sequentially. Each segment's output is materialized, so a retry recomputes only that segment.
    """
    spark = df.sparkSession
    empty_state = arrow_schema(schema).empty_table()
    sort_keys = [(name, "ascending") for name in order_by]

    def fold_segment(state: pa.Table, segment: pa.Table) -> pa.Table:
        return fold_fn(state, segment.sort_by(sort_keys))

    def fold_first_segment(segment: pa.Table) -> pa.Table:
        return fold_segment(empty_state, segment)

    if longest <= segment_rows:
        return (
            df.repartition(get_shuffle_partitions(spark), key)
            .groupBy(key)
            .applyInArrow(fold_first_segment, schema)
        )

    # Segment indexes count down to 0, so every key finishes in the last pass and earlier passes process only large keys.
    numbered = with_running_totals(df, [key], order_by, {"rows": lit(1)})
    segment_col = block_index(
        col("rows_total") - col("rows_so_far"), segment_rows
    ).alias("segment")
    segments = materialize_to_parquet(
        numbered.select(*df.columns, segment_col),
        make_scratch_path(spark, "segments"),
        ["segment"],
    )
    outputs = [create_local_dataframe(spark, [], schema)]
    for segment_index in range(segments.agg(F.max("segment")).first()[0] or 0, -1, -1):
        segment = segments.where(col("segment") == segment_index).drop("segment")
        segment_output = (
            outputs[-1]
            .groupBy(key)
            .cogroup(segment.groupBy(key))
            .applyInArrow(fold_segment, schema)
        )
        outputs.append(materialize(segment_output, "replay"))
    return reduce(DataFrame.unionByName, outputs)
