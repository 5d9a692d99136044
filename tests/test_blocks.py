"""Tests for chunking a stream of rows into fixed-size blocks."""

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators.blocks import CachedBlocks, in_blocks_of
from tests.support import measure_peak_memory


@pytest.mark.parametrize("cuts", [[], [10, 20], [0, 3, 3, 4, 24], range(25)])
def test_blocks_are_independent_of_input_batch_boundaries(cuts):
    blocks = in_blocks_of(
        10, ({"draw": batch} for batch in np.split(np.arange(25), cuts))
    )
    assert [block["draw"].tolist() for block in blocks] == [
        [*range(10)],
        [*range(10, 20)],
        [*range(20, 25)],
    ]


def test_chunking_does_not_materialize_partition():
    batches = (
        {"draw": np.arange(700), "features": np.ones((700, 100))} for _ in range(100)
    )
    sizes = []
    block_bytes = np.ones((1_000, 100)).nbytes
    assert (
        measure_peak_memory(
            lambda: sizes.extend(
                len(block["draw"]) for block in in_blocks_of(1_000, batches)
            )
        )
        < 5 * block_bytes
    )
    assert sizes == [1_000] * 70


def test_cached_blocks_to_frame_bounds_arrow_batch_size(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    sizes = [0, 1, 128, *[100_000] * 12]
    original_map_in_arrow = dataframe_cls.mapInArrow
    oversized_count = spark.sparkContext.accumulator(0)

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > np.arange(max(sizes)).nbytes))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    with CachedBlocks(
        spark,
        spark.sparkContext.parallelize(sizes, 1).map(lambda n: {"draw": np.arange(n)}),
    ) as blocks:
        totals = blocks.to_frame(
            lambda block: [pa.table({"total": [block["draw"].sum()]})], "total bigint"
        ).collect()
    assert [row.total for row in totals] == [sum(range(size)) for size in sizes]
    assert oversized_count.value == 0
