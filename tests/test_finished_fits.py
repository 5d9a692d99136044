"""Tests for multi-model jobs, which fit each model only once across interruptions."""

from operator import add

import numpy as np
import pytest
from modelyard.operators.blocks import ordered_tree_merge
from modelyard.sources import batches


@pytest.mark.parametrize("n_tasks", [1, 3, 4, 11])
def test_tree_merge_preserves_partition_order(spark, monkeypatch, n_tasks):
    monkeypatch.setattr("modelyard.operators.blocks.MERGE_FAN_IN", 3)
    assert (
        ordered_tree_merge(spark.sparkContext.parallelize("abcdefghi", n_tasks), add)
        == "abcdefghi"
    )
    assert ordered_tree_merge(spark.sparkContext.parallelize([], n_tasks), add) is None
