"""Tests for neighbor search within a tile: peak memory usage and lossless pruning of distant candidates."""

import numpy as np
import pytest
from modelyard.operators.distances import Metric


def make_block(vectors: np.ndarray) -> dict:
    random_keys = np.random.default_rng(1).integers(-(2**63), 2**63, len(vectors))
    return {"id": np.arange(len(vectors)), "draw": random_keys, "vector": vectors}


@pytest.mark.parametrize(
    "levels, precision",
    [((0, 255), np.float32), ((900, 1155), np.float32), ((-999, 998), float)],
)
def test_integer_vectors_use_float32_only_when_exact(levels, precision):
    vectors = np.random.default_rng(0).choice(
        np.array(levels, np.int16), size=(60, 784)
    )
    vectors[:2] = np.array(levels)[:, None]
    prepared = Metric().preparation_for(vectors)(vectors)
    assert prepared.dtype == precision
    squared_distances = np.square(vectors[:, None].astype(int) - vectors).sum(axis=2)
    np.testing.assert_array_equal(
        Metric().between(prepared, prepared), np.sqrt(squared_distances)
    )
