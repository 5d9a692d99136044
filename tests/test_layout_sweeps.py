"""Tests for the memory and disk usage of layout sweeps."""

import numpy as np

from modelyard.operators import layout
from tests.support import measure_peak_memory


def test_neighbor_preservation_memory_is_bounded_with_many_external_neighbors():
    rng = np.random.default_rng(0)
    positions = rng.normal(size=(200_000, 2))
    targets = rng.integers(200_000, size=(1_024, 15))
    assert (
        measure_peak_memory(lambda: layout._neighbor_preservation(positions, targets))
        < 50e6
    )
