"""Tests for the per-task cost of neural network steps, and that optimizing them does not change results."""

import zlib

import numpy as np
import pytest
from modelyard.models.convolutions import _extract_patches, _col2im


@pytest.mark.parametrize(
    "window", [(3, 3, 2), (4, 4, 4), (2, 5, 3), (3, 2, 1), (1, 1, 2)]
)
def test_col2im_accumulates_patch_gradients_at_source_positions(window):
    indices = np.arange(2 * 11 * 14 * 3).reshape(2, 11, 14, 3)
    patch_indices = _extract_patches(indices, window)
    np.testing.assert_array_equal(
        _extract_patches(
            indices.transpose(0, 3, 1, 2).copy().transpose(0, 2, 3, 1), window
        ),
        patch_indices,
    )
    gradients = np.random.default_rng(0).integers(100, size=patch_indices.shape)
    expected = np.bincount(
        patch_indices.ravel(), gradients.ravel(), indices.size
    ).reshape(indices.shape)
    np.testing.assert_array_equal(_col2im(gradients, window, indices.shape), expected)
