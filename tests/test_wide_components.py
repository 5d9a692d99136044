"""Tests for PCA by subspace iteration, compared with exact decompositions."""

import numpy as np
import pytest
from modelyard.plans.reduction.images import lesion_wide_pca
from modelyard.sources.catalog import read_table
from tests.support import write_table


@pytest.mark.parametrize(
    ("n_images", "expected"), [(1, []), (3, [([0.0, 0.0], 0.0)] * 3)]
)
def test_wide_pca_handles_zero_variance(spark, tmp_path, n_images, expected):
    grey_image = {"height": 1, "width": 2, "channels": 1, "pixels": b"\x00\x80"}
    data_dir = write_table(
        tmp_path,
        "lesion_images",
        [grey_image | {"path": str(i)} for i in range(n_images)],
    )
    assert [
        row[1:] for row in lesion_wide_pca(spark, data_dir, size=8).collect()
    ] == expected
