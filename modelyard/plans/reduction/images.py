"""Principal component analysis of full-size colour images."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.operators.blocks import CachedBlocks, map_blocks
from modelyard.operators.images import IMAGE_COLUMNS, ImageRows, is_readable, unit_scale
from modelyard.operators.wide_pca import WideComponents, fit_wide_components
from modelyard.sources.catalog import read_table
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

IMAGE_SIZE = 128
SCORES_SCHEMA = "scores array<double>, residual double"


def project_images(
    images: DataFrame, components: WideComponents, size: int = IMAGE_SIZE
) -> DataFrame:
    """Replace each readable row's image columns with PCA ``scores`` and ``residual`` (squared reconstruction error)."""
    components_bc = images.sparkSession.sparkContext.broadcast(vars(components))

    def project(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return WideComponents(**components_bc.value).project(
            ImageRows(dict(zip(IMAGE_COLUMNS, columns)), size, unit_scale)
        )

    passthrough_cols = [name for name in images.columns if name not in IMAGE_COLUMNS]
    return map_blocks(
        images.where(is_readable()),
        passthrough_cols,
        IMAGE_COLUMNS,
        project,
        SCORES_SCHEMA,
    )


def lesion_wide_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 64,
    size: int = IMAGE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute principal component scores for each readable lesion image, after resizing and scaling to [0, 1].

    A large ``residual`` indicates an outlier. Returns an empty DataFrame if there are fewer than two images. Writes
    ``components`` (including the mean, for use with ``WideComponents.from_table`` and ``project_images``) and the
    explained ``variance``.
    """
    images = read_table(spark, data_dir, "lesion_images", spread=True).select(
        "path", *IMAGE_COLUMNS
    )
    with CachedBlocks.of(images.where(is_readable()), "path", seed) as blocks:
        if blocks.n_rows < 2:
            return create_local_dataframe(spark, [], f"path string, {SCORES_SCHEMA}")
        pca = fit_wide_components(
            blocks,
            partial(ImageRows, size=size, scale=unit_scale),
            n_components,
            seed=seed,
        )
    return JobOutput.create(spark, "lesion_wide_pca", output_dir).write_all(
        scores=project_images(images, pca, size),
        components=partial(pca.to_table, spark),
        variance=pca.explained(spark),
    )["scores"]
