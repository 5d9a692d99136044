"""Helpers for building small synthetic embedding tables in tests."""

import math

import numpy as np

from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import write_table


def make_clustered_vectors(
    n_rows: int, n_dims: int, n_clusters: int, std_dev: float, seed: int = 0
) -> list[list[float]]:
    """Generate vectors around random centroids, with values exactly representable as float32."""
    rng = np.random.default_rng(seed)
    return (
        rng.normal(rng.choice(rng.normal(size=(n_clusters, n_dims)), n_rows), std_dev)
        .astype(np.float32)
        .tolist()
    )


def make_invalid_vectors(n_dims: int) -> list:
    return [
        None,
        [],
        *[
            [invalid_value] + [1.0] * (n_dims - 1)
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ],
    ]


def embeddings(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "vec_id bigint, embedding array<float>"
        ).repartition(3)
    )


def write_embeddings(folder, vectors: list) -> str:
    return write_table(
        folder,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors, -5)
        ],
    )
