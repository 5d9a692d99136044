"""A persisted UMAP layout that can embed new points without moving the fitted ones.

Each new point is looked up in a stored nearest-neighbour index and gets the same fuzzy edge weights as a fitted point.
It is initialised at the neighbour with the most edge weight nearby, because the mean of neighbours from two clusters
would fall in neither. Its position is then iterated towards the equilibrium of the layout's attractive forces.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.operators.blocks import CachedBlocks, map_blocks
from modelyard.operators.distances import Metric
from modelyard.operators.forces import Umap
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.layout import LayoutConfig, compute_layouts
from modelyard.operators.neighbor_index import NeighborIndex
from modelyard.session import run_in_parallel
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

BALANCING_STEPS = 30


def balanced_positions(
    method: Umap, distances: np.ndarray, xs: np.ndarray, ys: np.ndarray
) -> list[np.ndarray]:
    """Compute each point's equilibrium position from its neighbours' distances and 2D coordinates."""

    def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.square(xs - x[:, None]) + np.square(ys - y[:, None])

    weights = method.weights(distances)
    density = [
        (weights * method.repulsion(squared_distances(*neighbor))[1]).sum(axis=1)
        for neighbor in zip(xs.T, ys.T)
    ]
    position = [
        coords[np.arange(len(coords)), np.argmax(density, axis=0)]
        for coords in (xs, ys)
    ]
    for _ in range(BALANCING_STEPS):
        attraction = weights * method.attraction(squared_distances(*position))
        position = [
            (attraction * coords).sum(axis=1) / attraction.sum(axis=1)
            for coords in (xs, ys)
        ]
    return position


@dataclass(frozen=True)
class StoredLayout:
    """A fitted layout: point ``coordinates`` (``id``, ``x``, ``y``), a neighbour ``index`` and the UMAP ``method``."""

    coordinates: DataFrame
    index: NeighborIndex
    method: Umap

    @classmethod
    def fit(
        cls,
        points: CachedBlocks,
        path: str,
        method: Umap,
        metric: Metric = Metric(),
        seed: int = DEFAULT_SEED,
        config: LayoutConfig = LayoutConfig(),
    ) -> "StoredLayout":
        """Fit a layout on at least two points and write everything ``place`` needs to a new directory."""
        spark = points.spark
        output = JobOutput(points.spark, path)
        coordinates, index = run_in_parallel(
            spark,
            lambda: output.write(
                "coordinates",
                compute_layouts(points, [method], metric, seed, config).drop("layout"),
            ),
            partial(
                NeighborIndex.build,
                points,
                output.path("index"),
                method.n_neighbors,
                metric,
            ),
        )
        params = method.n_neighbors, float(method.min_dist)
        output.write(
            "method",
            create_local_dataframe(spark, [params], "n_neighbors int, min_dist double"),
        )
        return cls(coordinates, index, method)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredLayout":
        """Load a layout saved by ``fit``."""
        method = Umap(*spark.read.parquet(f"{path}/method").first())
        return cls(
            spark.read.parquet(f"{path}/coordinates"),
            NeighborIndex.load(spark, f"{path}/index"),
            method,
        )

    def place(self, points: CachedBlocks) -> DataFrame:
        """Embed new points as ``(id, x, y)``. Positions depend only on the vector, so equal vectors coincide."""
        knn_df = self.index.search(points)
        edges_df = knn_df.select(
            "id", inline(arrays_zip("distances", "neighbors"))
        ).toDF("id", "distance", "neighbor")
        joined_df = salted_lookup_join(
            edges_df,
            self.coordinates.withColumnRenamed("id", "neighbor"),
            "neighbor",
            ["id"],
        )
        grouped_df = joined_df.groupBy("id").agg(
            sort_array(collect_list(struct("distance", "x", "y"))).alias("own")
        )
        input_cols = ["distance", "x", "y"]
        compute_positions = partial(balanced_positions, self.method)
        input_df = grouped_df.select(
            "id", *[col("own")[name].alias(name) for name in input_cols]
        )
        return map_blocks(
            input_df, ["id"], input_cols, compute_positions, "x double, y double"
        )
