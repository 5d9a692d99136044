"""A persistent inverted file (IVF) index for approximate nearest neighbour search.

Indexed vectors (members) are stored sorted by k-means cell, so a search reads only the cells that its queries probe.
The search then runs in the same bounded-size tiles used to build a neighbour graph.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from modelyard.operators.blocks import (
    Block,
    CachedBlocks,
    task_count,
    to_numpy,
    to_table,
)
from modelyard.operators.cells import Cells
from modelyard.operators.distances import Metric
from modelyard.operators.neighbors import (
    COPIES_SCHEMA,
    coarse_cells,
    first_tiles,
    marked_members,
    merged_graphs,
    route_queries,
    rows_per_tile,
    search_cell,
    searched_tiles,
    tile_copies,
    usable_count,
)
from modelyard.sources.small import arrow_schema, create_local_dataframe
from modelyard.sources.workspace import JobOutput

SETTINGS_SCHEMA = (
    "metric string, unit double, probes int, k int, recall double, dtype string"
)
CELLS_SCHEMA = "cell bigint, n_members bigint, centre array<double>"
CELL_PARTITIONS_SCHEMA = (
    "cell bigint, first_tile bigint, member_parts bigint, query_parts bigint"
)


@dataclass(frozen=True)
class NeighborIndex:
    """The indexed vectors (``members``), their k-means ``cells``, the cell ``sizes`` and the search parameters."""

    members: DataFrame
    cells: Cells
    sizes: np.ndarray
    k: int
    recall: float
    dtype: np.dtype

    @classmethod
    def build(
        cls,
        points: CachedBlocks,
        path: str,
        k: int,
        metric: Metric = Metric(),
        recall: float = 0.97,
    ) -> "NeighborIndex":
        """Build an index in a new directory, tuned to find ``k`` neighbours at the target ``recall``.

        Requires at least two points, and caps ``k`` at the number of points minus one. For a heavily duplicated vector
        only the first copies are kept, since ties go to the lower id.
        """
        if points.n_rows < 2:
            raise ValueError("an index needs at least two vectors")
        k, (example,), output = (
            usable_count(points, k),
            points.sample("vector", 1),
            JobOutput(points.spark, path),
        )
        with marked_members(points, k) as marked:
            cells = coarse_cells(marked, len(example), k, metric, math.sqrt(recall))
            assigned = marked.to_frame(
                partial(_assign_to_nearest_cell, cells), COPIES_SCHEMA
            ).withColumnRenamed("tile", "cell")
            partitioned = assigned.drop("side").repartitionByRange(
                task_count(points.n_rows * len(example)), "cell", "draw"
            )
            members = output.write("members", partitioned.sortWithinPartitions("cell"))
        cell_ids = np.arange(len(cells.centres))
        counts_by_cell = dict(members.groupBy("cell").count().collect())
        sizes = np.array([counts_by_cell.get(cell, 0) for cell in cell_ids])
        settings = (
            metric.name,
            float(metric.unit),
            cells.probes,
            k,
            recall,
            example.dtype.str,
        )
        output.write_all(
            cells=points.spark.createDataFrame(
                to_table(arrow_schema(CELLS_SCHEMA), cell_ids, sizes, cells.centres)
            ),
            settings=create_local_dataframe(points.spark, [settings], SETTINGS_SCHEMA),
        )
        return cls(members, cells, sizes, k, recall, example.dtype)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborIndex":
        """Load an index written by ``build``."""
        metric, unit, probes, k, recall, dtype = spark.read.parquet(
            f"{path}/settings"
        ).first()
        _, sizes, centres = map(
            to_numpy,
            spark.read.parquet(f"{path}/cells").toArrow().sort_by("cell").columns,
        )
        cells = Cells(Metric(metric, unit), centres, probes)
        return cls(
            spark.read.parquet(f"{path}/members"),
            cells,
            sizes,
            k,
            recall,
            np.dtype(dtype),
        )

    def _visited_members(self, grid: np.ndarray, probed: np.ndarray) -> DataFrame:
        """Return the members of the probed cells, replicated once per query partition of their cell."""
        spark = self.members.sparkSession
        plan = create_local_dataframe(
            spark,
            zip(probed, first_tiles(grid)[probed], *grid[:, probed]),
            CELL_PARTITIONS_SCHEMA,
        )
        members = self.members.where(f"cell IN ({', '.join(map(str, probed))})").join(
            broadcast(plan), "cell"
        )
        start_tile = col("first_tile") + pmod("draw", "member_parts") * col(
            "query_parts"
        )
        tiles = explode(
            sequence(start_tile, start_tile + col("query_parts") - 1)
        ).alias("tile")
        return members.select(tiles, lit(False).alias("side"), "id", "draw", "vector")

    def search(self, queries: CachedBlocks) -> DataFrame:
        """Return each query's ``id``, its nearest members as ``neighbors``, and their exact ``distances``.

        A query's result depends only on its vector, not on its id or on the other queries.
        """
        cells = self.cells
        width = self.cells.centres.shape[1]
        if not queries.n_rows:
            return create_local_dataframe(
                queries.spark,
                [],
                "id bigint, neighbors array<bigint>, distances array<double>",
            )
        (example,) = queries.sample("vector", 1)
        if (len(example), example.dtype) != (width, self.dtype):
            raise ValueError(
                f"the index holds {width} values of {self.dtype}, not {len(example)} of {example.dtype}"
            )

        with queries.map(
            lambda block: block | {"near": cells.nearest(block["vector"], cells.probes)}
        ) as assigned:
            probe_counts = assigned.reduce(
                lambda block: np.bincount(
                    block["near"].ravel(), minlength=len(cells.centres)
                )
            )
            grid = np.stack([self.sizes, probe_counts]) // rows_per_tile(width) + 1
            members = self._visited_members(grid, np.flatnonzero(probe_counts))
            replicas = assigned.to_frame(
                partial(route_queries, grid), COPIES_SCHEMA
            ).unionByName(members)
            search_fn = partial(
                search_cell,
                cells.metric,
                self.k,
                math.sqrt(self.recall),
                skip_own=False,
            )
            n_tiles = int(grid[0] @ grid[1])
            n_candidates = int(probe_counts @ grid[0]) * self.k
            candidates = searched_tiles(replicas, self.dtype, search_fn, n_tiles)
            return merged_graphs(candidates, [cells.metric], self.k, n_candidates).drop(
                "metric"
            )


def _assign_to_nearest_cell(cells: Cells, block: Block) -> Iterator[pa.Table]:
    members = np.flatnonzero(block["is_member"])
    return tile_copies(
        block,
        members,
        cells.nearest(block["vector"], 1, members)[:, 0].astype(np.int64),
        False,
    )
