"""Near-duplicate detection for embeddings that finds every pair whose cosine similarity meets a threshold.

Exact duplicates are merged first. The distinct vectors are partitioned into cells along their leading principal axes,
and cells into tiles of bounded size. Two tiles are compared (see ``cosine_tiles``) only if the bounding boxes of their
cells are close enough to contain a match. Tasks return each vector's match count and only enough edges to preserve the
connected components, never all pairs. Tile pairs are processed in waves to bound the shuffle data on disk.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from modelyard.functions.arrays import all_finite
from modelyard.llm.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    contract_edges,
)
from modelyard.llm.cosine_tiles import (
    DIMS_PER_STEP,
    PrincipalAxesRotation,
    dense_cluster_mask,
    iter_matching_blocks,
    spanning_edges,
    normalize_vectors,
)
from modelyard.llm.ragged import Ragged, sizes_to_offsets, ranges, to_struct_array
from modelyard.llm.tasks import slice_batches, sliced_udf
from modelyard.operators.blocks import reduce_blocks, to_arrow, to_numpy, to_table
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.moments import Moments
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import (
    arrow_schema,
    broadcast_if_small,
    create_local_dataframe,
)
from modelyard.sources.workspace import materialize

MAX_ROTATED_WIDTH = 1_024
VALUES_PER_TILE = 2**21
MIN_CELL_LEVELS, MAX_CELL_LEVELS = 2, 14
SAMPLES_PER_CELL, MIN_SAMPLES = 8, 2_048
# Each wave shuffles about this many copies of the distinct vectors.
COPIES_PER_WAVE = 16
TILE_PAIRS_PER_TASK = 8
MATCH_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class Cells:
    """A balanced k-d tree in heap order, storing the split dimension and split value of each internal node."""

    coordinates: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "Cells":
        """Split the sample recursively at the median of its highest-variance dimension.

        The sample affects only the partitioning, never the result.
        """
        queue = deque([sample])
        split_dims = np.zeros(2**levels - 1, int)
        split_values = np.zeros(2**levels - 1)
        for node in range(len(split_values)):
            if len(points := queue.popleft()):
                split_dims[node] = points.var(axis=0).argmax()
                split_values[node] = np.median(points[:, split_dims[node]])
            is_above = points[:, split_dims[node]] > split_values[node]
            queue += points[~is_above], points[is_above]
        return cls(split_dims, split_values)

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    points[np.arange(len(points)), self.coordinates[nodes]]
                    > self.cuts[nodes]
                )
            )
        return nodes - len(self.cuts)


def _leading_unit_coordinates(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize vectors of any length, then truncate or zero-pad them to ``width`` coordinates."""
    rows = Ragged.of_arrow(vectors)
    prefixes = np.zeros((len(vectors), width))
    for length in np.unique(rows.sizes):
        indices = np.flatnonzero(rows.sizes == length)
        prefixes[indices, :length] = normalize_vectors(
            rows.take(indices).values.reshape(-1, length)
        )[:, :width]
    return prefixes


def _fit_principal_axes(distinct_df: DataFrame, width: int) -> PrincipalAxesRotation:
    """Compute the uncentred principal axes of all unit vectors in a single scan."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector"):
            yield pa.record_batch(
                {
                    "head": to_arrow(
                        _leading_unit_coordinates(batch["vector"], width),
                        pa.list_(pa.float64()),
                    )
                }
            )

    prefixes = distinct_df.select("vector").mapInArrow(
        extract_prefixes, "head array<double>"
    )
    moments = reduce_blocks(prefixes, Moments, lambda block: Moments.of(block["head"]))
    gram_matrix = moments.products + moments.n * np.outer(moments.mean, moments.mean)
    return PrincipalAxesRotation(np.linalg.eigh(gram_matrix)[1].T[::-1].copy())


def _assign_cells(
    distinct_df: DataFrame, order: PrincipalAxesRotation, n_cells: int
) -> DataFrame:
    """Materialize the distinct vectors with their ``leading`` rotated coordinates and their ``cell``."""

    def compute_cells(cells: Cells, vectors: pa.Array) -> pa.Array:
        points = (
            _leading_unit_coordinates(vectors, len(order.axes))
            @ order.axes[:DIMS_PER_STEP].T
        )
        return to_struct_array(
            cell=cells.of(points), leading=to_arrow(points, pa.list_(pa.float64()))
        )

    def with_cells(rows: DataFrame, cells: Cells) -> DataFrame:
        assignment = sliced_udf(
            partial(compute_cells, cells), "cell bigint, leading array<double>"
        )("vector").alias("own")
        return rows.select("node", "copies", "vector", assignment).select(
            "node", "copies", "vector", "own.*"
        )

    levels = min(max((n_cells - 1).bit_length(), MIN_CELL_LEVELS), MAX_CELL_LEVELS)
    fraction = max(SAMPLES_PER_CELL << levels, MIN_SAMPLES) / distinct_df.count()
    sample_df = distinct_df.where(col("digest.high") < 2.0**64 * (fraction - 0.5))
    sample = to_numpy(
        with_cells(sample_df, Cells(np.empty(0, int), np.empty(0)))
        .select("leading")
        .toArrow()[0]
    )
    return materialize(
        with_cells(distinct_df, Cells.fit(sample, levels)), "vector-cells"
    )


def _candidate_tile_pairs(
    shared: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each tile of the given cells with itself and with every later tile that could contain a match."""
    box_mins, box_maxs, tile_offsets = shared.value
    for cell in (cell for batch in batches for cell in batch["id"].to_numpy()):
        gaps = np.maximum(
            np.maximum(
                box_mins[cell:] - box_maxs[cell], box_mins[cell] - box_maxs[cell:]
            ),
            0,
        )
        # Unit vectors whose cosine equals the threshold have a squared distance of exactly 2 * (1 - threshold).
        nearby_cells = cell + np.flatnonzero(
            np.square(gaps).sum(axis=1) <= 2 * (1 - threshold) + 1e-9
        )
        candidate_tiles = ranges(
            tile_offsets[nearby_cells],
            tile_offsets[nearby_cells + 1] - tile_offsets[nearby_cells],
        )
        for i, tile in enumerate(range(tile_offsets[cell], tile_offsets[cell + 1])):
            yield pa.record_batch(
                {
                    "left": np.full(len(candidate_tiles) - i, tile),
                    "right": candidate_tiles[i:],
                }
            )


def plan_tiles(
    assigned_df: DataFrame, tile_rows: int, threshold: float
) -> tuple[DataFrame, DataFrame, int]:
    """Return the vectors with their ``tile``, the tile pairs to compare (``left``, ``right``), and the tile count."""
    spark = assigned_df.sparkSession
    width = len(assigned_df.first().leading)
    bounds = [
        array(*[agg_fn(col("leading")[dim]) for dim in range(width)])
        for agg_fn in (F.min, F.max)
    ]
    bounding_boxes = (
        assigned_df.groupBy("cell").agg(count("*"), *bounds).toArrow().sort_by("cell")
    )
    cells, sizes, box_mins, box_maxs = map(to_numpy, bounding_boxes.columns)
    tile_offsets = sizes_to_offsets(-(-sizes // tile_rows))
    tile_ranges = to_table(
        arrow_schema("cell bigint, first bigint, count bigint"),
        cells,
        tile_offsets[:-1],
        np.diff(tile_offsets),
    )
    tile = (col("first") + pmod(xxhash64("node"), "count")).alias("tile")
    tiled_df = assigned_df.join(
        broadcast(spark.createDataFrame(tile_ranges)), "cell"
    ).select(tile, "node", "copies", "vector")
    generate_pairs = partial(
        _candidate_tile_pairs,
        spark.sparkContext.broadcast((box_mins, box_maxs, tile_offsets)),
        threshold,
    )
    tile_pairs = spark.range(len(cells)).mapInArrow(
        generate_pairs, "left bigint, right bigint"
    )
    return tiled_df, materialize(tile_pairs, "tile-meetings"), int(tile_offsets[-1])


def _compare(
    order: PrincipalAxesRotation, threshold: float, schema: pa.Schema, rows: pa.Table
) -> pa.Table:
    """Compare a tile with itself or another. Returns ``MATCH_SCHEMA`` rows: edges to a ``root``, and match counts."""
    rows = rows.sort_by("tile").combine_chunks()
    nodes, copies, tiles = (
        rows[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = Ragged.of_arrow(rows["vector"].chunk(0))
    match_counts = np.zeros(len(nodes), np.int64)
    lengths = vectors.sizes

    def iter_edges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            in_cluster = dense_cluster_mask(
                normalize_vectors(vectors.take(indices).values.reshape(-1, length)),
                threshold,
            )
            cluster, cluster_first = indices[in_cluster], np.append(
                indices[in_cluster], indices[~in_cluster]
            )
            sides, cluster_sides = (
                [subset[tiles[subset] == tile] for tile in np.unique(tiles)]
                for subset in (cluster_first, cluster)
            )
            for members, others in zip(cluster_sides, reversed(cluster_sides)):
                match_counts[members] += copies[others].sum() - (
                    copies[members] if members is others else 0
                )
            yield nodes[cluster], np.repeat(nodes[cluster[:1]], len(cluster))

            prepared_tiles = [
                order.tile(vectors.take(side).padded(max(length, len(order.axes)), 0))
                for side in sides
            ]
            skip_counts = len(cluster_sides[0]), len(cluster_sides[-1])
            for left_rows, right_rows, is_match in iter_matching_blocks(
                prepared_tiles[0], prepared_tiles[-1], threshold, skip_counts
            ):
                left, right, weights = (
                    sides[0][left_rows],
                    sides[-1][right_rows],
                    is_match.astype(float),
                )
                match_counts[left] += (weights @ copies[right]).astype(np.int64)
                match_counts[right] += (copies[left] @ weights).astype(np.int64)
                yield tuple(
                    nodes[side[endpoints]]
                    for side, endpoints in zip((left, right), spanning_edges(is_match))
                )

    star_edges = pa.table(contract_edges(iter_edges()))
    counts = pa.table(
        {"node": nodes[match_counts > 0], "n_links": match_counts[match_counts > 0]}
    )
    return pa.concat_tables(
        [schema.empty_table(), star_edges, counts], promote_options="default"
    )


def _find_matches(
    distinct_df: DataFrame, threshold: float, tile_rows: int | None
) -> DataFrame:
    spark = distinct_df.sparkSession
    n_vectors, width = distinct_df.agg(
        count("*"), mode(size("vector"), deterministic=True)
    ).first()
    if not n_vectors:
        return create_local_dataframe(spark, [], MATCH_SCHEMA)
    rotation = _fit_principal_axes(distinct_df, min(width, MAX_ROTATED_WIDTH))
    tile_rows = tile_rows or math.ceil(VALUES_PER_TILE / width)
    assigned_df = _assign_cells(
        distinct_df, rotation, math.ceil(1.25 * n_vectors / tile_rows)
    )
    tiled_df, tile_pairs, n_tiles = plan_tiles(assigned_df, tile_rows, threshold)
    n_pairs = tile_pairs.count()
    compare = partial(_compare, rotation, threshold, arrow_schema(MATCH_SCHEMA))
    n_waves = math.ceil(2 * n_pairs / (n_tiles * COPIES_PER_WAVE))
    n_tasks = max(
        get_shuffle_partitions(spark), n_pairs // (n_waves * TILE_PAIRS_PER_TASK)
    )

    def run_wave(wave_index: int) -> DataFrame:
        wave_pairs = tile_pairs.where(
            pmod(xxhash64("left", "right"), lit(n_waves)) == wave_index
        )
        pairs_by_tile = wave_pairs.select(
            "left",
            "right",
            explode(array_distinct(array("left", "right"))).alias("tile"),
        )
        shuffled_df = tiled_df.join(
            broadcast_if_small(pairs_by_tile), "tile"
        ).repartition(n_tasks, "left", "right")
        return materialize(
            shuffled_df.groupBy("left", "right").applyInArrow(
                lambda rows: compare(rows), MATCH_SCHEMA
            ),
            "findings",
        )

    return reduce(DataFrame.union, map(run_wave, range(n_waves)))


def near_duplicate_vectors(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    tile_rows: int | None = None,
    max_task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Group near-duplicate vectors into connected components and flag the rows to keep.

    Returns each row's id, ``n_links`` (the number of other rows it matches), ``component_id`` (the smallest id in its
    component) and ``kept`` (whether that id is its own). Rows match if their double-precision cosine similarity is at
    least ``threshold``; exact duplicates always match. A vector that is null, empty or zero, or has a missing or
    infinite element, matches nothing, and vectors of different lengths never match. Duplicate rows each get a result
    and count as matches of each other. A row with a null id matches like any other, but is kept only if all ids in its
    component are null. Other columns are ignored, and empty input gives an empty result.

    ``tile_rows`` and ``max_task_links`` bound task memory and never change the result. With unstructured vectors no
    tile pairs can be pruned, so the work grows quadratically with the number of vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vector = col(vector_col)
    is_valid = all_finite(vector) & ((array_min(vector) < 0) | (array_max(vector) > 0))
    digest = when(
        is_valid,
        struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")),
    )
    hashed_df = df.select(
        col(id_col).alias("id"), digest.alias("digest"), vector.alias("vector")
    )
    merged = hashed_df.dropna(subset="digest").groupBy("digest", "vector")
    merged = merged.agg(F.min("id").alias("first"), count("*").alias("copies"))
    distinct_df = materialize(
        merged.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )

    matches = _find_matches(distinct_df, threshold, tile_rows)
    roots = connected_components(
        matches.select("node", "root").dropna(), max_task_links
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = (
        distinct_df.drop("vector")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    updated_cols = {
        "root": coalesce("root", "node"),
        "n_links": zeroifnull("n_links") + col("copies") - 1,
    }
    nodes = materialize(nodes.withColumns(updated_cols), "vector-groups")
    labelled_nodes = salted_lookup_join(
        nodes,
        nodes.groupBy("root").agg(F.min("first").alias("smallest")),
        "root",
        ["node"],
    )

    valid_df = hashed_df.dropna(subset="digest").drop("vector")
    digest_counts = distinct_df.select("digest", "copies")
    labelled_df = salted_lookup_join(
        valid_df,
        labelled_nodes.select("digest", "n_links", "smallest"),
        "digest",
        ["id"],
        digest_counts,
    )
    invalid_df = hashed_df.where(isnull("digest")).select(
        "id", lit(0).alias("n_links"), col("id").alias("smallest")
    )
    result_df = (
        labelled_df.drop("digest")
        .unionByName(invalid_df)
        .withColumn("kept", col("id").eqNullSafe(col("smallest")))
    )
    return result_df.toDF(id_col, "n_links", "component_id", "kept")
