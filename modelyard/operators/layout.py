"""Distributed two-dimensional t-SNE and UMAP layouts of a whole table.

A bounded sample of landmarks is embedded first, and every point is initialized next to its nearest landmark. Points
are then partitioned by their nearest landmarks into regions of bounded size. In each sweep, every region runs a few
dozen gradient steps in its own task. Attraction uses the latest positions of neighbours in other regions, and
repulsion from other regions is approximated with a sample. Positions are exchanged only along cross-region edges, and
each sweep is materialized before the next begins. Sweeps continue while neighbour preservation improves, followed by a
cooling phase with a decaying step size.
"""

import itertools
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from modelyard.functions.columns import DEFAULT_SEED, seeded_uniform
from modelyard.operators.blocks import (
    SMALL_TABLE_TASKS,
    Block,
    CachedBlocks,
    map_blocks,
    to_table,
)
from modelyard.operators.distances import Metric, row_chunks, smallest
from modelyard.operators.forces import NOBODY, Crowd, Method, relax
from modelyard.operators.neighbors import nearest_neighbors
from modelyard.operators.ordering import with_row_number
from modelyard.session import run_in_parallel, clone_session
from modelyard.sources.small import arrow_schema
from modelyard.sources.workspace import VersionedScratchTable, materialize

logger = logging.getLogger(__name__)

GRAPH_TARGET_RECALL = 0.9
MIN_REGION_POINTS = 512
REFERENCE_SAMPLE_SIZE = 1024
LANDMARK_LAYOUT_STEPS = 160
STEPS_PER_SWEEP, COOLING_SWEEPS = 40, 2
FULL_STEP, LAST_STEP = 0.8, 0.02
# Early exaggeration: initial multipliers on attraction, which let clusters form and pass through one another.
SKETCH_EXAGGERATION, EARLY_EXAGGERATION = 8.0, 4.0
# Number of nearest landmarks in the sort key that assigns points to regions.
ORDERING_LANDMARKS = 6
# Convergence is measured by neighbour preservation, using this many neighbours and sampled points per region.
CHECKED_NEIGHBORS, CHECKED_POINTS = 15, 128
INITIAL_POSITIONS_SCHEMA = "id bigint, landmarks array<int>, distance double, xs array<double>, ys array<double>"
# Every sweep shuffles all edges. By default, Spark keeps the shuffle files until the driver's next garbage collection.
SWEEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_EDGE_DTYPE = np.dtype([("neighbor", np.int64), ("weight", np.float32)])


@dataclass(frozen=True)
class LayoutConfig:
    """Size limits and convergence settings for a layout.

    Attributes:
        landmarks: Maximum number of points in the landmark embedding that determines the global structure.
        iterations: Maximum number of gradient steps on the full dataset after the landmarks are embedded.
        tolerance: A layout has converged once a sweep improves neighbour preservation by less than this.
        region_points: Maximum number of points that one task optimizes.
    """

    landmarks: int = 768
    iterations: int = 800
    tolerance: float = 0.01
    region_points: int = 8192


def _build_schedule(
    n_steps: int, exaggeration: float = 1.0, cooling_from: float = 1.0
) -> np.ndarray:
    """Return the step size and exaggeration for each gradient step.

    Exaggeration decays to 1 by the halfway point. The step size decays after the fraction ``cooling_from`` of steps.
    """
    progress = np.arange(n_steps) / n_steps
    step_sizes = FULL_STEP + (LAST_STEP - FULL_STEP) * np.interp(
        progress, [cooling_from, 1], [0, 1]
    )
    return np.column_stack(
        [step_sizes, exaggeration ** np.interp(progress, [0.2, 0.5], [1, 0])]
    )


def _embed_landmarks(
    method: Method, metric: Metric, landmarks: np.ndarray, seed: int
) -> np.ndarray:
    """Embed the landmarks in 2D, initialized from their first two principal components."""
    method = method.coarse()
    rng = np.random.default_rng(abs(seed))
    distances = metric.between(landmarks, landmarks) + np.diag(
        np.full(len(landmarks), np.inf)
    )
    targets = distances.argsort(axis=1)[
        :, : min(method.n_neighbors, len(landmarks) - 1)
    ]
    weights = method.weights(
        metric.reported(np.take_along_axis(distances, targets, axis=1))
    )
    centred = landmarks - landmarks.mean(axis=0)
    initial = rng.normal(size=(len(landmarks), 2))
    for _ in range(10):
        initial = np.linalg.qr(centred @ (centred.T @ initial)).Q
    schedule = _build_schedule(
        LANDMARK_LAYOUT_STEPS, SKETCH_EXAGGERATION, cooling_from=0.5
    )
    return relax(
        method,
        initial * math.sqrt(len(initial)),
        targets,
        weights,
        NOBODY,
        schedule,
        rng,
    )


def _spanning_tree_order(positions: np.ndarray) -> np.ndarray:
    """Return the order in which Prim's algorithm visits the points, which keeps each cluster contiguous."""
    min_distances = np.full(len(positions), np.inf)
    order = [0]
    for _ in range(len(positions) - 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(positions - positions[order[-1]], axis=1)
        )
        min_distances[order[-1]] = np.nan
        order.append(int(np.nanargmin(min_distances)))
    return np.array(order)


def _initialize_positions(
    points: CachedBlocks,
    methods: Sequence[Method],
    metric: Metric,
    n_landmarks: int,
    n_regions: int,
    seed: int,
) -> DataFrame:
    """Assign each point a ``region`` and an initial position in every layout."""
    n = points.n_rows
    schema = arrow_schema(INITIAL_POSITIONS_SCHEMA)
    landmarks = metric.prepare(
        points.sample("vector", max(2, min(n_landmarks, n // 3)))
    )

    def embed(layout: int) -> np.ndarray:
        return _embed_landmarks(methods[layout], metric, landmarks, seed) * methods[
            layout
        ].growth(n / len(landmarks))

    embeddings = np.stack(
        points.spark.sparkContext.range(len(methods), numSlices=len(methods))
        .map(embed)
        .collect(),
        -1,
    )
    order = _spanning_tree_order(embeddings[..., 0])
    sorted_landmarks, embeddings = landmarks[order], embeddings[order]

    def initialize_block(block: Block) -> Iterator[pa.Table]:
        for rows in row_chunks(len(block["id"]), max(sorted_landmarks.shape)):
            distances = metric.between(
                metric.prepare(block["vector"][rows]), sorted_landmarks
            )
            nearest = distances.argsort(axis=1)[:, :ORDERING_LANDMARKS]
            jitter = np.column_stack(
                [
                    (block["draw"][rows] >> shift & 0xFFFF) / 0xFFFF - 0.5
                    for shift in (24, 40)
                ]
            )
            initial = embeddings[nearest[:, 0]] + 0.2 * jitter[..., None]
            yield to_table(
                schema,
                block["id"][rows],
                nearest,
                distances.min(axis=1),
                initial[:, 0],
                initial[:, 1],
            )

    # Sorting by the landmark array splits a hot landmark's points by their second nearest landmark, then third, etc.
    initial_positions = materialize(
        points.to_frame(initialize_block, INITIAL_POSITIONS_SCHEMA), "layout-start"
    )
    numbered = with_row_number(
        initial_positions, [], ["landmarks", "distance", "id"], "place"
    )
    return numbered.select(
        "id",
        ((col("place") - 0.5) / n * n_regions).cast("int").alias("region"),
        "xs",
        "ys",
    )


def _pack_edges(
    methods: Sequence[Method], neighbors: np.ndarray, distances: np.ndarray
) -> list[np.ndarray]:
    """Serialize each point's weighted edges into one binary value per layout."""
    packed = np.empty((len(neighbors), len(methods)), object)
    for layout, method in enumerate(methods):
        nearest = np.s_[:, : method.n_neighbors]
        edges = np.empty(neighbors[nearest].shape, _EDGE_DTYPE)
        edges["neighbor"], edges["weight"] = neighbors[nearest], method.weights(
            distances[nearest]
        )
        packed[:, layout] = [row.tobytes() for row in edges]
    return [packed]


def _build_initial_state(
    graph: DataFrame, initial_positions: DataFrame, methods: Sequence[Method]
) -> DataFrame:
    """Build the optimization state, with one row per layout and point.

    ``readers`` lists the regions that need a point's position: its own, and those of points with an edge to it.
    """
    readers = (
        graph.join(initial_positions, "id")
        .select("region", explode(array_append("neighbors", col("id"))).alias("id"))
        .distinct()
        .groupBy("id")
        .agg(collect_list("region").alias("readers"))
    )
    edges = map_blocks(
        graph,
        ["id"],
        ["neighbors", "distances"],
        partial(_pack_edges, methods),
        "all array<binary>",
    )
    nodes = (
        edges.join(initial_positions, "id")
        .join(readers, "id")
        .select("*", posexplode("all").alias("layout", "edges"))
    )
    position = get("xs", "layout").alias("x"), get("ys", "layout").alias("y")
    return nodes.select(
        "layout", "region", "id", "readers", "edges", *position, lit(0.0).alias("kept")
    )


class _LayoutSample(NamedTuple):
    """A random sample of one layout's points: regions, positions, squared spacing and mean total similarity."""

    regions: np.ndarray
    positions: np.ndarray
    spacing: np.ndarray
    similarity: float

    def outside(self, region: int, n_points: int) -> Crowd:
        """Return the sampled points outside ``region``, weighted to represent all ``n_points`` in other regions."""
        is_outside = self.regions != region
        weight = n_points / max(int(is_outside.sum()), 1)
        return Crowd(
            self.positions[is_outside],
            weight,
            self.spacing[is_outside],
            self.similarity,
        )


def _sample_layouts(
    state: DataFrame, methods: Sequence[Method], n: int, seed: int
) -> dict[int, _LayoutSample]:
    sampled = state.where(
        seeded_uniform(seed, "id") < min(REFERENCE_SAMPLE_SIZE / n, 0.5)
    ).select("layout", "region", "x", "y")
    layouts, regions, x, y = (
        column.to_numpy() for column in sampled.toArrow().sort_by("x").columns
    )

    def build_sample(layout: int) -> _LayoutSample:
        mask = layouts == layout
        positions = np.column_stack([x[mask], y[mask]])
        sq_dists = (
            np.sort(Metric().between(positions, positions)).astype(np.float32) ** 2
        )
        similarity = (
            n
            * float(methods[layout].repulsion(sq_dists[:, 1:])[1].sum())
            / max(sq_dists[:, 1:].size, 1)
        )
        return _LayoutSample(
            regions[mask],
            positions.astype(np.float32),
            sq_dists[:, :3].max(axis=1) / 2,
            similarity,
        )

    return {layout: build_sample(layout) for layout in np.unique(layouts).tolist()}


def _neighbor_preservation(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the fraction of each sampled point's nearest neighbours preserved in 2D, and NaN for unsampled points."""
    scores = np.full(len(targets), np.nan)
    sample_indices = np.arange(
        0, len(targets), math.ceil(len(targets) / CHECKED_POINTS)
    )
    for rows in (
        sample_indices[chunk]
        for chunk in row_chunks(len(sample_indices), len(positions))
    ):
        distances = Metric().between(positions[rows], positions)
        nearest = targets[rows, :CHECKED_NEIGHBORS]
        radius = smallest(distances, nearest.shape[1] + 1).max(axis=1, keepdims=True)
        scores[rows] = (np.take_along_axis(distances, nearest, axis=1) <= radius).mean(
            axis=1
        )
    return scores


@dataclass(frozen=True)
class _SweepContext:
    """Shared inputs that each task needs to optimize its region in one sweep."""

    methods: Sequence[Method]
    samples: Mapping[int, _LayoutSample]
    n: int
    schedule: np.ndarray
    seed: int

    def move(self, table: pa.Table) -> pa.Table:
        """Optimize one region of one layout and return its new state.

        Rows with null ``edges`` are read-only replicas of neighbours in other regions.
        """
        is_local = table["edges"].is_valid().to_numpy()
        order = np.lexsort((table["id"].to_numpy(), ~is_local))
        n_local = int(is_local.sum())
        ids, x, y = (table[name].to_numpy()[order] for name in ("id", "x", "y"))
        local = table.take(order[:n_local]).drop_columns(["x", "y", "kept"])
        layout = local["layout"][0].as_py()
        region = local["region"][0].as_py()
        edges = np.frombuffer(
            b"".join(local["edges"].to_pylist()), _EDGE_DTYPE
        ).reshape(n_local, -1)
        id_order = np.argsort(ids)
        targets = id_order[np.searchsorted(ids[id_order], edges["neighbor"])]

        remote_sample = (
            self.samples[layout].outside(region, self.n - n_local)
            if layout in self.samples
            else NOBODY
        )
        positions = np.column_stack([x, y])
        rng = np.random.default_rng([abs(self.seed), region])
        updated = relax(
            self.methods[layout],
            positions,
            targets,
            edges["weight"],
            remote_sample,
            self.schedule,
            rng,
        )
        scores = pa.array(
            _neighbor_preservation(np.vstack([updated, positions[n_local:]]), targets),
            from_pandas=True,
        )
        return (
            local.append_column("x", [updated[:, 0]])
            .append_column("y", [updated[:, 1]])
            .append_column("kept", scores)
        )


def _run_sweep(state: DataFrame, context: _SweepContext, n_regions: int) -> DataFrame:
    """Replicate each point to the regions in its ``readers``, then optimize every region."""
    is_local = col("reader") == col("region")
    local_only = {name: when(is_local, col(name)) for name in ("readers", "edges")}
    replicas = state.withColumn("reader", explode("readers")).withColumns(
        {"region": col("reader"), **local_only}
    )
    regions = (
        replicas.drop("reader")
        .repartitionById(n_regions, "region")
        .groupBy("region", "layout")
    )
    return regions.applyInArrow(lambda table: context.move(table), state.schema)


def compute_layouts(
    points: CachedBlocks,
    methods: Sequence[Method],
    metric: Metric = Metric(),
    seed: int = DEFAULT_SEED,
    config: LayoutConfig = LayoutConfig(),
) -> DataFrame:
    """Return ``(layout, id, x, y)`` for every point and method, where ``layout`` is the index into ``methods``.

    All layouts share one neighbour graph and run in the same sweeps. A converged layout is frozen until the others
    converge, and then all go through the cooling phase together.
    """
    n = points.n_rows
    k = max(method.n_neighbors for method in methods)
    if n < 2:
        layouts = explode(lit(list(range(len(methods))))).alias("layout")
        return nearest_neighbors(points, k).select(
            layouts, "id", lit(0.0).alias("x"), lit(0.0).alias("y")
        )
    n_regions = max(
        2,
        min(n // MIN_REGION_POINTS, SMALL_TABLE_TASKS),
        math.ceil(n / config.region_points),
    )
    graph, initial_positions = run_in_parallel(
        points.spark,
        partial(nearest_neighbors, points, k, metric, GRAPH_TARGET_RECALL),
        lambda: materialize(
            _initialize_positions(
                points, methods, metric, config.landmarks, n_regions, seed
            ),
            "regions",
        ),
    )
    seeds = itertools.count(seed)
    state_table = VersionedScratchTable("layout")

    def advance_state(
        state: DataFrame, schedule: np.ndarray, frozen_layouts: Sequence[int] = ()
    ) -> DataFrame:
        sweep_seed = next(seeds)
        is_frozen = col("layout").isin(list(frozen_layouts))
        context = _SweepContext(
            methods,
            _sample_layouts(state.where(~is_frozen), methods, n, sweep_seed),
            n,
            schedule,
            sweep_seed,
        )
        return state_table.materialize(
            _run_sweep(state.where(~is_frozen), context, n_regions).union(
                state.where(is_frozen)
            )
        )

    state_table.materialize(_build_initial_state(graph, initial_positions, methods))
    state, best = state_table.latest(
        clone_session(points.spark, SWEEP_SETTINGS)
    ), np.full(len(methods), -np.inf)
    cooling_steps = max(1, min(COOLING_SWEEPS * STEPS_PER_SWEEP, config.iterations))
    converged = []
    for sweep in range((config.iterations - cooling_steps) // STEPS_PER_SWEEP):
        state = advance_state(
            state,
            _build_schedule(STEPS_PER_SWEEP, 1.0 if sweep else EARLY_EXAGGERATION),
            converged,
        )
        scores = np.array(
            [
                score
                for _, score in sorted(state.groupBy("layout").avg("kept").collect())
            ]
        )
        converged = np.flatnonzero(scores < best + config.tolerance).tolist()
        best = np.maximum(best, scores)
        if len(converged) == len(methods):
            logger.info(
                "the layouts converged in %d steps", (sweep + 1) * STEPS_PER_SWEEP
            )
            break
    else:
        logger.warning(
            "the layouts were not seen to converge in %d steps", config.iterations
        )
    cooling_schedule = _build_schedule(cooling_steps, cooling_from=0.0)
    for schedule in np.array_split(
        cooling_schedule, math.ceil(cooling_steps / STEPS_PER_SWEEP)
    ):
        state = advance_state(state, schedule)
    return state_table.latest(points.spark).select("layout", "id", "x", "y")
