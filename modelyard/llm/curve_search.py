"""Approximate maximum inner product search along shifted Hilbert curves.

Spark range-partitions each curve by key and assigns each vector a position along it. A query's candidates are the
vectors within a window around its position on each curve; they are scored exactly, and the top results of all windows
are merged. The window size is calibrated to the target recall against brute force on a sample of the queries. Clustered
vectors need only narrow windows. Unstructured vectors need windows that cover much of the table, as with any index.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    hypot,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
)

from modelyard.functions.columns import DEFAULT_SEED, seeded_hash
from modelyard.llm.hilbert import Curves, project_to_sphere
from modelyard.llm.ragged import Ragged, sizes_to_offsets
from modelyard.llm.tasks import bounded_slices, sliced_udf
from modelyard.operators.ordering import with_running_totals
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import materialize

logger = logging.getLogger(__name__)

FIT_SAMPLE_ROWS = 2_048
CALIBRATION_QUERIES = 256
QUERIES_PER_BLOCK = 256
VALUES_PER_RANGE = 2**17
MAX_RANGE_ROWS = 4_096
SHORTLIST_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
NEIGHBOUR_SCHEMA = "query_id bigint, rank int, id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``window`` size used, and the ``recall`` measured on the sampled queries."""

    neighbours: DataFrame
    window: int
    recall: float


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return Ragged.of_arrow(vectors).padded(width, 0).astype(np.float64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct query ids and the indices of each one's top ``k`` distinct pairs, best first."""
    order = np.lexsort([ids, -scores, query_ids])
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    distinct_query_ids, sizes = np.unique(
        query_ids[order[is_first]], return_counts=True
    )
    ranked = Ragged(order[is_first], sizes_to_offsets(sizes))
    return distinct_query_ids, ranked.where(ranked.places < k)


def _build_shortlists(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    distinct_query_ids, top_k = _top_k_per_query(query_ids, ids, scores, k)
    ids, scores = (
        Ragged(column[top_k.values], top_k.offsets).to_lists()
        for column in (ids, scores)
    )
    return pa.record_batch(
        {"query_id": distinct_query_ids, "ids": ids, "scores": scores}
    )


def _rerank(
    queries: pa.Array, candidates: pa.Array, mask: np.ndarray | bool, width: int, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates allowed by ``mask``. Both are structs of ``id`` and ``vector``."""
    query_ids = queries.field("id").to_numpy()
    ids = candidates.field("id").to_numpy()
    left = _to_matrix(queries.field("vector"), width)
    right = _to_matrix(candidates.field("vector"), width)
    mask = mask & (query_ids[:, None] != ids)
    approx_scores = np.where(mask, left @ right.T, -np.inf)
    # Matrix multiplication may round the same pair differently depending on its position. Rescore everything within
    # that error of the top k pair by pair, so that equal vectors tie exactly.
    tolerance = (
        4
        * width
        * np.finfo(np.float64).eps
        * _norms(left)
        * np.abs(right).sum(axis=1).max()
    )
    kth = max(len(ids) - k, 0)
    rows, columns = np.nonzero(
        mask
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )
    chunks = bounded_slices(np.full(len(rows), width), VALUES_PER_RANGE)
    scores = np.concatenate(
        [(left[rows[chunk]] * right[columns[chunk]]).sum(axis=1) for chunk in chunks]
    )
    return _build_shortlists(query_ids[rows], ids[columns], scores, k)


def _explode_shortlists(shortlists: pa.RecordBatch) -> pa.RecordBatch:
    ids = Ragged.of_arrow(shortlists["ids"])
    columns = [
        shortlists["query_id"].take(ids.owners),
        ids.places.astype(np.int32) + 1,
        ids.values,
    ]
    return pa.record_batch(
        [*columns, shortlists["scores"].flatten()],
        names=["query_id", "rank", "id", "score"],
    )


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pairs = _explode_shortlists(pa.concat_batches([*pending, batch]))
        merged = _build_shortlists(
            *[pairs[name].to_numpy() for name in ("query_id", "id", "score")], k
        )
        yield _explode_shortlists(merged[:-1])
        pending = [merged[-1:]]
    yield from map(_explode_shortlists, pending)


def _merged(shortlists: DataFrame, k: int) -> DataFrame:
    sorted_df = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(partial(_merge_sorted, k=k), NEIGHBOUR_SCHEMA)


def _prepare_vectors(
    vectors: DataFrame, is_query: Column, id_col: str, vector_col: str
) -> DataFrame:
    vector = col("vector")
    rows = vectors.select(col(id_col).cast("bigint"), vector_col, is_query).toDF(
        "id", "vector", "is_query"
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    grouped = rows.where(isnotnull("id") & is_valid).groupBy("id")
    return grouped.agg(
        F.min(vector).alias("vector"), (count_if("is_query") > 0).alias("is_query")
    )


def _sample_rows(rows: DataFrame, count: int, seed: int) -> pa.Array:
    sample = (
        rows.select("id", "vector")
        .orderBy(seeded_hash(seed, "id"))
        .limit(count)
        .toArrow()
    )
    return sample.sort_by("id").to_struct_array().combine_chunks()


def _curve_positions(
    rows: DataFrame, curves: Curves, width: int, max_norm: float
) -> DataFrame:
    """Compute the position (``place``) of every candidate and query among the candidates on each ``curve``.

    Query entries are flagged with ``as_query``, and ``turn`` is the running count of queries along the curve.
    """

    def compute_keys(vectors: pa.Array, as_query: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, width)
        keys = curves.keys(
            project_to_sphere(
                matrix, np.where(as_query, _norms(matrix), max_norm)[:, None]
            )
        )
        return Ragged(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]).to_lists()

    exploded = rows.withColumn(
        "as_query", explode(array_distinct(array(lit(False), "is_query")))
    )
    keyed = exploded.select(
        "id",
        "as_query",
        sliced_udf(compute_keys, "array<bigint>")("vector", "as_query").alias("keys"),
    )
    entries = materialize(keyed, "curve-keys").select(
        "id", "as_query", posexplode("keys").alias("curve", "key")
    )
    increments = {
        "place": (~col("as_query")).cast("int"),
        "turn": col("as_query").cast("int"),
    }
    totals = with_running_totals(
        entries, ["curve"], ["key", "id", "as_query"], increments
    )
    positions = totals.select(
        "curve",
        "id",
        "as_query",
        *[col(f"{name}_so_far").alias(name) for name in increments],
    )
    return materialize(positions, "curve-places")


def _rows_per_range(width: int) -> int:
    return min(max(VALUES_PER_RANGE // width, 1), MAX_RANGE_ROWS)


def _min_window_sizes(
    rows: DataFrame, places: DataFrame, queries: pa.Array, width: int, k: int
) -> np.ndarray:
    """Return, for each true neighbour of ``queries``, the smallest window that contains it on at least one curve."""

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _rows_per_range(width)):
                yield _rerank(
                    queries,
                    batch.slice(start, _rows_per_range(width)).to_struct_array(),
                    True,
                    width,
                    k,
                )

    ground_truth = _merged(
        rows.select("id", "vector").mapInArrow(brute_force_top_k, SHORTLIST_SCHEMA), k
    ).select("query_id", "id")
    query_positions = (
        places.where("as_query")
        .select("id", "curve", "place")
        .toDF("query_id", "curve", "origin")
    )
    true_neighbours = query_positions.join(broadcast(ground_truth), "query_id")
    pairs = places.where("not as_query").join(
        broadcast(true_neighbours), ["id", "curve"]
    )
    gaps = pairs.groupBy("query_id", "id").agg(
        F.min(F.abs(col("place") - col("origin"))).alias("gap")
    )
    return gaps.toArrow()["gap"].to_numpy()


def _window_shortlists(
    entries: DataFrame, window: int, width: int, k: int
) -> DataFrame:
    """Group each curve into candidate ranges and query blocks, then score the pairs that fall within the window."""
    range_size = _rows_per_range(width)
    members = collect_list(struct("id", "place", "vector"))
    candidates = entries.where("not as_query").withColumn(
        "range", floor(col("place") / range_size)
    )
    ranges = (
        candidates.repartition("curve", "range")
        .groupBy("curve", "range")
        .agg(members.alias("candidates"))
    )
    lower = greatest(F.min("place") - window, lit(0))
    upper = F.max("place") + window
    blocks = entries.where("as_query").groupBy(
        "curve", floor(col("turn") / QUERIES_PER_BLOCK)
    )
    blocks = blocks.agg(
        members.alias("queries"),
        sequence(floor(lower / range_size), floor(upper / range_size)).alias("near"),
    )
    blocks_by_range = blocks.select("curve", explode("near").alias("range"), "queries")

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_range in zip(
                batch["queries"], batch["candidates"]
            ):
                query_positions = query_block.values.field("place").to_numpy()[:, None]
                positions = candidate_range.values.field("place").to_numpy()
                in_window = (positions >= query_positions - window) & (
                    positions <= query_positions + window
                )
                yield _rerank(
                    query_block.values, candidate_range.values, in_window, width, k
                )

    pairs = blocks_by_range.join(ranges.hint("merge"), ["curve", "range"])
    return pairs.select("queries", "candidates").mapInArrow(
        score_pairs, SHORTLIST_SCHEMA
    )


def search_inner_products(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_curves: int = 8,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Find the approximate top ``k`` other rows by inner product for each row where ``is_query`` is true.

    The neighbours have ``query_id``, ``rank`` (1-based, ties broken by smaller id), the id and the exact ``score``. If
    there are fewer than ``k`` other rows, all are returned. Every row is indexed. The curves are fitted on
    ``FIT_SAMPLE_ROWS`` sampled rows, and the window is sized to reach ``recall`` on ``CALIBRATION_QUERIES`` sampled
    queries.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite value. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Empty input yields no neighbours.
    """
    spark = vectors.sparkSession
    rows = materialize(
        _prepare_vectors(vectors, is_query, id_col, vector_col), "vectors"
    )
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    n_rows, n_queries, width, max_norm = rows.agg(
        F.count("*"), count_if("is_query"), F.max(size("vector")), F.max(norm)
    ).first()
    if n_rows < 2 or not n_queries:
        return SearchResult(
            create_local_dataframe(spark, [], NEIGHBOUR_SCHEMA).withColumnRenamed(
                "id", id_col
            ),
            0,
            1.0,
        )

    sample = _to_matrix(
        _sample_rows(rows, FIT_SAMPLE_ROWS, seed).field("vector"), width
    )
    positions = _curve_positions(
        rows,
        Curves.fit(project_to_sphere(sample, max_norm), n_curves, seed),
        width,
        max_norm,
    )
    min_windows = _min_window_sizes(
        rows,
        positions,
        _sample_rows(rows.where("is_query"), CALIBRATION_QUERIES, ~seed),
        width,
        k,
    )
    window = max(int(np.quantile(min_windows, recall, method="higher")), k + 1)
    measured_recall = float(np.mean(min_windows <= window))
    logger.info(
        "windows of %d rows on either side, of %d, reach a recall of %.3f",
        window,
        n_rows,
        measured_recall,
    )

    entries = positions.join(rows.select("id", "vector"), "id")
    neighbours = _merged(_window_shortlists(entries, window, width, k), k)
    return SearchResult(
        neighbours.withColumnRenamed("id", id_col), window, measured_recall
    )
