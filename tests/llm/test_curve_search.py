"""Test the defining property of Hilbert keys and compare the nearest-neighbour search with brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.llm import curve_search, jobs
from modelyard.llm.curve_search import search_inner_products
from modelyard.llm.hilbert import hilbert_keys
from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(neighbours, vectors: np.ndarray, k: int = 20) -> float:
    """Check the scores and ordering of all returned neighbours, then return recall@k."""
    ids = np.arange(len(vectors))
    rows = sorted(neighbours.collect())
    assert [row[:2] for row in rows] == list(product(ids[::20], range(1, k + 1)))
    hits = 0
    for query_id, start in zip(ids[::20], range(0, len(rows), k)):
        scores, retrieved = (vectors.astype(float) * vectors[query_id]).sum(
            axis=1
        ), rows[start : start + k]
        exact_ranking = [
            vec_id for vec_id in np.lexsort([ids, -scores]) if vec_id != query_id
        ]
        retrieved_ids = [row.vec_id for row in retrieved]
        assert retrieved_ids == sorted(set(retrieved_ids), key=exact_ranking.index)
        assert [row.score for row in retrieved] == pytest.approx(
            scores[retrieved_ids], rel=1e-12
        )
        hits += len(set(retrieved_ids) & set(exact_ranking[:k]))
    return hits / len(rows)


def search(spark, vectors: np.ndarray):
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    ).repartition(4)
    return search_inner_products(df, col("vec_id") % 20 == 0)


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, medium_tables):
    rows = sorted(read_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            jobs.hilbert_neighbours(spark, medium_tables), vectors
        )
        >= 0.9
    )


def test_clustered_vectors_reach_recall_with_narrow_window_across_many_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(curve_search, "MAX_RANGE_ROWS", 100)
    monkeypatch.setattr(curve_search, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(curve_search, "CALIBRATION_QUERIES", 80)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    centres *= rng.uniform(0.8, 1, (60, 1)) / np.linalg.norm(
        centres, axis=1, keepdims=True
    )
    vectors = (
        centres[rng.integers(60, size=4_000)] + 0.01 * rng.normal(size=(4_000, 32))
    ).astype(np.float32)
    result = search(spark, vectors)
    assert result.window < 60 and result.recall >= 0.95
    assert validate_and_compute_recall(result.neighbours, vectors) >= 0.9


def test_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    assert (
        validate_and_compute_recall(search(spark, vectors).neighbours, vectors) >= 0.9
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_local_dataframe(
        spark,
        rows + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
        VECTOR_SCHEMA,
    )
    neighbours = search_inner_products(
        with_conflicting_columns(df), col("vec_id") % 20 == 0
    ).neighbours
    assert sorted(map(tuple, neighbours.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    neighbours = search_inner_products(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), col("vec_id") % 20 == 0
    ).neighbours
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours.isEmpty()
