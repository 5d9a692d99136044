"""Test k-means with lower-bound pruning against a brute-force reference that uses Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from modelyard.llm import jobs
from modelyard.llm.clustering import (
    Rotation,
    cluster_vectors,
    lower_bounds,
    nearest_centroids,
)
from modelyard.operators.moments import Moments
from modelyard.plans import equivalent_sql
from tests.llm.corpus import collect_multiset
from tests.llm.vectors import (
    make_clustered_vectors,
    embeddings,
    write_embeddings,
    make_invalid_vectors,
)
from tests.support import (
    assert_same_rows,
    is_number,
    read_rows,
    collect_sorted_records,
    run_sql,
)

TIED_VECTORS = [[x / 64, y / 64, 0.0] for x in range(-3, 4) for y in range(-3, 4)]
CASES = {
    "ties on a grid, and a third of copies": list(
        enumerate(TIED_VECTORS + [TIED_VECTORS[5]] * 25)
    ),
    "odd rows": [
        *enumerate([*make_invalid_vectors(3), [1.0] * 4, *TIED_VECTORS[:3]]),
        (None, TIED_VECTORS[40]),
        (None, TIED_VECTORS[30]),
        (7, TIED_VECTORS[0]),
    ],
    "fewer vectors than clusters": [(1, [0.5, -0.001, 0.0]), (2, [0.5, -0.001, 0.0])],
    "distances beyond 64 bits": list(
        enumerate(
            TIED_VECTORS + [[2.0**100, 0.0, 1.0], [-(2.0**40), 1.0, 0.0], [2.0**25] * 3]
        )
    ),
    "nothing usable": list(enumerate(make_invalid_vectors(3))),
}


def reference_clusters(rows: list[tuple], k: int, dim: int) -> tuple[list, list[tuple]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] is not None and hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )

    valid_rows = [
        row for row in rows if len(row[1] or []) == dim and all(map(is_number, row[1]))
    ]
    quantized = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    centroids = [vector for _, vector in sorted(quantized, key=sampling_key)[:k]]
    for _ in range(3):
        clusters = [
            [vector for _, vector in quantized if find_nearest(vector)[1] == cluster]
            for cluster in range(len(centroids))
        ]
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in quantized
    ]


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_brute_force(spark, case):
    def as_bigint(value: int) -> int | None:
        return value if value < 2**63 else None

    centroids, assignments = reference_clusters(CASES[case], 6, 3)
    actual = cluster_vectors(embeddings(spark, CASES[case]), 6, 3, leading=1)
    assert actual.centroids == centroids
    assert collect_multiset(actual.assignments) == Counter(
        (vec_id, cluster, as_bigint(distance))
        for vec_id, cluster, distance in assignments
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster)
        for cluster in range(len(centroids))
    ]
    assert actual.inertias() == list(map(as_bigint, [*inertias, sum(inertias)]))


def test_lower_bounds_never_exceed_distances_and_prune_most_centroids():
    vectors = np.floor(64 * np.array(make_clustered_vectors(500, 64, 16, 0.3))).astype(
        int
    )
    rotation = Rotation.of(Moments.of(vectors), 16)
    centroids = vectors[:40]
    bounds = lower_bounds(rotation.sketch(vectors), rotation.sketch(centroids))
    exact_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    nearest, distances, n_verified = nearest_centroids(vectors, centroids, bounds)
    assert (bounds <= exact_distances).all() and n_verified < exact_distances.size / 8
    assert (nearest == exact_distances.argmin(axis=1)).all() and (
        distances == exact_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "n_stored", [0, None], ids=["no vectors", "the sample vectors"]
)
def test_job_matches_equivalent_sql(spark, small_tables, tmp_path, n_stored):
    sample_vectors = [row["embedding"] for row in read_rows(small_tables, "embeddings")]
    folder = write_embeddings(
        tmp_path,
        [
            *sample_vectors,
            *sample_vectors[:30],
            *make_invalid_vectors(64),
            [0.0] * 64,
            [0.5] * 65,
        ][:n_stored],
    )
    expected = run_sql(folder, equivalent_sql(jobs.embedding_clusters)).to_pylist()
    assert_same_rows(
        collect_sorted_records(jobs.embedding_clusters(spark, folder)), expected
    )
