"""Test tiled near-duplicate search against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from modelyard.llm import jobs
from modelyard.llm.components import contract_edges
from modelyard.llm.cosine_tiles import (
    PrincipalAxesRotation,
    dense_cluster_mask,
    iter_matching_blocks,
    spanning_edges,
    prune_block,
    normalize_vectors,
)
from modelyard.llm.embedding_dedup import near_duplicate_vectors, plan_tiles
from modelyard.plans import equivalent_sql
from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import collect_multiset
from tests.llm.test_simhash import find_connected_components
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


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    valid_vectors = {
        i: np.array(vector)
        for i, (_, vector) in enumerate(rows)
        if vector and all(map(is_number, vector)) and any(vector)
    }
    unit_vectors = {
        i: vector / np.linalg.norm(vector) for i, vector in valid_vectors.items()
    }
    pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= 0.95]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(rows)), edges)
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for _, component in sorted(components.items())
    ]
    return Counter(
        (vec_id, degrees[i], min_ids[i], vec_id == min_ids[i])
        for i, (vec_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("width", [2, 17, 70])
def test_matching_blocks_contain_exactly_the_pairs_meeting_threshold(width):
    vectors = np.array(make_clustered_vectors(1_300, width, 40, 0.22))
    rotation = PrincipalAxesRotation(
        np.linalg.svd(normalize_vectors(vectors)[:, :40])[2]
    )
    left = rotation.tile(vectors[:700])
    right = rotation.tile(vectors[700:])
    for other, pair_mask in (
        (left, np.triu(np.ones((700, 700), bool), 1)),
        (right, True),
    ):
        actual = np.zeros((700, len(other.units)), int)
        for rows, columns, matches in iter_matching_blocks(left, other, 0.95):
            actual[np.ix_(rows, columns)] += matches
        assert (
            actual.any()
            and (actual == pair_mask & (left.units @ other.units.T >= 0.95)).all()
        )


def test_dissimilar_vectors_are_pruned_before_last_dimensions():
    left, right = map(
        PrincipalAxesRotation(np.eye(64)).tile,
        np.random.default_rng(0).normal(size=(2, 300, 64)),
    )
    left.steps[2:] = None, None
    assert [
        len(indices)
        for indices in prune_block(left, right, np.arange(300), np.arange(300), 0.95)
    ] == [0, 0]


@pytest.mark.parametrize(("width", "noise"), [(2, 0.2), (64, 0.15)])
def test_dense_cluster_pairs_all_match_and_skip_comparison(width, noise):
    vectors = np.random.default_rng(1).normal(size=(1_500, width))
    vectors[:700] = 1 + noise * vectors[:700]
    in_cluster = dense_cluster_mask(normalize_vectors(vectors), 0.95)
    tile = PrincipalAxesRotation(np.eye(width)).tile(vectors[np.argsort(~in_cluster)])
    cluster_size = in_cluster.sum()
    expected = tile.units @ tile.units.T >= 0.95
    actual = np.zeros((1_500, 1_500), int)
    assert (
        cluster_size > 350
        and expected[:cluster_size, :cluster_size].all()
        and not dense_cluster_mask(tile.units, 1.0).any()
    )
    for rows, columns, matches in iter_matching_blocks(
        tile, tile, 0.95, (cluster_size, cluster_size)
    ):
        actual[np.ix_(rows, columns)] += matches
    expected[:cluster_size, :cluster_size] = False
    assert (actual == np.triu(expected, 1)).all()


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 0.2, 0.9, 1])
def test_spanning_edges_preserve_connected_components(density):
    for adjacency in np.random.default_rng(2).random((20, 60, 45)) < density:
        edges = spanning_edges(adjacency)
        contracted = [
            contract_edges([(rows, columns + 60)])
            for rows, columns in (edges, adjacency.nonzero())
        ]
        assert adjacency[edges].all() and contracted[0] == contracted[1]
        assert density < 1 or len(edges[0]) == 60 + 45 - 1


@pytest.mark.parametrize("tile_rows", [None, 70])
def test_groups_dense_cluster_with_outliers_and_exact_duplicates(spark, tile_rows):
    noise = np.linspace(0.01, 0.35, 200)[:, None] * np.random.default_rng(3).normal(
        size=(200, 40)
    )
    dense_cluster = np.float32(1 + noise).tolist()
    rows = list(
        enumerate(
            [
                *make_clustered_vectors(150, 40, 12, 0.22),
                *dense_cluster,
                *dense_cluster[::9] * 2,
            ]
        )
    )
    assert collect_multiset(
        near_duplicate_vectors(embeddings(spark, rows), tile_rows=tile_rows)
    ) == reference_duplicate_groups(rows)


def test_plan_tiles_pairs_only_tiles_with_nearby_cells(spark):
    positions = [(0, 0.0), (0, 0.1), (0, 0.2), (1, 0.5), (3, 0.9)]
    rows = [
        (cell, [coordinate, 0.0], node, 1, [1.0])
        for node, (cell, coordinate) in enumerate(positions)
    ]
    schema = "cell bigint, leading array<double>, node bigint, copies bigint, vector array<float>"
    _, tile_pairs, n_tiles = plan_tiles(
        create_local_dataframe(spark, rows, schema), 2, 0.95
    )
    assert n_tiles == 4 and collect_multiset(tile_pairs) == Counter(
        [(0, 0), (0, 1), (1, 1), (0, 2), (1, 2), (2, 2), (3, 3)]
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"tile_rows": 12, "max_task_links": 100}],
    ids=["few tiles", "waves of tiles"],
)
def test_groups_duplicates_transitive_chain_and_edge_cases(spark, limits):
    clustered = make_clustered_vectors(200, 40, 12, 0.22)
    chain = np.float32(
        [[np.cos(step / 4), np.sin(step / 4), *[0] * 38] for step in range(20)]
    ).tolist()
    scaled = [
        [value * factor for value in clustered[1]]
        for factor in (2.0**100, 2.0**-100, -1.0)
    ]
    other_lengths = [
        clustered[2][:39],
        clustered[2] + [0.0],
        [1.0],
        [2.0],
        [1.0] * 50_000,
        [1.0] * 49_999 + [0.0],
    ]
    zeros = [[0.0] * 40, [-0.0] * 40, [0.0, 1.0], [-0.0, 1.0]]
    vectors = [
        *clustered,
        *[clustered[0]] * 110,
        *chain,
        *scaled,
        *other_lengths,
        *zeros,
        *make_invalid_vectors(40) * 2,
    ]
    rows = [(i * 37 % 401, vector) for i, vector in enumerate(vectors)]
    rows += [
        rows[3],
        (None, clustered[4]),
        (None, None),
        (None, [5.0, 1.0, 1.0]),
        (rows[5][0], clustered[6]),
    ]
    assert collect_multiset(
        near_duplicate_vectors(embeddings(spark, rows), **limits)
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize(
    "n_stored", [0, 7, None], ids=["no rows", "one usable vector", "the sample vectors"]
)
def test_job_matches_equivalent_sql(spark, small_tables, tmp_path, n_stored):
    sample_vectors = [row["embedding"] for row in read_rows(small_tables, "embeddings")]
    folder = write_embeddings(
        tmp_path,
        [
            *make_invalid_vectors(64),
            *sample_vectors,
            *sample_vectors[:9],
            *make_clustered_vectors(60, 64, 5, 0.22),
        ][:n_stored],
    )
    expected = run_sql(folder, equivalent_sql(jobs.embedding_groups)).to_pylist()
    assert_same_rows(
        collect_sorted_records(jobs.embedding_groups(spark, folder)), expected
    )
