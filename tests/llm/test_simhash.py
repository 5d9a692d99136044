"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from modelyard.llm import jobs
from modelyard.llm.bk_trees import Forest
from modelyard.llm.components import connected_components
from modelyard.llm.ragged import Ragged
from modelyard.llm.simhash import (
    drop_near_duplicates,
    hamming_edges,
    near_duplicate_groups,
    shard_masks,
    pair_trees_with_probes,
)
from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    indices = range(len(rows))
    components = find_connected_components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    component_ids = [
        min({rows[member][0] for member in components[index]} - {None}, default=None)
        for index in indices
    ]
    return [
        (rows[index][0], fingerprints[index], component_ids[index]) for index in indices
    ]


@pytest.fixture(scope="module")
def near_copies() -> list[tuple]:
    words = prose("original", 150).split()
    edited_texts = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 150, 2)
    ]
    texts = [
        *edited_texts,
        *[prose("copied", 30)] * 40,
        *[prose(seed, 50) for seed in range(20)],
    ]
    return [
        (index * 37 % 139, text, None) for index, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("radius", [1, 4, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    noise = np.bitwise_and.reduce(rng.integers(0, 2**64, (4, 300), np.uint64))
    fingerprints = np.unique(
        rng.choice(rng.integers(0, 2**64, 3, np.uint64), 300) ^ noise
    ).tolist()
    trees = [fingerprints[::2], fingerprints[:1], fingerprints[1::2]]
    probes = [fingerprints, fingerprints[:50], []]
    forest = Forest.grow(Ragged.of_lists(trees, np.uint64))
    actual = [
        pair
        for batch in forest.matches(Ragged.of_lists(probes, np.uint64), radius)
        for pair in zip(*batch)
    ]
    pairs = [
        (probe, node)
        for tree, tree_probes in zip(trees, probes)
        for probe in tree_probes
        for node in tree
    ]
    assert sorted(actual) == sorted(
        pair for pair in pairs if 0 < (pair[0] ^ pair[1]).bit_count() <= radius
    )


@pytest.mark.parametrize("n_fingerprints", [1, 10**7, 10**11])
def test_some_shard_mask_covers_at_most_one_of_any_four_bits(n_fingerprints):
    masks = shard_masks(4, n_fingerprints)
    rng = np.random.default_rng(0)
    assert n_fingerprints <= 1_024 * 2 ** min(
        (mask % 2**64).bit_count() for mask in masks
    )
    for bits in rng.choice(
        [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)], (2_000, 4)
    ).tolist():
        assert any(sum(mask >> bit & 1 for bit in set(bits)) <= 1 for mask in masks)


def test_large_trees_probe_neighbouring_shards_and_find_all_edges(spark):
    rng = np.random.default_rng(2)
    originals = rng.integers(-(2**63), 2**63, 6_000)
    # Worst case for the search: all four flipped bits are among those used as shard keys.
    near_duplicates = originals ^ (1 << rng.random((6_000, 14)).argsort()[:, :4]).sum(
        axis=1
    )
    fingerprints_df = create_local_dataframe(
        spark, zip([*originals, *near_duplicates]), "fingerprint bigint"
    )
    shard_pairs = (
        pair_trees_with_probes(fingerprints_df, 4)
        .selectExpr("size(nodes) AS size", "nodes != probes AS is_away")
        .collect()
    )
    assert (
        min(row.size for row in shard_pairs) > 500
        and sum(row.is_away for row in shard_pairs) == 2 * len(shard_pairs) / 3
    )
    assert set(collect_multiset(hamming_edges(fingerprints_df, 4))) == {
        (max(pair), min(pair)) for pair in zip(originals, near_duplicates)
    }


@pytest.mark.parametrize("max_task_links", [0, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, max_task_links):
    chain = np.random.default_rng(1).permutation(np.arange(-20, 20)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(300, 700, 3)],
        (90, 91),
        (91, 90),
        (95, 95),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), max_task_links
    )
    assert collect_multiset(result_df) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_simhash_groups_job_matches_reference(spark, corpus, corpus_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(corpus_rows)
    ]
    assert collect_multiset(jobs.simhash_groups(spark, corpus)) == Counter(expected)


def test_oversized_shards_do_not_drop_edges(spark, near_copies):
    expected = Counter(
        (doc_id, component_id)
        for doc_id, _, component_id in reference_duplicate_groups(near_copies)
    )
    assert (
        Counter(component_id for _, component_id in expected).most_common(1)[0][1] > 60
    )
    result_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, near_copies)), tree_size=2
    )
    assert collect_multiset(result_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_group(spark, near_copies):
    docs_df = with_conflicting_columns(documents(spark, near_copies))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(
            near_copies, reference_duplicate_groups(near_copies)
        )
        if doc_id == component_id
    }
    assert collect_multiset(
        deduped_df, "doc_id", "text", "source", "_key_0"
    ) == Counter((*row, "_key_0") for row in representatives)


def test_deduplication_is_independent_of_input_order(spark):
    tied_rows = [(1, prose("tied", 30), source) for source in "bca"]
    assert [
        collect_multiset(drop_near_duplicates(documents(spark, rows)))
        for rows in (tied_rows, tied_rows[::-1])
    ] == [{tied_rows[2]: 1}] * 2
