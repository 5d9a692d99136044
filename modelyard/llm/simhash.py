"""Near-duplicate detection with SimHash (Charikar, 2002), using sharded BK-trees for exact Hamming radius search.

Fingerprints within the radius differ by at most one bit in at least one bit block (Norouzi, Punjani and Fleet, 2012).
For each block, fingerprints are sharded on just enough bits to give trees of about a thousand nodes. Each tree is then
replicated, directly between executors, to the shards whose key is equal to its own or differs by one bit, and is probed
with their fingerprints. Skewed shards are split into several trees of bounded size.
Tasks emit only the edges needed to preserve connectivity, rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from modelyard.functions.columns import ColumnLike, constant
from modelyard.llm.bk_trees import Forest
from modelyard.llm.columns import document_key, text_or_empty, unique_column_name
from modelyard.llm.components import (
    EDGE_SCHEMA,
    MAX_EDGES_PER_TASK,
    connected_components,
    contract_edges,
)
from modelyard.llm.ragged import Ragged, sizes_to_offsets, ranges, to_struct_array
from modelyard.llm.tasks import slice_batches, sliced_udf
from modelyard.llm.words import Words
from modelyard.session import get_shuffle_partitions
from modelyard.sources.small import broadcast_if_small
from modelyard.sources.workspace import materialize

FINGERPRINT_BITS = 64
TARGET_SHARD_SIZE = 1_024
MIN_SHARD_BITS = 2
MAX_SHARDINGS = 256
TREE_SIZE = 2_048
TREE_KEY_COLUMNS = ("mask", "shard", "number")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    starts = ranges(words.offsets[:-1], shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    hashes = words.hashes(starts, starts + np.repeat(shingle_lengths, shingle_counts))

    # Count set bits one byte at a time: multiply each text's histogram of byte values by a byte-to-bits lookup table.
    bin_offsets = Ragged(hashes, offsets).owners * 256
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1) * 1.0
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def fingerprint(text: ColumnLike, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a bigint, setting each bit that is set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle; one with no words gives 0.
    """
    return sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text_or_empty(text))


def shard_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within the radius differ by at most one bit under some mask.

    Each mask gains a bit when the fingerprint count doubles, which keeps the typical shard size stable. It takes
    billions of fingerprints to exhaust a block's bits; more masks are then used, each combining several smaller blocks.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits")
    n_bits = max(
        MIN_SHARD_BITS, (math.ceil(n_fingerprints / TARGET_SHARD_SIZE) - 1).bit_length()
    )
    n_blocks, blocks_per_mask = radius // 2 + 1, 1
    for candidate in range(radius + 1, FINGERPRINT_BITS + 1):
        if (
            FINGERPRINT_BITS // n_blocks * blocks_per_mask >= n_bits
            or math.comb(candidate, candidate - radius + 1) > MAX_SHARDINGS
        ):
            break
        n_blocks, blocks_per_mask = candidate, candidate - radius + 1
    mask_bits = (
        [bit for bit in range(FINGERPRINT_BITS) if bit % n_blocks in blocks]
        for blocks in combinations(range(n_blocks), blocks_per_mask)
    )
    return (
        np.array(
            [sum(1 << bit for bit in bits[:n_bits]) for bits in mask_bits], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _to_unsigned(list_array: pa.Array) -> Ragged:
    rows = Ragged.of_arrow(list_array)
    return Ragged(rows.values.view(np.uint64), rows.offsets)


def _build_trees(members: pa.Array) -> pa.Array:
    forest = Forest.grow(_to_unsigned(members))
    nodes = forest.nodes.values.view(np.int64)
    edges = forest.edges.astype(np.int32)
    offsets = forest.nodes.offsets
    return to_struct_array(
        nodes=Ragged(nodes, offsets).to_lists(), edges=Ragged(edges, offsets).to_lists()
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "nodes"):
        forest = Forest(
            _to_unsigned(batch["nodes"]), batch["edges"].flatten().to_numpy()
        )
        yield contract_edges(forest.matches(_to_unsigned(batch["probes"]), radius))


def _with_tree_counts(df: DataFrame, skewed_shards: DataFrame) -> DataFrame:
    return df.join(skewed_shards, ["mask", "shard"], "left").fillna({"n_trees": 1})


def pair_trees_with_probes(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return one row per pair of trees to compare: the ``nodes`` and ``edges`` of one and the other's ``probes``."""
    masks = explode(
        constant(shard_masks(radius, distinct_fingerprints.count()), "array<bigint>")
    ).alias("mask")
    members = distinct_fingerprints.select("fingerprint", masks).withColumn(
        "shard", col("fingerprint").bitwiseAND(col("mask"))
    )
    tree_counts = members.groupBy("mask", "shard").agg(
        ceil(count("*") / tree_size).alias("n_trees")
    )
    skewed_shards = broadcast_if_small(tree_counts.where("n_trees > 1"))
    n_partitions = get_shuffle_partitions(distinct_fingerprints.sparkSession)
    built_trees = (
        _with_tree_counts(members, skewed_shards)
        .withColumn("number", pmod(xxhash64("fingerprint"), col("n_trees")))
        .repartition(n_partitions, *TREE_KEY_COLUMNS)
        .groupBy(*TREE_KEY_COLUMNS)
        .agg(collect_list("fingerprint").alias("members"))
        .withColumn(
            "tree",
            sliced_udf(_build_trees, "nodes array<bigint>, edges array<int>")(
                "members"
            ),
        )
    )
    trees = materialize(built_trees.select(*TREE_KEY_COLUMNS, "tree.*"), "shard-trees")

    # Only clear bits, never set them, so that each pair of neighbouring shards is compared once.
    target_shards_sql = f"array_distinct(transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shard & ~shiftleft(1L, bit)))"
    routed_trees = trees.withColumn("home", col("shard")).withColumn(
        "shard", explode(expr(target_shards_sql))
    )
    first_tree = when(col("shard") == col("home"), col("number")).otherwise(0)
    replicated_trees = _with_tree_counts(routed_trees, skewed_shards).withColumn(
        "number", explode(sequence(first_tree, col("n_trees") - 1))
    )
    probes = (
        trees.select(*TREE_KEY_COLUMNS, col("nodes").alias("probes"))
        .repartition(n_partitions, *TREE_KEY_COLUMNS)
        .hint("shuffle_hash")
    )
    return (
        replicated_trees.repartition(n_partitions, *TREE_KEY_COLUMNS)
        .join(probes, list(TREE_KEY_COLUMNS))
        .select("nodes", "edges", "probes")
    )


def hamming_edges(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connectivity as all pairs within the radius."""
    return pair_trees_with_probes(distinct_fingerprints, radius, tree_size).mapInArrow(
        partial(_search_trees, radius=radius), EDGE_SCHEMA
    )


def _with_group_min_key(
    docs: DataFrame,
    key: Column,
    simhash: Column,
    radius: int,
    tree_size: int,
    max_task_links: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the minimum key of its group as ``first``."""
    fingerprints = materialize(
        docs.select(key.alias("key"), simhash.alias("fingerprint")), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    components = connected_components(
        hamming_edges(distinct_fingerprints, radius, tree_size), max_task_links
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined = df.join(
            components.toDF("fingerprint", "root").hint("shuffle_hash"),
            "fingerprint",
            "left",
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    # Join against materialized tables so that AQE can split partitions skewed by a large group of duplicates.
    min_keys = materialize(
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("key").alias("first")),
        "group-firsts",
    )
    return (
        with_root(fingerprints)
        .join(min_keys.hint("shuffle_hash"), "root")
        .select("key", "fingerprint", "first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    tree_size: int = TREE_SIZE,
    max_task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``; the search is exact. Null, empty and
    blank texts have fingerprint 0 and so form one group. Duplicate rows are preserved. A row with a null id still
    connects other rows; ``component_id`` is null only if every id in the group is null. ``tree_size`` and
    ``max_task_links`` bound task memory and do not affect the result. Empty input gives an empty result. Each text is
    processed whole and needs about 15 times its size in memory.
    """
    key = document_key(id_col, text_col)
    simhash = fingerprint(text_col, shingle_words)
    groups = _with_group_min_key(docs, key, simhash, radius, tree_size, max_task_links)
    doc_id, component_id = (
        when(~col(name)["no_id"], col(name)["id"]) for name in ("key", "first")
    )
    return groups.select(
        doc_id.alias(id_col), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, from each of the ``near_duplicate_groups``.

    All columns are preserved. Ties on id are broken by the text hash and then by the other columns' values, so the
    result does not depend on input order. Empty input gives an empty result.
    """
    key = document_key(id_col, text_col)
    simhash = fingerprint(text_col, shingle_words)
    groups = _with_group_min_key(
        docs, key, simhash, radius, TREE_SIZE, MAX_EDGES_PER_TASK
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "repeat")
    min_keys = groups.where("key = first").select(col("key").alias(key_col)).distinct()
    tie_breaker = to_json(struct("*").dropFields(f"`{text_col}`"))
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    ranked = docs.withColumns({key_col: key, rank_col: tie_breaker}).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return (
        ranked.where(col(rank_col) == 1)
        .join(min_keys.hint("shuffle_hash"), key_col, "left_semi")
        .drop(key_col, rank_col)
    )
