"""Corpus processing jobs. Each job takes ``(spark, data_dir)`` and applies one operator to an entire stored table.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``), ``pages`` (``page_id``, ``url``, ``html``),
``embeddings`` (``vec_id``, ``embedding``) and ``benchmark`` (``text``). A ``vocabulary`` argument is either a path or
the name of a file in the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from modelyard.functions.columns import constant
from modelyard.llm.byte_pairs import BytePairCodec
from modelyard.llm.clustering import cluster_vectors
from modelyard.llm.columns import with_struct_fields, word_count
from modelyard.llm.curve_search import search_inner_products
from modelyard.llm.embedding_dedup import near_duplicate_vectors
from modelyard.llm.main_text import main_text
from modelyard.llm.mixing import (
    repeat_rows,
    source_rates,
    round_robin_weights,
    with_copy_counts,
)
from modelyard.llm.ngrams import NgramHasher
from modelyard.llm.passages import remove_repeated_passages
from modelyard.llm.quality import QualityRules, apply_quality_rules
from modelyard.llm.resampling import importance_resample
from modelyard.llm.scoring import score_documents
from modelyard.llm.simhash import near_duplicate_groups
from modelyard.llm.tasks import get_text_session
from modelyard.llm.token_counts import token_count
from modelyard.llm.token_files import read_token_files, write_token_files
from modelyard.llm.token_ids import token_ids
from modelyard.sources.catalog import repartition_if_needed
from modelyard.sources.workspace import JobOutput, materialize

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def resolve_vocabulary_path(vocabulary: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        vocabulary
        if os.path.dirname(vocabulary)
        else os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str, key: str, *columns: str
) -> DataFrame:
    return repartition_if_needed(
        get_text_session(spark)
        .read.parquet(f"{data_dir}/{table}.parquet")
        .select(key, *columns),
        key,
    )


def lattice_scores(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "piece_bpe_32k.model",
    em_steps: int = 2,
) -> DataFrame:
    """Score each document with a subword language model so that low-probability text can be filtered out.

    One seventh of the documents, selected by a checksum of the ID, is ``held_out`` from training. ``score`` is the
    log10 probability summed over all segmentations, and ``base_score`` is the baseline from plain word counts.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(False))
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    scores = score_documents(
        docs, resolve_vocabulary_path(vocabulary), ~is_held_out, em_steps=em_steps
    )
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_cols)


def encode_and_decode(docs: DataFrame, vocabulary: str = BPE_RANKS_FILE) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, token ``ids``, and digests of the IDs and the decoded text."""
    codec = BytePairCodec(docs.sparkSession, resolve_vocabulary_path(vocabulary))
    return with_struct_fields(
        docs.select("doc_id", "text"), codec.round_trip("text")
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = BPE_RANKS_FILE
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests to verify both steps."""
    return encode_and_decode(
        _read_table(spark, data_dir, "documents", "doc_id", "text"), vocabulary
    ).drop("ids")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Resample sources to target weights and report the number of words sampled from each document as ``taken``.

    ``weights`` are assigned round-robin to the sorted sources. The total budget is ``budget_share`` times the corpus
    word count, and no source is repeated more than ``max_repeats`` times.
    """
    docs = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    indexed_docs = docs.withColumns(
        {"row": monotonically_increasing_id(), "size": word_count("text")}
    )
    doc_sizes = materialize(indexed_docs.drop("text"), "document-sizes")
    rates = source_rates(
        doc_sizes,
        "size",
        round_robin_weights(weights),
        budget_share=budget_share,
        max_repeats=max_repeats,
    )
    copy_counts = with_copy_counts(doc_sizes, rates)
    sampled_sizes = (
        repeat_rows(copy_counts).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    return copy_counts.join(sampled_sizes, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        "copies",
    )


def line_frequency_quality(
    spark: SparkSession, data_dir: str, max_line_documents: int = 10
) -> DataFrame:
    """Evaluate each document against quality rules for length, repetition and per-source boilerplate."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    results = apply_quality_rules(
        docs, QualityRules(max_line_documents=max_line_documents)
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )


def hilbert_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose ID is divisible by ``query_step``."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return search_inner_products(
        vectors, col("vec_id") % query_step == 0, k=k, recall=recall
    ).neighbours


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that duplicate earlier text in the corpus."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeated_passages(docs, min_words=min_words)


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group near-duplicate documents, transitively linking SimHash fingerprints within Hamming distance ``radius``."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, radius=radius)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "byte_bpe_50k.json",
    context_limit: int = 1_024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the model's context window."""
    counts = _read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        token_count(spark, "text", resolve_vocabulary_path(vocabulary)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > context_limit)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = _read_table(spark, data_dir, "pages", "page_id", "url", "html")
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Tokenise all documents into Simple-8b shards under ``tokens``, then read them back and checksum each document."""
    path = JobOutput.create(spark, "token_shards", output_dir).path("tokens")
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    ids = token_ids(
        spark, "text", resolve_vocabulary_path(vocabulary), end_id=end_id, by_words=True
    )
    write_token_files(docs, ids, path, tie_breaker="text")
    stored_tokens = read_token_files(docs.sparkSession, path, packed_as="<u4")
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    width: int = 64,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster embeddings with exact integer k-means so that a corpus can be balanced or pruned by topic.

    Returns each vector's ``cluster`` and squared ``distance``, the per-cluster and total inertia (sums of squared
    distances, null on 64-bit overflow), and a digest of its centroid.
    """
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    clustering = cluster_vectors(vectors, k, width, rounds=rounds, seed=seed)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    *cluster_inertias, total_inertia = clustering.inertias()
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(
                constant(cluster_inertias, "array<bigint>"), "cluster"
            ),
            "inertia": lit(total_inertia).cast("bigint"),
            "centroid_sha256": get(constant(digests, "array<string>"), "cluster"),
        }
    )


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = 25,
    min_words: int = 20,
    ngram_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Sample a percentage of the documents to approximate the word n-gram distribution of the ``benchmark`` texts.

    Each document gets a log importance ``weight`` and a noisy ``score``, both in thousandths. Sampled documents also
    get a ``rank``.
    """
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    hasher = NgramHasher(ngram_words, buckets)
    target_docs = _read_table(docs.sparkSession, data_dir, "benchmark", "text")
    return importance_resample(
        docs,
        target_docs,
        percent=percent,
        min_words=min_words,
        hasher=hasher,
        seed=seed,
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings transitively by cosine similarity >= ``threshold``, and mark one per group as ``kept``."""
    return near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding"),
        threshold=threshold,
    )
