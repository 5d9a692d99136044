"""Score documents with a subword lattice model and a word-level unigram baseline.

Pieces never span words, so a document's lattice is a chain of word lattices and its marginal probability is the product
of theirs. Each distinct word in the corpus is therefore scored only once. The most frequent words, up to a fixed limit,
are broadcast. The remaining words are joined, and are too rare to cause join skew.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from modelyard.llm.columns import text_or_empty
from modelyard.llm.lattice import PieceTrie, read_pieces
from modelyard.llm.ragged import Ragged, to_list_array, to_struct_array
from modelyard.llm.tasks import WorkerSingleton, slice_batches, sliced_udf
from modelyard.llm.words import Words
from modelyard.sources.workspace import materialize

# Words never contain a newline, so it can serve as both the end-of-document token and its piece.
END = "\n"
SLICES_PER_SUBTOTAL = 16
MAX_BROADCAST_WORDS = 2**18
MAX_BROADCAST_WORD_BYTES = 64
# Weight of the vocabulary's prior, in observed pieces. Keeps the probability of unseen pieces above zero.
PRIOR_PSEUDOCOUNT = 1_000
TOKEN_COUNT_SCHEMA = "token string, in_training bigint, in_all bigint"
METRIC_TYPES = {"n_known": "bigint", "base_score": "double", "score": "double"}


def _tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct tokens (words with a leading space) and each text's token indices, terminated by ``END``."""
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.spelling.to_texts().dictionary_encode()
    indices = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    distinct_tokens = pa.concat_arrays([encoded.dictionary, pa.array([END])])
    return distinct_tokens, Ragged(indices, words.offsets + np.arange(len(texts) + 1))


def _count_batch_tokens(docs: pa.RecordBatch) -> pa.Table:
    distinct_tokens, token_ids = _tokens(docs["text"])
    train_counts = np.bincount(
        token_ids.values[np.repeat(docs["trains"], token_ids.sizes)],
        minlength=len(distinct_tokens),
    )
    return pa.table(
        {
            "token": distinct_tokens,
            "in_training": train_counts,
            "in_all": np.bincount(token_ids.values),
        }
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_counts = map(_count_batch_tokens, slice_batches(batches, "text"))
    while tables := list(islice(batch_counts, SLICES_PER_SUBTOTAL)):
        by_token = pa.concat_tables(tables).group_by("token", use_threads=False)
        totals = by_token.aggregate([("in_training", "sum"), ("in_all", "sum")])
        yield from totals.rename_columns(tables[0].column_names).to_batches()


def token_frequencies(
    docs: DataFrame, is_training: Column, text_col: str = "text"
) -> DataFrame:
    """Count each ``token`` in the training documents (``in_training``) and in all documents (``in_all``)."""
    input_df = docs.select(
        text_or_empty(text_col).alias("text"),
        coalesce(is_training, lit(False)).alias("trains"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("in_training", "in_all")]
    return (
        input_df.mapInArrow(_count_tokens, TOKEN_COUNT_SCHEMA)
        .groupBy("token")
        .agg(*sum_exprs)
    )


def _expected_piece_counts(
    counts_df: DataFrame, trie: WorkerSingleton[PieceTrie], log_probs: np.ndarray
) -> np.ndarray:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "token"):
            lattice = trie.get().lattice(Ragged.of_texts(batch["token"]))
            piece_counts += lattice.expected_uses(
                log_probs, batch["in_training"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    train_counts_df = counts_df.where("in_training > 0").select("token", "in_training")
    totals = (
        train_counts_df.mapInArrow(accumulate_counts, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_probs))


def _lattice_score(counts_df: DataFrame, vocabulary_path: str, em_steps: int) -> Column:
    """Fit the piece weights to the training counts with EM and return the log10 marginal probability of ``token``."""
    pieces, prior = read_pieces(vocabulary_path)
    trie, log_probs = WorkerSingleton(
        counts_df.sparkSession, PieceTrie, pieces
    ), np.log(prior)
    for _ in range(em_steps):
        smoothed_counts = (
            _expected_piece_counts(counts_df, trie, log_probs)
            + PRIOR_PSEUDOCOUNT * prior
        )
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())

    def score_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(
            trie.get().lattice(Ragged.of_texts(tokens)).log_likelihoods(log_probs)
            / math.log(10)
        )

    return sliced_udf(score_tokens, "double")("token")


def _summarize_token_counts(
    counts_df: DataFrame, max_frequent: int
) -> tuple[int, int, Column]:
    """Return the total and distinct training token counts, and a predicate for the most frequent tokens.

    The predicate matches at most ``max_frequent`` tokens.
    """
    frequency_bin = floor(log2("in_all") * 8)
    agg_exprs = [
        count("*").alias("size"),
        F.sum("in_training").alias("all"),
        count_if(col("in_training") > 0),
    ]
    histogram = sorted(
        counts_df.groupBy(frequency_bin.alias("band")).agg(*agg_exprs).collect(),
        reverse=True,
    )
    exceeds_limit = np.cumsum([row.size for row in histogram]) > max_frequent
    max_excluded_bin = (
        histogram[exceeds_limit.argmax()].band if exceeds_limit.any() else -1
    )
    return (
        sum(row.all for row in histogram),
        sum(row[-1] for row in histogram),
        frequency_bin > max_excluded_bin,
    )


def _index_lexicon(lexicon: pa.Table) -> tuple[pd.Index, dict[str, np.ndarray]]:
    """Return a token index and the metric arrays, each with a trailing 0 for missing tokens (index -1)."""
    return pd.Index(lexicon["token"].to_numpy()), {
        name: np.append(lexicon[name].to_numpy(), 0) for name in METRIC_TYPES
    }


def _sum_frequent_token_metrics(frequent_df: DataFrame, text_col: str) -> Column:
    """Return a struct of each text's ``n_tokens``, its metrics summed over frequent tokens, and its ``rare`` tokens."""
    lexicon = WorkerSingleton(
        frequent_df.sparkSession, _index_lexicon, frequent_df.toArrow()
    )

    def sum_metrics(texts: pa.Array) -> pa.Array:
        (index, metrics), (distinct_tokens, token_ids) = lexicon.get(), _tokens(texts)
        lexicon_idx = index.get_indexer(distinct_tokens.to_numpy(zero_copy_only=False))
        sums = {
            name: Ragged(
                values[lexicon_idx][token_ids.values], token_ids.offsets
            ).sums()
            for name, values in metrics.items()
        }
        rare_ids = token_ids.where((lexicon_idx < 0)[token_ids.values])
        return to_struct_array(
            n_tokens=token_ids.sizes,
            **sums,
            rare=to_list_array(distinct_tokens.take(rare_ids.values), rare_ids.offsets),
        )

    metric_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in METRIC_TYPES.items()
    )
    return sliced_udf(
        sum_metrics, f"struct<n_tokens: bigint, {metric_fields}, rare: array<string>>"
    )(text_or_empty(text_col))


def score_documents(
    docs: DataFrame,
    vocabulary_path: str,
    is_training: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    em_steps: int = 2,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and compute the log10 probability of every row.

    Each text is tokenised into words, with A-Z lowercased, followed by an end token. The result contains the id and:

    - ``score``: the marginal probability over all segmentations into the pieces of a SentencePiece vocabulary. The
      pieces are fixed. Their weights are initialised from the vocabulary's scores and updated with ``em_steps`` steps
      of expectation maximisation over all training words; with 0 steps the vocabulary's scores are used unchanged.
    - ``base_score``: the probability under a unigram model with add-one smoothing and one class for unseen tokens.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training set).

    Each input row produces one output row, even if its id is null or duplicated, and duplicate rows each count towards
    training. A null or empty text consists of the end token only. A null ``is_training`` is treated as false, and empty
    input gives empty output. Each text is loaded in full, using time and memory linear in its length.
    """
    counts_df = materialize(
        token_frequencies(docs, is_training, text_col), "token-counts"
    )
    train_tokens, train_vocab_size, is_common = _summarize_token_counts(
        counts_df, max_broadcast_words
    )
    should_broadcast = is_common & (octet_length("token") <= MAX_BROADCAST_WORD_BYTES)
    lexicon_columns = [
        "token",
        (col("in_training") > 0).cast("bigint").alias("n_known"),
        log10(
            (col("in_training") + 1) / float(train_tokens + train_vocab_size + 1)
        ).alias("base_score"),
        _lattice_score(counts_df, vocabulary_path, em_steps).alias("score"),
    ]

    frequent_sums = _sum_frequent_token_metrics(
        counts_df.where(should_broadcast).select(*lexicon_columns), text_col
    )
    indexed_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        frequent_sums.alias("sums"),
    )
    partial_scores_df = materialize(indexed_df, "partial-scores")
    rare_sums_df = (
        partial_scores_df.select("row", explode("sums.rare").alias("token"))
        .join(counts_df.where(~should_broadcast).select(*lexicon_columns), "token")
        .groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in METRIC_TYPES])
    )
    return partial_scores_df.join(rare_sums_df, "row", "left").select(
        col("id").alias(id_col),
        "sums.n_tokens",
        *[(col("sums")[name] + zeroifnull(name)).alias(name) for name in METRIC_TYPES],
        lit(train_tokens).cast("bigint").alias("train_tokens"),
    )
