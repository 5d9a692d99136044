"""Sample documents that resemble a target set using importance resampling on hashed n-grams (Xie et al., 2023).

Corpora contain many duplicate lines, so texts are split into lines and each distinct line is featurised only once. Its
n-gram counts are multiplied by its occurrence count, and the few n-grams that span a line break are added per document.
Likewise, a line's log ratios are summed once and joined to every document that contains it. Line text is shuffled once,
after map-side deduplication; later shuffles identify lines by digest only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sha2,
    substring,
    when,
)
from xxhash import xxh3_128_digest

from modelyard.llm.columns import text_or_empty
from modelyard.llm.ngrams import Lines, NgramHasher
from modelyard.llm.ragged import Ragged, to_list_array, to_struct_array
from modelyard.llm.tasks import slice_batches, sliced_udf
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.ordering import with_running_totals
from modelyard.session import run_in_parallel
from modelyard.sources.workspace import materialize

# Scale factor for storing natural logarithms as fixed-point integers.
UNITS_PER_NAT = 1_000


def _pack_buckets(buckets: Ragged) -> pa.Array:
    return Ragged(
        buckets.values.view(np.uint8), buckets.offsets * buckets.values.itemsize
    ).to_texts(pa.binary())


def _unpack_buckets(hasher: NgramHasher, features: pa.Array) -> Ragged:
    packed = Ragged.of_texts(features)
    return Ragged(
        packed.values.view(hasher.dtype), packed.offsets // hasher.dtype.itemsize
    )


def _hash_lines(spellings: pa.Array) -> pa.Array:
    return pa.array(
        map(
            xxh3_128_digest, spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ),
        pa.binary(),
    )


def _explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"line": Lines.of(batch["text"]).spellings()[0]})
        for batch in slice_batches(batches, "text")
    )


def _line_features(hasher: NgramHasher, spellings: pa.Array) -> pa.Array:
    return to_struct_array(
        digest=_hash_lines(spellings),
        features=_pack_buckets(hasher.within_lines(spellings)),
    )


def _summarize_documents(hasher: NgramHasher, texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    line_texts, offsets = lines.spellings()
    digests = to_list_array(_hash_lines(line_texts), offsets)
    cross_line_features = _pack_buckets(hasher.across_lines(lines))
    return to_struct_array(
        n_words=np.diff(lines.word_offsets),
        digests=digests,
        features=cross_line_features,
    )


def _count_buckets(
    hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(hasher.n_buckets, np.int64)
    for batch in slice_batches(batches, "features"):
        buckets = _unpack_buckets(hasher, batch["features"])
        np.add.at(
            counts,
            buckets.values,
            np.repeat(batch["occurrences"].to_numpy(), buckets.sizes),
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


@dataclass(frozen=True)
class Segments:
    """A corpus stored as two materialised tables.

    Attributes:
        lines: One row per distinct line, with its ``digest``, ``occurrences`` and packed ``features``.
        texts: One row per input row, with its ``id``, a unique ``row`` id, ``n_words``, its line ``digests`` and the
            ``features`` that span line breaks.
    """

    hasher: NgramHasher
    lines: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, doc_id: Column, text_col: str, hasher: NgramHasher
    ) -> "Segments":
        """Split all texts into lines and compute the features of each distinct line once."""
        input_df = docs.select(
            doc_id.alias("id"), text_or_empty(text_col).alias("text")
        )
        all_lines_df = input_df.select("text").mapInArrow(_explode_lines, "line string")
        line_features = sliced_udf(
            partial(_line_features, hasher), "digest binary, features binary"
        )("line").alias("own")
        lines_df = (
            all_lines_df.groupBy("line")
            .agg(count("*").alias("occurrences"))
            .select("occurrences", line_features)
        )
        summarize_udf = sliced_udf(
            partial(_summarize_documents, hasher),
            "n_words bigint, digests array<binary>, features binary",
        )
        texts_df = input_df.select(
            "id",
            monotonically_increasing_id().alias("row"),
            summarize_udf("text").alias("own"),
        )
        materialized_dfs = run_in_parallel(
            docs.sparkSession,
            partial(
                materialize, lines_df.select("occurrences", "own.*"), "distinct-lines"
            ),
            partial(materialize, texts_df.select("id", "row", "own.*"), "outlines"),
        )
        return cls(hasher, *materialized_dfs)

    def bucket_counts(self) -> np.ndarray:
        """Count the corpus n-grams in each hash bucket."""
        cross_line_df = self.texts.select(
            "features", lit(1).cast("bigint").alias("occurrences")
        )
        features_df = cross_line_df.unionByName(self.lines.drop("digest"))
        partial_counts_df = features_df.mapInArrow(
            partial(_count_buckets, self.hasher), "bucket bigint, count bigint"
        )
        buckets, totals = (
            column.to_numpy()
            for column in partial_counts_df.groupBy("bucket")
            .sum("count")
            .toArrow()
            .columns
        )
        counts = np.zeros(self.hasher.n_buckets, np.int64)
        counts[buckets] = totals
        return counts

    def sums(self, bucket_values: np.ndarray) -> DataFrame:
        """Sum ``bucket_values`` over each text's features.

        The result has the columns ``row``, ``id``, ``n_words``, ``n_features`` and ``total``.
        """
        hasher = self.hasher
        broadcast_values = self.texts.sparkSession.sparkContext.broadcast(bucket_values)

        def sum_bucket_values(features: pa.Array) -> pa.Array:
            buckets = _unpack_buckets(hasher, features)
            totals = Ragged(
                broadcast_values.value.take(buckets.values), buckets.offsets
            ).sums()
            return to_struct_array(n_features=buckets.sizes, total=totals)

        feature_sums = sliced_udf(sum_bucket_values, "n_features bigint, total bigint")(
            "features"
        ).alias("own")
        doc_lines_df = self.texts.select("row", explode("digests").alias("digest"))
        line_counts_df = self.lines.select("digest", "occurrences")
        line_sums_df = salted_lookup_join(
            doc_lines_df,
            self.lines.select("digest", feature_sums),
            "digest",
            ["row"],
            line_counts_df,
        ).drop("digest")
        partial_sums_df = self.texts.select(
            "row", "id", "n_words", feature_sums
        ).unionByName(line_sums_df, allowMissingColumns=True)
        sum_exprs = [
            F.sum(f"own.{name}").alias(name) for name in ("n_features", "total")
        ]
        return partial_sums_df.groupBy("row").agg(
            F.max("id").alias("id"), F.max("n_words").alias("n_words"), *sum_exprs
        )


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_size, target_size = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1.0) * corpus_size / ((corpus_counts + 1.0) * target_size)
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Return deterministic Gumbel noise derived from the SHA-256 of ``<seed>:<id>``.

    Adding it to log weights and taking the top k gives a weighted sample without replacement.
    """
    hex_prefix = substring(
        sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8
    )
    uniform = (conv(hex_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int,
    min_words: int = 0,
    hasher: NgramHasher = NgramHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, favouring those similar to ``target``.

    Every row is returned with its id, ``n_features``, ``weight`` (the floored mean of its n-gram log ratios),
    ``score`` (weight plus Gumbel noise), ``rank`` (one-based, or null if not sampled) and ``n_words``. The sample size
    is rounded down, and ties are broken by ascending id, nulls last.

    A null or empty text has no features and a weight of 0. Duplicate rows are each counted and ranked; rows with the
    same id, including null, get the same noise. Other columns are ignored. An empty corpus gives an empty result, and
    an empty target favours the rarest n-grams. Each text is loaded in full and needs about 20 times its size in memory.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"the share to draw must be from 0 to 100 percent, not {percent}"
        )

    def segment_and_count(
        texts: DataFrame, doc_id: Column
    ) -> tuple[Segments, np.ndarray]:
        segments = Segments.of(texts, doc_id, text_col, hasher)
        return segments, segments.bucket_counts()

    (corpus, corpus_counts), (_, target_counts) = run_in_parallel(
        docs.sparkSession,
        partial(segment_and_count, docs, col(id_col)),
        partial(segment_and_count, target, lit(0)),
    )
    divisor = greatest("n_features", lit(1))
    weight = call_function("div", col("total") - pmod("total", divisor), divisor)
    score_columns = {"weight": weight, "score": weight + gumbel_noise(seed, col("id"))}
    scored_df = materialize(
        corpus.sums(bucket_log_ratios(corpus_counts, target_counts)).withColumns(
            score_columns
        ),
        "scores",
    )

    is_eligible = col("n_words") >= min_words
    sort_keys = [-col("score"), isnull("id"), "id", "n_words", "row"]
    ranked_df = with_running_totals(
        scored_df, [], sort_keys, {"place": is_eligible.cast("bigint")}
    )
    is_sampled = is_eligible & (
        100 * col("place_so_far") <= percent * col("place_total")
    )
    rank = when(is_sampled, col("place_so_far")).alias("rank")
    return ranked_df.select(
        col("id").alias(id_col), "n_features", "weight", "score", rank, "n_words"
    )
