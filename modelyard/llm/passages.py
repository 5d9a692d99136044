"""Remove repeated passages from a corpus using a sparse suffix array.

The first pass counts only anchor hashes. A suffix whose anchor occurs once cannot match anything, so only the other
suffixes are extracted, sorted by Spark, compared with their neighbours and extended. A hot anchor, such as one in a
notice that appears in a third of the corpus, would overload a single task. Its suffixes are expanded to full windows
first, which can then be compared in salted groups with the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    pmod,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.columns import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from modelyard.llm.ragged import Ragged, to_list_array, ranges, to_struct_array
from modelyard.llm.suffix_arrays import Anchors, find_repeat_extents
from modelyard.llm.tasks import slice_batches, sliced_udf
from modelyard.llm.words import Words
from modelyard.session import get_shuffle_partitions
from modelyard.sources.workspace import materialize

MAX_ANCHOR_USES = 1_000
SUFFIX_SCHEMA = f"anchor bigint, key {DOCUMENT_KEY_SCHEMA}, position bigint, before string, suffix string"
SPAN_SCHEMA = f"key {DOCUMENT_KEY_SCHEMA}, first bigint, end bigint"
WINDOW_SCHEMA = f"anchor bigint, digest bigint, {SPAN_SCHEMA}"
SPAN_REMOVAL_SCHEMA = "text string, removed_words bigint, removed_spans array<struct<first: bigint, end: bigint>>"


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted suffixes into bounded batches, keeping all rows of an anchor in the same batch."""
    pending = []
    for batch in slice_batches(batches, "suffix"):
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield rows[:last_anchor_start]
        pending = [rows[last_anchor_start:]]
    yield from pending


def _dense_ranks(keys: pa.Array, *tiebreakers: pa.Array) -> np.ndarray:
    """Return dense ranks ordered by document key, then by any tiebreaker columns."""
    sort_keys = np.stack(
        [field.cast(pa.int64()).to_numpy() for field in (*keys.flatten(), *tiebreakers)]
    )
    order = np.lexsort(sort_keys[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


@dataclass(frozen=True)
class _RepeatSearch:
    """Stages of the repeated-span search. Input documents have a ``key``, a ``text`` and candidate ``anchors``."""

    min_words: int
    anchor_words: int

    def anchor_hashes(self, texts: pa.Array) -> pa.Array:
        return Anchors.of(
            Words.of(texts), self.min_words, self.anchor_words
        ).hashes.to_lists()

    def _wanted(self, batch: pa.RecordBatch) -> tuple[Words, Anchors]:
        words = Words.of(batch["text"])
        return words, Anchors.of(words, self.min_words, self.anchor_words).among(
            batch["anchors"].flatten().to_numpy()
        )

    def _suffixes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, anchors = self._wanted(batch)
        columns = {
            "anchor": anchors.hashes.values,
            "key": batch["key"].take(anchors.hashes.owners),
            "position": anchors.position - words.offsets[anchors.hashes.owners],
            "before": words.phrases(anchors.first, anchors.position),
            "suffix": words.phrases(anchors.position, anchors.end),
        }
        return pa.record_batch(columns)

    def _compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        left_contexts = Words.of(batch["before"]).codes()
        suffixes = Words.of(batch["suffix"]).codes()
        left_extent, right_extent = find_repeat_extents(
            left_contexts,
            suffixes,
            _dense_ranks(batch["key"], batch["position"]),
            self.min_words,
        )
        position = batch["position"].to_numpy()
        spans = pa.record_batch(
            {
                "key": batch["key"],
                "first": position - left_extent,
                "end": position + right_extent,
            }
        )
        return spans.filter(right_extent > 0)

    def sorted_repeats(self, docs: DataFrame) -> DataFrame:
        """Find repeated spans by sorting suffixes and comparing neighbours."""
        suffixes_df = docs.mapInArrow(
            lambda batches: map(self._suffixes, slice_batches(batches, "text")),
            SUFFIX_SCHEMA,
        )
        sorted_df = suffixes_df.repartition("anchor").sortWithinPartitions(
            "anchor", "suffix"
        )
        return sorted_df.mapInArrow(
            lambda batches: map(self._compare, _rebatch_by_anchor(batches)), SPAN_SCHEMA
        )

    def _windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Hash the windows around each anchor.

        A run of consecutive windows already seen in this batch collapses into one row, keyed by its first window.
        """
        batch = batch.take(np.unique(_dense_ranks(batch["key"]), return_index=True)[1])
        words, anchors = self._wanted(batch)
        window_counts = anchors.end - anchors.first - self.min_words + 1
        starts = ranges(anchors.first, window_counts)
        window_anchors = np.repeat(anchors.hashes.values, window_counts)
        doc_idx = np.repeat(anchors.hashes.owners, window_counts)
        digests = words.hashes(starts, starts + self.min_words).view(np.int64)
        is_duplicate = pd.Index(digests).duplicated()
        run_starts = np.flatnonzero(
            ~(
                is_duplicate
                & np.roll(is_duplicate, 1)
                & (np.diff(starts, prepend=-2) == 1)
            )
        )
        first = starts[run_starts] - words.offsets[doc_idx[run_starts]]
        extra_words = np.diff(run_starts, append=len(starts)) - 1
        span_columns = {
            "key": batch["key"].take(doc_idx[run_starts]),
            "first": first,
            "end": first + extra_words + self.min_words,
        }
        return pa.record_batch(
            {
                "anchor": window_anchors[run_starts],
                "digest": digests[run_starts],
                **span_columns,
            }
        )

    def crowded_repeats(self, docs: DataFrame) -> DataFrame:
        """Find repeated spans for hot anchors by comparing full-window hashes in salted groups."""
        windows_df = docs.mapInArrow(
            lambda batches: map(self._windows, slice_batches(batches, "text")),
            WINDOW_SCHEMA,
        )
        # Rank in two stages to avoid skew: the earliest rows of each salted group get a null salt and are ranked again
        # together. The other rows are known duplicates and keep their salt, so they stay spread across partitions.
        is_later_occurrence = (
            rank().over(
                Window.partitionBy("anchor", "digest", "salt").orderBy("key", "first")
            )
            > 1
        )
        return (
            windows_df.withColumn(
                "salt",
                pmod(
                    xxhash64("key", "first"), get_shuffle_partitions(docs.sparkSession)
                ),
            )
            .withColumn("salt", when(is_later_occurrence, col("salt")))
            .withColumn("repeats", is_later_occurrence | isnotnull("salt"))
            .where("repeats")
            .select("key", "first", "end")
        )


def _find_repeated_anchors(hashes_df: DataFrame, max_occurrences: int) -> DataFrame:
    """Collect the repeated ``anchors`` of each document ``key``, with hot (``crowded``) anchors in a separate row."""
    occurrences_df = materialize(hashes_df, "anchors").select(
        "key", explode("anchors").alias("anchor")
    )
    counts_df = occurrences_df.groupBy("anchor").count().where("count > 1")
    repeated_df = materialize(
        counts_df.select("anchor", (col("count") > max_occurrences).alias("crowded")),
        "shared-anchors",
    )
    by_document = occurrences_df.join(
        repeated_df.hint("shuffle_hash"), "anchor"
    ).groupBy("key", "crowded")
    return materialize(
        by_document.agg(collect_set("anchor").alias("anchors")), "anchors-by-document"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted word spans and remove them along with their trailing whitespace."""
    words = Words.of(texts)
    text_bytes = Ragged.of_texts(texts)
    doc_idx = spans.value_parent_indices().to_numpy()
    # Leave a gap between texts so that spans from different texts never merge.
    first, end = (
        field.to_numpy() + words.offsets[doc_idx] + doc_idx
        for field in spans.flatten().flatten()
    )
    end = np.maximum.accumulate(end)
    run_starts = np.flatnonzero(first > np.concatenate([[-1], end[:-1]]))
    run_ends, doc_idx = np.roll(run_starts, -1) - 1, doc_idx[run_starts]
    first = first[run_starts] - doc_idx
    end = end[run_ends] - doc_idx

    word_starts = np.append(
        words.origins.values + np.repeat(text_bytes.offsets[:-1], words.counts),
        len(text_bytes.values),
    )
    byte_bounds = np.column_stack(
        [
            word_starts[first],
            np.minimum(word_starts[end], text_bytes.offsets[doc_idx + 1]),
        ]
    ).ravel()
    segment_sizes = np.diff(byte_bounds, prepend=0, append=len(text_bytes.values))
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    return to_struct_array(
        text=text_bytes.where(
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ).to_texts(),
        removed_words=Ragged(end - first, offsets).sums(),
        removed_spans=to_list_array(
            to_struct_array(
                first=first - words.offsets[doc_idx], end=end - words.offsets[doc_idx]
            ),
            offsets,
        ),
    )


def _apply_span_removal(docs: DataFrame, text_col: str, spans: Column) -> DataFrame:
    result_col = unique_column_name(docs, "shortened")
    affected_text = text_or_empty(when(spans.isNotNull(), col(text_col)))
    result_df = docs.withColumn(
        result_col, sliced_udf(_remove_spans, SPAN_REMOVAL_SCHEMA)(affected_text, spans)
    )
    result = col(result_col)
    text = when(spans.isNull(), col(text_col)).otherwise(result["text"])
    return with_struct_fields(
        result_df.withColumn(text_col, text), result.dropFields("text")
    ).drop(result_col)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    anchor_words: int = 12,
    max_anchor_uses: int = MAX_ANCHOR_USES,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by integer document id (nulls last), then by position, and the first one is kept. Words
    must match exactly, but the whitespace between them may differ. Every row is returned with its original columns,
    the deduplicated text, ``removed_words`` and ``removed_spans``. Spans are zero-based word ranges from ``first``
    (inclusive) to ``end`` (exclusive). A fully duplicated text becomes blank.

    Null and short texts are unchanged. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by ``xxhash64``. Added columns overwrite existing columns of the same
    name, and empty input gives empty output. Each text is loaded in full and needs about 15 times its size in memory.
    ``anchor_words`` and ``max_anchor_uses`` trade off shuffle size against task size and never affect the result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    search = _RepeatSearch(min_words, anchor_words)
    text = text_or_empty(text_col)
    key_col = unique_column_name(docs, "key")
    matches_col = unique_column_name(docs, "found")
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    hashes_df = keyed_df.select(
        col(key_col).alias("key"),
        sliced_udf(search.anchor_hashes, "array<bigint>")(text),
    )
    repeated_anchors_df = _find_repeated_anchors(
        hashes_df.toDF("key", "anchors"), max_anchor_uses
    )

    def join_documents(anchors_df: DataFrame) -> DataFrame:
        joined_df = keyed_df.join(
            anchors_df.select("key", "anchors")
            .toDF(key_col, matches_col)
            .hint("shuffle_hash"),
            key_col,
        )
        # Select the full row so that every join here needs the same document shuffle, which Spark then reuses.
        return joined_df.select(key_col, text, matches_col, struct("*")).toDF(
            "key", "text", "anchors", "row"
        )

    spans = search.sorted_repeats(
        join_documents(repeated_anchors_df.where("not crowded"))
    )
    if not repeated_anchors_df.where("crowded").isEmpty():
        spans = spans.union(
            search.crowded_repeats(join_documents(repeated_anchors_df.where("crowded")))
        )
    doc_spans_df = (
        spans.groupBy("key")
        .agg(sort_array(collect_set(struct("first", "end"))))
        .toDF(key_col, matches_col)
    )
    joined_df = keyed_df.join(doc_spans_df.hint("shuffle_hash"), key_col, "left")
    return _apply_span_removal(joined_df, text_col, col(matches_col)).drop(
        key_col, matches_col
    )
