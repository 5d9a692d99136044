"""Quality rules: remove boilerplate lines shared by many documents on a host, and flag low-quality documents."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count_distinct,
    explode,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from modelyard.functions.columns import ColumnLike
from modelyard.llm.columns import (
    document_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from modelyard.llm.ragged import Ragged, to_list_array, to_struct_array
from modelyard.llm.tasks import sliced_udf
from modelyard.llm.words import Words
from modelyard.sources.workspace import materialize

# Characters typical of markup and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
BLANK_LINE_HASH = 0
MAX_BROADCAST_LINES = 2**22
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
SIGNALS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
CLEANED_TEXT_SCHEMA = (
    "clean_text string, n_removed_lines bigint, n_removed_words bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count, measured before boilerplate removal.
        max_repeat_percent: Maximum percentage of a document's words that may be in repeated trigrams.
        max_line_documents: A line found in more than this many documents on a host is removed from all of them.
        min_percent_left: A document is flagged as ``depleted`` if a smaller percentage of its words remains after
            boilerplate removal.
        copies_count_once: Count documents with identical lines once. Enable this if deduplication runs downstream;
            otherwise every line of a heavily duplicated document is treated as boilerplate and removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    min_percent_left: int = 30
    copies_count_once: bool = False


def _count_repeated_words(words: Words) -> np.ndarray:
    codes = words.codes().values
    windows = words.windows(REPEAT_WINDOW)
    ngram_ids = windows.owners
    for offset in range(REPEAT_WINDOW):
        ngram_ids = pd.factorize(
            ngram_ids * len(codes) + codes[windows.values + offset]
        )[0]
    repeat_starts = windows.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return Ragged(is_repeated, words.offsets).sums()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    chars_with_spaces = pc.utf8_length(
        words.spelling.joined(words.offsets).to_texts()
    ).to_numpy()
    return to_struct_array(
        n_words=words.counts,
        word_chars=chars_with_spaces - words.counts,
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in raw_texts], np.int64
        ),
        n_repeat_words=_count_repeated_words(words),
    )


def text_signals(text: ColumnLike) -> Column:
    """Return a struct of quality signals for each text. All counts are 0 for a null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    """
    return sliced_udf(_compute_signals, SIGNALS_SCHEMA)(text_or_empty(text))


def _hash_line(line: str, host: int) -> int:
    normalised = b" ".join(line.lower().encode().translate(DIGITS_AS_ZERO).split())
    return xxh3_64_intdigest(normalised, host) if normalised else BLANK_LINE_HASH


def _split_and_hash_lines(
    texts: pa.Array, host_hashes: pa.Array
) -> tuple[pa.Array, Ragged]:
    """Return a flat array of all lines and each text's line hashes, seeded with its host hash."""
    lines = pc.split_pattern(texts, "\n")
    seeds = np.repeat(host_hashes.to_numpy().view(np.uint64), lines.value_lengths())
    line_hashes = np.fromiter(
        map(_hash_line, lines.values.to_numpy(zero_copy_only=False), seeds.tolist()),
        np.uint64,
    )
    return lines.values, Ragged(line_hashes.view(np.int64), lines.offsets.to_numpy())


def _remove_frequent_lines(
    texts: pa.Array, host_hashes: pa.Array, frequent_hashes: np.ndarray
) -> pa.Array:
    """Remove lines whose hash is in ``frequent_hashes``, which must be sorted."""
    lines, line_hashes = _split_and_hash_lines(texts, host_hashes)
    is_frequent = np.searchsorted(
        frequent_hashes, line_hashes.values, "right"
    ) > np.searchsorted(frequent_hashes, line_hashes.values)
    removed = line_hashes.where(is_frequent)
    return to_struct_array(
        clean_text=pc.binary_join(
            to_list_array(
                lines.filter(~is_frequent), line_hashes.offsets - removed.offsets
            ),
            "\n",
        ),
        n_removed_lines=removed.sizes,
        n_removed_words=Ragged(
            Words.of(lines.filter(is_frequent)).counts, removed.offsets
        ).sums(),
    )


def _with_signals_and_clean_text(
    docs: DataFrame,
    key: Column,
    text: Column,
    host: Column,
    rules: QualityRules,
    max_broadcast_lines: int,
) -> DataFrame:
    """Add the ``SIGNALS_SCHEMA`` and ``CLEANED_TEXT_SCHEMA`` fields, computed in a single round trip to Python."""
    hash_lines_udf = sliced_udf(
        lambda texts, hosts: _split_and_hash_lines(texts, hosts)[1].to_lists(),
        "array<bigint>",
    )
    keyed_df = docs.select(
        key.alias("document"), hash_lines_udf(text, host).alias("lines")
    )
    dedup_key = xxhash64("lines" if rules.copies_count_once else "document")
    occurrences_df = keyed_df.withColumn("counted_as", dedup_key).withColumn(
        "line", explode(array_remove("lines", BLANK_LINE_HASH))
    )
    doc_counts_df = occurrences_df.groupBy("line").agg(
        count_distinct("counted_as").alias("documents")
    )
    frequent_df = materialize(
        doc_counts_df.where(col("documents") > rules.max_line_documents).select("line"),
        "lines",
    )

    if frequent_df.count() <= max_broadcast_lines:
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
            np.sort(frequent_df.toArrow()["line"].to_numpy())
        )
        clean_udf = sliced_udf(
            lambda texts, hosts: _remove_frequent_lines(
                texts, hosts, broadcast_hashes.value
            ),
            CLEANED_TEXT_SCHEMA,
        )
        return with_struct_fields(docs, text_signals(text), clean_udf(text, host))

    key_col = unique_column_name(docs, "document")
    hashes_col = unique_column_name(docs, "lines")
    by_document = occurrences_df.join(frequent_df, "line").groupBy(
        col("document").alias(key_col)
    )
    joined_df = docs.join(
        by_document.agg(collect_set("line").alias(hashes_col)),
        key == col(key_col),
        "left",
    )
    clean_udf = sliced_udf(
        lambda texts, hosts, hashes: _remove_frequent_lines(
            texts, hosts, np.sort(hashes.flatten())
        ),
        CLEANED_TEXT_SCHEMA,
    )
    return with_struct_fields(
        joined_df, text_signals(text), clean_udf(text, host, hashes_col)
    ).drop(key_col, hashes_col)


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host: ColumnLike = "source",
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Evaluate the quality rules for every row and add its text with per-host boilerplate lines removed.

    Lines are compared by 64-bit hash after lowercasing, replacing digits with 0 and normalising whitespace. Adds the
    ``text_signals`` fields, ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and three flags: ``base_failed``
    (too short or repetitive), ``depleted`` (mostly boilerplate) and ``kept`` (neither).

    Counting shuffles only hashes, partitioned by line rather than by host. Up to ``max_broadcast_lines`` frequent
    lines are broadcast, which avoids shuffling the texts; larger sets fall back to a join with the same result.

    Blank lines are never removed. A null host is treated as a regular host. Rows with the same id and text count as
    one document and get the same result; null ids are allowed. A null text is treated as empty, so it fails the
    minimum word count. Added columns overwrite existing columns of the same name, and empty input gives empty output.
    Each text is loaded in full and needs about 15 times its size in memory.
    """
    key = document_key(id_col, text_col)
    text = text_or_empty(text_col)
    signals_df = _with_signals_and_clean_text(
        docs, key, text, xxhash64(host), rules, max_broadcast_lines
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    mostly_boilerplate = (
        100 * (n_words - col("n_removed_words")) < rules.min_percent_left * n_words
    )
    return signals_df.withColumns(
        {
            "base_failed": base_failed,
            "depleted": mostly_boilerplate,
            "kept": ~base_failed & ~mostly_boilerplate,
        }
    )
