"""Byte-level BPE token counting, vectorized over thousands of pre-tokens at a time using ragged arrays."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from modelyard.functions.columns import ColumnLike
from modelyard.llm.columns import text_or_empty
from modelyard.llm.pretokens import Chunker, tokenizers_pattern
from modelyard.llm.ragged import Ragged, sizes_to_offsets
from modelyard.llm.tasks import StringCache, WorkerSingleton, sliced_udf

NO_MERGE = np.iinfo(np.uint32).max
# Bytes that map to themselves in a byte-level vocabulary; the rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _byte_characters() -> list[str]:
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only a plain byte-level BPE tokenizer can be counted by array merging"
        )


def read_merges(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Load the BPE merge rules from a ``tokenizers`` file.

    Returns the token id of each byte, the (left, right, merged) ids in rank order, a boolean lookup table of the byte
    pairs that no merge joins, and the added tokens.
    """
    config = json.loads(Path(path).read_bytes())
    _check_supported(config)
    vocab = config["model"]["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    ).reshape(-1, 3)
    char_to_byte = {
        character: byte for byte, character in enumerate(_byte_characters())
    }
    is_boundary = np.ones((256, 256), bool)
    is_boundary[
        [char_to_byte[left[-1]] for left, _ in pairs],
        [char_to_byte[right[0]] for _, right in pairs],
    ] = False
    byte_ids = np.array([vocab[character] for character in char_to_byte])
    return (
        byte_ids,
        merges,
        is_boundary,
        [token["content"] for token in config["added_tokens"]],
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position, starting with the first, in each run of overlapping merges such as ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class MergeCounter:
    """Counts BPE tokens using the vocabulary returned by ``read_merges``."""

    def __init__(
        self,
        pattern: re.Pattern,
        byte_ids: np.ndarray,
        merges: np.ndarray,
        is_boundary: np.ndarray,
        added_tokens: list[str],
    ):
        self._pattern = pattern
        self._byte_ids = byte_ids
        self._merged = merges[:, 2]
        self._is_seam = is_boundary
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._chunker, self._memo = Chunker(added_tokens), StringCache(
            self._count_chunks
        )

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # A missing pair gives -1, which wraps to ``NO_MERGE`` when cast to uint32.
        return self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        ).astype(np.uint32)

    def surviving_symbols(self, pieces: Ragged) -> np.ndarray:
        """Return the number of symbols left in each non-empty row of bytes after applying all BPE merges.

        Each iteration merges all occurrences of each row's lowest-ranked pair and drops finished rows from the arrays.
        """
        counts = pieces.sizes
        active_rows = np.arange(len(pieces))
        symbols = self._byte_ids[pieces.values]
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        while len(active_rows):
            sizes = counts[active_rows]
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            keep = target_ranks != NO_MERGE
            positions = _drop_overlaps(np.flatnonzero(keep & (ranks == target_ranks)))

            symbols[positions] = self._merged[ranks[positions]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions], keep[positions + 1] = True, False
            counts[active_rows] -= np.add.reduceat(
                is_merged, offsets[:-1], dtype=np.int64
            )
            symbols = symbols[keep]
            ranks = ranks[keep]
            active_rows = active_rows[min_ranks != NO_MERGE]

            merged_positions = np.flatnonzero(is_merged[keep])
            stale_positions = np.concatenate([merged_positions - 1, merged_positions])
            ranks[stale_positions] = self._ranks_at(symbols, stale_positions)
        return counts

    def _count_chunks(self, chunks: list[str]) -> Ragged:
        segments_by_chunk = list(map(self._added.split, chunks))
        pretokens = [
            [pretoken for text in segments for pretoken in self._pattern.findall(text)]
            for segments in segments_by_chunk
        ]
        pretokens = pa.array(pretokens, pa.list_(pa.string()))
        raw_bytes = Ragged.of_texts(pretokens.values)
        # A row needs one iteration per distinct merge, so split at unmergeable byte pairs to keep long words cheap.
        pieces, offsets = raw_bytes.parted(
            self._is_seam[raw_bytes.values[:-1], raw_bytes.values[1:]]
        )
        counts = Ragged(
            self.surviving_symbols(pieces), offsets[pretokens.offsets.to_numpy()]
        ).sums()
        n_added_tokens = np.array([len(segments) - 1 for segments in segments_by_chunk])
        return Ragged(
            (counts + n_added_tokens).astype(np.int32), np.arange(len(chunks) + 1)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = self._chunker(texts)
        return self._memo(chunks).joined(offsets).sums()


def token_count(spark: SparkSession, text: ColumnLike, tokenizer_path: str) -> Column:
    """Count the tokens in each text using the byte-level BPE tokenizer in a ``tokenizers`` file.

    No special tokens are added, and there is no truncation or padding. A special token in the text counts as one token,
    and null counts as 0. Rows are independent, so there is no shuffle and empty input gives an empty result. Each text
    is processed whole, in time and memory linear in its length. Raises ``ValueError`` for other tokenizer types.
    """
    counter = WorkerSingleton(
        spark, MergeCounter, tokenizers_pattern(), *read_merges(tokenizer_path)
    )
    return sliced_udf(lambda texts: pa.array(counter.get().count(texts)), "bigint")(
        text_or_empty(text)
    )
