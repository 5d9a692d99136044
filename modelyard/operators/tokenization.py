"""Tokenize text into fixed-length token ids with an attention mask."""

import os
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from modelyard.operators.blocks import map_blocks_with_setup
from modelyard.sources.filesystem import broadcast_file

TOKEN_SCHEMA = "n_tokens int, input_ids array<int>, attention_mask array<int>"
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
TEXTS_PER_CALL = 1024

EncodeFn = Callable[[Sequence[str | None]], list[list[int]]]


def load_encoder(vocabulary: bytes) -> EncodeFn:
    """Build a function mapping texts to untruncated token ids from ``tokenizers`` JSON bytes. Runs on executors.

    Text is encoded as is, with null treated as empty. Special tokens are not added, and any in the input are plain text.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True

    def encode(texts: Sequence[str | None]) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = [text or "" for text in texts[start : start + TEXTS_PER_CALL]]
            ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return ids

    return encode


def padded(
    sequences: Sequence[list[int]], length: int, pad_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate or right-pad sequences to ``length``, returning the token ids and their 0/1 attention mask."""
    mask = (
        np.arange(length) < np.array([len(sequence) for sequence in sequences])[:, None]
    )
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask] = [token for sequence in sequences for token in sequence[:length]]
    return ids, mask.astype(np.int64)


def tokenize(
    df: DataFrame, text_col: str, vocabulary_file: str, max_length: int, pad_id: int
) -> DataFrame:
    """Replace ``text_col`` with ``n_tokens`` (before truncation), ``input_ids`` and ``attention_mask``."""
    if max_length < 1:
        raise ValueError(f"max_length must be positive, not {max_length}")
    vocabulary = broadcast_file(df.sparkSession, vocabulary_file, MAX_VOCABULARY_BYTES)

    def setup() -> Callable[[np.ndarray], Sequence[np.ndarray]]:
        encode = load_encoder(vocabulary.value)

        def tokenize_block(texts: np.ndarray) -> Sequence[np.ndarray]:
            sequences = encode(texts)
            return np.array([len(sequence) for sequence in sequences]), *padded(
                sequences, max_length, pad_id
            )

        return tokenize_block

    return map_blocks_with_setup(
        df,
        [name for name in df.columns if name != text_col],
        [text_col],
        setup,
        TOKEN_SCHEMA,
    )
