"""Encode text as token ids with the ``tokenizers`` library, minimizing library calls where the vocabulary allows."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from modelyard.functions.columns import ColumnLike
from modelyard.llm.columns import text_or_empty
from modelyard.llm.pretokens import Chunker
from modelyard.llm.ragged import Ragged
from modelyard.llm.tasks import StringCache, WorkerSingleton, sliced_udf

WORDS_PER_PHRASE = 64
# Latin, Greek and Cyrillic letters.
COMMON_LETTERS = [
    chr(code_point) for code_point in range(0x530) if chr(code_point).isalpha()
]


class LibraryEncoder:
    """Encodes whole texts with the tokenizer defined by ``settings``, the JSON content of a tokenizer file."""

    def __init__(self, settings: str):
        # Disable the library's parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(settings)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode_each(self, texts: list[str]) -> Ragged:
        return Ragged.of_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._encode_each(texts.to_pylist())


class WordEncoder(LibraryEncoder):
    """Caches token ids per word, for tokenizers that encode a text as the concatenation of its words' ids.

    The library's per-text overhead exceeds the cost of encoding a word. If the vocabulary has an end-of-word suffix,
    uncached words are therefore batched into phrases and the resulting ids are split on that suffix.
    """

    def __init__(self, settings: str):
        super().__init__(settings)
        self._chunker = Chunker(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._letters = self._plain_letters()
        self._memo = StringCache(
            self._encode_in_phrases if self._letters else self._encode_each
        )

    def _plain_letters(self) -> str:
        """Return the letters the tokenizer neither drops nor splits on, or none if a leading space changes the ids."""
        unspaced_ids, spaced_ids = self._encode_each(["a", " a"]).to_lists().to_pylist()
        ids = self._encode_each([f"{letter}  a{letter}a" for letter in COMMON_LETTERS])
        n_words = Ragged(self._ends_word[ids.values], ids.offsets).sums()
        return "".join(
            letter
            for letter, count in zip(COMMON_LETTERS, n_words)
            if count == 2 and unspaced_ids == spaced_ids
        )

    def _encode_in_phrases(self, chunks: list[str]) -> Ragged:
        is_plain = pc.match_substring_regex(chunks, f"^ ?[{self._letters}]+$").to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_plain, kind="stable")
        n_plain = int(is_plain.sum())
        words, other_chunks = (
            part.tolist()
            for part in np.split(np.array(chunks, object)[order], [n_plain])
        )
        phrases = [
            " ".join(words[start : start + WORDS_PER_PHRASE])
            for start in range(0, n_plain, WORDS_PER_PHRASE)
        ]
        ids = self._encode_each(phrases).values
        ids_by_word = Ragged(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )
        if len(ids_by_word) != n_plain:
            ids_by_word = self._encode_each(words)
        return ids_by_word.followed_by(self._encode_each(other_chunks)).take(
            np.argsort(order)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        chunks, offsets = self._chunker(texts)
        return self._memo(chunks).joined(offsets)


def token_ids(
    spark: SparkSession,
    text: ColumnLike,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    by_words: bool = False,
) -> Column:
    """Encode each text with the tokenizer in a ``tokenizers`` file, appending ``end_id`` if given.

    Null is treated as empty text. Set ``by_words`` to cache token ids per word on each worker. This requires a
    tokenizer that adds no prefix and always splits before a word's leading space and after its last letter, so that a
    text's ids are the concatenation of its words' ids.
    """
    settings = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        spark, WordEncoder if by_words else LibraryEncoder, settings
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.get().encode(texts)
        if end_id is not None:
            ids = Ragged(
                np.insert(ids.values, ids.offsets[1:], end_id),
                ids.offsets + np.arange(len(ids) + 1),
            )
        return ids.to_lists()

    return sliced_udf(encode, "array<int>")(text_or_empty(text))
