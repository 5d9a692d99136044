"""Pre-tokenization for byte-level BPE: split text into the units within which merges are applied.

Regex engines implement different Unicode versions and disagree on thousands of recently added letters. The character
classes for letters, numbers and whitespace are therefore derived from the vocabulary's own tokenizer library.
"""

import re
import string
import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from modelyard.llm.ragged import Ragged
from modelyard.llm.words import SPACE

# Byte-level BPE split pattern: contractions, letters (L), numbers (N), other characters, whitespace (S).
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# Possible first bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def _compile_split_pattern(filter_chars: Callable[[str, str], str]) -> re.Pattern:
    """Compile the split pattern, using ``filter_chars(char_class, text)`` to find the characters in each class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )

    def to_regex_ranges(chars: str) -> str:
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    class_ranges = {
        name: to_regex_ranges(filter_chars(char_class, all_chars))
        for name, char_class in CHARACTER_CLASSES.items()
    }
    return re.compile(SPLIT_PATTERN.format(**class_ranges))


@cache
def tiktoken_pattern() -> re.Pattern:
    """Return the split pattern with the character classes of the installed ``tiktoken`` version."""

    def filter_chars(char_class: str, text: str) -> str:
        ranks = {bytes([byte]): byte for byte in range(256)}
        matcher = tiktoken.Encoding(
            "class", pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        return bytes(matcher.encode_ordinary(text)).decode()

    return _compile_split_pattern(filter_chars)


@cache
def tokenizers_pattern() -> re.Pattern:
    """Return the split pattern with the character classes of the installed ``tokenizers`` version."""

    def filter_chars(char_class: str, text: str) -> str:
        return tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{char_class}]+"), ""
        ).normalize_str(text)

    return _compile_split_pattern(filter_chars)


class Chunker:
    """Split texts at byte boundaries where the pattern always splits, regardless of the surrounding context.

    Boundaries fall before a word's leading space, and between an ASCII letter and a following ASCII non-letter. Most
    chunks are a single pre-token, and the regex only needs to run on distinct chunks. Strings in ``protected`` are
    never split.
    """

    def __init__(self, protected: Sequence[str] = ()):
        is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._ends_word = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
        self._begins_word = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))
        for token in protected:
            for prev_byte, next_byte in pairwise(f" {token}".encode()):
                self._ends_word[prev_byte, next_byte] = False
                self._begins_word[next_byte] &= prev_byte != SPACE
            self._begins_word &= not token.endswith(" ")

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all chunks and each text's offsets into it."""
        text_bytes = Ragged.of_texts(texts)
        prev_bytes = text_bytes.values[:-1]
        next_bytes = text_bytes.values[1:]
        is_boundary = self._ends_word.take(
            prev_bytes.astype(np.uint16) << 8 | next_bytes
        )
        before_spaces = np.flatnonzero(next_bytes[:-1] == SPACE)
        is_boundary[before_spaces[self._begins_word[next_bytes[before_spaces + 1]]]] = (
            True
        )
        chunks, offsets = text_bytes.parted(is_boundary)
        return chunks.to_texts(), offsets
