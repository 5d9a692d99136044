"""Byte-level BPE using dynamic programming over prefixes, producing the same token ids as tiktoken.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its own, yields those
same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the tokens that end at a
given byte, exactly one can follow the last token of the preceding prefix. The table of these last tokens determines
the encoding of every prefix: text can be appended without backtracking, and an edit only changes nearby entries.
"""

import base64
import re
from functools import lru_cache
from itertools import chain, repeat
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, greatest, least, length, lit

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.llm.columns import text_or_empty
from modelyard.llm.pretokens import Chunker, tiktoken_pattern
from modelyard.llm.ragged import Ragged, to_struct_array
from modelyard.llm.tasks import StringCache, WorkerSingleton, sliced_udf

NO_TOKEN = -1
NO_MERGE_RANK = 2**31
MAX_CACHED_PAIRS = 2**18
EDITABLE_TEXT_SCHEMA = "struct<text: string, last_tokens: array<int>>"
NEXT_WORD = regex.compile(r" \S")
PREVIOUS_WORD = regex.compile(r" \S", regex.REVERSE)


def read_ranks(path: str) -> dict[str, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    ranks.pop("", None)
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


class PrefixEncoder:
    """Dynamic-programming encoder for one vocabulary. A last-token table stores the final token of each byte prefix."""

    def __init__(self, ranks: dict[str, int], pattern: re.Pattern):
        self._ranks = ranks
        self._pattern = pattern
        self._longest = max(map(len, ranks))
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._matcher = ahocorasick.Automaton()
        for token in sorted(ranks, key=ranks.get):
            self._add(token, ranks[token])
        self._matcher.make_automaton()
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
        self._chunker, self._memo = Chunker(), StringCache(self._encode_chunks)

    def _add(self, token: str, rank: int) -> None:
        """Register a token and its merge rule: the only split into two tokens that earlier merges leave unmerged."""
        self._matcher.add_word(token, (rank, len(token)))
        for split in range(1, len(token)):
            pair = self._ranks.get(token[:split], NO_MERGE_RANK), self._ranks.get(
                token[split:], NO_MERGE_RANK
            )
            if max(pair) < rank and self._stay_apart(*pair):
                self._parts[rank], self._merged[pair] = pair, rank
                return
        if len(token) > 1:
            raise ValueError(f"token {rank} is not a merge of two earlier tokens")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary would apply first."""
        rank_limit = NO_MERGE_RANK
        while self._merged.get((left, right), NO_MERGE_RANK) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so the merge across the boundary would win a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _pieces(self, text: str) -> list[str]:
        """Split text into pre-tokens, represented like tokens with one Latin-1 character per UTF-8 byte."""
        pieces = self._pattern.findall(text)
        return (
            pieces
            if text.isascii()
            else [piece.encode().decode("latin-1") for piece in pieces]
        )

    def extend(self, piece: str, prefix_table: list[int]) -> list[int]:
        """Complete the last-token table of a pre-token, given the entries for its leading bytes."""
        last_tokens = [NO_TOKEN, *prefix_table]
        n_encoded = len(prefix_table)
        may_follow = self._may_follow
        for end, (token, size) in self._matcher.iter(
            piece, max(n_encoded - self._longest, 0)
        ):
            if end == n_encoded and may_follow(last_tokens[-size], token):
                last_tokens.append(token)
                n_encoded += 1
        return last_tokens[1:]

    def ids(self, table: list[int]) -> list[int]:
        """Recover the token ids by walking a last-token table backwards."""
        ids, end = [], len(table)
        while end:
            ids.append(token := table[end - 1])
            end -= self._sizes[token]
        return ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace ``text[start:end]`` and return the new text and table. Only the affected words are re-encoded."""
        previous_word = PREVIOUS_WORD.search(text, 0, start)
        next_word = NEXT_WORD.search(text, end)
        left = previous_word.start() if previous_word else 0
        right = next_word.start() if next_word else len(text)
        offset = len(text[:left].encode())
        new_table = table[:offset]
        suffix_table = table[offset + len(text[left:right].encode()) :]
        old_pieces = chain(self._pieces(text[left:right]), repeat(""))
        for piece, old_piece in zip(
            self._pieces(text[left:start] + replacement + text[end:right]), old_pieces
        ):
            new_table += self.extend(
                piece, table[offset : offset + len(commonprefix([piece, old_piece]))]
            )
            offset += len(old_piece)
        return text[:start] + replacement + text[end:], new_table + suffix_table

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        return Ragged.of_lists(
            [
                [
                    token
                    for piece in self._pieces(chunk)
                    for token in self.ids(self.extend(piece, []))
                ]
                for chunk in chunks
            ]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        chunks, offsets = self._chunker(texts)
        return self._memo(chunks).joined(offsets)


def _spellings(ranks: dict[str, int]) -> Ragged:
    tokens = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return Ragged.of_lists(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], np.uint8
    )


def _decode_ids(ids: Ragged, token_bytes: Ragged) -> pa.Array:
    if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= len(token_bytes):
        raise ValueError("an id lies outside the vocabulary")
    return token_bytes.take(ids.values).joined(ids.offsets).to_texts(pa.binary())


class BytePairCodec:
    """Shuffle-free BPE column functions for a ``.tiktoken`` vocabulary, which is distributed to the executors.

    Null texts and null arrays are treated as empty. Special tokens are not supported and are encoded as ordinary
    text. Runtime is linear in the text length, even for a single long word. Empty input gives an empty result.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self._encoder = WorkerSingleton(spark, PrefixEncoder, ranks, tiktoken_pattern())
        self._spellings = WorkerSingleton(spark, _spellings, ranks)

    def encode(self, text: ColumnLike) -> Column:
        """Encode text as token ids."""
        encoder = self._encoder
        return sliced_udf(
            lambda texts: encoder.get().encode(texts).to_lists(), "array<int>"
        )(text_or_empty(text))

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to bytes, which may include partial characters. A null or unknown id raises an error."""
        token_bytes = self._spellings
        return sliced_udf(
            lambda id_lists: _decode_ids(Ragged.of_arrow(id_lists), token_bytes.get()),
            "binary",
        )(as_column(ids))

    def round_trip(self, text: ColumnLike) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded`` bytes.

        Duplicate texts within a batch, such as upsampled rows in a training mix, are encoded only once.
        """
        encoder = self._encoder
        token_bytes = self._spellings

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            dict_array = texts.dictionary_encode()
            ids = encoder.get().encode(dict_array.dictionary)
            return to_struct_array(
                ids=ids.to_lists(), decoded=_decode_ids(ids, token_bytes.get())
            ).take(dict_array.indices)

        return sliced_udf(round_trip_batch, "ids array<int>, decoded binary")(
            text_or_empty(text)
        )

    def editable(self, text: ColumnLike) -> Column:
        """Build a struct of ``text`` and its ``last_tokens`` table, which can be stored and edited or appended to."""
        return self.append(lit(None).cast(EDITABLE_TEXT_SCHEMA), text)

    def append(self, editable: ColumnLike, suffix: ColumnLike) -> Column:
        """Append ``suffix`` to an editable text."""
        return self.edit(editable, lit(None), lit(None), suffix)

    def edit(
        self,
        editable: ColumnLike,
        start: ColumnLike,
        end: ColumnLike,
        replacement: ColumnLike,
    ) -> Column:
        """Replace the characters in ``[start, end)`` of an editable text.

        Positions are 0-based and clamped to the text bounds; null means the end of the text. If ``end`` is before
        ``start``, the replacement is inserted at ``start``.
        """
        encoder = self._encoder

        def edit_batch(*columns: pa.Array) -> pa.Array:
            texts, tables = zip(
                *map(encoder.get().edit, *[column.to_pylist() for column in columns])
            )
            return to_struct_array(
                text=pa.array(texts), last_tokens=Ragged.of_lists(tables).to_lists()
            )

        text = text_or_empty(as_column(editable)["text"])
        start = greatest(least(as_column(start), length(text)), lit(0))
        end = greatest(least(as_column(end), length(text)), start)
        return sliced_udf(edit_batch, EDITABLE_TEXT_SCHEMA)(
            text, _get_last_tokens(editable), start, end, text_or_empty(replacement)
        )

    def ids_of(self, editable: ColumnLike) -> Column:
        """Return the token ids of an editable text, identical to the result of ``encode``."""
        encoder = self._encoder

        def extract_ids(tables: pa.Array) -> pa.Array:
            return Ragged.of_lists(
                [encoder.get().ids(table) for table in tables.to_pylist()]
            ).to_lists()

        return sliced_udf(extract_ids, "array<int>")(_get_last_tokens(editable))


def _get_last_tokens(editable: ColumnLike) -> Column:
    return coalesce(as_column(editable)["last_tokens"], array().cast("array<int>"))
