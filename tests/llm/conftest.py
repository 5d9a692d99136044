"""Shared corpus and vocabulary fixtures for the corpus operator tests."""

import base64
from pathlib import Path

import pytest
import tiktoken

from modelyard.llm.jobs import resolve_vocabulary_path
from tests.llm.corpus import make_edge_case_rows, write_documents
from tests.support import read_rows

# Pre-tokenization regex used with the tiktoken rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def corpus_rows(small_tables) -> list[tuple]:
    """Return the sample documents plus the edge-case rows."""
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(small_tables, "documents")
    ] + make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus(corpus_rows, tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus_rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    return load_tiktoken_encoding("byte_bpe_50k.tiktoken")
