"""Test tokenization of words far longer than any token, such as encoded attachments. All words are synthetic."""

import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from modelyard.llm.jobs import resolve_vocabulary_path
from modelyard.llm.lattice import PieceTrie, read_pieces
from modelyard.llm.pretokens import tokenizers_pattern
from modelyard.llm.ragged import Ragged
from modelyard.llm.token_counts import MergeCounter, read_merges

ALPHABETS = [
    string.ascii_lowercase,
    string.ascii_letters + "+/09",
    "ACGT",
    "=",
    "的一是不了éж",
]


def make_long_words(size: int) -> list[str]:
    return [
        "".join(np.random.default_rng(size).choice(list(alphabet), size))
        for alphabet in ALPHABETS
    ]


def test_token_counts_match_tokenizers():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    words = make_long_words(30_000)
    tokenizer = Tokenizer.from_file(path)
    counter = MergeCounter(tokenizers_pattern(), *read_merges(path))
    assert counter.count(pa.array(words)).tolist() == [
        len(tokenizer.encode(word)) for word in words
    ]
    assert counter.count(pa.array(["<|endoftext|>", ""])).tolist() == [1, 0]


def test_log_likelihoods_match_forward_algorithm_on_whole_word():
    pieces, probs = read_pieces(resolve_vocabulary_path("piece_bpe_32k.model"))
    log_probs = dict(zip(pieces, np.log(probs)))
    max_piece_length = max(map(len, pieces))
    trie = PieceTrie(pieces)

    def forward_log_likelihood(word: bytes) -> float:
        log_alphas = [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_length, 0), end)
                if word[start:end] in log_probs
            ]
            log_alphas.append(
                np.logaddexp.reduce(
                    [log_alphas[start] + log_probs[word[start:end]] for start in starts]
                )
            )
        return log_alphas[-1]

    words = make_long_words(2_000)
    word_bytes = Ragged.of_texts(pa.array(words))
    counts = np.arange(len(words)) + 1
    lattice = trie.lattice(word_bytes)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(
        [forward_log_likelihood(word.encode()) for word in words]
    )
    # Every segmentation covers all bytes of its word.
    expected_piece_counts = lattice.expected_uses(np.log(probs), counts)
    assert expected_piece_counts @ list(map(len, pieces)) == pytest.approx(
        counts @ word_bytes.sizes
    )
    assert len(trie.lattice(Ragged.of_texts(pa.array(words[:1]))).steps) < 200
