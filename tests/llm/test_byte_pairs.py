"""Test prefix-based byte-level BPE encoding and array-based token counting against tiktoken and tokenizers."""

import hashlib
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from modelyard.llm import jobs, tasks
from modelyard.llm.byte_pairs import BytePairCodec, PrefixEncoder, read_ranks
from modelyard.llm.jobs import BPE_RANKS_FILE, resolve_vocabulary_path
from modelyard.llm.pretokens import tiktoken_pattern, tokenizers_pattern
from modelyard.llm.token_counts import MergeCounter, read_merges, token_count
from modelyard.sources.small import create_local_dataframe
from tests.llm.conftest import load_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaeth'sdl .,=0 \n\t  é日🙂<|",
    "  ",
    "ing",
    "'re",
    "<|endoftext|>",
    " the",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
LONG_WORD = "".join(random.Random(0).choices(string.ascii_letters, k=20_000))
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder() -> PrefixEncoder:
    return PrefixEncoder(
        read_ranks(resolve_vocabulary_path(BPE_RANKS_FILE)), tiktoken_pattern()
    )


@pytest.fixture(scope="module")
def counter() -> MergeCounter:
    return MergeCounter(
        tokenizers_pattern(), *read_merges(resolve_vocabulary_path("byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def count_by_library():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def encode_all(encoder: PrefixEncoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_ids_match_tiktoken(encoder, library_encoding, texts):
    assert encode_all(encoder, texts) == [
        library_encoding.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_and_long_word_match_tiktoken(name):
    texts = [*EDGE_CASE_TEXTS[1:], LONG_WORD]
    actual = encode_all(
        PrefixEncoder(read_ranks(resolve_vocabulary_path(name)), tiktoken_pattern()),
        texts,
    )
    assert actual == list(map(load_tiktoken_encoding(name).encode_ordinary, texts))


def test_prefix_table_encodes_every_prefix(encoder, library_encoding):
    word = "internationalisationaaaaaaathethe"
    table = encoder.extend(word, [])
    for end in range(len(word) + 1):
        assert encoder.ids(table[:end]) == library_encoding.encode_ordinary(word[:end])
        assert encoder.extend(word, table[:end]) == table


@HYPOTHESIS_SETTINGS
@given(
    text=TEXT_STRATEGY,
    replacement=TEXT_STRATEGY,
    places=st.tuples(st.integers(0, 60), st.integers(0, 60)),
)
def test_incremental_edit_matches_full_reencoding(
    encoder, library_encoding, text, replacement, places
):
    start, end = sorted(min(offset, len(text)) for offset in places)
    edited, table = encoder.edit(
        *encoder.edit("", [], 0, 0, text), start, end, replacement
    )
    assert edited == text[:start] + replacement + text[end:]
    assert table == encoder.edit("", [], 0, 0, edited)[1]
    assert encoder.ids(table) == library_encoding.encode_ordinary(edited)


def test_edit_reencodes_only_affected_words(encoder, monkeypatch):
    text, table = encoder.edit("", [], 0, 0, prose(1, 5_000))
    encoded_pieces = []
    original_extend = encoder.extend
    monkeypatch.setattr(
        encoder,
        "extend",
        lambda piece, prefix_table: encoded_pieces.append(piece)
        or original_extend(piece, prefix_table),
    )
    encoder.edit(text, table, 10_000, 10_003, "xy")
    assert 1 <= len(encoded_pieces) <= 3


def test_small_cache_does_not_change_encoding(library_encoding, monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_SLOT_BITS", 4)
    monkeypatch.setattr(tasks, "MAX_MEMO_NUMBERS", 400)
    encoder = PrefixEncoder(
        read_ranks(resolve_vocabulary_path(BPE_RANKS_FILE)), tiktoken_pattern()
    )
    for text in [
        f"{prose(seed % 3, 40)} {'long' * 6}{'er' * seed}" for seed in range(9)
    ]:
        assert encode_all(encoder, [text]) == [library_encoding.encode_ordinary(text)]


def test_round_trip_job_matches_tiktoken(spark, corpus, corpus_rows, library_encoding):
    def make_expected_row(doc_id, text):
        ids = library_encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        ]
        return doc_id, len(ids), *digests

    expected = Counter(
        make_expected_row(doc_id, text or "") for doc_id, text, _ in corpus_rows
    )
    assert collect_multiset(jobs.byte_pair_round_trip(spark, corpus)) == expected


def test_codec_edits_appends_and_decodes_columns(spark, library_encoding):
    codec = BytePairCodec(spark, resolve_vocabulary_path(BPE_RANKS_FILE))
    cases = {
        ("the quick fox", 4, 9, "slów"): "the slów foxes",
        (None, None, None, None): "es",
        ("abc", -5, 99, "x"): "xes",
        ("abc", 2, 0, " "): "ab ces",
    }
    df = create_local_dataframe(
        spark, cases, "text string, start int, end int, new string"
    ).coalesce(1)
    edited = codec.append(
        codec.edit(codec.editable("text"), "start", "end", "new"), lit("es")
    )
    actual = (
        df.select(edited.alias("edited"))
        .select("edited.text", codec.ids_of("edited"))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (text, library_encoding.encode_ordinary(text)) for text in cases.values()
    ]
    decoded = df.select(codec.decode(codec.encode("text")).cast("string")).collect()
    assert [text for (text,) in decoded] == [text or "" for text, *_ in cases]
    with pytest.raises(PythonException, match="outside the vocabulary"):
        df.select(codec.decode(lit([60_000]))).collect()


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_counts_match_tokenizers(counter, count_by_library, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(count_by_library, texts)
    )


def test_long_word_token_count_matches_tokenizers(counter, count_by_library):
    assert counter.count(pa.array([LONG_WORD])).tolist() == [
        count_by_library(LONG_WORD)
    ]


def test_token_counts_job_matches_tokenizers(
    spark, corpus, corpus_rows, count_by_library
):
    expected = [
        (doc_id, len((text or "").encode()), count_by_library(text))
        for doc_id, text, _ in corpus_rows
    ]
    assert collect_multiset(jobs.token_counts(spark, corpus)) == Counter(
        (*row, row[2] > 1_024) for row in expected
    )


def test_read_merges_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("plane", range(17))
def test_tokenization_matches_libraries_for_every_code_point(
    encoder, counter, library_encoding, plane
):
    chars = [
        chr(code_point)
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    template = "a{0}'s {0}?!\n\n{0}" if plane < 4 else "{0}'s"
    texts = [
        "".join(map(template.format, chars[start : start + 64]))
        for start in range(0, len(chars), 64)
    ]
    assert encode_all(encoder, texts) == list(
        map(library_encoding.encode_ordinary, texts)
    )
    encodings = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    ).encode_batch_fast(texts)
    assert counter.count(pa.array(texts)).tolist() == list(map(len, encodings))


def test_token_count_ignores_conflicting_column_names(spark, counter):
    count_col = token_count(spark, "text", resolve_vocabulary_path("byte_bpe_50k.json"))
    actual = with_conflicting_columns(documents(spark, make_edge_case_rows())).select(
        "doc_id", count_col, "count"
    )
    expected = counter.count(
        pa.array([text or "" for _, text, _ in make_edge_case_rows()])
    )
    assert collect_multiset(actual) == Counter(
        (row[0], n_tokens, "count")
        for row, n_tokens in zip(make_edge_case_rows(), expected)
    )
