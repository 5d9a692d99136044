"""Test Simple-8b packing against a scalar reference encoder, and token shards with write/read round trips."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, col
from tokenizers import Tokenizer

from modelyard.llm import jobs
from modelyard.llm.ragged import Ragged
from modelyard.llm.simple8b import (
    IDS_PER_BLOCK,
    SELECTOR_COUNTS,
    SELECTOR_WIDTHS,
    pack,
    unpack,
)
from modelyard.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from modelyard.llm.token_ids import token_ids
from modelyard.session import clone_session
from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)

EXTREME_IDS = [2**60 - 1, 2**60, -1, -100, 2**63 - 1, -(2**63), 0]


def reference_pack_ids(ids: list[int]) -> list[int]:
    words = []
    while ids:
        for selector, count, width in reversed(
            list(zip(range(16), SELECTOR_COUNTS.tolist(), SELECTOR_WIDTHS.tolist()))[2:]
        ):
            if count <= len(ids) and all(
                0 <= value < 2**width for value in ids[:count]
            ):
                words.append(
                    selector << 60
                    | sum(
                        value << slot * width for slot, value in enumerate(ids[:count])
                    )
                )
                break
        else:
            words += [1 << 60 | ids[0] % 2**32, ids[0] % 2**64 >> 32]
        ids = ids[count:]
    return words


def make_mixed_ids(size: int) -> np.ndarray:
    rng = np.random.default_rng(size)
    widths = np.repeat(
        rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 16, 30, 45], size),
        rng.integers(1, 70, size),
    )
    ids = rng.integers(0, 2 ** widths[:size])
    return np.where(rng.random(size) < 0.01, rng.choice(EXTREME_IDS, size), ids)


@pytest.mark.parametrize("size", [0, 1, 61, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 20_000])
def test_pack_matches_greedy_reference_and_round_trips(size):
    ids = make_mixed_ids(size)
    blocks = pack(ids)
    expected = [
        reference_pack_ids(ids[start : start + IDS_PER_BLOCK].tolist())
        for start in range(0, size, IDS_PER_BLOCK)
    ]
    assert blocks.to_lists().to_pylist() == expected
    assert unpack(blocks.values).tolist() == ids.tolist()


def test_shard_reader_supports_range_reads_and_rejects_truncated_files():
    ids = make_mixed_ids(3_000)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream)
    writer.add(pa.array([5, 6]), Ragged(ids[:700], np.array([0, 0, 700])))
    writer.add(pa.array([7, None]), Ragged(ids[700:], np.array([0, 100, 2_300])))
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert (reader.document_ids.to_pylist(), reader.starts.tolist()) == (
        [5, 6, 7, None],
        [0, 0, 700, 800, 3_000],
    )
    for start, end in [
        (0, 3_000),
        (0, 0),
        (511, 513),
        (512, 1_024),
        (2_999, 3_000),
        (3_000, 3_000),
    ]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-8]))


def test_token_shards_job_matches_reference(spark, corpus, corpus_rows, output_dir):
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path("word_bpe_49k.json"))
    rows = sorted(
        corpus_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text, _ in rows
    ]
    expected = Counter(
        (row[0], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    )
    assert collect_multiset(jobs.token_shards(spark, corpus, output_dir)) == expected
    assert sum(
        file.stat().st_size for file in Path(output_dir).rglob("*.s8b")
    ) < 2.5 * sum(map(len, ids))


def test_preserves_order_across_shards_and_ignores_orphaned_files(spark, output_dir):
    tokens_by_doc = {
        doc_id: make_mixed_ids(doc_id % 50).tolist() for doc_id in range(400)
    } | {400: None, 401: EXTREME_IDS}
    docs_df = with_conflicting_columns(
        create_local_dataframe(
            spark, tokens_by_doc.items(), "doc_id int, tokens array<bigint>"
        ).repartition(5)
    )
    assert (
        write_token_files(docs_df, col("tokens"), output_dir, shard_ids=500).count() > 8
    )
    Path(output_dir, "shards", "000000-0000-abandoned.s8b").write_bytes(
        b"made-up remains of a failed attempt"
    )
    ids = [doc_tokens or [] for doc_tokens in tokens_by_doc.values()]
    expected = list(
        zip(tokens_by_doc, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert sorted(map(tuple, read_token_files(spark, output_dir).collect())) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, col("tokens"), output_dir)


def test_skewed_doc_id_is_split_across_tasks_in_order(spark, output_dir):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs_df = session.range(1_200).selectExpr(
        "id", "if(id < 200, id, null) as doc_id", "lpad(id, 4, '0') as text"
    )
    manifest_df = write_token_files(
        docs_df, array("id"), output_dir, tie_breaker="text"
    )
    assert max(shard.n_documents for shard in manifest_df.collect()) < 300
    assert dict(
        read_token_files(session, output_dir).select("start", "ids").collect()
    ) == {offset: [offset] for offset in range(1_200)}


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = jobs.resolve_vocabulary_path("byte_bpe_50k.json")
    docs_df = documents(spark, [(0, text, None) for text in EDGE_CASE_TEXTS])
    tokenizer = Tokenizer.from_file(path)
    for text, ids in docs_df.select("text", token_ids(spark, "text", path)).collect():
        assert ids == tokenizer.encode(text or "").ids
