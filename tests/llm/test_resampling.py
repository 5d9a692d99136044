"""Test importance resampling over deduplicated lines against a reference that hashes every n-gram of each document."""

import hashlib
import math
import re
import shutil
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from modelyard.llm import jobs
from modelyard.llm.ngrams import NgramHasher
from modelyard.llm.resampling import Segments, importance_resample
from modelyard.plans import equivalent_sql
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    write_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_records, run_sql

MULTILINE_TEXTS = [
    "a\nb\n\n \n-\nc d\r\ne\n",
    "\nA, B!\nC",
    "a b\nc",
    "\n\n",
    "x" * 31 + "\n" + "é" * 16 + " " + "y" * 30,
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_importance_sample(
    rows: list[tuple], targets: list, percent: int, min_words: int, hasher: NgramHasher
) -> Counter:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize_words(text)
        lengths = range(1, hasher.max_words + 1)
        ngrams = [
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % hasher.n_buckets for ngram in ngrams
        ]

    corpus_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([r[1] for r in rows], targets)
    )
    corpus_size, target_size = (
        counts.total() + hasher.n_buckets for counts in (corpus_counts, target_counts)
    )
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_size
        / ((corpus_counts[bucket] + 1) * target_size)
        for bucket in corpus_counts
    }
    scored_rows = []
    for doc_id, text, _ in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored_rows.append(
            (doc_id, len(log_ratios), weight, score, len(tokenize_words(text)))
        )
    scored_rows.sort(
        key=lambda row: (
            row[4] < min_words,
            -row[3],
            row[0] is None,
            row[0] or 0,
            row[4],
        )
    )
    sample_size = percent * sum(row[4] >= min_words for row in scored_rows) // 100
    return Counter(
        (*row[:4], rank if rank <= sample_size else None, row[4])
        for rank, row in enumerate(scored_rows, 1)
    )


def test_importance_sample_job_matches_reference(
    spark, corpus_rows, small_tables, tmp_path
):
    shutil.copy(
        Path(small_tables, "benchmark.parquet"), write_documents(tmp_path, corpus_rows)
    )
    targets = [row["text"] for row in read_rows(small_tables, "benchmark")]
    assert collect_multiset(
        jobs.importance_sample(spark, str(tmp_path))
    ) == reference_importance_sample(corpus_rows, targets, 25, 20, NgramHasher())


def test_importance_sample_job_matches_equivalent_sql(spark, small_tables):
    expected = run_sql(small_tables, equivalent_sql(jobs.importance_sample)).to_pylist()
    assert_same_rows(
        collect_sorted_records(jobs.importance_sample(spark, small_tables)), expected
    )


@pytest.mark.parametrize(
    ("hasher", "targets"),
    [
        (NgramHasher(1, 7), MULTILINE_TEXTS[:2]),
        (NgramHasher(4, 70_000), [*MULTILINE_TEXTS, None]),
        (NgramHasher(), []),
    ],
    ids=["single words", "runs over several lines", "no target"],
)
def test_handles_multiline_text_edge_cases_and_tied_scores(spark, hasher, targets):
    duplicate_rows = [
        (doc_id, "the same\nwords", None) for doc_id in range(2_000, 2_300)
    ]
    rows = [
        *[(doc_id, text, None) for doc_id, text in enumerate(MULTILINE_TEXTS * 2)],
        *duplicate_rows,
        *make_edge_case_rows(),
    ]
    docs_df, target_df = (
        documents(spark, input_rows)
        for input_rows in (rows, [(0, text, None) for text in targets])
    )
    actual = collect_multiset(
        importance_resample(
            with_conflicting_columns(docs_df),
            target_df,
            percent=90,
            min_words=2,
            hasher=hasher,
        )
    )
    assert actual == reference_importance_sample(rows, targets, 90, 2, hasher)
    assert len({row[3] for row in actual if row[4]}) < len(
        {row[0] for row in actual if row[4]}
    )


def test_lines_are_normalized_and_deduplicated_before_hashing(spark):
    rows = [
        (n, f"{prose(n, 5)}\n{['Shared  footer.', 'SHARED-footer'][n % 2]}\n\n", None)
        for n in range(2_500)
    ]
    segments = Segments.of(documents(spark, rows), col("doc_id"), "text", NgramHasher())
    assert collect_multiset(segments.lines, "occurrences") == {(1,): 2_500, (2_500,): 1}
    counts = segments.bucket_counts()
    assert (counts.sum(), counts.max() >= 2_500) == (2_500 * 13, True)
    assert collect_multiset(segments.sums(counts * 0 + 2), "n_features", "total") == {
        (13, 26): 2_500
    }


def test_empty_corpus_returns_empty_sample(spark):
    assert (
        importance_resample(
            documents(spark, []), documents(spark, make_edge_case_rows()), percent=25
        ).collect()
        == []
    )
