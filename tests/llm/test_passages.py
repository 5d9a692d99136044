"""Test sparse suffix array deduplication against a brute-force reference that stores every word window."""

import random
import re
from collections import Counter

import pytest

from modelyard.llm import jobs
from modelyard.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def shortened(rows: list[tuple], min_words: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            if (window := " ".join(words[start : start + min_words])) in seen:
                removed_indices.update(range(start, start + min_words))
            seen.add(window)
        leading_whitespace, *words_with_whitespace = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        retained_words = [
            word
            for index, word in enumerate(words_with_whitespace)
            if index not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            text and leading_whitespace + "".join(retained_words),
            len(removed_indices),
        )
    return Counter(results[row[:2]] for row in rows)


def test_repeated_passages_job_matches_reference(spark, corpus, corpus_rows):
    expected = shortened(corpus_rows, 50)
    assert sum(n_removed > 0 for *_, n_removed in expected) >= 5
    assert (
        collect_multiset(
            jobs.repeated_passages(spark, corpus), "doc_id", "text", "removed_words"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("anchor_words", "max_anchor_uses"), [(1, 10_000), (3, 10_000), (3, 40), (9, 1)]
)
def test_finds_all_duplicate_passages_among_near_matches(
    spark, anchor_words, max_anchor_uses
):
    rng = random.Random(anchor_words)

    def make_random_text() -> str:
        words = rng.choices(["a", "a\x01", "ab"], [5, 1, 3], k=rng.randrange(60))
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    rows = [(index * 7 % 61, make_random_text(), None) for index in range(61)]
    options = {
        "min_words": 9,
        "anchor_words": anchor_words,
        "max_anchor_uses": max_anchor_uses,
    }
    result_df = remove_repeated_passages(documents(spark, rows), **options)
    assert collect_multiset(result_df, "doc_id", "text", "removed_words") == shortened(
        rows, 9
    )


def test_removes_duplicate_passages_at_exact_boundaries(spark):
    long_passage = prose("long enough", 50)
    short_passage = prose("too short", 49)
    rows = [
        (n, f"w{n} {prose(n, 19)} x{n}\n{long_passage}\ny{n} {short_passage} z{n}", "a")
        for n in range(30)
    ]
    rows += [
        (40, "again " * 5_000, None),
        (41, long_passage, None),
        (41, long_passage, "b"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_words", "removed_spans"]
    results = result_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.removed_words) for row in results
    ) == shortened(rows, 50)
    spans = {
        row.doc_id: list(map(tuple, row.removed_spans))
        for row in results
        if row.removed_spans
    }
    assert spans == {
        **dict.fromkeys(range(1, 30), [(21, 71)]),
        40: [(1, 5_000)],
        41: [(0, 50)],
    }


def test_duplicate_id_tie_is_broken_by_smaller_text_hash(spark):
    docs_df = documents(
        spark, [(1, f"{word} {prose('shared', 50)}", None) for word in ("one", "other")]
    )
    results = (
        remove_repeated_passages(docs_df.selectExpr("*", "xxhash64(text) AS hash"))
        .orderBy("hash")
        .collect()
    )
    assert [row.removed_words for row in results] == [0, 50]
