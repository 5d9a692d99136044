"""Test the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from modelyard.llm import jobs
from modelyard.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def reference_filter_results(
    rows: list[tuple], max_line_documents: int
) -> list[tuple[str, bool]]:
    def make_line_key(source, line):
        return source, " ".join(split_words(re.sub("[0-9]", "0", line.lower())))

    occurrences = {
        (make_line_key(source, line), doc_id, text)
        for doc_id, text, source in rows
        for line in (text or "").split("\n")
    }
    doc_frequency = Counter(line_key for line_key, *_ in occurrences if line_key[1])
    results = []
    for _, text, source in rows:
        clean_text = "\n".join(
            line
            for line in (text or "").split("\n")
            if doc_frequency[make_line_key(source, line)] <= max_line_documents
        )
        results.append(
            (
                clean_text,
                not reference_quality_signals(text)[-1]
                and 100 * len(split_words(clean_text)) >= 30 * len(split_words(text)),
            )
        )
    return results


def test_quality_job_signals_and_filter_results_match_reference(
    spark, corpus, corpus_rows
):
    result_df = jobs.line_frequency_quality(spark, corpus, max_line_documents=1)
    expected = [
        (row[0], *reference_quality_signals(row[1]), passed)
        for row, (_, passed) in zip(
            corpus_rows, reference_filter_results(corpus_rows, 1)
        )
    ]
    assert collect_multiset(result_df, *result_df.columns[:8]) == Counter(expected)


@pytest.mark.parametrize("max_broadcast_lines", [100, 0])
def test_line_frequency_counts_distinct_documents_per_source(
    spark, max_broadcast_lines
):
    notice = prose("notice", 90)
    rows = [
        *[(n, f"Page {n}  of 9\n\n{prose(n, 60)}\n", "a") for n in range(3)],
        (3, f"{prose(3, 60)}\n\t PAGE 7 of 8\r", "a"),
        (4, f"Page 1 of 9\n{prose(4, 60)}", "b"),
        *[(n, f"{notice}\n{prose(n, 10 * n - 40)}", None) for n in range(5, 10)],
        *[(10, f"own refrain\n{prose(10, 60)}" + "\nown refrain" * 4, "b")] * 4,
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    rules = QualityRules(max_line_documents=3)
    result_df = apply_quality_rules(
        docs_df, rules, max_broadcast_lines=max_broadcast_lines
    )
    expected = reference_filter_results(rows, 3)
    assert [passed for _, passed in expected[:11]] == [True] * 5 + [False] * 3 + [
        True
    ] * 3
    assert [
        clean_text == row[1] for row, (clean_text, _) in zip(rows, expected[:5])
    ] == [False] * 4 + [True]
    actual = collect_multiset(result_df, "doc_id", "clean_text", "kept", "line")
    assert actual == Counter(
        (row[0], *filter_result, "line") for row, filter_result in zip(rows, expected)
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    docs_df = spark.sql(
        "select 1L as doc_id, cast(x'61ff2062' as string) as text, 'a' as source"
    )
    assert collect_multiset(
        apply_quality_rules(docs_df), "clean_text", "word_chars"
    ) == {("a� b", 3): 1}
