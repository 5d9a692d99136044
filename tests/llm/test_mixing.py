"""Test token targets against hand-computed values and a reference allocation, and copy counts against sampling rates."""

from collections import Counter

import pytest

from modelyard.llm import jobs
from modelyard.llm.mixing import (
    repeat_rows,
    source_rates,
    round_robin_weights,
    with_copy_counts,
)
from tests.llm.corpus import collect_multiset, with_conflicting_columns, split_words


def reference_budget_allocation(source_sizes: dict, budget_share: float = 1.5) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = budget_share * sum(source_sizes.values()) - sum(
            targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped := {
                source: 2 * source_sizes[source]
                for source in shares
                if shares[source] > 2 * source_sizes[source]
            }
        ):
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def test_source_mix_job_matches_reference(spark, corpus, corpus_rows):
    source_sizes = Counter()
    for _, text, source in corpus_rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_budget_allocation(source_sizes)
    rows = jobs.source_mix(spark, corpus).collect()
    expected = Counter(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, source in corpus_rows
    )
    assert Counter((row.doc_id, row.size, row.source_size) for row in rows) == expected
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.copies
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 2


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed corpus with sources of 1,000, 6,000 and 13,000 tokens, plus a null source with no tokens."""
    source_expr = "case when id < 1000 then 'a' when id < 7000 then 'b' when id < 20000 then 'é' end as source"
    return with_conflicting_columns(
        spark.range(20_010).selectExpr(
            "id as doc_id", source_expr, "if(id < 20000, 1, null) as n"
        )
    )


def test_sampling_meets_targets_and_is_deterministic(lopsided):
    rates_df = source_rates(
        lopsided, "n", round_robin_weights([5, 2, 1]), budget_share=0.85, max_repeats=2
    )
    assert dict(rates_df.select("source", "target").collect()) == {
        "a": 2_000,
        "b": 10_000,
        "é": 5_000,
        None: 0,
    }
    mixed_df = repeat_rows(with_copy_counts(lopsided, rates_df))
    sampled_counts = dict(mixed_df.groupBy("source").count().collect())
    assert sampled_counts == {
        "a": 2_000,
        "b": pytest.approx(10_000, rel=0.02),
        "é": pytest.approx(5_000, rel=0.04),
    }
    assert mixed_df.first()["a.b"] == "a.b"
    copies = collect_multiset(mixed_df, "doc_id", "copy")
    assert set(copies.values()) == {1}
    assert copies == collect_multiset(
        repeat_rows(with_copy_counts(lopsided.repartition(5), rates_df)),
        "doc_id",
        "copy",
    )
    assert copies != collect_multiset(
        repeat_rows(with_copy_counts(lopsided, rates_df, seed=1)), "doc_id", "copy"
    )


def test_rates_are_capped_and_zero_weight_source_is_not_sampled(lopsided):
    rates_df = source_rates(
        lopsided, "n", round_robin_weights([1, 0, 3]), budget_share=9, max_repeats=2.5
    )
    assert dict(rates_df.select("source", "rate").collect()) == {
        "a": 2.5,
        "b": 0,
        "é": 2.5,
        None: 0,
    }
