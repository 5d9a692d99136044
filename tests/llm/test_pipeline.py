"""Test each pipeline stage against its reference implementation, and the jobs on an empty corpus."""

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from modelyard.llm import jobs
from modelyard.llm.tasks import ARROW_BATCH_BYTES
from modelyard.plans import discover_jobs
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    write_documents,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import reference_budget_allocation
from tests.llm.test_passages import shortened
from tests.llm.test_quality import reference_filter_results
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import read_output_rows

NON_DOCUMENT_JOBS = {
    "hilbert_neighbours",
    "page_articles",
    "embedding_clusters",
    "embedding_groups",
    "importance_sample",
}
DOCUMENT_JOBS = sorted(set(discover_jobs(jobs)) - NON_DOCUMENT_JOBS)


def test_each_stage_processes_previous_stage_output(
    spark, corpus_rows, tmp_path, output_dir, library_encoding
):
    passage = prose("passage", 60)
    injected_rows = [
        (n, f"Shared footer\n{prose(n, 200)} {passage} {prose(-n - 1, 9)}", "a")
        for n in range(1_000, 1_030, 2)
    ]
    rows = corpus_rows + injected_rows
    result = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), output_dir
    ).collect()
    tables = [
        read_output_rows(*Path(output_dir).glob(f"*/*/{name}"), "")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for row in (row for table in tables for row in table):
        assert list(row) == ["doc_id", "text", "lang", "source", "n_chars"] and row[
            "n_chars"
        ] == len(row["text"])
    filtered, doc_deduped, passage_deduped, mixed = (
        [(row["doc_id"], row["text"], row["source"]) for row in table]
        for table in tables
    )

    filter_results = reference_filter_results(
        [(None, text, source) for _, text, source in rows], 10
    )
    expected_filtered = [
        (row[0], text, row[2])
        for row, (text, passed) in zip(rows, filter_results)
        if passed
    ]
    assert Counter(filtered) == Counter(expected_filtered)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(
            filtered, reference_duplicate_groups(filtered)
        )
        if doc_id == component_id
    }
    assert Counter(doc_deduped) == Counter(representatives) and len(doc_deduped) < len(
        filtered
    ) < len(rows)
    assert Counter(row[:2] for row in passage_deduped) == Counter(
        row[:2] for row in shortened(doc_deduped, 50) if split_words(row[1])
    )
    assert sum(passage in text for _, text, _ in passage_deduped) == 1

    source_sizes = Counter()
    copy_counts = Counter(mixed)
    for _, text, source in passage_deduped:
        source_sizes[source] += len(split_words(text))
    targets = reference_budget_allocation(source_sizes)
    assert set(copy_counts) <= set(passage_deduped) and all(
        abs(copy_counts[row] - targets[row[2]] / source_sizes[row[2]]) < 1
        for row in passage_deduped
    )
    expected_tokens = Counter(
        (doc_id, *library_encoding.encode_ordinary(text)) for doc_id, text, _ in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in result) == expected_tokens


def test_removes_duplicates_and_resumes_after_failure(
    spark, tmp_path, output_dir, monkeypatch
):
    def fail(*args):
        raise OSError("simulated outage")

    rows = [(doc_id, prose(doc_id < 11, 80), "a") for doc_id in range(1_011)]
    input_dir = write_documents(tmp_path, rows)
    stages = corpus_pipeline.STAGES
    original_conf = spark.conf.getAll
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    deduped_rows = read_output_rows(
        *Path(output_dir).glob("*/*/suffix_array_dedup"), ""
    )
    assert sorted(
        (row["doc_id"], row["text"], row["source"]) for row in deduped_rows
    ) == [rows[0], rows[11]]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
    } == {0, 11}
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, write_documents(tmp_path, rows[:5]), output_dir)
    assert spark.conf.getAll == original_conf


def test_stage_does_not_modify_caller_session_or_cache(spark):
    docs_df = documents(spark, make_edge_case_rows()).cache()
    original_conf = spark.conf.getAll
    assert corpus_pipeline.encode_byte_pairs(spark, docs_df, "").sparkSession.conf.get(
        ARROW_BATCH_BYTES, None
    )
    assert spark.conf.getAll == original_conf and ARROW_BATCH_BYTES not in original_conf
    assert (
        docs_df.storageLevel.useMemory and spark.catalog.listTables("global_temp") == []
    )
    docs_df.unpersist()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_other_columns(spark, stage):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert {row[3:] for row in result_df.collect()} == {tuple(docs_df.columns[3:])}


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_per_group, corpus_pipeline.cut_repeated_passages]
)
def test_deduplication_stage_shuffles_text_once(spark, corpus, stage, capsys):
    result_df = stage(spark, spark.read.parquet(f"{corpus}/documents.parquet"), "")
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text", plan)) == 1
    assert "hashpartitioning(cast(" not in plan


def test_tokenization_stage_handles_edge_cases(spark):
    encoded_df = corpus_pipeline.encode_byte_pairs(
        spark, with_conflicting_columns(documents(spark, make_edge_case_rows())), ""
    )
    assert collect_multiset(encoded_df.selectExpr("doc_id", "n_tokens > 0")) == Counter(
        (row[0], bool(row[1])) for row in make_edge_case_rows()
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_job_returns_no_rows_for_empty_corpus(spark, empty_corpus, name):
    assert getattr(jobs, name)(spark, empty_corpus).collect() == []


def test_page_articles_job_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert jobs.page_articles(spark, str(tmp_path)).collect() == []
