"""Build a tokenised training mix from raw documents: filter, deduplicate, remove repeated passages, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Each result is
checkpointed to Parquet before the next stage reads it, so an executor failure recomputes at most part of one stage,
and an application failure at most one stage. Every stage returns an empty result for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, when, xxhash64, zeroifnull

from modelyard.llm.columns import WORD_PATTERN, word_count
from modelyard.llm.jobs import (
    BUDGET_SHARE,
    MAX_REPEATS,
    SOURCE_WEIGHTS,
    encode_and_decode,
)
from modelyard.llm.mixing import (
    repeat_rows,
    source_rates,
    round_robin_weights,
    with_copy_counts,
)
from modelyard.llm.passages import remove_repeated_passages
from modelyard.llm.quality import QualityRules, apply_quality_rules
from modelyard.llm.simhash import drop_near_duplicates
from modelyard.llm.tasks import to_text_session, get_text_session
from modelyard.sources.batches import BatchStore
from modelyard.sources.catalog import repartition_if_needed
from modelyard.sources.workspace import JobOutput

OPERATOR_COLUMNS = ("doc_id", "text", "source", "n_chars")
FILE_FIELDS = ("file_path", "file_size", "file_modification_time")


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in OPERATOR_COLUMNS else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _isolate_input(docs: DataFrame) -> DataFrame:
    """Move the input to the text session and alias pass-through columns so that operators cannot overwrite them."""
    return to_text_session(docs.toDF(*_safe_column_names(docs)))


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from the result and restore their original names."""
    return result.select(*_safe_column_names(docs)).toDF(*docs.columns)


def _update_char_count(docs: DataFrame, text_changed: Column) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", when(text_changed, length("text")).otherwise(col("n_chars"))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop null, short, repetitive and mostly boilerplate documents.

    Exact duplicates count as one document here, so that the deduplication stage still has a copy to keep.
    """
    valid_df = apply_quality_rules(
        _isolate_input(docs), QualityRules(copies_count_once=True)
    ).where("kept")
    return _restore_columns(
        _update_char_count(
            valid_df.withColumn("text", col("clean_text")), col("n_removed_lines") > 0
        ),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group.

    Groups are connected components of documents whose SimHashes over four-word shingles differ by at most four bits.
    Ties on id are broken by row values, so the result does not depend on row order.
    """
    return _restore_columns(
        drop_near_duplicates(_isolate_input(docs), shingle_words=4, radius=4), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words. Drop a document only if this removes all its words."""
    deduplicated_df = remove_repeated_passages(_isolate_input(docs), min_words=50)
    remaining_df = deduplicated_df.where(
        (col("removed_words") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return _restore_columns(
        _update_char_count(remaining_df, col("removed_words") > 0), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words.

    Repeated rows keep their ``doc_id``. A null source is treated as a separate source.
    """
    input_df = _isolate_input(docs)
    weight_fn = round_robin_weights(SOURCE_WEIGHTS)
    rates = source_rates(
        input_df,
        word_count("text"),
        weight_fn,
        budget_share=BUDGET_SHARE,
        max_repeats=MAX_REPEATS,
    )
    return _restore_columns(repeat_rows(with_copy_counts(input_df, rates)), docs)


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE ``ids`` (empty for null text), with digests of the ids and the decoded text."""
    return encode_and_decode(_isolate_input(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode_byte_pairs),
]


def _version(df: DataFrame) -> str:
    """Return a fingerprint of a table's current files, based on their paths, sizes and modification times."""
    file_hashes = df.select(
        xxhash64(*[col("_metadata")[field] for field in FILE_FIELDS]).alias("file")
    ).distinct()
    return f"{file_hashes.agg(zeroifnull(bit_xor('file'))).first()[0] % 2**64:016x}"


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the last result.

    Each stage's result is committed as ``<output_dir>/<version of the input>/<attempt>/<stage>``, or else in the shared
    scratch space. A run on the same files and folder begins after the last committed stage.
    """
    session = get_text_session(spark)
    docs = session.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoints = BatchStore(
        session,
        JobOutput.create(spark, "corpus_pipeline", output_dir).path(_version(docs)),
    )
    committed_paths = checkpoints.committed()
    for stage_index, (name, stage) in enumerate(STAGES):
        if stage_index in committed_paths:
            docs = session.read.parquet(f"{committed_paths[stage_index]}/{name}")
        else:
            with checkpoints.batch(stage_index) as output:
                docs = output.write(
                    name, stage(session, repartition_if_needed(docs, "doc_id"), sf_dir)
                )
    return docs
