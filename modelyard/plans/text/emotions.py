"""Tokenization and classification jobs for the emotion text dataset."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.models.pretrained import MAX_MODEL_BYTES, PretrainedClassifier
from modelyard.models.text import TextClassifier
from modelyard.operators.grouping import value_counts
from modelyard.operators.metrics import averaged_metrics
from modelyard.operators.tokenization import MAX_VOCABULARY_BYTES, tokenize
from modelyard.session import run_in_parallel
from modelyard.sources.catalog import read_model_release, read_table
from modelyard.sources.filesystem import broadcast_file
from modelyard.sources.workspace import JobOutput

N_EMOTIONS = 6
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256


def default_vocabulary() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary_file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emotion_texts", spread=True).select(
        "text_id", "split", "label", "text"
    )


def _filter_labelled_split(texts: DataFrame, split: str) -> DataFrame:
    return texts.where(
        (col("split") == split) & col("label").between(0, N_EMOTIONS - 1)
    )


def _write_and_evaluate(predictions: DataFrame, output: JobOutput) -> DataFrame:
    saved_df = output.write("predictions", predictions)
    output.write_all(
        split_sizes=value_counts(saved_df, "split"),
        validation_metrics=averaged_metrics(
            _filter_labelled_split(saved_df, "validation"), ["split"]
        ),
    )
    return saved_df


def emotion_tokenize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_file: str | None = None,
    max_length: int = 128,
    pad_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Encode each text as fixed-length token IDs and an attention mask.

    Writes ``tokens``, including labels, partitioned by split.
    """
    texts = _read_texts(spark, data_dir)
    tokens = tokenize(
        texts, "text", vocabulary_file or default_vocabulary(), max_length, pad_id
    )
    saved_df = JobOutput.create(spark, "emotion_tokenize", output_dir).write(
        "tokens", tokens, partition_by=["split"]
    )
    # An empty partition value is read back as null.
    return saved_df.drop("label").fillna("", "split")


def emotion_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a classifier on the train split and predict an emotion and confidence score for each text.

    Writes ``predictions``, ``split_sizes``, ``validation_metrics``, and the ``model`` for ``TextClassifier.load``.
    """
    output = JobOutput.create(spark, "emotion_classification", output_dir)
    texts = _read_texts(spark, data_dir)
    model = TextClassifier.fit(_filter_labelled_split(texts, "train"), "text", "label")
    predictions, _ = run_in_parallel(
        spark,
        lambda: _write_and_evaluate(model.classify(texts, "text").drop("text"), output),
        lambda: model.save(spark, output.path("model")),
    )
    return predictions


def emotion_pretrained_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    model_id: int | None = None,
    truncate: bool = True,
) -> DataFrame:
    """Predict an emotion and confidence score for each text with a pretrained transformer, without fine-tuning.

    Loads release ``model_id`` (default: latest) from the ``text_classifiers`` table in ``models_dir``, or in
    ``data_dir`` if that is unset. The model accepts up to 127 words; if ``truncate`` is false, longer texts are
    processed in full using windows. Writes the same reports as ``score_texts_with_onnx``.
    """
    release = read_model_release(
        spark, models_dir or data_dir, "text_classifiers", model_id
    )
    model = PretrainedClassifier.of_words(
        spark, release.model_file, release.vocabulary, truncate
    )
    output = JobOutput.create(spark, "emotion_pretrained_inference", output_dir)
    return _write_and_evaluate(
        model.classify(_read_texts(spark, data_dir), "text"), output
    )


def score_texts_with_onnx(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    output_dir: str | None = None,
    vocabulary_file: str | None = None,
    pad_id: int = END_OF_TEXT_ID,
    max_length: int = 128,
    opening: Sequence[int] = (),
    closing: Sequence[int] = (),
) -> DataFrame:
    """Predict a label and confidence score for each text with a pretrained transformer in ONNX format.

    See ``PretrainedClassifier`` for the parameters. Writes ``predictions``, ``split_sizes`` and ``validation_metrics``.
    """
    weights = broadcast_file(spark, model_file, MAX_MODEL_BYTES)
    vocabulary = broadcast_file(
        spark, vocabulary_file or default_vocabulary(), MAX_VOCABULARY_BYTES
    )
    model = PretrainedClassifier(
        weights, vocabulary, pad_id, max_length, opening, closing
    )
    output = JobOutput.create(spark, "score_texts_with_onnx", output_dir)
    return _write_and_evaluate(
        model.classify(_read_texts(spark, data_dir), "text"), output
    )
