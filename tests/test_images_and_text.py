"""Tests for the image and text jobs, with per-pixel reference implementations of the image transforms."""

import math
import os
import unicodedata
from collections import Counter

import numpy as np
import onnxruntime
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    split,
    transform,
)

from modelyard.models.base import softmax
from modelyard.models.convolutions import ConvolutionStack
from modelyard.models.text import TextClassifier
from modelyard.plans.images.networks import (
    classify_images,
    lesion_imbalanced_training,
    lesion_pretrained_finetune,
)
from modelyard.plans.images.transforms import image_augment
from modelyard.plans.text.emotions import (
    emotion_classification,
    emotion_pretrained_inference,
)
from modelyard.sources.catalog import read_model_release, read_table
from tests.support import (
    read_rows,
    collect_sorted_records,
    write_table,
    read_output_rows,
)

IMAGE_SIZE = 10


def load_valid_images(folder) -> dict[str, np.ndarray]:
    images = {}
    for row in read_rows(folder, "lesion_images"):
        shape = row["height"], row["width"], row["channels"]
        if (
            row["pixels"]
            and min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(row["pixels"]) == math.prod(shape)
        ):
            pixels = np.array(list(row["pixels"]), float).reshape(shape)
            images[row["path"]] = pixels[
                :, :, [0, 0, 0] if shape[2] == 1 else [0, 1, 2]
            ]
    return images


def reference_resize(image: np.ndarray, size: int) -> np.ndarray:
    def interpolate(line: np.ndarray) -> np.ndarray:
        return np.interp(
            (np.arange(size) + 0.5) * len(line) / size - 0.5, np.arange(len(line)), line
        )

    return np.apply_along_axis(
        interpolate, 1, np.apply_along_axis(interpolate, 0, image)
    )


def reference_augment(image: np.ndarray, params: dict) -> np.ndarray:
    image = reference_resize(image, IMAGE_SIZE)
    image = np.fliplr(image) if params["flip_h"] else image
    image = np.flipud(image) if params["flip_v"] else image
    rotated = np.zeros_like(image)
    center = (IMAGE_SIZE - 1) / 2
    for row, column in np.ndindex(IMAGE_SIZE, IMAGE_SIZE):
        source = complex(column - center, center - row) * np.exp(
            -1j * math.radians(params["angle"])
        )
        source_row = round(center - source.imag)
        source_column = round(center + source.real)
        if 0 <= source_row < IMAGE_SIZE and 0 <= source_column < IMAGE_SIZE:
            rotated[row, column] = image[source_row, source_column]
    brightened = np.clip(rotated * params["brightness"], 0, 255)
    mean_luminance = (brightened @ [0.299, 0.587, 0.114]).mean()
    return np.clip(
        mean_luminance + params["contrast"] * (brightened - mean_luminance), 0, 255
    )


def test_augmentation_params_are_deterministic_independent_and_vary_by_epoch(
    spark, medium_tables
):
    first_run, rerun, next_epoch = (
        image_augment(spark, medium_tables, size=4, epoch=epoch)
        .toPandas()
        .set_index("path")
        .sort_index()
        .iloc[:, :5]
        for epoch in (1, 1, 2)
    )
    assert first_run.equals(rerun)
    assert (first_run["angle"] != next_epoch["angle"]).all()
    assert (
        first_run["angle"].between(-15, 15).all()
        and first_run["contrast"].between(0.8, 1.2).all()
    )
    assert first_run["flip_h"].mean() == pytest.approx(0.5, abs=0.12)
    assert np.abs(first_run.astype(float).corr().to_numpy() - np.eye(5)).max() < 0.25


def test_fine_tuning_updates_all_layers_and_saves_network(
    spark, medium_tables, output_dir
):
    predictions = lesion_pretrained_finetune(spark, medium_tables, output_dir).collect()
    classes = sorted({row.class_name for row in predictions})
    split_sizes = Counter(row.split for row in predictions)
    assert [split_sizes["train"], split_sizes["val"]] == [
        int(0.7 * len(predictions)),
        int(0.15 * len(predictions)),
    ]
    assert all(
        row.predicted_class == classes[np.argmax(row.probs)] for row in predictions
    )
    assert (
        np.mean(
            [
                row.class_name == row.predicted_class
                for row in predictions
                if row.split == "test"
            ]
        )
        >= 0.6
    )

    pretrained_layers = read_model_release(
        spark, medium_tables, "image_networks"
    ).layers
    tuned_layers = spark.read.parquet(f"{output_dir}/network").first().layers
    assert [layer.shape for layer in tuned_layers] == [
        *[layer.shape for layer in pretrained_layers[:-1]],
        [len(classes), 32],
    ]
    assert all(
        0.5 < np.corrcoef(old.weights, new.weights)[0, 1] < 1 - 1e-6
        for old, new in zip(pretrained_layers[:-1], tuned_layers)
    )
    rescored_df = classify_images(
        read_table(spark, medium_tables, "lesion_images"),
        ConvolutionStack.from_layers(tuned_layers),
    )
    probs = dict(rescored_df.select("path", "probs").collect())
    assert all(probs[row.path] == row.probs for row in predictions)


def test_loaded_convolution_stack_matches_naive_forward_pass(spark, small_tables):
    *conv_layers, head = layers = read_model_release(
        spark, small_tables, "image_networks"
    ).layers
    activations = image = np.random.default_rng(0).normal(size=(3, 62, 62))
    for stride, shape, weights, bias in conv_layers:
        weights, kernel_size = np.reshape(weights, shape), shape[-1]
        offsets = range(0, activations.shape[-1] - kernel_size + 1, stride)
        outputs = [
            [
                np.tensordot(
                    weights, activations[:, r : r + kernel_size, c : c + kernel_size], 3
                )
                for c in offsets
            ]
            for r in offsets
        ]
        activations = np.maximum(np.array(outputs) + bias, 0).transpose(2, 0, 1)
    expected = (
        np.reshape(head.weights, head.shape) @ activations.mean(axis=(1, 2)) + head.bias
    )
    network = ConvolutionStack.from_layers(layers)
    np.testing.assert_allclose(
        network.logits(image.reshape(1, -1))[0], expected, atol=1e-3
    )
    assert network.to_table(spark).first().layers == layers


def test_imbalanced_training_uses_balanced_class_weights(
    spark, medium_tables, output_dir
):
    rows = lesion_imbalanced_training(spark, medium_tables, output_dir).collect()
    class_sizes = Counter(row.class_name for row in rows if row.split == "train")
    assert all(
        row.class_weight
        == pytest.approx(
            class_sizes.total() / len(class_sizes) / class_sizes[row.class_name]
        )
        for row in rows
    )
    history = read_output_rows(output_dir, "history")
    assert [entry["rate"] for entry in history] == [0.001] * 20 + [0.0005] * 20 + [
        0.00025
    ] * 10
    assert {row.best_epoch for row in rows} == {
        np.argmin([entry["val_loss"] for entry in history]) + 1
    }

    test_rows = [row for row in rows if row.split == "test"]
    correct_counts = Counter(
        row.class_name for row in test_rows if row.class_name == row.predicted_class
    )
    recalls = [
        correct_counts[name] / size
        for name, size in Counter(row.class_name for row in test_rows).items()
    ]
    assert (
        0.5
        <= np.mean(recalls)
        == pytest.approx(
            read_output_rows(output_dir, "metrics")[0]["balanced_accuracy"]
        )
    )
    weights = {row.path: row.class_weight for row in rows}
    val_rows = [
        row
        for row in read_output_rows(output_dir, "predictions")
        if row["split"] == "val"
    ]
    losses = [-math.log(row["probs"][row["label"]]) for row in val_rows]
    weighted_loss = np.average(
        losses, weights=[weights[row["path"]] for row in val_rows]
    )
    assert min(entry["val_loss"] for entry in history) == pytest.approx(
        weighted_loss, abs=1e-5
    )


def test_single_image_yields_empty_training_split(spark, tmp_path):
    image = {"path": "mole/a", "height": 1, "width": 1, "channels": 1, "pixels": b"x"}
    (row,) = lesion_imbalanced_training(
        spark, write_table(tmp_path, "lesion_images", [image])
    ).collect()
    assert tuple(row) == ("mole/a", "mole", "test", 0.0, "mole", 1.0, 50)


def test_pretrained_transformer_meets_accuracy_threshold(
    spark, medium_tables, output_dir
):
    rows = collect_sorted_records(
        emotion_pretrained_inference(spark, medium_tables, output_dir)
    )
    assert len(rows) == len(read_rows(medium_tables, "emotion_texts"))
    assert read_output_rows(output_dir, "validation_metrics")[0]["accuracy"] >= 0.6


def test_pretrained_transformer_truncates_input_to_127_words(
    spark, small_tables, tmp_path
):
    release = max(
        read_rows(small_tables, "text_classifiers"), key=lambda row: row["model_id"]
    )
    vocab = release["vocabulary"]
    session = onnxruntime.InferenceSession(release["model_file"])
    texts = [
        None,
        "?!",
        f"{vocab[9].upper()}_{vocab[20]}-{vocab[31]}\u0301 {vocab[44]}²",
        " ".join(vocab[100:400]),
    ]
    rows = [
        {"text_id": text_id, "text": text, "split": "test"}
        for text_id, text in enumerate(texts)
    ]
    scored_df = emotion_pretrained_inference(
        spark, write_table(tmp_path, "emotion_texts", rows), models_dir=small_tables
    )
    for row, text in zip(
        collect_sorted_records(scored_df, "text_id"), texts, strict=True
    ):
        normalized = "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in (text or "").lower()
        )
        token_ids = [
            vocab.index(word if word in vocab else "[UNK]")
            for word in ["[CLS]", *normalized.split()[:127]]
        ]
        probs = softmax(
            session.run(
                None,
                {"input_ids": [token_ids], "attention_mask": [[1] * len(token_ids)]},
            )[0]
        )
        assert (row["prediction"], row["confidence"]) == (
            probs.argmax(),
            pytest.approx(probs.max(), abs=1e-4),
        )


def test_text_classifier_keeps_terms_found_in_only_one_document(spark):
    texts_df = spark.createDataFrame(
        [("so glad", 0), ("so gloomy", 1), ("so cross", 2)], "text string, label int"
    )
    classified_df = TextClassifier.fit(texts_df, "text", "label").classify(
        texts_df, "text"
    )
    assert all(row.prediction == row.label for row in classified_df.collect())


def test_large_vocabulary_is_not_truncated(spark, output_dir):
    text_col = array_join(
        transform(sequence(lit(1), lit(100)), lambda n: concat_ws("x", "topic", n)), " "
    )
    topics_df = spark.range(6_000).selectExpr(
        "id % 3000 AS topic", "int(id % 2) AS label"
    )
    model = TextClassifier.fit(topics_df.withColumn("text", text_col), "text", "label")
    words_df = topics_df.where("id < 3000").withColumn(
        "_text", explode(split(text_col, " "))
    )
    *preprocessing_stages, vectorizer, _ = model.stages.stages
    slots = (
        PipelineModel(preprocessing_stages)
        .transform(words_df)
        .select(col("_slots")[0])
        .toArrow()[0]
        .to_pylist()
    )
    vectorizer.save(output_dir)
    assert len(slots) == 300_000 and set(slots) <= set(
        read_output_rows(output_dir, "data")[0]["vocabulary"]
    )


def test_emotion_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, medium_tables, output_dir
):
    scored_rows = collect_sorted_records(
        emotion_classification(spark, medium_tables, output_dir), "text_id"
    )
    holdout_rows = [
        row
        for row in scored_rows
        if row["split"] != "train" and row["label"] is not None
    ]
    assert np.mean([row["label"] == row["prediction"] for row in holdout_rows]) >= 0.72
    assert read_output_rows(output_dir, "validation_metrics")[0]["macro_f1"] >= 0.6
    texts_df = read_table(spark, medium_tables, "emotion_texts").select(
        "text_id", "text"
    )
    rescored_rows = collect_sorted_records(
        TextClassifier.load(spark, f"{output_dir}/model").classify(texts_df, "text"),
        "text_id",
    )
    assert [row["prediction"] for row in rescored_rows] == [
        row["prediction"] for row in scored_rows
    ]
