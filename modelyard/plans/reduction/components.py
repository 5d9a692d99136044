"""Covariance, principal component analysis (PCA) and the effect of PCA on model quality."""

from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import Transform, predict_with_models
from modelyard.models.network import Network
from modelyard.models.network_training import (
    NetworkSettings,
    TrainingLog,
    network_trainer,
)
from modelyard.operators.blocks import (
    Block,
    CachedBlocks,
    Trainer,
    in_stacks,
    map_blocks,
)
from modelyard.operators.metrics import is_correct, outcome_counts, outcome_metrics
from modelyard.operators.moments import cached_moments, vector_moments
from modelyard.operators.pca import SPECTRUM_SCHEMA, PrincipalComponents
from modelyard.operators.scaling import StandardScaler
from modelyard.operators.splitting import train_test_split
from modelyard.sources.datasets import BIOPSIES, GARMENTS, MAX_INTENSITY
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput

ABLATION_LAYERS = (64, 32)
MIN_IMPROVEMENT = 1e-4
VARIANT_SCHEMA = "variant string, n_test bigint, n_features int, variance_kept double, n_params bigint"


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample covariances of each garment pixel, with intensities scaled to [0, 1]."""
    moments = vector_moments(GARMENTS.complete(spark, data_dir), "pixels")
    rows = []
    if moments and moments.n > 1:
        rows = zip(
            range(GARMENTS.width),
            moments.mean / MAX_INTENSITY,
            moments.covariance() / MAX_INTENSITY**2,
        )
    return create_local_dataframe(
        spark, rows, "pixel int, mean double, covariances array<double>"
    )


def pca_spectrum(
    spark: SparkSession, data_dir: str, variance_threshold: float = 0.95
) -> DataFrame:
    """Return the explained variance of each principal component of the standardised biopsy features.

    Flags the fewest components whose cumulative explained variance ratio reaches ``variance_threshold``.
    """
    moments = vector_moments(BIOPSIES.complete(spark, data_dir), "features")
    if not (moments and moments.varies.any()):
        return create_local_dataframe(spark, [], SPECTRUM_SCHEMA)
    return PrincipalComponents.of(moments, StandardScaler.of(moments)).spectrum(
        spark, variance_threshold
    )


def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project all garment images onto the first two principal components, fitted on the labelled images.

    Writes ``components`` and ``variance``.
    """
    images = GARMENTS.complete(spark, data_dir)
    moments = vector_moments(images.where(isnotnull("label")), "pixels")
    if not (moments and moments.n >= 3):
        return create_local_dataframe(
            spark, [], "image_id bigint, label int, pc1 double, pc2 double"
        )
    pca_2d = PrincipalComponents.of(
        moments, StandardScaler.centring(moments, MAX_INTENSITY)
    ).first(2)
    JobOutput.create(spark, "pca_projection", output_dir).write_all(
        components=pca_2d.to_table(spark),
        variance=pca_2d.spectrum(spark, share=1.0).drop("kept"),
    )
    return map_blocks(
        images,
        ["image_id", "label"],
        ["pixels"],
        lambda pixels: pca_2d.apply(pixels).T,
        "pc1 double, pc2 double",
    )


class _Variant(NamedTuple):
    """A preprocessing variant: its transform, output dimension and fraction of variance retained."""

    prepare: Transform
    width: int
    variance_kept: float

    @classmethod
    def of(cls, components: PrincipalComponents) -> "_Variant":
        return cls(
            components.apply, len(components.axes), float(components.ratios.sum())
        )


def _train_variants(
    blocks: CachedBlocks,
    variants: Mapping[str, _Variant],
    settings: NetworkSettings,
    checkpoint_dir: str | None,
) -> dict[str, Network]:
    """Train one network per variant, sharing each pass over the data."""

    def preprocess(block: Block) -> Block:
        inputs = {
            name: variant.prepare(block["features"]).astype(np.float32)
            for name, variant in variants.items()
        }
        return inputs | {"label": block["label"], "draw": block["draw"]}

    def build_trainer(name: str) -> Trainer:
        initial_network = Network.dense(
            variants[name].width, ABLATION_LAYERS, BIOPSIES.n_classes, settings.seed
        )
        log = checkpoint_dir and TrainingLog(
            f"{checkpoint_dir}/{name}", blocks, initial_network, settings
        )
        return network_trainer(
            initial_network, itemgetter(name, "label"), None, settings, log
        )

    with CachedBlocks(
        blocks.spark, blocks.rdd.map(preprocess).mapPartitions(in_stacks)
    ) as preprocessed:
        return {
            name: result.last
            for name, result in zip(
                variants, preprocessed.fit(*map(build_trainer, variants))
            )
        }


def pca_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 500,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare model quality and size using all biopsy features, PCA at 95% variance and two-component PCA.

    Each variant trains the same architecture on all non-test rows until the training loss converges. Writes
    ``variance``, the per-split ``class_shares``, the test ``predictions`` and ``test_points`` (the test rows projected
    onto two components, with misclassifications flagged). If ``output_dir`` is set, checkpoints are saved under
    ``progress`` so that an interrupted run resumes on restart.
    """
    examples = BIOPSIES.examples(spark, data_dir)
    split = train_test_split(
        examples, "id", "label", test=0.2, seed=seed
    ).require_training_rows()
    train_df, test_df = (
        examples.where(split.column == split_name) for split_name in ("train", "test")
    )
    with CachedBlocks.shuffled(
        train_df, "id", split.size("train") * BIOPSIES.width, seed
    ) as blocks:
        moments = cached_moments(blocks, covariance=True)
        components = PrincipalComponents.of(moments, StandardScaler.of(moments))
        pca_2d = components.first(2)
        variants = {
            "all": _Variant(components.scaler.apply, BIOPSIES.width, 1.0),
            "pca_95": _Variant.of(components.first(components.needed_for(0.95))),
            "pca_2": _Variant.of(pca_2d),
        }
        settings = NetworkSettings(
            epochs,
            "train_loss",
            tolerance=MIN_IMPROVEMENT,
            batch_size=batch_size,
            seed=seed,
        )
        networks = _train_variants(
            blocks, variants, settings, output_dir and f"{output_dir}/progress"
        )

    output = JobOutput.create(spark, "pca_ablation", output_dir).without("predictions")
    projected = map_blocks(
        test_df,
        test_df.columns,
        ["features"],
        lambda x: pca_2d.apply(x).T,
        "pc1 double, pc2 double",
    )
    models = {
        name: (variant.prepare, networks[name]) for name, variant in variants.items()
    }
    predictions = output.write(
        "predictions",
        predict_with_models(projected, models, ["id", "label", "pc1", "pc2"]),
    )
    points = predictions.where(col("model") == "pca_2").withColumn(
        "misclassified", ~is_correct()
    )
    output.write_all(
        test_points=points,
        variance=components.spectrum(spark, 0.95),
        class_shares=split.report(spark),
    )

    variant_rows = [
        (
            name,
            split.size("test"),
            variant.width,
            variant.variance_kept,
            len(networks[name].parameters),
        )
        for name, variant in variants.items()
    ]
    confusion_counts = predictions.groupBy(col("model").alias("variant")).agg(
        *outcome_counts()
    )
    f1 = outcome_metrics()["f1"]
    n_wrong = col("fp") + col("fn")
    metrics = confusion_counts.select(
        "variant", f1.alias("f1"), n_wrong.alias("n_wrong")
    )
    return create_local_dataframe(spark, variant_rows, VARIANT_SCHEMA).join(
        metrics, "variant"
    )
