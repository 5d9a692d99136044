"""End-to-end exploratory analysis of a table or dataset, written to a directory of report tables."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, col, count, explode, get, lit

from modelyard.functions.columns import DEFAULT_SEED, seeded_hash
from modelyard.operators.distributions import element_counts, histogram
from modelyard.operators.grouping import class_counts
from modelyard.operators.moments import (
    Moments,
    none_if_nan,
    pairwise_correlations,
    vector_moments,
)
from modelyard.operators.ordering import top_n_per_group
from modelyard.operators.profiling import dataset_shape, profile_columns, table_shape
from modelyard.operators.quality import measurement_report
from modelyard.operators.quantiles import summarize
from modelyard.sources.catalog import read_table
from modelyard.sources.datasets import (
    FLOWER_FEATURE_COLUMNS,
    VectorDataset,
    get_training_dataset,
)
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import JobOutput, materialize

FEATURE_SCHEMA = "feature int, n bigint, mean double, std double, target_r double, r_rank int, mean_rank int"
PREVIEW_ROWS = 8


def passenger_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing values and summary statistics for each passenger column. Writes ``report`` and ``shape``."""
    passengers = read_table(spark, data_dir, "passengers")
    tables = JobOutput.create(spark, "passenger_profile_report", output_dir).write_all(
        report=lambda: profile_columns(passengers.drop("passenger_id")),
        shape=table_shape(passengers),
    )
    return tables["report"]


def flower_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report summary statistics, invalid values and outlier counts for each flower feature.

    Writes ``report``, ``species`` (counts and balance), ``histograms`` (20 bins per feature) and ``correlations``.
    """
    flowers = read_table(spark, data_dir, "flowers")
    unpivoted = flowers.unpivot([], FLOWER_FEATURE_COLUMNS, "measure", "value")

    def compute_correlations() -> DataFrame:
        vectors = flowers.select(array(*FLOWER_FEATURE_COLUMNS).alias("measures"))
        names = lit(list(FLOWER_FEATURE_COLUMNS))
        pairs = pairwise_correlations(vectors, "measures", len(FLOWER_FEATURE_COLUMNS))
        return pairs.withColumns(
            {column: get(names, column) for column in ("feature_a", "feature_b")}
        )

    tables = JobOutput.create(spark, "flower_profile_report", output_dir).write_all(
        report=lambda: measurement_report(
            flowers, summarize(flowers, FLOWER_FEATURE_COLUMNS)
        ),
        histograms=lambda: histogram(unpivoted, "value", 20, by=["measure"]),
        correlations=compute_correlations,
        species=lambda: class_counts(
            flowers.withColumn("dataset", lit("flowers")), "dataset", "species"
        ),
    )
    return tables["report"]


def _ranks_by_magnitude(values: np.ndarray) -> np.ndarray:
    """Return 1-based ranks by descending absolute value, with NaN last.

    Values that differ only by rounding error are treated as ties, which are broken by position.
    """
    rounded = np.array([float(f"{value:.12e}") for value in np.abs(values)])
    return np.argsort(np.argsort(-rounded, kind="stable")) + 1


def _build_feature_report_rows(moments: Moments | None) -> list[tuple]:
    """Build one report row per feature. The last dimension of ``moments`` must be the target."""
    if moments is None:
        return []
    means = moments.mean[:-1]
    target_r = moments.correlation()[:-1, -1]
    stds = moments.std(ddof=1)[:-1] if moments.n > 1 else [None] * len(means)
    feature_stats = zip(
        means,
        stds,
        map(none_if_nan, target_r),
        _ranks_by_magnitude(target_r),
        _ranks_by_magnitude(means),
    )
    return [(feature, moments.n, *stats) for feature, stats in enumerate(feature_stats)]


def _overview_outputs(
    df: DataFrame, dataset: VectorDataset, output: JobOutput
) -> dict[str, Callable[[], DataFrame]]:
    def compute_shape() -> DataFrame:
        class_sizes = materialize(
            df.groupBy(dataset.label).agg(count("*").alias("n_rows")), "class-sizes"
        )
        output.write("classes", class_sizes.dropna())
        return dataset_shape(class_sizes, dataset.label, dataset.width)

    return {
        "shape": compute_shape,
        "preview": lambda: df.orderBy(dataset.key).limit(PREVIEW_ROWS),
    }


def _explore_features(
    df: DataFrame,
    dataset: VectorDataset,
    output: JobOutput,
    top: int,
    plotted: Sequence[int],
) -> DataFrame:
    if not all(0 <= feature < dataset.width for feature in plotted):
        raise ValueError(f"features are numbered 0 to {dataset.width - 1}: {plotted}")
    moments = vector_moments(
        df.select(array_append(dataset.vector, col(dataset.label)).alias("all")), "all"
    )
    report_rows = _build_feature_report_rows(moments)
    top_features = [
        feature for feature, *_, r_rank, _ in report_rows if r_rank <= max(2, top)
    ]
    correlation = moments and moments.correlation()
    pairs = [
        (a, b, none_if_nan(correlation[a, b]))
        for a in top_features
        for b in top_features
    ]
    exploded = df.withColumn("feature", explode(lit(sorted(set(plotted)))))
    feature_values = exploded.withColumn("value", get(dataset.vector, "feature"))
    return output.write_all(
        histograms=lambda: histogram(
            feature_values, "value", 30, ["feature", dataset.label]
        ),
        report=create_local_dataframe(output.spark, report_rows, FEATURE_SCHEMA),
        top_correlations=create_local_dataframe(
            output.spark, pairs, "feature_a int, feature_b int, r double"
        ),
        **_overview_outputs(df, dataset, output),
    )["report"]


def _explore_images(
    df: DataFrame, dataset: VectorDataset, output: JobOutput
) -> DataFrame:
    def compute_intensity_histogram() -> DataFrame:
        intensities = output.write("intensities", element_counts(df, dataset.vector))
        bins = histogram(intensities, "value", 50, weight="n_cells")
        return bins.select(
            "bin", "lower_edge", "upper_edge", col("n_rows").alias("n_pixels")
        )

    random_order = [seeded_hash(DEFAULT_SEED, dataset.key), dataset.key]
    samples = top_n_per_group(
        df.dropna(subset=dataset.label), [dataset.label], random_order, 1
    ).drop("place")
    return output.write_all(
        report=compute_intensity_histogram,
        samples=samples,
        **_overview_outputs(df, dataset, output),
    )["report"]


def explore_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str = "biopsies",
    output_dir: str | None = None,
    top: int = 10,
    plotted: Sequence[int] = (0, 1),
) -> DataFrame:
    """Profile a training dataset by name. Writes ``report``, ``shape``, ``classes`` and ``preview``.

    For tabular data, the report ranks the features, ``top_correlations`` holds pairwise correlations of the ``top``
    features most correlated with the target, and ``histograms`` holds per-class histograms of the ``plotted``
    features. For images, the report is the pixel intensity histogram and ``samples`` holds one image per class.
    """
    dataset = get_training_dataset(name)
    output = JobOutput.create(spark, f"explore_{name}", output_dir)
    df = dataset.complete(spark, data_dir)
    if dataset.image_shape:
        return _explore_images(df, dataset, output)
    return _explore_features(
        df.where(dataset.is_labelled()), dataset, output, top, plotted
    )


def biopsy_explorer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each biopsy feature's mean, standard deviation, target correlation and ranks. See ``explore_dataset``."""
    return explore_dataset(spark, data_dir, "biopsies", output_dir)


def garment_explorer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 50-bin histogram of pixel intensities across all garment images. See ``explore_dataset``."""
    return explore_dataset(spark, data_dir, "garment_images", output_dir)
