"""Catalog of input tables, with their required schemas and readers."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from modelyard.session import core_count
from modelyard.sources.filesystem import count_row_groups

SCHEMAS = {
    "passengers": (
        "passenger_id bigint, full_name string, survived string, pclass int, sex string, age double, sibsp int, "
        "parch int, fare double, embarked string, who string, deck string, embark_town string, alone boolean"
    ),
    "flowers": (
        "flower_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "species string"
    ),
    "biopsies": "sample_id bigint, features array<double>, target int",
    "garment_images": "image_id bigint, pixels array<smallint>, label int",
    "lesion_images": "path string, height int, width int, channels int, pixels binary",
    "emotion_texts": "text_id bigint, text string, label int, split string",
    "run_requests": (
        "request_id bigint, submitted_at timestamp_ntz, dataset string, test_size double, random_state int, "
        "standardize_features boolean, use_pca boolean, pca_components int, fast_mode boolean, logreg_c double, "
        "logreg_max_iter int, rf_n_estimators int, rf_max_depth int, gb_n_estimators int, gb_learning_rate double, "
        "mlp_hidden_layer_sizes string, mlp_alpha double, mlp_max_iter int, mlp_early_stopping boolean"
    ),
    "model_outputs": (
        "experiment_id bigint, model string, split string, epoch int, example_id bigint, label int, "
        "probs array<double>, logged_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id bigint, algorithm string, environment string, n_envs int, solved_reward double, group_size int, "
        "beta double, started_at timestamp_ntz"
    ),
    "transitions": (
        "run_id bigint, episode bigint, step int, state int, action int, reward double, next_state int, "
        "terminated boolean, truncated boolean, state_value double, next_value double, log_prob double, "
        "new_log_prob double, logged_at timestamp_ntz"
    ),
    "policy_samples": "run_id bigint, step int, draw int, candidate int, reward double",
    "responses": (
        "response_id bigint, prompt_id bigint, response string, reward double, factual_correctness int, "
        "completeness int, safety int, readability int, old_prob double, new_prob double, ref_prob double"
    ),
    "text_classifiers": "model_id bigint, vocabulary array<string>, model_file binary",
    "image_networks": (
        "network_id bigint, layers array<struct<stride:int,shape:array<int>,weights:array<float>,bias:array<float>>>"
    ),
    "customer": "c_custkey bigint, c_name string, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderpriority string",
    "lineitem": (
        "l_quantity double, l_extendedprice double, l_discount double, l_returnflag string, l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double, props string",
    "documents": "doc_id bigint, lang string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
MAX_INSPECTED_FILES = 16


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def declared_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to type for a catalog table, in schema order."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(SCHEMAS)}")
    return dict(field.split(" ") for field in SCHEMAS[table].split(", "))


def check_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped declared column. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected} but is {actual_types.get(name, 'absent')}"
        for name, expected in declared_types(table).items()
        if actual_types.get(name, "").removesuffix("_ntz")
        != expected.removesuffix("_ntz")
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")


def read_with_declared_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table using its declared schema, without validation. Columns missing from a file are read as null."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def _has_too_few_row_groups(df: DataFrame) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) > MAX_INSPECTED_FILES:
        return False
    return 2 * sum(
        count_row_groups(spark, unquote(file)) for file in files
    ) <= core_count(spark)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet table by ``key`` across all cores if it has too few row groups to utilise the cluster."""
    return (
        df.repartition(core_count(df.sparkSession), key)
        if _has_too_few_row_groups(df)
        else df
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and validate its schema.

    Set ``spread`` before expensive per-row work: a table with too few row groups to utilise the cluster is then
    repartitioned across all cores by its first declared column. Larger tables are not shuffled.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    check_schema(df, table)
    return (
        repartition_if_needed(df, next(iter(declared_types(table)))) if spread else df
    )


def read_model_release(
    spark: SparkSession, data_dir: str, table: str, release_id: int | None = None
) -> Row:
    """Return the row for ``release_id`` from a model table, defaulting to the latest release (highest ID)."""
    models = read_table(spark, data_dir, table)
    key = next(iter(declared_types(table)))
    row = (
        (models if release_id is None else models.where(models[key] == release_id))
        .orderBy(key, ascending=False)
        .first()
    )
    if row is None:
        raise ValueError(f"table {table} holds no such release")
    return row
