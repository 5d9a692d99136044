"""Jobs that validate and deduplicate run requests before training."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros, zeroifnull

from modelyard.operators.run_requests import FAST_MODE_CAPS, RunStore, validate_requests
from modelyard.sources.catalog import read_with_declared_schema
from modelyard.sources.workspace import JobOutput


def run_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's first validation error or, if valid, its layer sizes and settings subject to fast mode.

    Writes the ``valid`` requests with all effective settings, and the ``rejected`` ones with their error.
    """
    validated_df = validate_requests(
        read_with_declared_schema(spark, data_dir, "run_requests")
    )
    tables = JobOutput.create(spark, "run_request_validation", output_dir).write_all(
        valid=validated_df.where(isnull("error")),
        rejected=validated_df.where(isnotnull("error")).drop("layers"),
    )
    valid_df = tables["valid"].select(
        "request_id", "error", "use_pca", "pca_components", *FAST_MODE_CAPS, "layers"
    )
    return valid_df.unionByName(
        tables["rejected"].select("request_id", "error"), allowMissingColumns=True
    )


def _split_into_periods(requests: DataFrame, n_periods: int) -> list[DataFrame]:
    """Split requests into ``n_periods`` equal-length time ranges by ``submitted_at``."""
    ts_micros = unix_micros(col("submitted_at").cast("timestamp"))
    min_ts, max_ts = requests.agg(
        zeroifnull(F.min(ts_micros)), zeroifnull(F.max(ts_micros))
    ).first()
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * period // n_periods
        for period in range(n_periods + 1)
    ]
    return [
        requests.where((ts_micros >= start) & (ts_micros < stop))
        for start, stop in pairwise(boundaries)
    ]


def run_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert requests into the run store one period at a time, and return one row per run with its cache hit count.

    ``output_dir`` is the store's root and may already contain runs. Previously loaded requests are not counted again.
    """
    store = RunStore(spark, JobOutput.create(spark, "run_store", output_dir).root)
    requests = read_with_declared_schema(spark, data_dir, "run_requests")
    for period_df in _split_into_periods(requests, loads):
        store.load(period_df)
    cache_hits = (col("n_requests") - 1).alias("cache_hits")
    return store.runs().select(
        "first_request_id", "run_key", "dataset", "n_requests", cache_hits
    )
