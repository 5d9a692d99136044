"""Sparse training sets for high-cardinality categorical features, whose cardinality grows with the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.operators.categories import CategoryNumbering
from modelyard.operators.quotas import class_quotas, assign_splits_by_quota
from modelyard.session import run_in_parallel
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput

ORDER_CATEGORIES = ("o_custkey", "o_orderstatus", "o_orderpriority")


def order_sparse_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One-hot encode each order's customer, status and priority, and split the orders stratified by customer.

    ``indices`` holds the non-zero positions of a sparse vector of length ``width``. Orders with a null customer key
    are dropped. Writes ``numbering`` for ``CategoryNumbering.load``, the per-customer ``quotas``, and ``dataset``
    partitioned by split.
    """
    orders = (
        read_table(spark, data_dir, "orders")
        .dropna(subset="o_custkey")
        .select("o_orderkey", *ORDER_CATEGORIES)
    )
    output = JobOutput.create(spark, "order_sparse_training_set", output_dir)
    indexer, quotas = run_in_parallel(
        spark,
        lambda: CategoryNumbering.fit(
            orders, ORDER_CATEGORIES, output.path("numbering")
        ),
        lambda: output.write(
            "quotas", class_quotas(orders, "o_custkey", {"test": test})
        ),
    )
    encoded = indexer.encode(
        assign_splits_by_quota(orders, "o_orderkey", quotas, seed), "o_orderkey"
    )
    width = lit(indexer.width).cast("bigint").alias("width")
    return output.write(
        "dataset",
        encoded.select("o_orderkey", "o_custkey", "split", width, "indices"),
        ["split"],
    )
