"""Customer, order and daily sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, struct, to_date, when

from modelyard.functions.numeric import finite, is_finite, round_half_even
from modelyard.operators.grouping import (
    group_summary,
    argmax_key,
    argmin_key,
    overall,
    share_of_total,
)
from modelyard.operators.joins import JOIN_ORIGINS, join_one_to_many
from modelyard.operators.series import cumulative_share
from modelyard.sources.catalog import read_table
from modelyard.sources.workspace import JobOutput

KIND_COLUMNS = {"A": "units_a", "N": "units_n", "R": "units_r"}


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_name", "c_mktsegment"
    )
    return customers.toDF("customer_id", "customer_name", "segment")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey", "o_orderkey", "o_totalprice", "o_orderpriority"
    )
    return orders.toDF("customer_id", "order_id", "amount", "priority")


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average spend for each customer with orders. Orders are aggregated before the join."""
    spending = group_summary(_read_orders(spark, data_dir), ["customer_id"], "amount")
    return spending.join(_read_customers(spark, data_dir), "customer_id").select(
        "customer_id",
        "customer_name",
        round_half_even("total", 2).alias("total_spent"),
        round_half_even("mean", 2).alias("avg_order"),
        col("n_values").alias("order_count"),
    )


def customer_order_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the inner, left, right and outer joins of customers and orders, to compare join types."""
    joined = join_one_to_many(
        _read_customers(spark, data_dir),
        _read_orders(spark, data_dir),
        "customer_id",
        list(JOIN_ORIGINS),
    )
    return joined.select(
        "join_kind", "customer_id", "order_id", "customer_name", "segment", "amount"
    )


def extreme_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest and smallest order for each priority, breaking ties by lowest order ID."""
    orders = _read_orders(spark, data_dir).dropna(subset="priority")
    return orders.groupBy("priority").agg(
        argmax_key("order_id", "amount").alias("largest_order_id"),
        F.max(finite("amount")).alias("largest_amount"),
        argmin_key("order_id", "amount").alias("smallest_order_id"),
        F.min(finite("amount")).alias("smallest_amount"),
    )


def order_revenue_concentration(
    spark: SparkSession, data_dir: str, target_share: float = 0.95
) -> DataFrame:
    """Compute cumulative revenue share by descending amount, flagging the fewest orders that reach ``target_share``."""
    orders = (
        _read_orders(spark, data_dir)
        .where(finite("amount") > 0)
        .select("order_id", "amount")
    )
    return cumulative_share(
        orders, [], [-col("amount"), "order_id"], "amount", target_share
    )


def daily_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate units by day and return flag, marking the best, worst and above-average days.

    Writes ``daily_units`` and ``kind_shares`` (each return flag's total, its percentage of all units and whether it
    is the largest).
    """
    output = JobOutput.create(spark, "daily_sales_report", output_dir)
    return_flag = col("l_returnflag")
    quantity = col("l_quantity")
    line_items = read_table(spark, data_dir, "lineitem").where(
        isnotnull("l_shipdate") & is_finite(quantity) & return_flag.isin(*KIND_COLUMNS)
    )
    unit_sums = [
        F.sum(when(return_flag == flag, quantity).otherwise(0.0)).alias(name)
        for flag, name in KIND_COLUMNS.items()
    ]
    units_by_day = line_items.groupBy(to_date("l_shipdate").alias("sale_date")).agg(
        *unit_sums
    )
    daily_df = output.write(
        "daily_units",
        units_by_day.withColumn("total_units", sum(map(col, KIND_COLUMNS.values()))),
    )
    output.write("kind_shares", share_of_total(daily_df, list(KIND_COLUMNS.values())))

    global_stats = struct(
        avg("total_units").alias("mean"),
        argmax_key("sale_date", "total_units").alias("best"),
        argmin_key("sale_date", "total_units").alias("worst"),
    )
    return daily_df.withColumn("marks", overall(daily_df, global_stats)).select(
        *daily_df.columns,
        (col("total_units") > col("marks.mean")).alias("above_average"),
        (col("sale_date") == col("marks.best")).alias("is_best"),
        (col("sale_date") == col("marks.worst")).alias("is_worst"),
    )
