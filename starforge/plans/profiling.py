"""Raw-feed profiling, arrival audits and quality reports (no storage needed)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import (describe_numeric, describe_text, invalid_emails,
                                         non_null_counts, rejected_rows, rule_failure_counts)
from starforge.plans.gold import PRODUCT_RULES, latest_orders
from starforge.sources.feeds import FEED_COLUMNS, FEED_OF_DATASET, read_feed


def profile_column_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per dataset and column: the feed's row count and the column's non-NULL count."""
    parts = [non_null_counts(read_feed(spark, feed_dir, ds), ds) for ds in FEED_OF_DATASET]
    return reduce(DataFrame.unionByName, parts)


def describe_numeric_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of order quantity, order amount and price."""
    orders = describe_numeric(read_feed(spark, feed_dir, "orders"), "orders",
                              ["quantity", "total_amount"])
    products = describe_numeric(read_feed(spark, feed_dir, "products"), "products", ["price"])
    return orders.unionByName(products)


def describe_text_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Number of values, smallest and largest of the raw text columns of orders and products."""
    orders = describe_text(read_feed(spark, feed_dir, "orders"), "orders",
                           ["sales_channel", "landing_file"])
    products = describe_text(read_feed(spark, feed_dir, "products"), "products",
                             ["product_name", "brand", "landing_file"])
    return orders.unionByName(products)


def file_health(feed: DataFrame, dataset: str) -> DataFrame:
    """Per landing file: arrival time, rows, distinct rows and rows with a NULL business key.

    Rows are first collapsed to distinct full rows with their multiplicity (partial aggregation
    map-side), then rolled up per file, so no file's rows are ever gathered in one place.
    """
    cols = FEED_COLUMNS[dataset]
    key = cols[0]
    distinct = feed.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct.groupBy("landing_file")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.sum("__n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0))
                 .alias("null_key_rows"))
            .select(F.lit(dataset).alias("dataset"), "landing_file", "landed_at",
                    F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                    F.col("null_key_rows").cast("bigint")))


def landing_file_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    parts = [file_health(read_feed(spark, feed_dir, ds), ds) for ds in FEED_OF_DATASET]
    return reduce(DataFrame.unionByName, parts)


def latest_order_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per order: the version that arrived last (corrections and re-sends resolved)."""
    return latest_orders(read_feed(spark, feed_dir, "orders").select(*FEED_COLUMNS["orders"]))


ORDER_CONTENT = ["customer_id", "product_id", "order_date", "quantity", "total_amount"]


def order_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders delivered with at least two different contents: versions, arrivals, first and
    last arrival.  Two aggregation levels: per (order, content), then per order."""
    orders = read_feed(spark, feed_dir, "orders")
    per_version = orders.groupBy("order_id", *ORDER_CONTENT).agg(
        F.count(F.lit(1)).alias("__n"), F.min("landed_at").alias("__first"),
        F.max("landed_at").alias("__last"))
    per_order = per_version.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("__n").cast("bigint").alias("arrivals"),
        F.min("__first").alias("first_landed_at"), F.max("__last").alias("last_landed_at"))
    return per_order.filter(F.col("versions") >= 2)


def customer_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer rows the e-mail check removes (NULL or without ``@``), unchanged."""
    return invalid_emails(read_feed(spark, feed_dir, "customers")
                          .select(*FEED_COLUMNS["customers"]))


def product_rule_failures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per named product rule: its expression and the number of rows failing it."""
    return rule_failure_counts(read_feed(spark, feed_dir, "products"), PRODUCT_RULES)


def product_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product rows dropped by the quality rules, with the names of the rules each failed."""
    products = read_feed(spark, feed_dir, "products").select(*FEED_COLUMNS["products"])
    return rejected_rows(products, PRODUCT_RULES)
