"""Value segmentation jobs: exact and approximate cut points, value bands and yearly ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quantiles import approx_quantiles, cuts_frame
from starforge.operators.ranking import dense_rank_desc, top_dense_ranks
from starforge.plans.silver import (ORDER_CUTS, PRICE_CUTS, order_cuts, order_category,
                                    price_cuts, product_price_columns)
from starforge.sources.feeds import read_feed

TOP_K = 3


def order_value_cuts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact tercile cuts (p, cut) of order value over every raw order row."""
    return cuts_frame(spark, order_cuts(read_feed(spark, feed_dir, "orders")))


def product_price_cuts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact 33rd, 66th and 75th percentile cuts of product price over every raw row."""
    return cuts_frame(spark, price_cuts(read_feed(spark, feed_dir, "products")))


def order_value_cuts_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Tercile cuts of order value from one mergeable sketch (rank error <= 0.01% of n)."""
    orders = read_feed(spark, feed_dir, "orders")
    return cuts_frame(spark, approx_quantiles(orders, "total_amount", list(ORDER_CUTS)))


def product_price_cuts_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    products = read_feed(spark, feed_dir, "products")
    return cuts_frame(spark, approx_quantiles(products, "price", list(PRICE_CUTS)))


def order_value_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every order row banded Low / Medium / High against the exact tercile cuts."""
    orders = read_feed(spark, feed_dir, "orders")
    cuts = order_cuts(orders)
    return orders.select("order_id", "total_amount", order_category(cuts).alias("order_category"))


def product_price_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every product row with its discounted price, price band and expensive flag."""
    products = read_feed(spark, feed_dir, "products")
    banded = product_price_columns(products, price_cuts(products))
    return banded.select("product_id", "change_seq", "price", "discounted_price",
                         "price_category", "is_expensive")


def order_rank_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every order row with its dense value rank (highest first) within its order year."""
    orders = read_feed(spark, feed_dir, "orders") \
        .select("order_id", F.year("order_date").alias("year"), "total_amount")
    return dense_rank_desc(orders, "year", "total_amount", "order_value_rank_year") \
        .select("order_id", "year", "total_amount", "order_value_rank_year")


def top_orders_per_year(spark: SparkSession, feed_dir: str, k: int = TOP_K) -> DataFrame:
    """The orders ranked in the top ``k`` values of their year (ties kept), with value band."""
    orders = read_feed(spark, feed_dir, "orders")
    cuts = order_cuts(orders)
    rows = orders.select("order_id", F.year("order_date").alias("year"), "total_amount",
                         order_category(cuts).alias("order_category"))
    return top_dense_ranks(rows, "year", "total_amount", "order_value_rank_year", k) \
        .select("order_id", "year", "total_amount", "order_category", "order_value_rank_year")
