"""History jobs: Type 2 versions of products and customers and point-in-time views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.history import as_of_join
from starforge.plans.gold import (current_products as current_of, customer_versions,
                                  customers_at, latest_orders, product_versions, products_at)
from starforge.sources.feeds import FEED_COLUMNS, read_feed

AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def product_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per product version with its half-open validity range."""
    return product_versions(read_feed(spark, feed_dir, "products"))


def current_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The current version of every product."""
    return current_of(product_versions(read_feed(spark, feed_dir, "products")))


def products_as_of(spark: SparkSession, feed_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """Each product's name, brand and price as they stood at ``at``."""
    return products_at(product_versions(read_feed(spark, feed_dir, "products")), at)


def customer_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per version of each customer's cleaned attributes, by arrival time."""
    return customer_versions(read_feed(spark, feed_dir, "customers"))


def customers_as_of(spark: SparkSession, feed_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """Each customer's attributes as they stood at ``at``."""
    return customers_at(customer_versions(read_feed(spark, feed_dir, "customers")), at)


def utc_midnight(date_col: str):
    """The instant a calendar day starts in UTC, whatever the session time zone."""
    d = F.col(date_col)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def fact_product_as_ordered(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order with the product name, brand and list price valid on its order date."""
    orders = latest_orders(read_feed(spark, feed_dir, "orders").select(*FEED_COLUMNS["orders"]))
    versions = product_versions(read_feed(spark, feed_dir, "products"))
    joined = as_of_join(orders.select("order_id", "product_id", "order_date"), versions,
                        "product_id", utc_midnight("order_date"),
                        ["product_name", "brand", "price", "valid_from"])
    return joined.select("order_id", "product_id", "order_date", "product_name", "brand",
                         F.col("price").alias("list_price"), "valid_from")


def sales_by_state_as_ordered(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and sales by the state the customer lived in on the order date, per year."""
    orders = latest_orders(read_feed(spark, feed_dir, "orders").select(*FEED_COLUMNS["orders"]))
    versions = customer_versions(read_feed(spark, feed_dir, "customers"))
    joined = as_of_join(orders.select("order_id", "customer_id", "order_date", "total_amount"),
                        versions, "customer_id", utc_midnight("order_date"),
                        ["state"])
    return (joined.groupBy("state", F.year("order_date").alias("year"))
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")))
