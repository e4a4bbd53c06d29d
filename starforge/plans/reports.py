"""Star-schema reports: sales by customer, product, state, band and month, brand and year,
plus the load check of unmatched dimension keys.

Every report aggregates the fact on its dimension key first (partial aggregation map-side, so a
hot customer or product costs one row per task) and only then joins the dimension, whose rows are
one per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.gold import (category_rows, current_products, dim_customer_rows,
                                  fact_rows, product_versions)
from starforge.plans.silver import customer_rows, order_rows
from starforge.sources.feeds import read_feed
from starforge.sources.tables import Warehouse

LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@dataclass
class StarSchema:
    fact: DataFrame
    dim_customers: DataFrame
    current_products: DataFrame
    dim_category: DataFrame


def build_star(spark: SparkSession, feed_dir: str, now: dt.datetime = LOAD_TIME) -> StarSchema:
    """First load of the star schema over all raw rows, kept as DataFrames."""
    silver_orders = order_rows(read_feed(spark, feed_dir, "orders"), with_rank=False)
    dim_customers = dim_customer_rows(customer_rows(read_feed(spark, feed_dir, "customers")),
                                      None, now)
    current = current_products(product_versions(read_feed(spark, feed_dir, "products")))
    dim_category = category_rows(silver_orders, None)
    fact = fact_rows(silver_orders, dim_customers, current, dim_category)
    return StarSchema(fact, dim_customers, current, dim_category)


def star_from_warehouse(wh: Warehouse) -> StarSchema:
    """The star schema as stored in a warehouse (current product versions only)."""
    return StarSchema(fact=wh.read("gold", "FactOrders"),
                      dim_customers=wh.read("gold", "DimCustomers"),
                      current_products=current_products(wh.read("gold", "DimProducts")),
                      dim_category=wh.read("gold", "DimCategory"))


def _measures():
    return [F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("__units"),
            F.sum("total_amount").alias("sales")]


def _units():
    return F.coalesce(F.col("__units"), F.lit(0)).cast("bigint").alias("units")


def sales_by_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales_by_customer_of(build_star(spark, feed_dir))


def sales_by_customer_of(star: StarSchema) -> DataFrame:
    """Orders, units and sales per customer key, with the customer's id and full name."""
    per_key = star.fact.groupBy("DimCustomerKey").agg(*_measures())
    dim = star.dim_customers.select("DimCustomerKey", "customer_id", "full_name")
    return per_key.join(dim, "DimCustomerKey", "left").select(
        "DimCustomerKey", "customer_id", "full_name", "orders", _units(), "sales")


def sales_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales_by_product_of(build_star(spark, feed_dir))


def sales_by_product_of(star: StarSchema) -> DataFrame:
    """Orders, units and sales per product key, with the current name and brand."""
    per_key = star.fact.groupBy("DimProductKey").agg(*_measures())
    dim = star.current_products.select(F.col("product_id").alias("DimProductKey"),
                                       "product_name", "brand")
    return per_key.join(dim, "DimProductKey", "left").select(
        "DimProductKey", "product_name", "brand", "orders", _units(), "sales")


def sales_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales_by_state_of(build_star(spark, feed_dir))


def sales_by_state_of(star: StarSchema) -> DataFrame:
    """Orders, buying customers and sales per customer state."""
    per_key = star.fact.groupBy("DimCustomerKey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"))
    dim = star.dim_customers.select("DimCustomerKey", "state")
    joined = per_key.join(dim, "DimCustomerKey", "left")
    return joined.groupBy("state").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("DimCustomerKey").alias("customers"),
        F.sum("sales").alias("sales"))


def sales_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Regional sales through the region that each customer's state belongs to."""
    states = spark.read.parquet(f"{feed_dir.rstrip('/')}/region_state_feed.parquet")
    return sales_by_region_of(build_star(spark, feed_dir), states,
                              read_feed(spark, feed_dir, "regions"))


def sales_by_region_of(star: StarSchema, states: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders, buying customers and sales per region; without a region they form one row.

    ``states`` assigns states to regions and ``regions`` names them; of several rows for one state
    or region the last landed counts.  NULL and NaN amounts are left out of the sales.
    """
    def last(df: DataFrame, key: str, value: str) -> DataFrame:
        return df.groupBy(key).agg(F.max(F.struct("landed_at", "landing_file", value)).alias("row")
                                   ).select(key, F.col(f"row.{value}").alias(value))

    place = F.lower(F.trim("state")).alias("state")
    assigned = last(states.filter("state IS NOT NULL").select(
        place, "landed_at", "landing_file", F.col("region_id").cast("bigint")), "state", "region_id")
    named = last(regions.filter("region_id IS NOT NULL").select(
        F.col("region_id").cast("bigint"), "landed_at", "landing_file", "region"),
        "region_id", "region")
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    per_key = star.fact.groupBy("DimCustomerKey").agg(F.count(F.lit(1)).alias("orders"),
                                                      F.sum(amount).alias("sales"))
    return (per_key.join(star.dim_customers.select("DimCustomerKey", place), "DimCustomerKey", "left")
            .join(assigned, "state", "left").groupBy("region_id").agg(
                F.sum("orders").alias("orders"), F.count("DimCustomerKey").alias("customers"),
                F.sum("sales").alias("sales"))
            .join(named, "region_id", "left")
            .select("region_id", "region", "orders", "customers", "sales"))


def sales_by_category_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales_by_category_month_of(build_star(spark, feed_dir))


def sales_by_category_month_of(star: StarSchema) -> DataFrame:
    """Orders, sales and mean unit price per year, month and value band."""
    unit = F.col("unit_price")
    clean_unit = F.when(~F.isnan(unit), unit)
    per_key = star.fact.groupBy(F.year("order_date").alias("year"),
                                F.month("order_date").alias("month"), "DimCategoryKey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"),
        F.sum(clean_unit).alias("__usum"), F.count(clean_unit).alias("__ucnt"))
    joined = per_key.join(star.dim_category, "DimCategoryKey", "left")
    return joined.groupBy("year", "month", "order_category").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("sales").alias("sales"),
        (F.sum("__usum") / F.when(F.sum("__ucnt") > 0, F.sum("__ucnt"))).alias("avg_unit_price"))


def sales_by_brand_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales_by_brand_year_of(build_star(spark, feed_dir))


def sales_by_brand_year_of(star: StarSchema) -> DataFrame:
    """Orders, units and sales per current brand and order year."""
    per_key = star.fact.groupBy("DimProductKey", F.year("order_date").alias("year")).agg(
        *_measures())
    dim = star.current_products.select(F.col("product_id").alias("DimProductKey"), "brand")
    joined = per_key.join(dim, "DimProductKey", "left")
    return joined.groupBy("brand", "year").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("__units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("sales").alias("sales"))


def unmatched_dimension_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact rows without a customer, product or category key (one row)."""
    return unmatched_dimension_keys_of(build_star(spark, feed_dir))


def unmatched_dimension_keys_of(star: StarSchema) -> DataFrame:
    """Fact rows without a customer, product or category key (one row)."""
    fact = star.fact
    return fact.agg(F.count(F.lit(1)).alias("orders"),
                    F.count_if(F.col("DimCustomerKey").isNull()).alias("no_customer_key"),
                    F.count_if(F.col("DimProductKey").isNull()).alias("no_product_key"),
                    F.count_if(F.col("DimCategoryKey").isNull()).alias("no_category_key"))
