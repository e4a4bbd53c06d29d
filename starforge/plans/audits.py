"""Audits of the warehouse: where landed rows went, and what changed in its dimensions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.history import change_log
from starforge.operators.quality import invalid_emails, rejected_rows
from starforge.plans.gold import (CUSTOMER_TRACKED, PRODUCT_RULES, PRODUCT_TRACKED, customer_versions,
                                  latest_orders, load_dim_customers, product_versions)
from starforge.plans.silver import latest_customers, load_customers, region_rows
from starforge.session import new_workspace
from starforge.sources.feeds import FEED_COLUMNS, read_feed
from starforge.sources.tables import Warehouse


def file_lineage(dataset: str, landed: DataFrame, rejected: DataFrame | None, stored: DataFrame
                 ) -> DataFrame:
    """Per landing file: its rows, and how many were rejected, stored and superseded.

    Each input has one row per landed row it stands for, with its ``landing_file``.  Only counts per
    file meet, so no file's or key's rows are gathered.
    """
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("landing_file", F.lit(name).alias("fate"))

    fates = [counts(landed, "rows"), counts(stored, "stored")]
    if rejected is not None:
        fates.append(counts(rejected, "rejected"))
    per_file = reduce(DataFrame.unionByName, fates).groupBy("landing_file").agg(
        *[F.count_if(F.col("fate") == fate).alias(fate) for fate in ("rows", "rejected", "stored")])
    return per_file.select(F.lit(dataset).alias("dataset"), "landing_file", "rows", "rejected",
                           "stored", (F.col("rows") - F.col("rejected") - F.col("stored"))
                           .alias("superseded"))


def landed_row_lineage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For every landing file of the four feeds, what became of its rows in one full load.

    Stored are the orders behind the fact's rows, the customers behind silver customers, the product
    changes that opened a version, and all regions.  Rejected rows failed the e-mail check or a
    product rule.  All other rows were superseded: copies, older versions and repeated states.
    """
    orders, customers, products, regions = (
        read_feed(spark, feed_dir, ds).select(*FEED_COLUMNS[ds])
        for ds in ("orders", "customers", "products", "regions"))
    return reduce(DataFrame.unionByName, [
        file_lineage("orders", orders, None, latest_orders(orders)),
        file_lineage("customers", customers, invalid_emails(customers), latest_customers(customers)),
        file_lineage("products", products, rejected_rows(products, PRODUCT_RULES),
                     product_versions(products, carry=["landing_file"])),
        file_lineage("regions", regions, None, region_rows(regions))])


def dimension_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per changed attribute of a customer or product: when, from which value, to which."""
    customers = change_log(
        customer_versions(read_feed(spark, feed_dir, "customers"), before="old"),
        "old", CUSTOMER_TRACKED, []).withColumn("change_seq", F.lit(None).cast("bigint"))
    products = change_log(
        product_versions(read_feed(spark, feed_dir, "products"), before="old"),
        "old", PRODUCT_TRACKED, ["price"])

    def log(rows: DataFrame, dataset: str, key: str) -> DataFrame:
        return rows.select(F.lit(dataset).alias("dataset"), F.col(key).alias("record_id"),
                           F.col("valid_from").alias("changed_at"), "change_seq", "attribute",
                           "old_value", "new_value", F.col("old_number").alias("old_price"),
                           F.col("new_number").alias("new_price"))

    return log(customers, "customers", "customer_id").unionByName(
        log(products, "products", "product_id"))


MERGES = ("attribute_merges", "date_only_merges")


def customer_dimension_changes(spark: SparkSession, feed_dir: str,
                               years: range = range(2020, 2027)) -> DataFrame:
    """Per customer, the merges that changed an attribute and those that only moved a date.

    The dimension is loaded once with the rows landed before each of ``years``, and once with all.
    The merge that inserts a customer does not count.
    """
    wh = Warehouse(spark, new_workspace(spark, "customer-changes"))
    feed = read_feed(spark, feed_dir, "customers")
    starts = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in years]
    loads = [feed.filter(F.col("landed_at") < F.lit(start).cast("timestamp")) for start in starts]
    for rows, now in zip([*loads, feed], [*starts, dt.datetime(years.stop, 1, 1, tzinfo=dt.timezone.utc)]):
        load_dim_customers(wh, load_customers(wh, rows), now, merges=MERGES)
    return wh.read("gold", "DimCustomers").select("customer_id", *MERGES)
