"""How customers come back, what they buy together, and how closed months are restated.

All three jobs count each order once, in its latest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.dedupe import latest_arrival
from starforge.plans.gold import ORDER_TIE_BREAK, latest_orders
from starforge.session import checkpoint_root
from starforge.sources.feeds import read_feed

# One pair of products must be shared by one in this many customers.
CUSTOMERS_PER_PAIR = 200
FIRST_REPORT, LAST_REPORT = dt.date(2019, 2, 1), dt.date(2026, 7, 1)


def clean_amount() -> Column:
    """The order value, without NaN."""
    return F.when(~F.isnan("total_amount"), F.col("total_amount"))


def customer_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retention(latest_orders(read_feed(spark, feed_dir, "orders")))


def retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in every later month.

    ``orders`` has one row per order; those without a customer or a date do not count.  Orders are
    first summed per customer and month, so a busy account is a few rows before anything is joined
    to its first month.
    """
    month = F.trunc("order_date", "MM")
    active = (orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .groupBy("customer_id", month.alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(clean_amount()).alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    monthly = (active.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                    F.round(F.sum("sales"), 2).alias("sales")))
    # Every customer orders in their first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers")))
    return monthly.select("cohort_month", "months_since",
                          size.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
                          "customers", "orders", "sales")


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    return common_pairs(latest_orders(read_feed(spark, feed_dir, "orders")))


def common_pairs(orders: DataFrame, customers_per_pair: int = CUSTOMERS_PER_PAIR) -> DataFrame:
    """Pairs of products that one in ``customers_per_pair`` customers bought both of, with their lift.

    Both products of such a pair are as common themselves.  There are at most
    ``customers_per_pair`` times as many common products as a customer buys on average, whatever the
    number of customers.  Baskets are cut down to them before pairs are formed, equal baskets are
    paired once, and pairs are summed in each task before they are shuffled.
    """
    checkpoint_root(orders.sparkSession)
    bought = (orders.select("customer_id", "product_id").dropna().distinct().checkpoint())
    n = bought.select("customer_id").distinct().count()
    common = (bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
              .filter(F.col("customers") * customers_per_pair >= n))
    baskets = (bought.join(common.select("product_id"), "product_id", "left_semi")
               .groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
               .filter(F.size("basket") > 1)
               .groupBy("basket").agg(F.count(F.lit(1)).alias("times")))
    pairs = (baskets.select("times", "basket", F.posexplode("basket").alias("at", "product_a"))
             .select("times", "product_a",
                     F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("times").alias("customers_both"))
             .filter(F.col("customers_both") * customers_per_pair >= n))
    a, b = (common.select(F.col("product_id").alias(f"product_{side}"),
                          F.col("customers").alias(f"customers_{side}")) for side in "ab")
    lift = (F.col("customers_both") * F.lit(n)).cast("double") / (F.col("customers_a") * F.col("customers_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                    lift.alias("lift")))


def monthly_sales_restated(spark: SparkSession, feed_dir: str) -> DataFrame:
    return restated_sales(read_feed(spark, feed_dir, "orders"), FIRST_REPORT, LAST_REPORT)


def restated_sales(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sales per order month as known at every month start from ``first`` to ``last`` (UTC).

    A version of an order counts from the first report after its arrival up to the report that
    knows a later one.  Versions are summed by month and those two dates, and only these few sums
    are repeated for the reports between them.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    known = orders.withColumn("known", F.greatest(F.add_months(F.trunc(day, "MM"), 1), F.lit(first)))
    # One version per order and report is left, so an order sent very often is still a few rows.
    versions = latest_arrival(known.filter(F.col("known") <= F.lit(last)), ["order_id", "known"],
                              ORDER_TIE_BREAK)
    replaced = F.lead("known").over(Window.partitionBy("order_id").orderBy("known"))
    until = F.coalesce(F.add_months(replaced, -1), F.lit(last))
    spans = (versions.select("known", until.alias("until"), F.trunc("order_date", "MM").alias("month"),
                             clean_amount().alias("amount"))
             .groupBy("known", "until", "month")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("sales")))
    reports = F.explode(F.sequence("known", "until", F.expr("INTERVAL 1 MONTH")))
    return (spans.select(reports.alias("as_of"), "month", "orders", "sales")
            .groupBy("as_of", "month")
            .agg(F.sum("orders").alias("orders"), F.round(F.sum("sales"), 2).alias("sales")))
