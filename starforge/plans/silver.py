"""Silver layer: cleaned and enriched tables built from the raw (bronze) rows.

Each ``*_rows`` function is a pure DataFrame transform; each ``load_*`` function writes the
result into a :class:`~starforge.sources.tables.Warehouse` and registers it in ``silver``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import (discounted_price, email_domain, full_name, lower_case,
                                             register_discount_function, title_case,
                                             unit_price, with_calendar_parts)
from starforge.operators.dedupe import latest_arrival, stamp_arrival
from starforge.operators.quality import valid_emails
from starforge.operators.quantiles import band, exact_quantiles, flag_at_least
from starforge.operators.ranking import dense_rank_desc
from starforge.sources.feeds import FEED_COLUMNS
from starforge.sources.tables import Warehouse

ORDER_CUTS = (0.33, 0.66)
PRICE_CUTS = (0.33, 0.66, 0.75)

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "full_name", "email", "domains",
                    "city", "state"]


# ---- customers ------------------------------------------------------------------------------
def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Standard casing (title case names and places, lower-case e-mail), ``domains`` and
    ``full_name``.  Nothing is trimmed."""
    cleaned = df.withColumns({
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "email": lower_case("email"),
        "city": title_case("city"),
        "state": title_case("state"),
    })
    return cleaned.withColumns({
        "domains": email_domain("email"),
        "full_name": full_name("first_name", "last_name"),
    })


def latest_customers(feed: DataFrame) -> DataFrame:
    """The latest raw row per customer among those with a valid e-mail.

    Invalid rows are filtered before the dedupe so a bad copy cannot displace a good one.
    """
    valid = valid_emails(feed.select(*FEED_COLUMNS["customers"]))
    return latest_arrival(valid, ["customer_id"],
                          ["first_name", "last_name", "email", "city", "state"])


def customer_rows(feed: DataFrame) -> DataFrame:
    """Silver customers: valid e-mails only, the latest row per customer, cleaned."""
    return clean_customer_columns(latest_customers(feed)).select(*CUSTOMER_COLUMNS)


def load_customers(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite ``silver.customers``, adding any new columns to its schema."""
    wh.overwrite(customer_rows(feed), "silver", "customers", schema="merge")
    return wh.read("silver", "customers")


# ---- orders ---------------------------------------------------------------------------------
def order_cuts(feed: DataFrame) -> dict[float, float]:
    """Exact tercile cuts of ``total_amount`` over all rows (NULL and NaN ignored)."""
    return exact_quantiles(feed, "total_amount", list(ORDER_CUTS))


def order_category(cuts: dict[float, float]):
    return band("total_amount", cuts.get(ORDER_CUTS[0]), cuts.get(ORDER_CUTS[1]))


def order_rows(feed: DataFrame, with_rank: bool = True,
               cuts: dict[float, float] | None = None) -> DataFrame:
    """Silver orders: every raw row (repeats kept) with unit price, calendar parts, value band
    and (optionally) the dense value rank within the order year."""
    base = feed.select(*FEED_COLUMNS["orders"])
    cuts = order_cuts(base) if cuts is None else cuts
    enriched = with_calendar_parts(
        base.withColumn("unit_price", unit_price("total_amount", "quantity")), "order_date")
    enriched = enriched.withColumn("order_category", order_category(cuts))
    if not with_rank:
        return enriched
    return dense_rank_desc(enriched, "year", "total_amount", "order_value_rank_year")


def load_orders(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite ``silver.orders`` keeping its schema."""
    wh.overwrite(order_rows(feed), "silver", "orders", schema="keep")
    return wh.read("silver", "orders")


# ---- products -------------------------------------------------------------------------------
def price_cuts(feed: DataFrame) -> dict[float, float]:
    return exact_quantiles(feed, "price", list(PRICE_CUTS))


def product_price_columns(df: DataFrame, cuts: dict[float, float],
                          discount=None) -> DataFrame:
    """Add ``discounted_price``, ``price_category`` and ``is_expensive`` from price cuts."""
    return df.withColumns({
        "discounted_price": discount if discount is not None else discounted_price("price"),
        "price_category": band("price", cuts.get(PRICE_CUTS[0]), cuts.get(PRICE_CUTS[1])),
        "is_expensive": flag_at_least("price", cuts.get(PRICE_CUTS[2])),
    })


def product_rows(feed: DataFrame, discount=None) -> DataFrame:
    """Latest row per non-NULL product id, with price bands cut over *all* raw rows."""
    base = feed.select(*FEED_COLUMNS["products"])
    banded = product_price_columns(base, price_cuts(base), discount)
    keyed = banded.filter(F.col("product_id").isNotNull())
    return latest_arrival(keyed, ["product_id"], ["change_seq"])


def append_new_products(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert-only load of ``silver.products``: append rows whose product id the table lacks.

    Stored rows are never updated; rerunning on the same input appends nothing.  The discount
    comes from the catalog SQL function ``silver.discounted_price``.
    """
    fn = register_discount_function(wh.spark, "silver")
    rows = product_rows(feed, discount=F.expr(f"{fn}(price)"))
    wh.append_new(rows, "silver", "products", ["product_id"])
    return wh.read("silver", "products")


def append_changed_products(wh: Warehouse, feed: DataFrame, tracked: list[str],
                            now: dt.datetime | None = None) -> DataFrame:
    """Append to ``silver.product_states`` every product that is new or changed since its last row.

    A product has changed when one of the ``tracked`` columns has.  ``loaded_at`` is the time of the
    load that appended a row; stored rows are never updated, and a rerun appends nothing.
    """
    rows = stamp_arrival(product_rows(feed), "loaded_at", now)
    wh.append_new(rows, "silver", "product_states", ["product_id"], track=tracked,
                  loaded="loaded_at")
    return wh.read("silver", "product_states")


# ---- regions --------------------------------------------------------------------------------
def region_rows(feed: DataFrame) -> DataFrame:
    """Regions pass through unchanged; ingestion bookkeeping columns are dropped."""
    return feed.select(*FEED_COLUMNS["regions"])


def load_regions(wh: Warehouse, feed: DataFrame) -> DataFrame:
    wh.overwrite(region_rows(feed), "silver", "regions", schema="replace")
    return wh.read("silver", "regions")
