"""Gold layer: the star schema.

* ``DimCustomers`` -- Type 1 dimension with dense surrogate keys and audit timestamps.
* ``DimProducts``  -- Type 2 dimension of product versions (see also the streaming loader).
* ``DimCategory``  -- the order value bands with stable keys (NULL band stored as ``'0'``).
* ``FactOrders``   -- one row per order with the three dimension keys, upserted on order_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import discounted_price
from starforge.operators.dedupe import greatest_first, latest_arrival, latest_per_key
from starforge.operators.history import scd2_versions, valid_at
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.merge import lookup_keys, scd1_merge
from starforge.operators.quality import expect_all_or_drop, valid_emails
from starforge.plans.silver import clean_customer_columns
from starforge.sources.feeds import FEED_COLUMNS
from starforge.sources.tables import Warehouse, max_value

# The two named quality rules a product change must pass to enter the history.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}

PRODUCT_TRACKED = ["product_name", "brand", "price"]
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "city", "state"]
FACT_DROPPED = ["customer_id", "product_id", "year", "month", "quarter", "order_category",
                "order_value_rank_year"]
CATEGORY_DEFAULT = "0"


# ---- products (Type 2) ----------------------------------------------------------------------
def product_changes(staged: DataFrame) -> DataFrame:
    """Rule-checked product changes, one per (product_id, change_seq): the latest arrival."""
    checked = expect_all_or_drop(staged.select(*FEED_COLUMNS["products"]), PRODUCT_RULES)
    return latest_arrival(checked, ["product_id", "change_seq"])


def product_versions(staged: DataFrame, carry: list[str] | None = None,
                     before: str | None = None) -> DataFrame:
    """Type 2 product history: versions ordered by ``updated_at`` then ``change_seq``, tracking
    name, brand and price, with half-open ``[valid_from, valid_to)`` ranges.

    ``carry`` keeps further columns of a version's first row, ``before`` the values it replaced."""
    versions = scd2_versions(product_changes(staged), ["product_id"],
                             ["updated_at", "change_seq"], PRODUCT_TRACKED, carry, before)
    return versions.select("product_id", *PRODUCT_TRACKED, "change_seq", "valid_from",
                           "valid_to", "is_current", *(carry or []), *([before] if before else []))


def loaded_product_versions(states: DataFrame) -> DataFrame:
    """Type 2 history of the products appended to silver, by the time of the load.

    Rows without a name open no version, and neither do rows equal to the version before."""
    return scd2_versions(states.filter("product_name IS NOT NULL"), ["product_id"], ["loaded_at"],
                         PRODUCT_TRACKED, ["discounted_price", "price_category", "is_expensive"]
                         ).drop("loaded_at")


def dim_product_rows(versions: DataFrame) -> DataFrame:
    """The stored product dimension: versions plus the discounted price."""
    return versions.select("product_id", "product_name", "brand", "price",
                           discounted_price("price").alias("discounted_price"), "change_seq",
                           "valid_from", "valid_to", "is_current")


def current_products(versions: DataFrame) -> DataFrame:
    """The open version of every product -- the lookup the fact load uses."""
    return versions.filter("is_current").select("product_id", *PRODUCT_TRACKED, "change_seq",
                                                "valid_from")


def products_at(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """Each product's version valid at ``at``."""
    return valid_at(versions, F.lit(at).cast("timestamp")).select(
        "product_id", *PRODUCT_TRACKED, "change_seq", "valid_from")


# ---- customers ------------------------------------------------------------------------------
def customer_versions(feed: DataFrame, before: str | None = None) -> DataFrame:
    """Type 2 customer history over cleaned attributes, sequenced by arrival.

    Of the rows of one customer sharing a ``landed_at`` only the greatest (landing file, then
    cleaned attributes) counts.  ``before`` names a column for the values a version replaced.
    """
    cleaned = clean_customer_columns(valid_emails(feed.select(*FEED_COLUMNS["customers"])))
    per_arrival = latest_per_key(cleaned, ["customer_id", "landed_at"],
                                 greatest_first(["landing_file"] + CUSTOMER_TRACKED))
    versions = scd2_versions(per_arrival, ["customer_id"], ["landed_at"], CUSTOMER_TRACKED,
                             before=before)
    return versions.select("customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to",
                           "is_current", *([before] if before else []))


def customers_at(versions: DataFrame, at: dt.datetime) -> DataFrame:
    return valid_at(versions, F.lit(at).cast("timestamp")).select(
        "customer_id", *CUSTOMER_TRACKED, "valid_from")


def dim_customer_rows(silver_customers: DataFrame, existing: DataFrame | None,
                      now: dt.datetime | None, merges: tuple[str, str] | None = None) -> DataFrame:
    """Type 1 merge of the silver customers into the dimension (``existing`` None: first load)."""
    return scd1_merge(silver_customers, existing, ["customer_id"], "DimCustomerKey", now,
                      merges=merges)


def load_dim_customers(wh: Warehouse, silver_customers: DataFrame,
                       now: dt.datetime | None = None, merges: tuple[str, str] | None = None
                       ) -> DataFrame:
    """Create ``gold.DimCustomers`` on first load, upsert into it afterwards (no deletes).

    ``merges`` adds two columns that count the merges which changed a customer and which did not."""
    existing = wh.read("gold", "DimCustomers") if wh.exists("gold", "DimCustomers") else None
    merged = dim_customer_rows(silver_customers, existing, now, merges)
    wh.overwrite(merged, "gold", "DimCustomers", schema="replace")
    return wh.read("gold", "DimCustomers")


# ---- categories -----------------------------------------------------------------------------
def category_rows(silver_orders: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct order bands (NULL stored as ``'0'``) with stable keys: stored values keep their
    key, unseen values are numbered from the stored maximum + 1 in ascending string order."""
    values = (silver_orders.select(F.coalesce(F.col("order_category"), F.lit(CATEGORY_DEFAULT))
                                   .alias("order_category")).distinct())
    if existing is None:
        return assign_surrogate_keys(values, ["order_category"], "DimCategoryKey", start=0)
    fresh = values.join(existing.select("order_category"), "order_category", "left_anti")
    start = max_value(existing, "DimCategoryKey", 0)
    numbered = assign_surrogate_keys(fresh, ["order_category"], "DimCategoryKey", start=start)
    return existing.select("order_category", "DimCategoryKey").unionByName(numbered)


def load_dim_category(wh: Warehouse, silver_orders: DataFrame) -> DataFrame:
    existing = wh.read("gold", "DimCategory") if wh.exists("gold", "DimCategory") else None
    wh.overwrite(category_rows(silver_orders, existing), "gold", "DimCategory",
                 schema="replace")
    return wh.read("gold", "DimCategory")


# ---- fact -----------------------------------------------------------------------------------
ORDER_TIE_BREAK = ["customer_id", "product_id", "order_date", "quantity", "total_amount",
                   "sales_channel"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order: latest arrival, then landing file, then the greatest content."""
    return latest_arrival(orders, ["order_id"], ORDER_TIE_BREAK)


def fact_rows(silver_orders: DataFrame, dim_customers: DataFrame, current: DataFrame,
              dim_category: DataFrame) -> DataFrame:
    """The order fact: the latest silver row per order with its three dimension keys.

    Orders whose customer or product is unknown keep a NULL key.  The joins are equi-joins on
    the dimension's business key; Spark broadcasts a dimension only when AQE measures it small,
    and splits a hot customer's partition with its skew-join handling otherwise.
    """
    orders = latest_orders(silver_orders).withColumn(
        "__cat", F.coalesce(F.col("order_category"), F.lit(CATEGORY_DEFAULT)))
    product_keys = current.select("product_id", F.col("product_id").alias("DimProductKey"))
    fact = lookup_keys(orders, [
        (dim_customers, "customer_id", "customer_id", "DimCustomerKey"),
        (product_keys, "product_id", "product_id", "DimProductKey"),
        (dim_category, "__cat", "order_category", "DimCategoryKey"),
    ]).drop("__cat")
    keep = [c for c in silver_orders.columns if c not in FACT_DROPPED]
    return fact.select(*keep, "DimCustomerKey", "DimProductKey", "DimCategoryKey")


def load_fact_orders(wh: Warehouse, fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Create ``gold.FactOrders`` when absent, else upsert on ``order_id``.

    ``orders`` are the silver rows that ``fact`` was made from."""
    wh.upsert(fact, "gold", "FactOrders", ["order_id"], orders.select("order_id"))
    return wh.read("gold", "FactOrders")
