"""Readers for the raw landing feeds.

Each feed is one Parquet table of landed rows; ``landing_file`` names the file a row arrived in
and ``landed_at`` that file's arrival time.  Datasets use the lower-case names of the warehouse
(orders, customers, products, regions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_OF_DATASET = {
    "orders": "order_feed",
    "customers": "customer_feed",
    "products": "product_feed",
    "regions": "region_feed",
}

# The columns each feed carries, in feed order; the first is the dataset's business key.
FEED_COLUMNS = {
    "orders": ["order_id", "customer_id", "product_id", "order_date", "quantity",
               "total_amount", "sales_channel", "landing_file", "landed_at"],
    "customers": ["customer_id", "first_name", "last_name", "email", "city", "state",
                  "landing_file", "landed_at"],
    "products": ["product_id", "product_name", "brand", "price", "updated_at", "change_seq",
                 "landing_file", "landed_at"],
    "regions": ["region_id", "region", "landing_file", "landed_at"],
}


# Types of columns that are not text, for files from before a column existed.
FEED_TYPES = {
    "order_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "order_date": "date",
    "quantity": "int", "total_amount": "double", "price": "double", "updated_at": "timestamp",
    "change_seq": "bigint", "region_id": "int", "landed_at": "timestamp",
}


def declared_schema(dataset: str, stored: T.StructType | None) -> T.StructType:
    """Columns to read a dataset's files with: the ``stored`` ones and any other the feed has.

    Files from before a column existed then give NULL for it, even while no file has it yet.
    """
    fields = list(stored.fields) if stored else []
    present = {f.name.lower() for f in fields}
    return T.StructType(fields + [
        T.StructField(c, T.DataType.fromDDL(FEED_TYPES.get(c, "string")))
        for c in FEED_COLUMNS[dataset] if c not in present])


def feed_path(feed_dir: str, dataset: str) -> str:
    return f"{feed_dir.rstrip('/')}/{FEED_OF_DATASET[dataset]}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, dataset: str) -> DataFrame:
    """Batch-read one landing feed by dataset name (orders, customers, products, regions)."""
    return spark.read.parquet(feed_path(feed_dir, dataset))
