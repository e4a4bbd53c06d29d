"""Numbering rows in order without a global window, and dense surrogate keys built on it.

A global ``row_number()`` runs in one task.  Instead the rows are range-partitioned in the wanted
order, sorted within each range and materialized (so the ranges cannot be re-sampled differently on
a retry); each range numbers its rows locally and adds the row count of all lower ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

PART, LOCAL = "__part", "__local"


def in_ranges(df: DataFrame, order_by: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` stored in ranges of ``order_by``: PART numbers the range, LOCAL the row in it from 0."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(PART, F.spark_partition_id())
              .withColumn(LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
              .checkpoint(eager=True))


def assign_surrogate_keys(df: DataFrame, order_by: list[str], key_col: str,
                          start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start`` + position of the row in ``order_by`` order (1, 2, ...).

    ``order_by`` should identify rows uniquely (a business key) so keys are reproducible.
    """
    ranged = in_ranges(df, order_by, partitions)
    # One row for each range, at most as many as there are shuffle partitions.
    lower = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("__rows"))
               .select(PART, F.coalesce(F.sum("__rows").over(lower), F.lit(0)).alias("__before")))
    return (ranged.join(F.broadcast(offsets), PART)
                  .withColumn(key_col, F.col("__before") + F.col(LOCAL) + F.lit(start + 1))
                  .select(*df.columns, key_col))
