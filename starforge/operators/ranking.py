"""Dense ranking within a group without sending a whole group to one task.

``dense_rank() OVER (PARTITION BY year ORDER BY amount DESC)`` puts every row of a year in one
task.  The dense rank of a value only depends on the *distinct* values above it, so:

1. collapse rows to distinct (group, value) pairs (partial aggregation map-side);
2. split each group's distinct values into ``buckets`` value ranges using approximate quantile
   boundaries of that group, so a large group is spread over many tasks;
3. number the values inside each (group, bucket) and add the count of distinct values in all
   higher buckets of the group (a small table of groups x buckets);
4. join the ranks back to the rows on (group, value), NULL-safe.

The distinct values and the boundaries are stored first, which tells how many groups there are.  With
few groups both small tables are sent to all tasks, so only the range split shuffles the distinct
values again; with more, Spark chooses the joins.

NaN ranks above every number (Spark orders NaN last ascending) and NULL ranks after every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

DEFAULT_BUCKETS = 64
FEW_GROUPS = 10_000     # groups whose boundaries and offsets, about 1 KB for each, may be broadcast


def dense_rank_desc(df: DataFrame, group: str, value: str, rank_col: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value`` descending within ``group``.

    Equal values share a rank, the next distinct value gets the next integer, NULL values rank
    last, and a NULL group is a group of its own.
    """
    checkpoint_root(df.sparkSession)
    pairs = (df.select(F.col(group).alias("__g"), F.col(value).alias("__v")).distinct()
               .checkpoint())
    probes = [i / buckets for i in range(1, buckets)]
    bounds = (pairs.groupBy(F.col("__g").alias("__bg"))
                   .agg(F.percentile_approx("__v", probes, 1000).alias("__b")).checkpoint())
    few = bounds.count() <= FEW_GROUPS

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    bucketed = (pairs.join(small(bounds), F.col("__g").eqNullSafe(F.col("__bg")), "left")
                     .drop("__bg")
                     .withColumn("__k", F.when(F.col("__v").isNull(), F.lit(-1))
                                 .otherwise(F.coalesce(
                                     F.size(F.filter("__b", lambda x: x < F.col("__v"))),
                                     F.lit(0))))
                     .drop("__b"))
    sizes = bucketed.groupBy("__g", "__k").agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.partitionBy("__g").orderBy(F.col("__k").desc()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("__off", F.coalesce(F.sum("__n").over(higher), F.lit(0)))
                    .select(F.col("__g").alias("__og"), F.col("__k").alias("__ok"), "__off"))
    within = Window.partitionBy("__g", "__k").orderBy(F.col("__v").desc_nulls_last())
    ranked = (bucketed.withColumn("__rn", F.row_number().over(within))
                      .join(small(offsets), F.col("__g").eqNullSafe(F.col("__og"))
                            & (F.col("__k") == F.col("__ok")))
                      .select(F.col("__g").alias("__rg"), F.col("__v").alias("__rv"),
                              (F.col("__off") + F.col("__rn")).cast("int").alias(rank_col)))
    joined = df.join(ranked, F.col(group).eqNullSafe(F.col("__rg"))
                     & F.col(value).eqNullSafe(F.col("__rv")), "inner")
    return joined.drop("__rg", "__rv")


def top_dense_ranks(df: DataFrame, group: str, value: str, rank_col: str, k: int) -> DataFrame:
    """Rows whose dense rank (``value`` descending within ``group``) is at most ``k``.

    Ties at rank ``k`` are all kept.  The rank filter is planned as a partial
    ``WindowGroupLimit`` before the shuffle, so each task forwards only its top-``k`` values per
    group.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= k)
