"""Keep one row per key, chosen by an explicit order (latest arrival first).

The rows are dealt out by key before the window.  Left to itself, Spark looks for the best row per
key in every map task first, and for that sorts the whole input of the task: many times the size of
the Parquet files it reads, to drop the few repeats that lie there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import split_shuffles_finely


def greatest_first(columns: list[str]) -> list[Column]:
    """Sort order for "greatest tuple wins": descending, NULL lowest, NaN highest."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the first row under ``order``."""
    split_shuffles_finely(df.sparkSession)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.repartition(*keys).withColumn("__pick", F.row_number().over(w))
              .filter(F.col("__pick") == 1)
              .drop("__pick"))


def stamp_arrival(df: DataFrame, column: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the time of the load, which orders rows that carry no upstream change time."""
    at = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(column, at)


def latest_arrival(df: DataFrame, keys: list[str], tie_breakers: list[str] | None = None,
                   arrival: tuple[str, ...] = ("landed_at", "landing_file")) -> DataFrame:
    """One row per key: greatest arrival time, then landing file, then ``tie_breakers``."""
    return latest_per_key(df, keys, greatest_first(list(arrival) + list(tie_breakers or [])))
