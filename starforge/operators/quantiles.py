"""Exact and approximate discrete quantiles, and the value bands built on them.

A discrete quantile ``q_p`` of n sorted values is the value at 1-based position ``ceil(p * n)``;
NULL and NaN are ignored.  Exact quantiles normally gather every value in one place.  Here equal
values are first counted together, so a value held by a third of all rows is one row.  The counted
values are then laid out in ranges.  The totals of the ranges, one number each, tell which range
holds a wanted position, and a running count within that range finds the value.

Bands then compare each row with the cut literals: a projection, no join and no shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.keys import PART, in_ranges

DEFAULT_ACCURACY = 10_000


def quantile_rank(p: float, n: int) -> int:
    """``ceil(p * n)`` computed on the decimal value of ``p`` (0.33 means 33/100), at least 1."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def _valid_values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> dict[float, float]:
    """Exact discrete quantiles ``{p: value}`` of a numeric column; ``{}`` when no valid value."""
    counted = _valid_values(df, column).groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
    ranged = in_ranges(counted, ["v"])
    totals = sorted(map(tuple, ranged.groupBy(PART).agg(F.sum("rows")).collect()))
    n = sum(rows for _, rows in totals)
    if not n:
        return {}
    found = []
    for p in probs:
        left = quantile_rank(p, n)
        for part, rows in totals:
            if left <= rows:
                break
            left -= rows
        found.append((part, left))
    reached = F.sum("rows").over(Window.partitionBy(PART).orderBy("v"))
    row = (ranged.filter(F.col(PART).isin([part for part, _ in found]))
           .withColumn("reached", reached)
           .agg(*[F.min(F.when((F.col(PART) == part) & (F.col("reached") >= left), F.col("v")))
                  .alias(f"q{i}") for i, (part, left) in enumerate(found)]).first())
    return dict(zip(probs, map(float, row)))


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[float, float]:
    """Approximate discrete quantiles with rank error at most ``n / accuracy``.

    One aggregation with mergeable sketches; each result is an actual input value.
    """
    values = _valid_values(df, column)
    row = values.agg(F.percentile_approx("v", probs, accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return {}
    return {p: float(q) for p, q in zip(probs, row["q"])}


def cuts_frame(spark: SparkSession, cuts: dict[float, float]) -> DataFrame:
    """The cuts as a ``(p double, cut double)`` table, one row per probability."""
    if not cuts:
        return spark.range(0).select(F.lit(None).cast("double").alias("p"),
                                     F.lit(None).cast("double").alias("cut"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.lit(float(c)).alias("cut"))
            for p, c in sorted(cuts.items())]
    return spark.range(1).select(F.inline(F.array(*rows)))


def band(value: str | Column, lower_cut: float | None, upper_cut: float | None,
         labels: tuple[str, str, str] = ("Low", "Medium", "High")) -> Column:
    """``Low`` below the lower cut, ``Medium`` below the upper cut, else ``High``.

    A value on a cut goes up; NULL and NaN are ``High``; without cuts everything is ``High``.
    """
    v = F.col(value) if isinstance(value, str) else value
    if lower_cut is None or upper_cut is None:
        return F.lit(labels[2])
    return (F.when(v < F.lit(lower_cut), labels[0])
             .when(v < F.lit(upper_cut), labels[1])
             .otherwise(labels[2]))


def flag_at_least(value: str | Column, cut: float | None,
                  labels: tuple[str, str] = ("Yes", "No")) -> Column:
    """``Yes`` when the value is at or above the cut (NaN is above every number), else ``No``."""
    v = F.col(value) if isinstance(value, str) else value
    if cut is None:
        return F.when(F.isnan(v), labels[0]).otherwise(labels[1])
    return F.when(v >= F.lit(cut), labels[0]).otherwise(labels[1])
