"""Type 1 dimension merge: stable surrogate keys, latest attributes, audit timestamps."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.session import checkpoint_root
from starforge.sources.tables import max_value


def _instant(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def scd1_merge(source: DataFrame, target: DataFrame | None, keys: list[str], surrogate: str,
               now: dt.datetime | Column | None = None,
               created: str = "create_date", updated: str = "update_date",
               merges: tuple[str, str] | None = None) -> DataFrame:
    """The Type 1 dimension after merging ``source`` (one row per key) into ``target``.

    Known keys keep their surrogate key and ``created`` time, take the new attributes and get
    ``updated`` = now (even when nothing changed).  New keys get keys above the current maximum,
    in business-key order, with both timestamps = now.  Target rows absent from the source stay.

    ``merges`` names two columns that count, for each row, the merges since its insertion that
    changed an attribute (NULL equals NULL, NaN equals NaN) and those that only moved ``updated``.
    """
    ts = _instant(now)
    counts = list(merges or [])
    if target is None:
        return (assign_surrogate_keys(source, keys, surrogate, start=0)
                .withColumn(created, ts).withColumn(updated, ts)
                .withColumns({c: F.lit(0).cast("bigint") for c in counts}))
    attrs = [c for c in source.columns if c not in keys]
    kept = [c for c in target.columns if c not in source.columns]
    both = (source.select(*keys, F.struct(F.lit(True).alias("here"), *attrs).alias("__new"))
            .join(target.select(*keys, F.struct(*[c for c in target.columns if c not in keys])
                                .alias("__old")), keys, "full_outer"))
    merged, stored = F.col("__new").isNotNull(), F.col("__old").isNotNull()
    known = [c for c in attrs if c in target.columns]
    changed = reduce(Column.__or__, [~F.col(f"__new.{c}").eqNullSafe(
        F.col(f"__old.{c}") if c in known else F.lit(None)) for c in attrs], F.lit(False))
    values = {c: F.when(merged, F.col(f"__new.{c}"))
              .otherwise(F.col(f"__old.{c}") if c in known else F.lit(None)) for c in attrs}
    values |= {c: F.col(f"__old.{c}") for c in kept}
    values[created] = F.when(stored, F.col(f"__old.{created}")).otherwise(ts)
    values[updated] = F.when(merged, ts).otherwise(F.col(f"__old.{updated}"))
    for count, counted in zip(counts, (changed, ~changed)):
        values[count] = (F.coalesce(F.col(f"__old.{count}"), F.lit(0))
                         + (merged & stored & counted).cast("bigint"))
    checkpoint_root(source.sparkSession)
    rows = both.select(*keys, *[v.alias(c) for c, v in values.items()]).checkpoint(eager=True)
    fresh = assign_surrogate_keys(rows.filter(F.col(surrogate).isNull()).drop(surrogate), keys,
                                  surrogate, start=max_value(rows, surrogate, 0))
    out = [*source.columns, *[c for c in kept if c not in (surrogate, created, updated, *counts)],
           surrogate, created, updated, *counts]
    return rows.filter(F.col(surrogate).isNotNull()).unionByName(fresh).select(*out)


def lookup_keys(fact: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Add dimension keys to a fact with left equi-joins on the business key.

    ``lookups`` holds ``(dimension, fact_column, dimension_column, key_column)``; the dimension
    must have one row per business key.  A fact row without a match keeps a NULL key, so the
    fact never loses or multiplies rows.
    """
    out = fact
    for dim, fact_col, dim_col, key_col in lookups:
        pairs = dim.select(F.col(dim_col).alias("__lookup"), F.col(key_col).alias(key_col))
        out = (out.join(pairs, out[fact_col] == pairs["__lookup"], "left")
                  .drop("__lookup"))
    return out
