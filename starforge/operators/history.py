"""Type 2 history (versions with half-open validity ranges) and point-in-time lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import LOCAL, PART, in_ranges


def _equal(left: list[Column], right: list[Column]) -> Column:
    """NULL-safe equality of two lists of values; Spark also treats NaN as equal to NaN."""
    return reduce(Column.__and__, [a.eqNullSafe(b) for a, b in zip(left, right)], F.lit(True))


def scd2_versions(changes: DataFrame, keys: list[str], sequence: list[str],
                  tracked: list[str], carry: list[str] | None = None,
                  before: str | None = None) -> DataFrame:
    """Turn a change log into versions.

    ``changes`` holds one row per change, ordered within each key by the ``sequence`` columns
    (ascending; ties must already be resolved, and the first is never NULL).  A row whose ``tracked`` values equal those of
    the row before it (NULL equals NULL, NaN equals NaN) opens no version.  Each version keeps
    its first row's ``tracked``, ``carry`` and sequence columns; ``valid_from`` is its first
    sequence value, ``valid_to`` the next version's ``valid_from`` (NULL for the last) and
    ``is_current`` marks the last version.  ``before`` names a column for the tracked values of the
    version before, as a struct; it is NULL for a key's first version.

    Rows are range-partitioned on (keys, sequence), so a hot key's history is spread over
    several partitions, and windows run per (partition, key).  Only the first group of each
    partition can have a predecessor elsewhere (the last row of the previous non-empty
    partition) and only the last group can have a successor elsewhere (the first version of the
    same key in a later partition); both fix-ups use tables with one row per partition, so they
    are broadcast with a size bound of the partition count.
    """
    carry = [c for c in (carry or []) if c not in sequence and c not in tracked]
    ranged = in_ranges(changes.select(*keys, *tracked, *carry, *sequence), keys + sequence)
    own_keys = [F.col(k) for k in keys]
    values = F.struct(*tracked)

    # One row per non-empty partition: its first key and its last row.
    edges = ranged.groupBy(PART).agg(
        F.min_by(F.struct(*keys), LOCAL).alias("__first"),
        F.max_by(F.struct(F.struct(*keys).alias("key"), values.alias("values")), LOCAL)
        .alias("__last"))
    earlier = (edges.select(PART, F.lag("__last").over(Window.orderBy(PART)).alias("__edge"))
               .filter("__edge IS NOT NULL"))
    rows = Window.partitionBy(PART, *keys).orderBy(LOCAL)
    edge = F.when(_equal(own_keys, [F.col(f"__edge.key.{k}") for k in keys]), F.col("__edge.values"))
    opened = (ranged.withColumns({"__here": F.lag(values).over(rows)})
              .join(F.broadcast(earlier), PART, "left")
              .withColumn("__before", F.coalesce("__here", edge))
              .filter(F.col("__before").isNull() | ~_equal(
                  [F.col(c) for c in tracked], [F.col(f"__before.{c}") for c in tracked]))
              .drop("__here", "__edge"))

    # The first version of each partition's first key, and for each partition's last key the
    # nearest later partition whose first group opens a version.
    starts = (opened.join(F.broadcast(edges.select(PART, "__first")), PART)
              .filter(_equal(own_keys, [F.col(f"__first.{k}") for k in keys]))
              .groupBy(PART).agg(F.min_by(sequence[0], LOCAL).alias("__start")))
    offers = edges.join(starts, PART, "left").select(
        PART, F.col("__first").alias("__key"), F.lit(0).alias("__kind"), "__start")
    requests = edges.select(PART, F.col("__last.key").alias("__key"), F.lit(1).alias("__kind"),
                            F.lit(None).cast(offers.schema["__start"].dataType).alias("__start"))
    later = (Window.partitionBy("__key").orderBy(PART, "__kind")
             .rowsBetween(1, Window.unboundedFollowing))
    following = (offers.unionByName(requests)
                 .withColumn("__next", F.first("__start", ignorenulls=True).over(later))
                 .filter("__kind = 1 AND __next IS NOT NULL").select(PART, "__key", "__next"))
    upcoming = F.when(_equal(own_keys, [F.col(f"__key.{k}") for k in keys]), F.col("__next"))
    versions = (opened.withColumn("__lead", F.lead(sequence[0]).over(rows))
                .join(F.broadcast(following), PART, "left")
                .withColumn("valid_to", F.coalesce("__lead", upcoming)))
    return versions.select(
        *keys, *tracked, *carry, *sequence, F.col(sequence[0]).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *([F.col("__before").alias(before)] if before else []))


def change_log(versions: DataFrame, before: str, attributes: list[str],
               numbers: list[str]) -> DataFrame:
    """One row per attribute in which a version differs from the one before it.

    ``versions`` come from :func:`scd2_versions` with ``before``.  Text is returned in ``old_value``
    and ``new_value``; attributes listed in ``numbers`` in ``old_number`` and ``new_number``.  First
    versions give no row.  Other columns of ``versions`` are kept.
    """
    def side(name: str, value: Column, numeric: bool) -> Column:
        own = numeric == (name in numbers)
        return (value if own else F.lit(None)).cast("double" if numeric else "string")

    changes = F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"{before}.{a}")), F.struct(
        F.lit(a).alias("attribute"),
        side(a, F.col(f"{before}.{a}"), False).alias("old_value"),
        side(a, F.col(a), False).alias("new_value"),
        side(a, F.col(f"{before}.{a}"), True).alias("old_number"),
        side(a, F.col(a), True).alias("new_number"))) for a in attributes])
    kept = [c for c in versions.columns if c not in attributes and c != before]
    return (versions.filter(F.col(before).isNotNull())
            .select(*kept, F.explode(F.array_compact(changes)).alias("__change"))
            .select(*kept, "__change.*"))


def valid_at(versions: DataFrame, at: Column) -> DataFrame:
    """Versions valid at instant ``at``: ``valid_from <= at < valid_to`` (open end if NULL)."""
    return versions.filter((F.col("valid_from") <= at)
                           & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def as_of_join(left: DataFrame, versions: DataFrame, key: str, at: Column,
               attributes: list[str], prefix: str = "") -> DataFrame:
    """Attach to each left row the attributes of its key's version valid at ``at``.

    Left rows with no valid version (or a NULL key or time) keep NULL attributes.  The versions
    of a key must not overlap, so at most one of them has no end, and it is found by the key
    alone.  Ended versions are listed under every calendar year they touch, so a row of a busy
    key, which may have hundreds of versions, is tested against those of its own year only.
    """
    values = F.struct(*attributes)
    lasting = versions.filter("valid_to IS NULL").select(
        F.col(key).alias("__ok"), F.col("valid_from").alias("__of"), values.alias("__open"))
    ended = versions.filter("valid_from < valid_to").select(
        F.col(key).alias("__ek"), F.col("valid_from").alias("__ef"),
        F.col("valid_to").alias("__et"), values.alias("__ended"),
        F.explode(F.sequence(F.year("valid_from"), F.year("valid_to"))).alias("__year"))
    rows = left.withColumn("__at", at.cast("timestamp"))
    joined = (rows
              .join(lasting, (rows[key] == F.col("__ok")) & (F.col("__of") <= F.col("__at")), "left")
              .join(ended, (rows[key] == F.col("__ek")) & (F.year("__at") == F.col("__year"))
                    & (F.col("__ef") <= F.col("__at")) & (F.col("__at") < F.col("__et")), "left"))
    return joined.select(*[rows[c] for c in left.columns], *[
        F.when(F.col("__ok").isNotNull(), F.col(f"__open.{a}")).otherwise(F.col(f"__ended.{a}"))
        .alias(prefix + a) for a in attributes])
