"""A warehouse of named Parquet tables with overwrite, append and keyed upsert.

Plain Parquet cannot overwrite a table that the same job is reading, and has no MERGE.  Each
table therefore lives in numbered snapshot folders ``<root>/<layer>/<name>/v000001``; a rewrite
(overwrite or upsert) writes the next snapshot from the current one and then points the catalog
table ``<layer>.<name>`` at it.  Appends go into the current snapshot.  A snapshot counts once
Spark's committer has written its ``_SUCCESS`` marker, so a failed write is simply ignored by the
next reader and retried into the same folder.  One writer per table at a time is assumed.

A table can also be kept in parts (``replace_parts``): a snapshot then holds only the parts that a
change has touched, and lists where the others still lie.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.dedupe import greatest_first, latest_per_key
from starforge.session import checkpoint_root, release_finished_work
from starforge.sources import fs

SNAPSHOT_PREFIX = "v"
# Marker in a snapshot that received appends; only such snapshots can mix file schemas, so only
# they pay for merging the schemas of all their files on read.
APPENDED_MARKER = "_APPENDED"
# Lists the columns of a table in parts, and the folder that holds each part.
PARTS = "_PARTS.json"


class SchemaMismatch(ValueError):
    """Raised when an overwrite that must keep the table's schema gets different columns."""


class Warehouse:
    """Named tables under one root folder, registered in the session catalog by layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- locations -------------------------------------------------------------------------
    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _latest_committed(self, layer: str, name: str) -> int | None:
        """Highest snapshot number with a ``_SUCCESS`` marker (newest first, stops at the first)."""
        base = self.location(layer, name)
        numbers = sorted((int(c[1:]) for c in fs.child_names(self.spark, base)
                          if c.startswith(SNAPSHOT_PREFIX) and c[1:].isdigit()), reverse=True)
        for number in numbers:
            if fs.exists(self.spark, f"{self._snapshot_path(layer, name, number)}/_SUCCESS"):
                return number
        return None

    def _snapshot_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.location(layer, name)}/{SNAPSHOT_PREFIX}{version:06d}"

    def current_path(self, layer: str, name: str) -> str | None:
        latest = self._latest_committed(layer, name)
        return None if latest is None else self._snapshot_path(layer, name, latest)

    def exists(self, layer: str, name: str) -> bool:
        """Explicit existence check: a committed snapshot is present."""
        return self.current_path(layer, name) is not None

    # ---- reads -----------------------------------------------------------------------------
    def _appended(self, path: str) -> bool:
        return fs.exists(self.spark, f"{path}/{APPENDED_MARKER}")

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed snapshot")
        listed = self._parts(path)
        if listed:
            schema = T.StructType.fromJson(listed["schema"])
            folders = list(listed["parts"].values())
            return (self.spark.read.schema(schema).parquet(*folders) if folders
                    else self.spark.createDataFrame([], schema))
        merge = "true" if self._appended(path) else "false"
        return self.spark.read.option("mergeSchema", merge).parquet(path)

    def _parts(self, path: str) -> dict | None:
        text = fs.read_text(self.spark, f"{path}/{PARTS}")
        return json.loads(text) if text else None

    def in_parts(self, layer: str, name: str) -> bool:
        path = self.current_path(layer, name)
        return path is not None and self._parts(path) is not None

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    # ---- catalog ---------------------------------------------------------------------------
    def register(self, layer: str, name: str) -> None:
        """Create the layer schema if absent and point ``layer.name`` at the current snapshot."""
        path = self.current_path(layer, name)
        if path is not None:
            register_location(self.spark, layer, name, path, self.read(layer, name).schema,
                              _partition_columns(self.spark, path))

    # ---- writes ----------------------------------------------------------------------------
    def _write_snapshot(self, df: DataFrame, layer: str, name: str,
                        partition_by: list[str] | None = None) -> str:
        release_finished_work(self.spark)
        latest = self._latest_committed(layer, name)
        path = self._snapshot_path(layer, name, (latest or 0) + 1)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.register(layer, name)
        return path

    def overwrite(self, df: DataFrame, layer: str, name: str, schema: str = "keep",
                  partition_by: list[str] | None = None) -> str:
        """Replace all rows.

        ``schema``: ``keep`` requires the columns and types of an existing table; ``merge``
        keeps old columns (NULL on the new rows) and adds new ones; ``replace`` takes ``df``'s.
        ``partition_by`` lays the snapshot out in one folder per value, so filters on those
        columns prune whole folders (they are read back as the last columns).
        """
        if self.exists(layer, name) and schema != "replace":
            old = self.read(layer, name)
            if schema == "keep":
                if sorted((f.name.lower(), f.dataType.simpleString()) for f in old.schema.fields) \
                        != sorted((f.name.lower(), f.dataType.simpleString())
                                  for f in df.schema.fields):
                    raise SchemaMismatch(f"{layer}.{name}: {old.schema.simpleString()} "
                                         f"!= {df.schema.simpleString()}")
            elif schema == "merge":
                df = old.limit(0).unionByName(df, allowMissingColumns=True)
            else:
                raise ValueError(f"unknown schema policy {schema!r}")
        return self._write_snapshot(df, layer, name, partition_by)

    def replace_parts(self, df: DataFrame, layer: str, name: str, part: str, replaced: list[int]
                      ) -> str:
        """Replace the parts ``replaced`` of a table by ``df``, which holds rows of no other part.

        ``part`` is an integer column of ``df`` that rows are laid out by.  The other parts stay
        where they are, so a small change costs no rewrite of the table.  A part without rows
        disappears.  :meth:`read` leaves the column out; in the catalog it partitions the table, and
        each part moves to its new folder in one step.  A table that was not :meth:`in_parts` so far is
        replaced whole, so ``df`` must then hold every part.
        """
        before = self.current_path(layer, name)
        listed = (self._parts(before) if before else None) or {"parts": {}}
        path = self._snapshot_path(layer, name, (self._latest_committed(layer, name) or 0) + 1)
        # The list belongs to the snapshot, so the snapshot counts only once the list is written.
        (df.hint("rebalance", part).write.mode("overwrite").partitionBy(part)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
        written = {c.split("=")[1]: f"{path}/{c}" for c in fs.child_names(self.spark, path)
                   if c.startswith(f"{part}=")}
        parts = {k: v for k, v in listed["parts"].items() if int(k) not in replaced} | written
        schema = T.StructType([f for f in df.schema.fields if f.name != part])
        fs.write_text(self.spark, f"{path}/{PARTS}",
                      json.dumps({"schema": schema.jsonValue(), "parts": parts}))
        fs.write_text(self.spark, f"{path}/_SUCCESS", "")
        gone = [str(k) for k in replaced if str(k) in listed["parts"] and str(k) not in written]
        register_parts(self.spark, layer, name, self.location(layer, name), schema, part, parts,
                       written, gone)
        return path

    def append(self, df: DataFrame, layer: str, name: str) -> str:
        """Add rows; a new column reads as NULL on older rows (schema merged on read)."""
        path = self.current_path(layer, name)
        if path is None:
            return self._write_snapshot(df, layer, name)
        fs.write_text(self.spark, f"{path}/{APPENDED_MARKER}", "")
        df.write.mode("append").parquet(path)
        self.register(layer, name)
        return path

    def append_new(self, df: DataFrame, layer: str, name: str, keys: list[str],
                   track: list[str] | None = None, loaded: str | None = None) -> str | None:
        """Insert-only load: append the rows whose key the table lacks; never update.

        With ``track``, a row is also appended when one of these columns differs from the key's last
        stored row (NULL equals NULL, NaN equals NaN); ``loaded`` names the column whose greatest
        value marks that row, such as the time of the load.  ``df`` must hold one row per key; rows
        with a NULL key are skipped.  The new rows are materialized (checkpoint) before the append
        because they are computed from the very folder being appended to.  Rerunning with the same
        input appends nothing.
        """
        rows = df.dropna(subset=keys)
        if self.exists(layer, name):
            stored = self.read(layer, name)
            if track:
                last = (latest_per_key(stored, keys, greatest_first([loaded]))
                        .select(*keys, F.struct(*track).alias("__last")))
                same = [F.col(c).eqNullSafe(F.col(f"__last.{c}")) for c in track]
                rows = (rows.join(last, keys, "left")
                        .filter(F.col("__last").isNull() | ~reduce(Column.__and__, same))
                        .select(*df.columns))
            else:
                rows = rows.join(stored.select(*keys), keys, "left_anti")
        checkpoint_root(self.spark)
        rows = rows.checkpoint(eager=True)
        if self.exists(layer, name) and rows.isEmpty():
            return self.current_path(layer, name)
        return self.append(rows, layer, name)

    def upsert(self, df: DataFrame, layer: str, name: str, keys: list[str],
               matched: DataFrame | None = None) -> str:
        """Keyed upsert: matched rows take every column of the new row, new keys are inserted,
        target rows without a match stay.  Nothing is deleted.  ``df`` must hold one row per key.
        Creates the table on first use.

        ``matched`` holds the keys of ``df``, repeats allowed, where they can be had without working
        out ``df`` a second time."""
        if not self.exists(layer, name):
            return self._write_snapshot(df, layer, name)
        target = self.read(layer, name)
        return self._write_snapshot(upsert_rows(target, df, keys, matched), layer, name)


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns that a snapshot's folders are named after (``year=2021/month=3``), outermost first."""
    columns = []
    while folders := [c for c in fs.child_names(spark, path) if "=" in c and c[0] not in "._"]:
        columns.append(folders[0].split("=")[0])
        path = f"{path}/{folders[0]}"
    return columns


def _location(spark: SparkSession, table: str) -> str:
    return (spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'")
            .first()["data_type"])


def register_location(spark: SparkSession, layer: str, name: str, path: str, schema: T.StructType,
                      partitioned_by: list[str] | None = None) -> None:
    """Point table ``layer.name`` at a Parquet folder, creating it and schema ``layer`` if absent.

    The catalog holds the columns, so no reader has to open files to learn them, and a file that
    lacks a column gives NULL.  An existing table is moved to the new folder in one step, after any
    new columns have been added to it: a reader finds it at every moment, with its old or its new
    rows.  A table with partition folders that stays where it is only learns of new folders.  Tables
    that lose or retype a column, and partitioned ones that move, are defined anew.
    The table is external: dropping the old definition never touches its files.
    """
    partitioned_by = partitioned_by or []
    table = f"{layer}.{name}"
    columns = {f.name.lower(): f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    if spark.catalog.tableExists(table):
        stored = {f.name.lower(): f"`{f.name}` {f.dataType.simpleString()}"
                  for f in spark.table(table).schema.fields}
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        stays = fs.qualified(spark, path) == fs.qualified(spark, _location(spark, table))
        if parts == partitioned_by and stored.items() <= columns.items() and (stays or not parts):
            added = [text for column, text in columns.items() if column not in stored]
            if added:
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS" if parts
                      else f"ALTER TABLE {table} SET LOCATION '{path}'")
            # A read that began before may be about to remember the old folder: wait for it and forget.
            spark.table(table)
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {table} ({', '.join(columns.values())}) USING parquet {parts} "
              f"LOCATION '{path}'")
    if partitioned_by:
        # Partition folders (for example one per ingestion batch) must be listed in the catalog.
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def register_parts(spark: SparkSession, layer: str, name: str, root: str, schema: T.StructType,
                   part: str, parts: dict[str, str], moved: dict[str, str], gone: list[str]) -> None:
    """Show a table in parts in the catalog: only the parts in ``moved`` and ``gone`` are touched.

    A table that is new there, or has other columns, is defined with all its ``parts``.
    """
    table = f"{layer}.{name}"
    columns = T.StructType([*schema.fields, T.StructField(part, T.IntegerType())])
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    if not spark.catalog.tableExists(table) or \
            spark.table(table).schema.simpleString() != columns.simpleString() or \
            not any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
        spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY (`{part}`) "
                  f"LOCATION '{root}'")
        moved, gone = parts, []
    known = {r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = " ".join(f"PARTITION ({part}={k}) LOCATION '{v}'" for k, v in moved.items()
                     if k not in known)
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {added}")
    for k in known & moved.keys():
        spark.sql(f"ALTER TABLE {table} PARTITION ({part}={k}) SET LOCATION '{moved[k]}'")
    for k in known & set(gone):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({part}={k})")


def upsert_rows(target: DataFrame, source: DataFrame, keys: list[str],
                matched: DataFrame | None = None) -> DataFrame:
    """The rows of ``target`` after upserting ``source`` (one row per key) on ``keys``.

    A left-anti join keeps the target rows the source does not replace; both sides are
    hash-partitioned on the keys, so a rewrite costs one shuffle of the target and of the keys, which
    come from ``matched`` if given.
    """
    arrived = source if matched is None else matched
    kept = target.join(arrived.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of an integer column, ``default`` when empty or all NULL (one-row result)."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(default))).first()[0])
