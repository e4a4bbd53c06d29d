"""Incremental, exactly-once ingestion of landed Parquet files into append-only bronze tables.

The stream tracks *file paths* (``binaryFile`` source, content never read) in its checkpoint,
so each landed file is taken once across restarts.  Each micro-batch (about
``max_bytes_per_trigger`` of files, whose paths are all that the driver collects) is read by Spark,
aligned to the dataset's stored schema and written to its own folder
``<bronze>/ingest_batch=<id>``; a replayed batch overwrites that folder, so a failure between
the write and the checkpoint commit never duplicates rows.

Schema handling:

* the stored schema lives beside the checkpoint (``_schema/schema.json``) and is kept between
  runs; columns that appear in newer files are appended to it, and older bronze rows read them
  as NULL (Parquet schema merge on read);
* a value whose type does not fit the stored column type is set to NULL and kept, as text and
  by column name, in the JSON object ``_rescued_data``;
* ``_ingested_at`` records the processing time of the batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.sources import fs

RESCUE_COLUMN = "_rescued_data"
INGESTED_AT = "_ingested_at"
BATCH_COLUMN = "ingest_batch"
# Bytes of landed files that one micro-batch takes, so a backlog of small files needs few batches.
DEFAULT_MAX_BYTES = 16 << 30
# Spark forgets, and then skips, files this much older than the newest; no archive is so old.
MAX_FILE_AGE = "36500d"
# The fixed schema of Spark's binaryFile source; only ``path`` is selected, so file contents
# are never read by the listing stream.
FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass
class IngestRun:
    """Where one dataset's files come from and where its table, checkpoint and schema live."""
    source: str
    target: str
    checkpoint: str
    max_bytes_per_trigger: int = DEFAULT_MAX_BYTES

    @property
    def schema_path(self) -> str:
        return f"{self.checkpoint}/_schema/schema.json"


# ---- stored schema --------------------------------------------------------------------------
def load_schema(spark: SparkSession, path: str) -> T.StructType | None:
    text = fs.read_text(spark, path)
    return T.StructType.fromJson(json.loads(text)) if text else None


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    fs.write_text(spark, path, schema.json())


def evolve_schema(stored: T.StructType | None, seen: T.StructType) -> T.StructType:
    """Stored columns keep their name and type; unseen columns are appended in file order."""
    if stored is None:
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in seen.fields])
    known = {f.name.lower() for f in stored.fields}
    extra = [T.StructField(f.name, f.dataType, True) for f in seen.fields
             if f.name.lower() not in known]
    return T.StructType(list(stored.fields) + extra)


# ---- alignment and rescue -------------------------------------------------------------------
# Types between which a conversion may lose part of a value.
_SCALES = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _converted(df: DataFrame, value: Column, target: T.DataType) -> Column:
    """``value`` as ``target``, through text where Spark has no direct cast, else NULL."""
    for candidate in (value, value.cast("string")):
        converted = candidate.try_cast(target)
        try:
            df.select(converted)
        except AnalysisException:
            continue
        return converted
    return F.lit(None).cast(target)


def _fits(df: DataFrame, original: Column, converted: Column, source: T.DataType,
          target: T.DataType) -> Column:
    """The converted value represents the original (NULL in gives NULL out).

    Numbers, dates, timestamps and booleans must come back unchanged when converted back.  A date
    reads any text that starts with one, so the whole text must mean the midnight of that date.
    """
    ok = original.isNull() | converted.isNotNull()
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        ok = ok & original.try_cast("timestamp_ntz").eqNullSafe(converted.cast("timestamp_ntz"))
    if isinstance(source, _SCALES) and isinstance(target, _SCALES):
        ok = ok & _converted(df, converted, source).eqNullSafe(original)
    return ok


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns are NULL, mismatched values are rescued."""
    present = {f.name.lower(): f for f in df.schema.fields}
    cols, rescued = [], []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        original = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            cols.append(original.alias(field.name))
            continue
        converted = _converted(df, original, field.dataType)
        fits = _fits(df, original, converted, src.dataType, field.dataType)
        cols.append(F.when(fits, converted).alias(field.name))
        text = original.cast("string") if not isinstance(src.dataType, (T.StructType,
                                                                        T.ArrayType,
                                                                        T.MapType)) \
            else F.to_json(original)
        rescued.append((field.name, F.when(~fits, text)))
    if rescued:
        pairs = F.create_map(*[x for name, value in rescued for x in (F.lit(name), value)])
        kept = F.map_filter(pairs, lambda k, v: v.isNotNull())
        rescue = F.when(F.size(kept) > 0, F.to_json(kept))
    else:
        rescue = F.lit(None).cast("string")
    return df.select(*cols, rescue.alias(RESCUE_COLUMN))


def _read_files(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Read a batch of files, those with clashing column types apart.

    A batch whose schemas do not merge is halved until its parts do, so a few odd files among many
    cost a few more looks at the footers.  Parts that fit together are then read as one.
    """
    groups: list[tuple[T.StructType, list[str]]] = []
    waiting = [paths]
    while waiting:
        part = waiting.pop()
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(*part)
            if part is paths:
                return [merged]
            seen = merged.schema
        except (PySparkException, Py4JJavaError):
            if len(part) == 1:
                raise
            middle = len(part) // 2
            waiting += [part[middle:], part[:middle]]
            continue
        for i, (schema, group) in enumerate(groups):
            types = {f.name.lower(): f.dataType for f in schema.fields}
            if all(types.get(f.name.lower(), f.dataType) == f.dataType for f in seen.fields):
                groups[i] = evolve_schema(schema, seen), group + part
                break
        else:
            groups.append((seen, part))
    return [spark.read.schema(schema).parquet(*group) for schema, group in groups]


def ingest_batch(spark: SparkSession, run: IngestRun, paths: list[str], batch_id: int) -> None:
    """Read one batch of landed files into ``<target>/ingest_batch=<batch_id>``."""
    if not paths:
        return
    parts = _read_files(spark, paths)
    schema = load_schema(spark, run.schema_path)
    for part in parts:
        schema = evolve_schema(schema, part.schema)
    aligned = [align_to_schema(part, schema) for part in parts]
    rows = aligned[0]
    for other in aligned[1:]:
        rows = rows.unionByName(other)
    rows = rows.withColumn(INGESTED_AT, F.current_timestamp())
    rows.write.mode("overwrite").parquet(f"{run.target}/{BATCH_COLUMN}={batch_id}")
    save_schema(spark, run.schema_path, schema)


def start_ingest(spark: SparkSession, run: IngestRun) -> StreamingQuery | None:
    """Start the ingestion stream for one dataset; it processes the backlog, then stops.

    Every file in the landing folder counts, whatever its name and age, except those that start
    with a dot or an underscore, which Spark holds for its own.

    Returns None when the landing folder does not exist yet (nothing has landed).
    """
    if not fs.exists(spark, run.source):
        return None
    fs.list_in_few_tasks(spark)
    paths = (spark.readStream.format("binaryFile")
             .schema(FILE_LISTING)
             .option("recursiveFileLookup", "true")
             .option("maxFileAge", MAX_FILE_AGE)
             .option("maxBytesPerTrigger", run.max_bytes_per_trigger)
             .load(run.source)
             .select("path"))

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, run, [r.path for r in batch.collect()], batch_id)

    return (paths.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{run.checkpoint}/stream")
            .trigger(availableNow=True)
            .start())


def ingest_files(spark: SparkSession, run: IngestRun) -> None:
    """Ingest every newly landed file of one dataset and wait until the backlog is done."""
    query = start_ingest(spark, run)
    if query is None:
        return
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_schema(stored: T.StructType) -> T.StructType:
    """Columns of a bronze table written under the stored ingestion schema ``stored``."""
    return T.StructType(list(stored.fields) + [
        T.StructField(RESCUE_COLUMN, T.StringType(), True),
        T.StructField(INGESTED_AT, T.TimestampType(), True),
        T.StructField(BATCH_COLUMN, T.IntegerType(), True)])


def read_bronze(spark: SparkSession, target: str, schema_path: str | None = None,
                declared: Callable[[T.StructType], T.StructType] = lambda stored: stored
                ) -> DataFrame:
    """The bronze table: every ingested row, with the batch it arrived in.

    With the stored schema (``schema_path``) the files are read under it directly, after
    ``declared`` has completed it; otherwise the schemas of all files are merged, which reads every
    file footer.
    """
    if not fs.exists(spark, target):
        raise FileNotFoundError(target)
    stored = load_schema(spark, schema_path) if schema_path else None
    if stored is not None:
        return spark.read.schema(bronze_schema(declared(stored))).parquet(target)
    return spark.read.option("mergeSchema", "true").parquet(target)


def ingest_datasets(spark: SparkSession, runs: dict[str, IngestRun]) -> DataFrame:
    """Ingest several datasets, each with its own table, checkpoint and stored schema.

    All streams run concurrently and are all awaited; one failing dataset does not stop or
    un-commit the others, and the first failure is raised after every stream has ended.
    Returns one row per dataset: the number of distinct landing files and rows in its table.
    """
    queries = {name: start_ingest(spark, run) for name, run in runs.items()}
    failures = {}
    for name, query in queries.items():
        if query is None:
            continue
        try:
            query.awaitTermination()
            if query.exception() is not None:
                failures[name] = query.exception()
        except Exception as exc:  # the stream's own error, re-raised below
            failures[name] = exc
    if failures:
        name, exc = next(iter(failures.items()))
        raise RuntimeError(f"ingestion failed for {sorted(failures)}") from exc
    summaries = []
    for name, run in runs.items():
        if not fs.exists(spark, run.target):
            summaries.append(spark.range(1).select(F.lit(name).alias("dataset"),
                                                   F.lit(0).cast("bigint").alias("files"),
                                                   F.lit(0).cast("bigint").alias("rows")))
            continue
        bronze = read_bronze(spark, run.target, run.schema_path)
        summaries.append(bronze.agg(F.lit(name).alias("dataset"),
                                    F.count_distinct("landing_file").alias("files"),
                                    F.count(F.lit(1)).alias("rows")))
    out = summaries[0]
    for other in summaries[1:]:
        out = out.unionByName(other)
    return out
