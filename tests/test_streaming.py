"""Ingestion and streaming Type 2 over small landing folders built by the tests."""

import datetime as dt
import json
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from starforge.streaming.ingest import IngestRun, align_to_schema, ingest_files, read_bronze


def land(spark, df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_many_folders_are_listed_in_few_tasks(spark, workdir):
    few = 4 * spark.sparkContext.defaultParallelism
    spark.range(few + 8).withColumn("file", F.col("id")).write.partitionBy("file").parquet(
        f"{workdir}/landing")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(setting, 10_000)
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt")
    ingest_files(spark, run)
    assert read_bronze(spark, run.target, run.schema_path).count() == few + 8
    spark.sparkContext.setJobGroup("listing", "one listing")
    spark.read.schema("id bigint").parquet(f"{workdir}/landing")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= few for s in stages)


def test_each_file_ingested_once(spark, workdir):
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt")
    ingest_files(spark, run)  # nothing has landed yet: no error, no table
    land(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"),
         f"{workdir}/landing/f1")
    ingest_files(spark, run)
    assert read_bronze(spark, run.target).count() == 2
    ingest_files(spark, run)
    assert read_bronze(spark, run.target).count() == 2
    land(spark, spark.createDataFrame([(3, "c")], "id bigint, v string"), f"{workdir}/landing/f2")
    ingest_files(spark, run)
    bronze = read_bronze(spark, run.target)
    assert sorted(r.id for r in bronze.collect()) == [1, 2, 3]
    assert bronze.filter(F.col("_rescued_data").isNotNull()).count() == 0


def test_old_and_unsuffixed_files_are_taken(spark, workdir):
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt")
    land(spark, spark.createDataFrame([(1, "a")], "id bigint, v string"), f"{workdir}/landing/f1")
    ingest_files(spark, run)
    folder = Path(run.source.removeprefix("file:"), "archive")
    folder.mkdir()
    pq.write_table(pa.table({"id": [2], "v": ["b"]}), folder / "orders_2019")
    long_ago = time.time() - 400 * 86_400
    os.utime(folder / "orders_2019", (long_ago, long_ago))
    for _ in range(2):
        ingest_files(spark, run)
        assert sorted(r.id for r in read_bronze(spark, run.target).collect()) == [1, 2]


def test_new_column_and_rescued_value(spark, workdir):
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt")
    land(spark, spark.createDataFrame([(1, 2.5)], "id bigint, amount double"),
         f"{workdir}/landing/f1")
    ingest_files(spark, run)
    land(spark, spark.createDataFrame([(2, 3.0, "web")], "id bigint, amount double, ch string"),
         f"{workdir}/landing/f2")
    # A file with text where the stored column is DOUBLE: one good and one bad value.
    land(spark, spark.createDataFrame([(3, "4.5"), (4, "bad")], "id bigint, amount string"),
         f"{workdir}/landing/f3")
    ingest_files(spark, run)
    rows = {r.id: r for r in read_bronze(spark, run.target).collect()}
    stored = read_bronze(spark, run.target, run.schema_path)
    assert stored.columns == ["id", "amount", "ch", "_rescued_data", "_ingested_at",
                              "ingest_batch"]
    def by_name(row):
        return repr(sorted(row.asDict().items()))

    assert sorted(map(by_name, stored.collect())) == sorted(map(by_name, rows.values()))
    assert rows[1].ch is None and rows[2].ch == "web"
    assert rows[3].amount == 4.5 and rows[3]._rescued_data is None
    assert rows[4].amount is None and json.loads(rows[4]._rescued_data) == {"amount": "bad"}


def test_values_of_other_types_are_rescued_unless_they_convert_exactly(spark):
    noon, midnight = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 1)
    schema = StructType().add("day", "date").add("n", "long").add("at", "timestamp").add(
        "ok", "boolean")
    cases = [  # column, its type in the file, value, stored value (None: rescued)
        ("day", "bigint", 2024, None), ("day", "timestamp", noon, None),
        ("day", "timestamp", midnight, midnight.date()), ("day", "string", "2024-05-01",
                                                          midnight.date()),
        ("day", "boolean", True, None), ("n", "date", midnight.date(), None),
        ("n", "double", 1.5, None), ("n", "double", 2.0, 2), ("n", "array<int>", [1], None),
        ("at", "date", midnight.date(), midnight), ("at", "string", "soon", None),
        ("day", "string", "2024-05-01 later", None), ("day", "string", "2024-05-01 12:00", None),
        ("day", "string", "2024-05-01 00:00:00", midnight.date()), ("ok", "int", 5, None),
        ("ok", "int", 1, True), ("ok", "string", "true", True), ("n", "boolean", True, 1)]
    for column, kind, value, expected in cases:
        rows = spark.createDataFrame([(value,), (None,)], f"{column} {kind}")
        kept, empty = align_to_schema(rows, schema).collect()
        assert kept[column] == expected, (column, kind, value)
        assert (kept._rescued_data is None) == (expected is not None), (column, kind, value)
        assert empty[column] is None and empty._rescued_data is None


def test_a_clashing_file_costs_few_reads(spark, workdir, monkeypatch):
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt")
    os.makedirs(f"{workdir}/landing".removeprefix("file:"))
    for i in range(64):
        column = {"v": pa.array(["text"])} if i == 37 else {"v": pa.array([float(i)])}
        pq.write_table(pa.table({"id": pa.array([i]), **column}),
                       f"{workdir}/landing/{i:02d}".removeprefix("file:"))
    looks, read = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet",
                        lambda self, *paths, **o: (looks.append(len(paths)), read(self, *paths, **o))[1])
    ingest_files(spark, run)
    assert len(looks) < 20
    rows = {r.id: (r.v, r._rescued_data) for r in read_bronze(spark, run.target).collect()}
    assert rows == {i: (None, '{"v":"text"}') if i == 37 else (float(i), None) for i in range(64)}


def test_replayed_ingest_batch_adds_no_rows(spark, workdir, monkeypatch):
    import starforge.streaming.ingest as ingest
    run = IngestRun(f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt",
                    max_bytes_per_trigger=1)
    for i in range(3):
        land(spark, spark.createDataFrame([(i, "x"), (i, "x")], "id bigint, v string"),
             f"{workdir}/landing/f{i}")
    real_save = ingest.save_schema
    calls = {"n": 0}

    def failing_save(*args):
        calls["n"] += 1
        real_save(*args)
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the batch was written")

    monkeypatch.setattr(ingest, "save_schema", failing_save)
    try:
        ingest_files(spark, run)
    except Exception:
        pass
    assert calls["n"] == 2
    monkeypatch.setattr(ingest, "save_schema", real_save)
    ingest_files(spark, run)
    assert sorted(r.id for r in read_bronze(spark, run.target).collect()) == [0, 0, 1, 1, 2, 2]


def test_one_failing_dataset_does_not_stop_the_others(spark, workdir):
    import pytest

    from starforge.sources import fs
    from starforge.streaming.ingest import ingest_datasets

    land(spark, spark.createDataFrame([(1,), (2,)], "id bigint"), f"{workdir}/good/f1")
    # A damaged file made up for the test: text bytes under a Parquet name.
    fs.write_text(spark, f"{workdir}/bad/f1/part-0.parquet", "not parquet at all")
    runs = {name: IngestRun(f"{workdir}/{name}", f"{workdir}/bronze_{name}",
                            f"{workdir}/ckpt_{name}") for name in ["good", "bad"]}
    with pytest.raises(RuntimeError, match="bad"):
        ingest_datasets(spark, runs)
    assert read_bronze(spark, runs["good"].target).count() == 2
    ingest_files(spark, runs["good"])
    assert read_bronze(spark, runs["good"].target).count() == 2
