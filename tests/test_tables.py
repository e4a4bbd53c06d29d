"""The table store: snapshots, schema policies, insert-only loads and keyed upserts."""

import time
from types import SimpleNamespace

import pytest

from starforge.session import checkpoint_root
from starforge.sources.tables import SchemaMismatch, Warehouse


def test_overwrite_policies_and_registration(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), "silver", "t")
    assert spark.table("silver.t").count() == 1
    with pytest.raises(SchemaMismatch):
        wh.overwrite(spark.createDataFrame([(1, 2)], "k int, w int"), "silver", "t")
    wh.overwrite(spark.createDataFrame([(2, 5)], "k int, w int"), "silver", "t", schema="merge")
    merged = wh.read("silver", "t")
    assert sorted(merged.columns) == ["k", "v", "w"]
    assert [tuple(r) for r in merged.select("k", "v", "w").collect()] == [(2, None, 5)]
    wh.overwrite(spark.createDataFrame([(3,)], "z int"), "silver", "t", schema="replace")
    assert wh.read("silver", "t").columns == ["z"]


def test_a_write_lets_spark_delete_the_shuffle_files_of_earlier_work(spark, workdir):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    spark.range(100_000).repartition(8, "id").write.parquet(f"{workdir}/earlier")
    before = blocks.getAllFiles().size()
    assert before > 0
    Warehouse(spark, workdir).overwrite(spark.range(1), "gold", "t")
    until = time.monotonic() + 20
    while blocks.getAllFiles().size() >= before and time.monotonic() < until:
        time.sleep(0.1)
    assert blocks.getAllFiles().size() < before


def test_overwrite_reading_itself(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.overwrite(spark.createDataFrame([(1,), (2,)], "k int"), "gold", "t")
    wh.overwrite(wh.read("gold", "t").selectExpr("k * 10 AS k"), "gold", "t")
    assert sorted(r.k for r in wh.read("gold", "t").collect()) == [10, 20]


def test_append_new_is_insert_only_and_rerun_safe(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.append_new(spark.createDataFrame([(1, "a")], "k int, v string"), "silver", "p", ["k"])
    source = spark.createDataFrame([(1, "b"), (2, "c"), (None, "d")], "k int, v string")
    wh.append_new(source, "silver", "p", ["k"])
    wh.append_new(source, "silver", "p", ["k"])
    assert sorted(map(tuple, wh.read("silver", "p").collect())) == [(1, "a"), (2, "c")]


def test_upsert_creates_then_merges_idempotently(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "gold", "f", ["k"])
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    wh.upsert(batch, "gold", "f", ["k"])
    wh.upsert(batch, "gold", "f", ["k"])
    assert sorted(map(tuple, wh.read("gold", "f").collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_uncommitted_snapshot_is_ignored_and_replaced(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.overwrite(spark.createDataFrame([(1,)], "k int"), "gold", "t")
    # A snapshot folder without the commit marker, as a crashed write would leave it.
    (spark.createDataFrame([(99,)], "k int").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{wh.location('gold', 't')}/v000002"))
    assert [r.k for r in wh.read("gold", "t").collect()] == [1]
    wh.overwrite(spark.createDataFrame([(2,)], "k int"), "gold", "t")
    assert wh.current_path("gold", "t").endswith("v000002")
    assert [r.k for r in wh.read("gold", "t").collect()] == [2]


def test_append_with_new_column_reads_null_on_old_rows(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.append(spark.createDataFrame([(1,)], "k int"), "silver", "a")
    wh.append(spark.createDataFrame([(2, "x")], "k int, extra string"), "silver", "a")
    rows = sorted((r.k, r.extra) for r in wh.read("silver", "a").collect())
    assert rows == [(1, None), (2, "x")]
    assert sorted(r.k for r in spark.table("silver.a").collect()) == [1, 2]


def test_partitioned_snapshot_prunes_folders(spark, workdir):
    wh = Warehouse(spark, workdir)
    df = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2021)], "k int, year int")
    wh.overwrite(df, "silver", "p", partition_by=["year"])
    wh.overwrite(df, "silver", "p", partition_by=["year"])
    table = wh.read("silver", "p")
    assert sorted(r.k for r in table.filter("year = 2021").collect()) == [2, 3]
    text = table.filter("year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text


def test_tracked_inserts_append_changed_rows_once(spark, workdir):
    wh = Warehouse(spark, workdir)
    loads = [[(1, "a", 2.0), (2, None, float("nan"))], [(1, "b", 2.0), (2, None, float("nan"))],
             [(1, "b", 2.0), (2, None, float("nan"))], [(1, "a", 2.0), (None, "x", 1.0)]]
    for load, rows in enumerate(loads):
        source = spark.createDataFrame([(*r, load) for r in rows], "k int, v string, x double, load int")
        wh.append_new(source, "silver", "tracked", ["k"], track=["v", "x"], loaded="load")
    stored = sorted((r.k, r.load, r.v) for r in wh.read("silver", "tracked").collect())
    assert stored == [(1, 0, "a"), (1, 1, "b"), (1, 3, "a"), (2, 0, None)]


def test_tables_move_without_being_dropped(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    wh.overwrite(spark.createDataFrame([(1,)], "k int"), "gold", "moving")
    ran, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **b: (ran.append(text), run(text))[1])
    wh.overwrite(spark.createDataFrame([(2, "x")], "k int, v string"), "gold", "moving",
                 schema="replace")
    assert not any(text.startswith(("DROP", "CREATE TABLE")) for text in ran)
    assert [tuple(r) for r in spark.table("gold.moving").collect()] == [(2, "x")]


def test_a_cluster_must_name_its_checkpoint_folder():
    # A made-up session: only the parts that the lookup reads.
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, unset: unset))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
