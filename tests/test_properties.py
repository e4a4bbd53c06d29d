"""Properties: upserts are idempotent, Type 2 ranges tile each key's time line."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.plans import history
from starforge.sources.tables import upsert_rows
from support import data_dir

rows = st.lists(st.tuples(st.integers(0, 20), st.sampled_from(["a", "b", None])),
                max_size=30)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_upsert_is_idempotent_and_keyed(spark, target, source):
    source = list({k: (k, v) for k, v in source}.values())
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    once = upsert_rows(t, s, ["k"])
    twice = upsert_rows(once, s, ["k"])
    key = repr
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))
    new = {k: v for k, v in source}
    expected = [(k, v) for k, v in target if k not in new] + list(new.items())
    assert sorted(map(key, map(tuple, once.collect()))) == sorted(map(key, expected))


def _check_ranges(versions, key):
    w = Window.partitionBy(key).orderBy("valid_from", "change_seq" if "change_seq"
                                        in versions.columns else "valid_from")
    ordered = versions.withColumn("__next_from", F.lead("valid_from").over(w))
    assert ordered.filter(F.col("valid_to") < F.col("valid_from")).count() == 0
    assert ordered.filter(~F.col("valid_to").eqNullSafe(F.col("__next_from"))).count() == 0
    open_rows = versions.groupBy(key).agg(F.count_if("is_current").alias("n"),
                                          F.count_if(F.col("valid_to").isNull()).alias("o"))
    assert open_rows.filter((F.col("n") != 1) | (F.col("o") != 1)).count() == 0


def test_product_history_ranges_tile(spark):
    for folder in ["odd", "sf0.01"]:
        _check_ranges(history.product_history(spark, data_dir(folder)), "product_id")


def test_customer_history_ranges_tile(spark):
    for folder in ["odd", "sf0.01"]:
        _check_ranges(history.customer_history(spark, data_dir(folder)), "customer_id")
