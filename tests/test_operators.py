"""Hand-built edge cases for the operators, and brute-force checks of the scalable paths."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions.expressions import (discounted_price, email_domain, full_name,
                                             lower_case, title_case, unit_price)
from starforge.operators import ranking
from starforge.operators.dedupe import greatest_first, latest_arrival, latest_per_key
from starforge.operators.history import as_of_join, change_log, scd2_versions, valid_at
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.merge import scd1_merge
from starforge.operators.quality import (expect_all_or_drop, rejected_rows, rule_failure_counts,
                                         valid_emails)
from starforge.operators.quantiles import (approx_quantiles, band, exact_quantiles,
                                           flag_at_least, quantile_rank)
from starforge.operators.ranking import dense_rank_desc, top_dense_ranks
from starforge.sources.tables import upsert_rows

UTC = dt.timezone.utc


def values_df(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quantile_cuts_and_bands(spark):
    df = values_df(spark, [10.0, 20.0, 20.0, 40.0, 50.0, 60.0, None])
    cuts = exact_quantiles(df, "x", [0.33, 0.66, 0.75])
    assert cuts == {0.33: 20.0, 0.66: 40.0, 0.75: 50.0}
    rows = df.select("x", band("x", cuts[0.33], cuts[0.66]).alias("b"),
                     flag_at_least("x", cuts[0.75]).alias("f")).collect()
    got = sorted((r.x if r.x is not None else 1e9, r.b, r.f) for r in rows)
    assert [b for _, b, _ in got] == ["Low", "Medium", "Medium", "High", "High", "High", "High"]
    assert [f for _, _, f in got] == ["No", "No", "No", "No", "Yes", "Yes", "No"]


def test_equal_values_all_high_and_empty_input(spark):
    df = values_df(spark, [5.0] * 4)
    cuts = exact_quantiles(df, "x", [0.33, 0.66])
    assert {r.b for r in df.select(band("x", cuts[0.33], cuts[0.66]).alias("b")).collect()} \
        == {"High"}
    assert exact_quantiles(values_df(spark, [None, float("nan")]), "x", [0.33]) == {}


def test_quantile_rank_is_exact_decimal():
    assert quantile_rank(0.33, 100) == 33
    assert quantile_rank(0.66, 6) == 4
    assert quantile_rank(0.75, 1) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_sort(spark, seed):
    rng = random.Random(seed)
    # Many ties plus a hot value holding a third of the rows; NaN and NULL are ignored.
    values = [float(rng.randint(0, 5000)) for _ in range(6000)] + [77.0] * 3000
    values += [float("nan")] * 50 + [None] * 50
    df = values_df(spark, values).repartition(7)
    probs = [0.01, 0.33, 0.5, 0.66, 0.75, 0.999]
    got = exact_quantiles(df, "x", probs)
    clean = sorted(v for v in values if v is not None and v == v)
    for p in probs:
        assert got[p] == clean[quantile_rank(p, len(clean)) - 1], p


def test_approx_quantiles_rank_error_bound(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(0, 1000), 2) for _ in range(20000)]
    got = approx_quantiles(values_df(spark, values), "x", [0.33, 0.66])
    clean = sorted(values)
    n = len(clean)
    for p, cut in got.items():
        first = clean.index(cut) + 1
        last = n - clean[::-1].index(cut)
        target = quantile_rank(p, n)
        assert first <= target + n // 1000 and last >= target - n // 1000


def test_dense_rank_small_group(spark):
    df = spark.createDataFrame([(2020, 3.0), (2020, 3.0), (2020, 1.0), (2020, None)],
                               "y int, v double")
    got = sorted((r.v if r.v is not None else -1, r.r)
                 for r in dense_rank_desc(df, "y", "v", "r").collect())
    assert got == [(-1, 3), (1.0, 2), (3.0, 1), (3.0, 1)]


@pytest.mark.parametrize("few", [0, 10_000])
def test_dense_rank_buckets_match_window(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "FEW_GROUPS", few)
    rng = random.Random(5)
    rows = [(rng.choice([2019, 2020, None]),
             rng.choice([None, float("nan"), float(rng.randint(0, 300))])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "y int, v double")
    mine = dense_rank_desc(df, "y", "v", "r", buckets=8)
    w = Window.partitionBy("y").orderBy(F.col("v").desc_nulls_last())
    brute = df.withColumn("r", F.dense_rank().over(w))

    def key(r):
        return (str(r.y), str(r.v), r.r)

    assert sorted(map(key, mine.collect())) == sorted(map(key, brute.collect()))


def test_top_dense_ranks_keeps_ties(spark):
    df = spark.createDataFrame([(1, 9.0), (1, 9.0), (1, 8.0), (1, 7.0), (1, 6.0)],
                               "y int, v double")
    assert sorted(r.v for r in top_dense_ranks(df, "y", "v", "r", 2).collect()) == [8.0, 9.0, 9.0]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("o'NEIL", "a@b@c", "a", None, 1.005, 1, 19.99),
         ("mary-jane SMITH", "a@", None, "b", 1.0, 0, None),
         ("NY", "ab", "x", "y", None, 2, 1.0),
         (None, None, None, None, 4.0, None, 0.0)],
        "s string, e string, f string, l string, t double, q int, p double")
    rows = df.select(title_case("s").alias("s"), email_domain("e").alias("d"),
                     full_name("f", "l").alias("n"), unit_price("t", "q").alias("u"),
                     discounted_price("p").alias("p")).collect()
    assert [r.s for r in rows] == ["O'neil", "Mary-jane Smith", "Ny", None]
    assert [r.d for r in rows] == ["b", "", None, None]
    assert [r.n for r in rows] == [None, None, "x y", None]
    assert [r.u for r in rows] == [1.01, None, None, None]
    assert [r.p for r in rows] == [17.99, None, 0.9, 0.0]


def test_email_filter(spark):
    df = spark.createDataFrame([("a@b@c",), ("a@",), ("ab",), (None,)], "email string")
    assert sorted(r.email for r in valid_emails(df).collect()) == ["a@", "a@b@c"]


def test_rules_drop_count_and_name_failures(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "price double")
    rules = {"positive": "price > 0"}
    assert [r.price for r in expect_all_or_drop(df, rules).collect()] == [1.0]
    assert rule_failure_counts(df, rules).collect()[0].failed_rows == 2
    assert sorted(r.failed_rules for r in rejected_rows(df, rules).collect()) == \
        ["positive", "positive"]


def test_latest_arrival_prefers_latest_then_greatest(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(1, "a", t1, "f1"), (1, "b", t2, "f0"), (1, "c", t2, "f0"),
                                (2, None, t1, "f1"), (2, "z", t1, "f1")],
                               "k int, v string, landed_at timestamp, landing_file string")
    got = sorted((r.k, r.v) for r in latest_arrival(df, ["k"], ["v"]).collect())
    assert got == [(1, "c"), (2, "z")]


def test_latest_arrival_sorts_no_whole_input_before_the_shuffle(spark, workdir):
    spark.range(10).selectExpr("id AS k", "timestamp'2020-01-01' AS landed_at", "'f' AS landing_file"
                               ).write.parquet(f"{workdir}/rows")
    latest = latest_arrival(spark.read.parquet(f"{workdir}/rows"), ["k"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]


def test_upsert_with_given_keys_works_out_its_rows_once(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    raw = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "k int, v string")
    rows = raw.groupBy("k").agg(F.max("v").alias("v")).withColumn("v", F.concat("v", F.lit("!")))
    given = upsert_rows(target, rows, ["k"], raw.select("k"))
    assert sorted(map(tuple, given.collect())) == [(1, "a"), (2, "d!"), (3, "e!")]
    assert sorted(map(tuple, given.collect())) == sorted(map(tuple, upsert_rows(target, rows, ["k"]).collect()))


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = upsert_rows(target, spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"),
                        ["k"])
    second = upsert_rows(first, spark.createDataFrame([(3, "e")], "k int, v string"), ["k"])
    assert sorted(map(tuple, second.collect())) == [(1, "a"), (2, "c"), (3, "e")]
    again = upsert_rows(second, spark.createDataFrame([(3, "e")], "k int, v string"), ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_surrogate_keys_dense_and_partition_independent(spark):
    rows = [(i * 7 % 1000,) for i in range(1000)]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "id int").repartition(parts)
        keyed = assign_surrogate_keys(df, ["id"], "sk", start=10, partitions=parts + 2)
        got = sorted((r.id, r.sk) for r in keyed.collect())
        assert got == [(i, 11 + rank) for rank, i in enumerate(sorted(r[0] for r in rows))]


def test_scd1_merge_keeps_keys_and_create_date(spark):
    t1 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2026, 1, 2, tzinfo=UTC)
    first = scd1_merge(spark.createDataFrame([(10, "a"), (30, "b")], "id int, v string"),
                       None, ["id"], "sk", t1)
    second = scd1_merge(spark.createDataFrame([(20, "c"), (30, "d")], "id int, v string"),
                        first, ["id"], "sk", t2)
    got = {r.id: (r.sk, r.v, r.create_date, r.update_date) for r in second.collect()}
    def naive(t):
        return t.replace(tzinfo=None)  # collected timestamps are UTC-naive

    assert got[10] == (1, "a", naive(t1), naive(t1))
    assert got[30] == (2, "d", naive(t1), naive(t2))
    assert got[20] == (3, "c", naive(t2), naive(t2))


def test_scd1_merge_counts_changes_and_fills_new_columns(spark):
    nan, dim = float("nan"), None
    loads = [[(1, "a", nan), (2, "b", 1.0)], [(1, "a", nan), (2, None, 1.0)],
             [(1, "a", 1.0), (2, None, 1.0), (3, "c", None)], [(3, "c", None)]]
    for day, rows in enumerate(loads, 1):
        dim = scd1_merge(spark.createDataFrame(rows, "id int, v string, x double"), dim, ["id"], "sk",
                         dt.datetime(2026, 1, day, tzinfo=UTC), merges=("changed", "same"))
    got = {r.id: (r.sk, r.v, r.changed, r.same, r.update_date.day) for r in dim.collect()}
    assert got == {1: (1, "a", 1, 1, 3), 2: (2, None, 1, 1, 3), 3: (3, "c", 0, 1, 4)}
    wider = scd1_merge(spark.createDataFrame([(4, "n")], "id int, added string"), dim, ["id"], "sk")
    assert {(r.id, r.sk, r.v, r.added) for r in wider.collect()} == {
        (1, 1, "a", None), (2, 2, None, None), (3, 3, "c", None), (4, 4, None, "n")}


def test_scd2_late_row_slots_in(spark):
    def hist(rows):
        df = spark.createDataFrame(rows, "k string, v string, ts int")
        out = scd2_versions(df, ["k"], ["ts"], ["v"])
        return sorted((r.v, r.valid_from, r.valid_to, r.is_current) for r in out.collect())

    assert hist([("p", "A", 1), ("p", "A", 3)]) == [("A", 1, None, True)]
    assert hist([("p", "A", 1), ("p", "A", 3), ("p", "B", 2)]) == \
        [("A", 1, 2, False), ("A", 3, None, True), ("B", 2, 3, False)]


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    versions = []
    for key in range(5):
        times = sorted(rng.sample(range(0, 900), 6 if key % 2 else 3))
        for i, t in enumerate(times):
            nxt = base + dt.timedelta(days=times[i + 1]) if i + 1 < len(times) else None
            versions.append((key, f"v{key}-{i}", base + dt.timedelta(days=t), nxt))
    vdf = spark.createDataFrame(versions, "k int, attr string, valid_from timestamp, "
                                          "valid_to timestamp")
    facts = [(i, rng.choice([0, 1, 2, 3, 4, None]),
              base + dt.timedelta(days=rng.randint(-30, 950))) for i in range(300)]
    fdf = spark.createDataFrame(facts, "id int, k int, at timestamp")
    out = as_of_join(fdf, vdf, "k", F.col("at"), ["attr"])
    got = {r.id: r.attr for r in out.collect()}
    assert len(got) == len(facts) == out.count()
    for fid, k, at in facts:
        match = [a for kk, a, f, t in versions
                 if kk == k and f <= at and (t is None or at < t)]
        assert got[fid] == (match[0] if match else None)
    assert valid_at(vdf, F.lit(base + dt.timedelta(days=5000))).count() == 5


def plain_versions(rows):
    """Versions of (key, v, x, seq, c) rows and the values before each, by walking every history."""
    out = []
    for key in {r[0] for r in rows}:
        opened = []
        for row in sorted((r for r in rows if r[0] == key), key=lambda r: r[3]):
            values = (row[1], str(row[2]))
            if not opened or opened[-1][0] != values:
                opened.append((values, row, opened[-1][0] if opened else None))
        for i, (values, row, before) in enumerate(opened):
            end = opened[i + 1][1][3] if i + 1 < len(opened) else None
            out.append((key, row[3], *values, row[4], row[3], end, end is None, before))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [7, 8])
def test_scd2_versions_match_walking_each_history(spark, seed):
    rng = random.Random(seed)
    rows = []
    # One hot key holds most of the changes, so its history spans many range partitions.
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 40)}"
        calm = key == "hot" and 500 < i < 2000   # a version longer than a whole partition
        rows.append((key, "a" if calm else rng.choice(["a", "b", None]),
                     1.0 if calm else rng.choice([1.0, float("nan"), None]),
                     i, rng.randint(0, 10**6)))
    df = spark.createDataFrame(rows, "k string, v string, x double, seq int, c int")
    got = scd2_versions(df, ["k"], ["seq"], ["v", "x"], carry=["c"], before="old").collect()
    assert sorted(((r.k, r.seq, r.v, str(r.x), r.c, r.valid_from, r.valid_to, r.is_current,
                    r.old and (r.old.v, str(r.old.x))) for r in got), key=repr) == plain_versions(rows)


def test_change_log_has_a_row_per_changed_attribute(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0, 1), (1, "a", nan, 2), (1, "a", nan, 3), (1, None, 2.0, 4), (2, None, None, 1),
            (2, "", None, 2)]
    df = spark.createDataFrame(rows, "k int, v string, x double, seq int")
    versions = scd2_versions(df, ["k"], ["seq"], ["v", "x"], before="old")
    got = {(r.k, r.seq, r.attribute): (r.old_value, r.new_value, str(r.old_number), str(r.new_number))
           for r in change_log(versions, "old", ["v", "x"], ["x"]).collect()}
    assert got == {(1, 2, "x"): (None, None, "1.0", "nan"), (1, 4, "v"): ("a", None, "None", "None"),
                   (1, 4, "x"): (None, None, "nan", "2.0"), (2, 2, "v"): (None, "", "None", "None")}


def test_fact_keeps_unknown_customer_and_uses_current_product(spark):
    from starforge.plans.gold import category_rows, current_products, fact_rows
    from starforge.plans.silver import order_rows

    landed = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 999, 7, dt.date(2023, 5, 1), 2, 10.0, "web", "f1", landed)],
        "order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity int, "
        "total_amount double, sales_channel string, landing_file string, landed_at timestamp")
    versions = spark.createDataFrame(
        [(7, "old", "b", 1.0, 1, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), False),
         (7, "new", "b", 2.0, 2, dt.datetime(2021, 1, 1), None, True)],
        "product_id bigint, product_name string, brand string, price double, change_seq bigint, "
        "valid_from timestamp, valid_to timestamp, is_current boolean")
    customers = spark.createDataFrame([(1, 1)], "customer_id bigint, DimCustomerKey bigint")
    silver = order_rows(orders, with_rank=False)
    fact = fact_rows(silver, customers, current_products(versions), category_rows(silver, None))
    rows = fact.collect()
    assert len(rows) == 1
    assert rows[0].DimCustomerKey is None and rows[0].DimProductKey == 7
    assert rows[0].DimCategoryKey == 1 and rows[0].unit_price == 5.0


def test_describe_and_profile_edge_cases(spark):
    from starforge.operators.quality import describe_numeric, non_null_counts

    df = spark.createDataFrame([(None, 1.0, ""), (None, float("nan"), None)],
                               "a int, b double, s string")
    stats = {r.column_name: r for r in describe_numeric(df, "t", ["a", "b"]).collect()}
    assert stats["a"].n == 0 and stats["a"].mean is None and stats["a"].stddev is None
    assert stats["b"].n == 2 and stats["b"].min_value == 1.0
    assert str(stats["b"].max_value) == "nan" and str(stats["b"].mean) == "nan"
    counts = {r.column_name: (r.rows, r.non_null) for r in non_null_counts(df, "t").collect()}
    assert counts == {"a": (2, 0), "b": (2, 2), "s": (2, 1)}


def test_letters_map_one_by_one(spark):
    # Invented names with letters whose full case mapping changes their number or form.
    names = spark.createDataFrame([("ßEN",), ("İSA ΣΟΦΟΣ",), ("ﬁNN  o'NEIL",), ("ᾳΔΗΣ ῼ",),
                                   (None,)], "n string")
    got = [tuple(r) for r in names.select(title_case("n"), lower_case("n")).collect()]
    assert got == [("ßen", "ßen"), ("İsa Σοφοσ", "isa σοφοσ"), ("ﬁnn  O'neil", "ﬁnn  o'neil"),
                   ("ᾼδησ ῼ", "ᾳδησ ῳ"),
                   (None, None)]


def test_latest_per_key_splits_large_tables_finely(spark):
    """A session with few shuffle partitions must not make one task sort a large part of the table."""
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    small = ["spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for setting in small:
        spark.conf.set(setting, "64KB")
    try:
        rows = spark.range(400_000).select((F.col("id") % 200_000).alias("key"), F.rand(1).alias("v"))
        latest = latest_per_key(rows, ["key"], greatest_first(["v"]))
        tasks = latest.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for setting in small:
            spark.conf.unset(setting)
    assert sum(t["count"] for t in tasks) == 200_000
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_latest_per_key_reads_tables_in_small_pieces(spark):
    """A task keeps in memory what it deals out, so its share of a large table must stay small."""
    largest = "spark.sql.files.maxPartitionBytes"
    own = spark.newSession()
    latest_per_key(own.range(1), ["id"], greatest_first(["id"]))
    assert int(own.conf.get(largest)) <= 32 << 20
    tuned = spark.newSession()
    tuned.conf.set(largest, 64 << 20)
    latest_per_key(tuned.range(1), ["id"], greatest_first(["id"]))
    assert int(tuned.conf.get(largest)) == 64 << 20


def test_latest_per_key_deals_rows_out_without_keeping_them(spark):
    """With more parts than this, each task would hold its whole share of the table in memory."""
    own = spark.newSession()
    latest_per_key(own.range(1), ["id"], greatest_first(["id"]))
    parts = int(own.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert parts == int(own.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
