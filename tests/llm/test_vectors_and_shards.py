"""Whitening, hard negatives and sharding against plain Python.  All rows are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import hard_negatives, sharding, vectors, whitening

ODD = [None, [None] * 9, [1] * 4]


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, n int, size int")


def test_whole_numbers_drop_unusable_vectors(spark):
    rows = [(0, [-0.01, 1.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]),
            (4, [float("-inf"), 1.0]), (5, [])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    got = {r.id: r.x for r in table.select("id", vectors.whole_numbers("v", 64).alias("x")).collect()}
    assert got == {0: [-1, 96], 1: None, 2: None, 3: None, 4: None, 5: []}


@pytest.mark.parametrize("block_values", [60, 1 << 17])
def test_whitened_rows_match_numpy(spark, monkeypatch, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) * 50).astype(int) + 1_000_000
    x[200:] = x[0]      # a third of all rows are copies, half of them with one id
    ids = list(range(250)) + [7] * 50
    rows = [(i, 0, v, 1, 1) for i, v in zip(ids, x.tolist())] + [(900 + k, 0, v, 1, 1)
                                                              for k, v in enumerate(ODD)]
    got = whitening.whiten(vector_table(spark, rows), most=4).toPandas()
    assert len(got) == 300 * 4 and (got["n"] == 300).all() and got["identity_error"].max() < 1e-9
    spread = 300 * x - x.sum(axis=0)
    centred = spread / 300
    variance, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert np.allclose(got.groupby("component")["explained"].first(),
                       variance[::-1][:4] / variance.sum(), rtol=1e-9)
    single = got[got["vec_id"] == 100].sort_values("component")
    assert np.allclose(np.abs(single["whitened"]), np.abs(expected[100]), atol=1e-9)
    assert (single["deviation"] == (spread[100] ** 2).sum()).all()
    assert Counter(got["vec_id"])[7] == 51 * 4


def test_nothing_to_whiten(spark):
    flat = [(i, 0, [5] * 9, 1, 1) for i in range(4)]
    for rows in ([], flat, [(k, 0, v, 1, 1) for k, v in enumerate(ODD[:2])]):
        assert whitening.whiten(vector_table(spark, rows)).count() == 0


def plain_negatives(rows, anchors):
    out = []
    for at, label, vector in rows:
        if at not in anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in rows if i != at)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * p >= 100 * s[0] >= 100 * p][:5]
            out += [(at, positive, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("sets", [4096, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, sets):
    monkeypatch.setattr(hard_negatives, "ANCHORS", sets)
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.randint(-6, 9) for _ in range(9)]) for i in range(400)]
    rows[100:200] = [(i, i % 2, rows[0][2]) for i in range(100, 200)]   # ties
    rows += [(400, 8, rows[1][2]), (401, 0, [-300] * 9)]                # alone in its label; extreme
    odd = [(500 + k, 1, v, 1, 1) for k, v in enumerate(ODD)] + [(510, None, rows[0][2], 1, 1)]
    table = vector_table(spark, [(*r, 1, 1) for r in rows] + odd)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = plain_negatives(rows, set(range(0, 600, 5)))
    assert sorted(map(tuple, got)) == expected and len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_products_beyond_a_long_are_refused(spark):
    table = vector_table(spark, [(1, 1, [1 << 40] * 9, 1, 1)])
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(table, F.lit(True))


def plain_capacity(sizes, shards):
    def needed(capacity):
        used, count = 0, 1
        for size in sizes:
            used, count = (size, count + 1) if used + size > capacity else (used + size, count)
        return count
    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)


def test_smallest_capacity_matches_trying_all(spark):
    rng = random.Random(4)
    cases = [([rng.randint(1, 60) for _ in range(rng.randint(1, 40))], rng.randint(1, 9))
             for _ in range(60)]
    table = spark.createDataFrame(cases, "sizes array<long>, shards int")
    found = table.select("sizes", "shards", sharding.smallest_capacity(
        F.col("sizes"), F.col("shards")).alias("capacity")).collect()
    assert all(r.capacity == plain_capacity(r.sizes, r.shards) for r in found)


def test_copies_share_a_shard_and_slots_have_no_gaps(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randint(0, 90) + str(i) for i in range(600)] + ["é" * 40] * 300 + [None, "", None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard string, size int")
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert len(rows) == len(texts)
    shards, copies, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        shards[r.shard] += r["size"]
        copies[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in copies.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The copies outweigh an equal share and lie alone; the others are within one text of each other.
    (alone,) = copies["é" * 40]
    others = [n for shard, n in shards.items() if shard != alone]
    assert len(others) == 7 and max(others) - min(others) < 200
    assert sharding.shard_documents(docs.limit(0)).count() == 0
