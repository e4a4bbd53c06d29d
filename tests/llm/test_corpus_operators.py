"""Operators that compare documents, against brute force.  All texts and vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import kmeans_tree, parity_join, quotations


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "a b", "A  b", "a b c"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(8, 120))
        texts.append(" ".join(base + passage if rng.random() < 0.5 else base))
        for _ in range(rng.randint(0, 6)):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in parity_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8)).astype(np.float32)]
    vectors[10:20] = [vectors[0]] * 10
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)),
                                  "vec_id long, embedding array<float>")
    got = {}
    for r in kmeans_tree.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert [v for _, v in sorted(got[0])] == [10, 11, 12, 13, 14]
    exact = kmeans_tree.unit(np.array(vectors, float))
    near = exact[50] @ exact.T
    near[50] = -1
    assert len({v for _, v in got[50]} & set(np.argsort(-near)[:5].tolist())) >= 4
    none = table.filter("vec_id < 0")
    assert kmeans_tree.nearest_neighbours(none, F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("shape", ["scaled", "one-hot"])
def test_tied_neighbours_go_to_the_smaller_ids(spark, shape):
    if shape == "scaled":       # one direction in many lengths
        vectors = [[2.0 ** (i % 40), 0.0, 2.0 ** (i % 40)] for i in range(40)]
    else:                       # every other vector is at right angles
        vectors = np.eye(40).tolist()
    order = random.Random(1).sample(range(40), 40)
    table = spark.createDataFrame([(i, vectors[i]) for i in order], "vec_id long, embedding array<double>")
    got = {}
    for r in kmeans_tree.nearest_neighbours(table, F.lit(True)).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert {q: [v for _, v in sorted(found)] for q, found in got.items()} == {
        q: [v for v in range(6) if v != q][:5] for q in range(40)}


def test_neighbours_of_many_queries_are_mostly_found(spark):
    vectors = np.random.default_rng(8).normal(size=(3_000, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())),
                                  "vec_id long, embedding array<double>")
    got = {}
    for r in kmeans_tree.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    near = kmeans_tree.unit(vectors) @ kmeans_tree.unit(vectors).T
    np.fill_diagonal(near, -2)
    true = {q: set(np.argsort(-near[q])[:5].tolist()) for q in range(0, 3_000, 10)}
    assert sum(len(true[q] & got[q]) for q in true) >= 0.9 * 5 * len(true)


def test_threads_without_quotes(spark):
    # Invented mail: 3 answers 2, which answers 1; 4 starts anew; 5 quotes words nobody wrote.
    mail = [(1, "Shall we meet?"), (2, "> Shall we  MEET?\nYes, at noon."),
            (3, ">> Shall we meet?\n> Yes, at noon.\nSee you."), (4, "Other matter"),
            (5, "> never said\nHello"), (6, None)]
    messages = spark.createDataFrame(mail, "message_id long, text string")
    got = {r.message_id: (r.thread_id, r.depth, r.parent_id, r.text)
           for r in quotations.reply_threads(messages).collect()}
    assert got == {1: (1, 0, None, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon."),
                   3: (1, 2, 2, "See you."), 4: (4, 0, None, "Other matter"),
                   5: (5, 0, None, "Hello"), 6: (6, 0, None, None)}


def test_repeated_messages_are_told_apart_by_what_they_quote(spark):
    # Invented mail: both talks hold the same thanks, and the second one is answered.
    mail = [(1, "Here is the plan"), (2, "> Here is the plan\nThanks"), (3, "Lunch at one?"),
            (4, "> Lunch at one?\nThanks"), (5, ">> Lunch at one?\n> Thanks\nWelcome"),
            (6, ">> Thanks\n> Welcome\nBye")]
    messages = spark.createDataFrame(mail, "message_id long, text string")
    got = {r.message_id: (r.thread_id, r.parent_id)
           for r in quotations.reply_threads(messages).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (3, 5)}


def test_small_leaves_still_give_full_answers(spark, monkeypatch):
    # One large group and two of four vectors, each in a leaf of its own.
    rng, centres = np.random.default_rng(3), np.eye(3)
    tree = kmeans_tree.Tree(np.concatenate([[centres.mean(axis=0)], centres]),
                            [[1, 2, 3], [], [], []])
    monkeypatch.setattr(kmeans_tree, "fit_tree", lambda sample: tree)
    vectors = np.repeat(centres, [400, 4, 4], axis=0) + rng.normal(0, 0.01, (408, 3))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())),
                                  "vec_id long, embedding array<double>")
    rows = kmeans_tree.nearest_neighbours(table, F.lit(True)).groupBy("query_id").count().collect()
    assert len(rows) == 408 and all(r["count"] == 5 for r in rows)


def test_conversations_with_the_same_opening_stay_apart(spark):
    # Invented mail: every conversation opens with the same word, over many ranges of rows.
    mail = []
    for k in range(0, 900, 3):
        mail += [(k, "Hello"), (k + 1, f"> Hello\nHi, {k} here"), (k + 2, f">> Hello\n> Hi, {k} here\nOk")]
    mail += [(1_000, "> hello\n> unheard of\nPart of it"), (1_001, "> Part of it")]
    messages = spark.createDataFrame(mail, "message_id long, text string")
    got = {r.message_id: (r.thread_id, r.parent_id)
           for r in quotations.reply_threads(messages).collect()}
    expected = {k: (k - k % 3, k - 1 if k % 3 else None) for k in range(900)}
    assert got == expected | {1_000: (897, 897), 1_001: (897, 1_000)}


def test_long_threads_keep_their_start_and_order(spark):
    # Made-up turns: one thread of 37 messages beside ten short ones.
    turns = ["turn 0"] + [f"> turn {i - 1}\nturn {i}" for i in range(1, 37)]
    for i in range(10):
        turns += [f"question {i}", f"> question {i}\nanswer {i}"]
    messages = spark.createDataFrame(list(enumerate(turns)), "message_id long, text string")
    got = {r.message_id: (r.thread_id, r.depth, r.parent_id)
           for r in quotations.reply_threads(messages).collect()}
    expected = {i: (0, i, i - 1 if i else None) for i in range(37)}
    for i in range(37, 57, 2):
        expected |= {i: (i, 0, None), i + 1: (i, 1, i)}
    assert got == expected
