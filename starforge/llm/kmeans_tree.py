"""Nearest neighbours by cosine through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is stored in one leaf.  A query visits
leaves best bin first: a priority queue always opens the node whose centre is most similar to the
query.  How many leaves are visited is calibrated: a few queries are compared with every vector,
and the number is raised until the visited leaves would have held enough of the true neighbours.
A query whose leaves hold too few vectors for a full answer goes on to further ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.texts import read_table, stored

SAMPLE = 10_000          # vectors that the tree is fitted on
BRANCHES = 8
LEAF_SAMPLE = 150        # a node with fewer sampled vectors is a leaf
CALIBRATION = 200        # queries compared with every vector
RECALL = 0.96
BLOCK = 8_000            # vectors, and queries, that meet in one task at a time
QUERY_STEP = 50
SPARE = 4                # candidates scored exactly beyond those asked for
ROUNDING = 1e-12         # how far a product of blocks can be from the exact cosine


@dataclass
class Tree:
    """``children[i]`` lists the nodes below node i; a leaf has none.  Node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each unit vector, always going to the most similar child."""
        node = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            if self.children[at]:
                below = np.array(self.children[at])
                own = np.flatnonzero(node == at)
                node[own] = below[(vectors[own] @ self.centres[below].T).argmax(axis=1)]
                open_nodes += self.children[at]
        return node

    def best_first(self, vector: np.ndarray, leaves: int, held: dict[int, int] | None = None,
                   least: int = 0) -> list[int]:
        """The first ``leaves`` leaves in the order in which the priority queue reaches them.

        More follow until they hold ``least`` vectors; ``held`` has the number in each leaf.
        """
        near = self.centres @ vector
        queue, found, reached = [(-near[0], 0)], [], 0
        while queue and (len(found) < leaves or reached < least):
            _, at = heapq.heappop(queue)
            if not self.children[at]:
                found.append(at)
                reached += held.get(at, 0) if held else 0
            for child in self.children[at]:
                heapq.heappush(queue, (-near[child], child))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def fit_tree(sample: np.ndarray, seed: int = 5) -> Tree:
    """Split unit vectors by spherical k-means until at most LEAF_SAMPLE are left in a node."""
    rng = np.random.default_rng(seed)
    centres, children = [sample.mean(axis=0)], [[]]
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        at, own = waiting.pop()
        if len(own) <= LEAF_SAMPLE:
            continue
        vectors = sample[own]
        middle = vectors[rng.choice(len(own), BRANCHES, replace=False)]
        for _ in range(8):
            group = (vectors @ middle.T).argmax(axis=1)
            for k in range(BRANCHES):
                if (group == k).any():
                    mean = vectors[group == k].mean(axis=0)
                    middle[k] = mean / max(np.linalg.norm(mean), 1e-12)
        parts = [(k, own[group == k]) for k in range(BRANCHES) if (group == k).any()]
        if len(parts) < 2:
            continue
        for k, part in parts:
            children[at].append(len(centres))
            waiting.append((len(centres), part))
            centres.append(middle[k])
            children.append([])
    return Tree(np.array(centres), children)


def matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float64)


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each query with each of its own ``vectors``, the same for equal pairs anywhere.

    Products of whole blocks round differently from place to place, sums over rows do not.
    """
    dots = (queries[:, None, :] * vectors).sum(axis=2)
    return dots / (np.sqrt((queries * queries).sum(axis=1))[:, None]
                   * np.sqrt((vectors * vectors).sum(axis=2)))


def nearest_in(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and exact cosines of each query's ``k`` most similar vectors, ties by smaller id."""
    near = unit(queries) @ unit(vectors).T
    k, some = min(k, len(vectors)), min(k + SPARE, len(vectors))
    top = np.argpartition(-near, some - 1, axis=1)[:, :some]
    score = cosines(queries, vectors[top])
    order = np.lexsort((ids[top], -score), axis=1)[:, :k]
    top, score = np.take_along_axis(top, order, 1), np.take_along_axis(score, order, 1)
    # Where more vectors than looked at may tie with the last place, all of them are scored.
    least = np.take_along_axis(near, top[:, -1:], 1) - ROUNDING
    for q in np.flatnonzero((near >= least).sum(axis=1) > some):
        among = np.flatnonzero(near[q] >= least[q])
        exact = cosines(queries[q:q + 1], vectors[None, among])[0]
        best = np.lexsort((ids[among], -exact))[:k]
        top[q], score[q] = among[best], exact[best]
    return top, score


def usable(vector: str) -> Column:
    """Vectors with a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query found.

    ``table`` has vec_id and embedding.  Ties go to the smaller vec_id.  Vectors without a
    direction, or of another length than most, take no part.  Copies of one vector are searched
    once, and as only the smallest ids among them can be answers, no more of them are kept.
    """
    rows = table.select("vec_id", "embedding").filter(usable("embedding"))
    length = rows.agg(F.mode(F.size("embedding"))).first()[0] or 0
    rows = rows.filter(F.size("embedding") == length)
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = stored(rows.withColumn("place", F.row_number().over(by_id))
                     .filter(F.col("place") <= k + 1).groupBy("embedding")
                     .agg(F.min("vec_id").alias("head"), F.collect_list("vec_id").alias("ids")),
                     "vectors")
    asked = (rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
             .join(vectors.select("embedding", "head"), "embedding"))
    asked = stored(asked.select("query_id", F.col("head").alias("query")), "queries")
    queries = vectors.join(asked.select(F.col("query").alias("head")).distinct(), "head",
                           "left_semi").select(F.col("head").alias("query"), "embedding")

    def bounded(frame: DataFrame, name: str, most: int) -> pd.DataFrame:
        return frame.orderBy(F.xxhash64(name), name).limit(most).toPandas()

    sample = bounded(vectors.select("head", "embedding"), "head", SAMPLE)
    trial = bounded(queries, "query", CALIBRATION)
    if sample.empty or trial.empty:
        return table.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit(matrix(sample["embedding"])))
    asked_now = matrix(trial["embedding"])

    @F.pandas_udf("int")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(tree.leaves_of(unit(matrix(batch))) if len(batch) else [], dtype="int32")

    placed = stored(vectors.select("head", "embedding", leaf("embedding").alias("leaf")), "leaves")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                top, score = nearest_in(asked_now, matrix(batch["embedding"]),
                                        batch["head"].to_numpy(), k + 1)
                yield pd.DataFrame({"trial": np.repeat(np.arange(len(top)), top.shape[1]),
                                    "leaf": batch["leaf"].to_numpy()[top.ravel()],
                                    "score": score.ravel()})

    best = Window.partitionBy("trial").orderBy(F.desc("score"))
    truth = (placed.mapInPandas(compare, "trial int, leaf int, score double")
             .withColumn("place", F.row_number().over(best))
             .filter(F.col("place").between(2, k + 1)).toPandas())
    leaves = sum(not below for below in tree.children)
    order = [{at: i + 1 for i, at in enumerate(tree.best_first(v, leaves))}
             for v in unit(asked_now)]
    needed = sorted(order[t][at] for t, at in zip(truth["trial"], truth["leaf"], strict=True))
    visits = needed[math.ceil(RECALL * len(needed)) - 1] if needed else leaves

    held = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([tree.best_first(v, visits, held, k + 1)
                             for v in unit(matrix(batch))]
                            if len(batch) else [], dtype=object)

    visiting = stored(queries.withColumn("leaf", F.explode(route("embedding"))), "visits")
    # Full leaves are dealt to several tasks, on both sides; there is one row here for each leaf.
    parts = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rows"))
                        .join(visiting.groupBy("leaf").agg(
                            F.ceil(F.count(F.lit(1)) / BLOCK).alias("asks")), "leaf"))

    def dealt(frame: DataFrame, name: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return frame.join(parts, "leaf").select(
            name, "embedding", "leaf", F.pmod(F.xxhash64(name), F.col(own)).alias(own),
            every.alias(other))

    def search(ask: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or held.empty:
            return pd.DataFrame({"query": [], "head": [], "score": []})
        top, score = nearest_in(matrix(ask["embedding"]), matrix(held["embedding"]),
                                held["head"].to_numpy(), k + 1)
        return pd.DataFrame({"query": np.repeat(ask["query"].to_numpy(), top.shape[1]),
                             "head": held["head"].to_numpy()[top.ravel()], "score": score.ravel()})

    keys = ["leaf", "rows", "asks"]
    found = (dealt(visiting, "query", "asks", "rows").groupBy(*keys)
             .cogroup(dealt(placed, "head", "rows", "asks").groupBy(*keys))
             .applyInPandas(search, "query long, head long, score double"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "head")
    found = (found.withColumn("place", F.row_number().over(nearest))
             .filter(F.col("place") <= k + 1).join(vectors.select("head", "ids"), "head"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(found, "query")
            .select("query_id", "score", F.explode("ids").alias("vec_id"))
            .filter("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest neighbours of every vector whose id is divisible by QUERY_STEP."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"),
                              F.col("vec_id") % QUERY_STEP == 0)
