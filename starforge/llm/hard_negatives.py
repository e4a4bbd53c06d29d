"""Hard negatives by exact inner products, scored with lookup tables.

The whole numbers in a vector are split into bit planes, and each plane into groups of eight
dimensions, so that a candidate becomes a few bytes.  For every anchor and group, the sums of all
256 subsets of the anchor's eight numbers are worked out once.  A candidate's byte then looks up what
that plane of that group adds to the inner product; planes are combined by doubling and adding.  No
product is estimated, and no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.texts import stored
from starforge.llm.vectors import of_usual_length

ANCHORS = 4_096      # anchors that one pass over the candidates scores
TOGETHER = 64        # anchors whose lookup tables are in memory at a time
CANDIDATES = 4_096   # candidates scored at a time
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
             "negative_score long")


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups) bytes of whole numbers in two's complement, the highest plane first."""
    shifts = np.arange(planes - 1, -1, -1)
    return np.packbits((vectors[:, None, :] >> shifts[None, :, None] & 1).astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): the sum of each subset of each eight numbers."""
    count, width = anchors.shape
    groups = -(-width // 8)
    padded = np.zeros((count, groups * 8), np.int64)
    padded[:, :width] = anchors
    return np.einsum("sk,agk->gsa", SUBSETS, padded.reshape(count, groups, 8))


def inner_products(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """(candidates, anchors) inner products from subset sums and bit planes."""
    score = np.zeros((len(packed), tables.shape[2]), np.int64)
    for plane in range(packed.shape[1]):
        score += score
        for group, sums in enumerate(tables):
            # The highest plane holds the sign and counts as negative.
            part = sums[packed[:, plane, group]]
            score = score - part if plane == 0 else score + part
    return score


def best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Indexes ``among`` of the ``most`` highest scores, ties by smaller id."""
    if len(among) > most:
        least = np.partition(scores[among], len(among) - most)[len(among) - most]
        among = among[scores[among] >= least]
    return among[np.lexsort((ids[among], -scores[among]))][:most]


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   ease: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``table`` has vec_id, label and ``vector``, an array of longs.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  For each of them the
    ``negatives`` highest rows of other labels follow whose product is at least ``ease`` percent of
    the positive's and not above it.  Ties go to the smaller vec_id.  Anchors without a positive, and
    positives without such a negative, give no row.  Null labels, null vectors, vectors with null
    entries and those of another length than most take no part.  Repeated rows are candidates each.
    """
    spark = table.sparkSession
    rows = table.select("vec_id", F.col("label").cast("long").alias("label"), "vector",
                        is_anchor.alias("anchor")).filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL "
        "AND forall(vector, x -> x IS NOT NULL)")
    rows, width = of_usual_length(rows, "vector")
    if not width:
        return spark.createDataFrame([], NEGATIVES)
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    largest = max(-low, high + 1)
    if width * largest * largest >= 1 << 56:
        raise ValueError("inner products of these vectors do not fit into a long")
    planes = max(1, int(largest - 1).bit_length() + 1)

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            packed = bit_planes(np.stack(batch.to_numpy()), planes) if len(batch) else []
            yield pd.Series([row.tobytes() for row in packed], dtype=object)

    index = stored(rows.select("vec_id", "label", pack("vector").alias("planes")), "bit-planes")
    anchors = stored(rows.filter("anchor").select("vec_id", "label", "vector"), "anchors")
    # Every anchor meets every candidate, so anchors come in sets small enough to send to all tasks.
    count = anchors.count()
    sets = -(-count // ANCHORS)
    found = None
    for number in range(sets):
        own = F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number
        part = mined(index, anchors.filter(own).toPandas(), positives, negatives, ease)
        part = stored(part, "negatives")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], NEGATIVES)


def mined(index: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, ease: int
          ) -> DataFrame:
    """Hard negatives of one set of anchors among all candidates of the ``index``."""
    anchors = anchors.drop_duplicates("vec_id").reset_index(drop=True)
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = (np.stack(anchors["vector"].to_numpy()) if len(anchors)
               else np.zeros((0, 8), np.int64)).astype(np.int64)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), CANDIDATES):
                yield batch.iloc[first:first + CANDIDATES]

    def scored(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each anchor's number with the scores of some candidates."""
        packed = np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(
            len(rows), -1, -(-vectors.shape[1] // 8))
        for start in range(0, len(vectors), TOGETHER):
            tables = subset_sums(vectors[start:start + TOGETHER])
            yield from enumerate(np.ascontiguousarray(inner_products(tables, packed).T), start)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(batches):
            own, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            found = []
            for at, score in scored(rows):
                same = np.flatnonzero((label == labels[at]) & (own != ids[at]))
                found += [(ids[at], own[k], score[k]) for k in best(score, own, same, positives)]
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    highest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (index.mapInPandas(nearest, "anchor_id long, positive_id long, positive_score long")
              .withColumn("place", F.row_number().over(highest))
              .filter(F.col("place") <= positives).drop("place").distinct().toPandas())
    asked = {at: group[["positive_id", "positive_score"]].to_numpy()
             for at, group in chosen.groupby("anchor_id")}

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(batches):
            own, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            found = []
            for at, score in scored(rows):
                other = np.flatnonzero(label != labels[at])
                near = score[other]
                for positive, limit in asked.get(ids[at], ()):
                    fits = other[(ease * limit <= 100 * near) & (near <= limit)]
                    found += [(ids[at], positive, own[k], limit, score[k])
                              for k in best(score, own, fits, negatives)]
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id",
                                               "positive_score", "negative_score"])

    order = (Window.partitionBy("anchor_id", "positive_id", "positive_score")
             .orderBy(F.desc("negative_score"), "negative_id"))
    return (index.mapInPandas(below, "anchor_id long, positive_id long, negative_id long, "
                                     "positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
