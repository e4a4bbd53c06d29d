"""Similarity join of documents by parity sketches over their word shingles.

Every shingle toggles the bit of a sketch at the place of its hash, so two sketches differ in as
many bits as the two sets differ in shingles.  The sketch is used in two widths:

* In full width, 63-bit places, it is sparse, and its set bits serve as join keys.  Two sets with a
  Jaccard similarity of at least 3/4 share three quarters of the larger one, so by the pigeonhole
  principle the first quarter of both, in one fixed order and with one bit more, has a bit in
  common.  Frequent shingles come last in that order, so that a passage shared by many documents is
  hardly ever a reason to compare them.
* Folded to a few bits a shingle, it is dense and short.  Folding can only cancel differences, so
  the Hamming distance of two folded sketches is a lower bound: pairs above the limit for their
  sizes are dropped unread.

What remains is verified on the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.window import Window

from starforge.llm.components import connected_components
from starforge.llm.texts import read_table, slices, stored

SHINGLE = 5
SIMILARITY = (3, 4)     # at least 3/4, as whole numbers so that borders are exact
BAND = 4                # sets whose sizes differ less than this have folded sketches of one width
CELLS = 1 << 18         # counters that tell frequent shingles from rare ones
FREQUENT = 6.0          # standard deviations above the mean count of a cell
LEADERS = 8             # classes of a key's largest group that stand for it before all do
BRIEF = 8               # 64-bit numbers in the sketch that is compared within a join
SALTS = 64              # parts into which the documents of a frequent key are dealt
MEMO_WORDS = 100_000

MIX = np.uint64(0x9E3779B97F4A7C15)
TOP = np.uint64(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words without regard to the case of A-Z; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower())
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word windows; a shorter text is one window, an empty none."""
    # Splitting bytes knows just the six ASCII separators.
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(h))
    total = h[:len(h) - width + 1].copy()
    for k in range(1, width):
        total = total * MIX + h[k:len(h) - width + 1 + k]
    return np.unique(mixed(total + np.uint64(width)))


def band(size: int) -> int:
    """Band b holds the sizes from BAND**b up to, not including, BAND**(b + 1)."""
    return (size.bit_length() - 1) // (BAND.bit_length() - 1)


def sketch(own: np.ndarray) -> bytes:
    """Folded sketch, with two to eight bits a shingle."""
    bits = max(64, 2 * BAND ** (band(len(own)) + 1))
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64),
                                   minlength=bits).astype(np.uint8) & 1).tobytes()


def brief(own: np.ndarray) -> np.ndarray:
    """Sketch of BRIEF numbers of 64 bits, as wide for every set, which joins compare.

    It folds other bits of the hashes than :func:`sketch`, so each finds differences the other misses.
    """
    places = (own >> np.uint64(20)) & np.uint64(64 * BRIEF - 1)
    bits = np.bincount(places.astype(np.int64), minlength=64 * BRIEF)
    return np.packbits(bits.astype(np.uint8) & 1).view(np.int64)


def sketch_distance(a: bytes, b: bytes) -> int:
    """Different bits; a longer sketch is folded first, which cannot add any."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def cell_of(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(40)).astype(np.int64) & (CELLS - 1)


def join_keys(own: np.ndarray, identity: int, frequent: np.ndarray) -> np.ndarray:
    """Ascending keys (as unsigned numbers) under which a document meets every similar one.

    Keys of frequent shingles have the top bit set and so come last.  Their lowest bits hold a salt
    that deals the documents of one key to several groups.
    """
    common = frequent[cell_of(own)]
    keys = own >> np.uint64(1)
    keys = np.where(common, (keys | TOP) & ~np.uint64(SALTS - 1), keys)
    apart = len(own) * (SIMILARITY[1] - SIMILARITY[0]) // SIMILARITY[1]
    keys = np.sort(keys)[:apart + 1]
    return np.where(keys >= TOP, keys | np.uint64(identity // 2 % SALTS), keys)


def identity_of(own: np.ndarray) -> int:
    """An even signed 64-bit number that equal sets share, and hardly ever others."""
    total = mixed(own ^ MIX).sum(dtype=np.uint64) & ~np.uint64(1)
    return int(np.array([total], np.uint64).view(np.int64)[0])


def survey(docs: DataFrame) -> DataFrame:
    """Size, identity and sketch of every document's set, and how many shingles fell on each cell.

    Document rows have a null cell, counter rows a null doc_id.
    """
    names = ["doc_id", "n", "identity", "sketch", "brief", "cell", "hits"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, cells = WordHashes(), np.zeros(CELLS, np.int64)
        for batch in batches:
            lengths = batch["text"].str.len().fillna(0).astype(int).tolist()
            for start, end in slices(lengths, 1_000_000):
                part, rows = batch.iloc[start:end], []
                for doc_id, text in zip(part["doc_id"], part["text"].fillna(""), strict=True):
                    own = shingles(text, hashes)
                    if len(own):
                        np.add.at(cells, cell_of(own), 1)
                        rows.append((doc_id, len(own), identity_of(own), sketch(own), brief(own)))
                    else:
                        rows.append((doc_id, 0, None, None, None))
                doc_ids, sizes, identities, sketches, briefs = zip(*rows, strict=True)
                # Numbers beside nulls would become floats, which cannot hold 64 bits.
                yield pd.DataFrame({"doc_id": doc_ids, "n": sizes, "sketch": sketches,
                                    "brief": briefs, "identity": pd.array(identities, "Int64"),
                                    "cell": None, "hits": None})[names]
        seen = np.flatnonzero(cells)
        yield pd.DataFrame({"doc_id": None, "n": None, "identity": None, "sketch": None,
                            "brief": None, "cell": seen, "hits": cells[seen]})[names]

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, n long, identity long, sketch binary, brief array<long>, cell int, "
              "hits long")


def frequent_cells(counts: DataFrame) -> np.ndarray:
    """Which of the CELLS counters are far above the mean; at most CELLS rows are collected.

    This only orders keys: a wrong flag costs comparisons, never a link.
    """
    total = counts.groupBy("cell").agg(F.sum("hits").alias("hits"))
    mean, spread = total.agg(F.sum("hits") / CELLS, F.percentile_approx("hits", 0.5)).first()
    frequent = np.zeros(CELLS, bool)
    if mean:
        limit = spread + FREQUENT * max(1.0, spread) ** 0.5 + 8
        rows = total.filter(F.col("hits") > limit).select("cell").toPandas()
        frequent[rows["cell"].to_numpy(np.int64)] = True
    return frequent


def key_table(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, identity) for every key of every document with shingles.

    The identity is odd, by one, in the row of a document's last key.
    """
    packed = np.packbits(frequent).tobytes()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        flags = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, end in slices([len(t) for t in texts], 1_000_000):
                keys, owners, counts = [np.empty(0, np.uint64)], [], []
                for text in texts[start:end]:
                    own = shingles(text, hashes)
                    if len(own):
                        identity = identity_of(own)
                        keys.append(join_keys(own, identity, flags))
                        owners.append(identity)
                        counts.append(len(keys[-1]))
                identities = np.repeat(np.array(owners, np.int64), counts)
                identities[np.cumsum(counts, dtype=np.int64) - 1] += 1
                yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64),
                                    "identity": identities})

    return docs.select("text").mapInPandas(read, "key long, identity long")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(identity, set) of the documents whose doc_id is in ``wanted`` (doc_id, identity).

    Texts are not shuffled: a bitmap of CELLS hashed ids, which is all that is collected, drops
    nearly all other texts where they are read, and a join drops the rest.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell")
    flags = np.zeros(CELLS, np.uint8)
    flags[wanted.select(cell).distinct().toPandas()["cell"].to_numpy(np.int64)] = 1
    packed = np.packbits(flags).tobytes()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        asked = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            batch = batch[asked[batch["cell"].to_numpy()]]
            sizes = batch["text"].str.len().fillna(0).astype(int).tolist()
            for start, end in slices(sizes, 1_000_000):
                part = batch.iloc[start:end]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": [
                    shingles(t, hashes).view(np.int64) for t in part["text"].fillna("")]})

    sets = docs.select("doc_id", "text", cell).mapInPandas(
        read, "doc_id long, shingles array<long>")
    return wanted.join(sets, "doc_id").select("identity", "shingles")


def sketches_close(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether the sketches allow a link between sets whose sizes have this sum."""
    most = sizes * (SIMILARITY[1] - SIMILARITY[0]) // sum(SIMILARITY)
    return pd.Series([sketch_distance(x, y) <= m for x, y, m in zip(a, b, most, strict=True)],
                     dtype=bool)


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of identities whose sets are similar enough."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("identity").alias(name), F.col("n").alias(f"n_{name}"),
                              F.col("sketch").alias(f"sketch_{name}"))

    low, high = SIMILARITY
    sizes = F.col("n_a") + F.col("n_b")
    close = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(high * F.least("n_a", "n_b") >= low * F.greatest("n_a", "n_b"))
        .filter(F.pandas_udf(sketches_close, BooleanType())("sketch_a", "sketch_b", sizes))
        .select("a", "b", "n_a", "n_b"), "close-pairs")
    asked = close.select(F.explode(F.array("a", "b")).alias("identity")).distinct()
    wanted = stored(classes.join(asked, "identity").select("doc_id", "identity"), "compared-texts")
    sets = stored(shingle_sets(docs, wanted), "shingle-sets")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (close.join(sets.select(F.col("identity").alias("a"), F.col("shingles").alias("set_a")),
                       "a")
            .join(sets.select(F.col("identity").alias("b"), F.col("shingles").alias("set_b")), "b")
            .filter(high * shared >= low * (sizes - shared)).select("a", "b"))


def whole_key() -> Column:
    """The key without its salt."""
    return F.when(F.col("key") < 0, F.col("key").bitwiseAND(~(SALTS - 1))).otherwise(
        F.col("key")).alias("key")


def pairs_apart(met: DataFrame, roots: DataFrame, differences: DataFrame,
                leaders: int | None) -> DataFrame:
    """Pairs (a, b) of classes that share a key, may be similar and are not yet connected.

    With ``leaders``, classes outside the largest group of a key meet only that many classes of it.
    """
    placed = (met.select(whole_key(), "identity")
              .join(roots.select(F.col("node").alias("identity"), "root"), "identity", "left")
              .withColumn("root", F.coalesce("root", "identity")))
    main = (placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("key").agg(F.max_by("root", "size").alias("main"),
                                F.count(F.lit(1)).alias("roots")).filter("roots > 1"))
    apart = stored(placed.join(main, "key").join(differences, "identity").drop("roots"),
                   "keys-of-several-groups")
    others = apart
    if leaders:
        place = F.row_number().over(Window.partitionBy("key").orderBy("identity"))
        others = (apart.filter("root = main").withColumn("place", place)
                  .filter(F.col("place") <= leaders).drop("place"))
    low, high = SIMILARITY
    # Of a set with n shingles, n - (n + m) * 3/7 at most can be missing from a similar one with m.
    missing = (f"{low + high} * {{0}}.alone <= {low + high} * {{0}}.n - {low} * (l.n + r.n)")
    distance = " + ".join(f"bit_count(l.brief[{k}] ^ r.brief[{k}])" for k in range(BRIEF))
    return (apart.filter("root <> main").alias("l").join(others.alias("r"), F.expr(
        "l.key = r.key AND l.root <> r.root AND (r.root = r.main OR l.identity < r.identity) AND "
        f"{high} * least(l.n, r.n) >= {low} * greatest(l.n, r.n) AND "
        f"if(l.reach <= r.reach, {missing.format('l')}, {missing.format('r')}) AND "
        f"{low + high} * ({distance}) <= {high - low} * (l.n + r.n)"))
        .select(F.least("l.identity", "r.identity").alias("a"),
                F.greatest("l.identity", "r.identity").alias("b")).distinct())


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id that links reach.  Null and empty texts have no
    shingles and stand alone.  Documents with equal sets form one class and are compared once.
    Within a key every class is first compared with the smallest one, then those left with a few of
    the largest group so far.  At last only classes that are not yet connected meet each other, so
    a group of copies never makes all its pairs.
    """
    seen = stored(survey(docs), "shingle-survey")
    members = seen.filter("doc_id IS NOT NULL").select("doc_id", "n", "identity", "sketch", "brief")
    frequent = frequent_cells(seen.filter("cell IS NOT NULL"))
    classes = stored(members.filter("n > 0").groupBy("identity").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
        F.first("sketch").alias("sketch"), F.first("brief").alias("brief")), "shingle-classes")

    group = Window.partitionBy("key")
    even = F.col("identity").bitwiseAND(-2)
    shared = stored(
        key_table(docs, frequent).repartition("key")
        .withColumns({"first": F.min(even).over(group), "last": F.max(even).over(group)})
        .filter("first <> last OR key < 0 OR identity % 2 <> 0"), "shared-keys")
    met = shared.filter("first <> last OR key < 0").select("key", even.alias("identity"),
                                                           "first").distinct()
    # Keys of one document alone, up to its last key, count as differences to any other document
    # whose keys reach as far.
    lasts = shared.filter("identity % 2 <> 0").select(
        even.alias("identity"), F.col("key").bitwiseXOR(-(1 << 63)).alias("reach")).distinct()
    differences = (classes.select("identity", "n", "brief").join(lasts, "identity")
                   .join(met.groupBy("identity").agg(F.count(F.lit(1)).alias("met")), "identity")
                   .select("identity", "n", "brief", "reach", F.expr(
                       f"n * {SIMILARITY[1] - SIMILARITY[0]} div {SIMILARITY[1]} + 1 - met")
                       .alias("alone")))
    firsts = (met.filter("key < 0").select(whole_key(), F.col("first").alias("identity")).distinct()
              .withColumn("first", F.min("identity").over(group)))
    stars = (met.select("first", "identity").union(firsts.select("first", "identity"))
             .filter("first <> identity").select(F.col("first").alias("a"),
                                                 F.col("identity").alias("b")).distinct())
    links = stored(verified(stars, classes, docs), "similar-pairs")
    roots = stored(connected_components(links), "components")

    compared = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for leaders in (LEADERS, None):
        pairs = stored(pairs_apart(met, roots, differences, leaders)
                       .join(compared, ["a", "b"], "left_anti"), "pairs-apart")
        more = stored(verified(pairs, classes, docs), "similar-pairs")
        if not more.isEmpty():
            links, compared = links.union(more), compared.union(pairs)
            roots = stored(connected_components(links), "components")

    placed = stored(members.join(roots.select(F.col("node").alias("identity"), "root"), "identity",
                                 "left").select("doc_id", "n", "identity",
                                                F.coalesce("root", "identity").alias("root")),
                    "placed-documents")
    heads = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("head"))
    return placed.join(heads, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("head", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"))
