"""Shards of nearly equal size that keep copies of a text together.

Every text falls into one of a fixed number of cells by its hash, so equal texts share a cell.  The
cells are the atomic groups: they are ordered by size, and a binary search finds the smallest shard
capacity with which filling one shard after another, without splitting a cell, needs no more shards
than wanted.  The order is then cut where that filling starts a new shard.  However many documents
there are, the search sees only the sizes of the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.texts import read_table, stored
from starforge.operators.keys import assign_surrogate_keys

SHARDS = 24
CELLS = 1 << 16      # also the most rows that the search and the broadcast table have
ROW_BYTES = 8        # what a document takes beside its text


def fill(sizes: Column, capacity: Column) -> Column:
    """Places in ``sizes`` at which greedy filling starts a new shard of this ``capacity``."""
    def add(state: Column, size: Column) -> Column:
        place, starts, used = state["place"], state["starts"], state["used"]
        full = used + size > capacity
        return F.struct((place + 1).alias("place"),
                        F.when(full, F.array_append(starts, place)).otherwise(starts).alias("starts"),
                        F.when(full, size).otherwise(used + size).alias("used"))

    empty = F.struct(F.lit(0).alias("place"), F.lit([]).cast("array<int>").alias("starts"),
                     F.lit(0).cast("long").alias("used"))
    return F.aggregate(sizes, empty, add, lambda state: state["starts"])


def smallest_capacity(sizes: Column, shards: Column) -> Column:
    """The smallest capacity with which ``sizes``, in their order, fill at most ``shards`` shards."""
    def halve(bounds: Column, _: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        middle = F.floor((low + high) / 2).cast("long")
        enough = F.size(fill(sizes, middle)) < shards
        return F.when(low >= high, bounds).otherwise(F.struct(
            F.when(enough, low).otherwise(middle + 1).alias("low"),
            F.when(enough, middle).otherwise(high).alias("high")))

    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, s: a + s)
    # An equal share and the largest group bound the answer from below, and their sum from above.
    share, top = F.ceil(total / shards).cast("long"), F.array_max(sizes)
    bounds = F.struct(F.greatest(share, top).alias("low"), (share + top).alias("high"))
    steps = F.sequence(F.lit(1), F.ceil(F.log2(top + 1)).cast("int") + 2)
    return F.aggregate(steps, bounds, halve, lambda found: found["low"])


def cell_shards(cells: DataFrame, shards: int) -> DataFrame:
    """(cell, shard, before): where each cell goes, and how many documents lie in earlier shards.

    ``cells`` has cell, bytes and docs.  A cell as large as an equal share of what is left fills a
    shard alone; otherwise the smallest capacity would be that cell's, and the last shards would stay
    empty.  The search deals out the other cells.
    """
    ordered = cells.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("bytes")).alias("order"), "cell", "docs"))).alias("cells"))
    sizes = F.transform("cells", lambda c: -c["order"])

    def peel(state: Column, size: Column) -> Column:
        large = (state["left"] > 1) & (size * state["left"] >= state["rest"])
        return F.when(large, F.struct((state["left"] - 1).alias("left"),
                                      (state["rest"] - size).alias("rest"))).otherwise(state)

    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s)
    left = F.aggregate(F.slice("sizes", 1, shards), F.struct(F.lit(shards).alias("left"),
                                                             total.alias("rest")),
                       peel, lambda state: state["left"])
    tail = F.slice("sizes", shards - F.col("left") + 1, F.size("sizes"))
    found = (ordered.filter(F.size("cells") > 0).withColumn("sizes", sizes).withColumn("left", left)
             .withColumn("tail", tail)
             .withColumn("capacity", F.when(F.size("tail") > 0,
                                            smallest_capacity(F.col("tail"), F.col("left"))))
             .withColumn("starts", fill(F.col("tail"), F.col("capacity"))))
    alone = F.lit(shards) - F.col("left")
    shard = F.when(F.col("place") < alone, F.col("place")).otherwise(
        alone + F.size(F.filter("starts", lambda s: s <= F.col("place") - alone)))
    earlier = Window.orderBy("shard").rangeBetween(Window.unboundedPreceding, -1)
    return (found.select("left", "starts", F.posexplode("cells").alias("place", "c"))
            .select("c.cell", "c.docs", shard.cast("int").alias("shard"))
            .select("cell", "shard", F.coalesce(F.sum("docs").over(earlier), F.lit(0))
                    .alias("before")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs``, which has doc_id and text.

    ``size`` is the text's UTF-8 bytes and ROW_BYTES more.  Slots count from 0 in each shard, in the
    order of the table.  A null text is like an empty one.  Repeated rows each have a slot.  With
    fewer different texts than shards, the last shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("docs"))
    dealt = stored(cell_shards(cells, shards), "cell-shards")
    placed = rows.join(F.broadcast(dealt), "cell").drop("cell")
    return assign_surrogate_keys(placed, ["shard", "row"], "place").select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("place") - F.col("before") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, by nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
