"""Conversations from messages that quote each other.

Lines that start with ``>`` are quotes, and each further ``>`` is one level deeper.  All that a
message quotes is normalised, hashed as one chain with its deeper levels and joined to the message
that reads the same, so short texts that many write are told apart by what they quote themselves.
Where only parts are quoted, single lines are joined to a message that wrote them, and the latest
such message is answered.  Of messages that read the same, the last one before the reply counts, so
conversations that open with the same words stay apart.  The answers form threads, which are returned
in reply order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.texts import stored
from starforge.operators.keys import LOCAL, PART, in_ranges

MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    """Number of quote marks before the text of a line, with or without blanks between them."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def passage(line: Column) -> Column:
    """What a line says, whatever its quote marks, letter case and spacing."""
    plain = F.regexp_replace(line, MARKS, "")
    return F.trim(F.regexp_replace(F.lower(plain), r"\s+", " "))


def read_lines(messages: DataFrame) -> DataFrame:
    """(message_id, lines): level and hashes of every line with text; level 0 is the message's own."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.struct(
        quote_level(x).alias("level"), passage(x).alias("passage"))), lambda x: x["passage"] != "")
    return messages.select("message_id", F.transform(lines, lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(x["passage"]).alias("key"),
        F.hash(x["passage"]).alias("check"))).alias("lines"))


def last_before(quotes: DataFrame, sources: DataFrame, keys: list[str]) -> DataFrame:
    """``quotes`` with ``source_id``: the greatest message_id below theirs in ``sources``.

    Both have ``keys``, which must be equal, and message_id.  Quotes without a source are left out.
    Rows are laid out in ranges and the last source is carried on from row to row and from range to
    range, so a text that everybody writes is spread over many tasks.
    """
    asked = F.struct(*[c for c in quotes.columns if c not in keys])
    rows = quotes.select(*keys, "message_id", F.lit(None).cast("long").alias("source_id"),
                         asked.alias("asked"))
    rows = rows.unionByName(sources.select(*keys, "message_id", F.col("message_id")
                                           .alias("source_id")), allowMissingColumns=True)
    # At equal ids a quote comes first, so no message quotes itself.
    ranged = in_ranges(rows.withColumn("own", F.col("source_id").isNotNull()),
                       [*keys, "message_id", "own"])
    key = F.struct(*keys)
    so_far = Window.partitionBy(PART, *keys).orderBy(LOCAL)
    found = ranged.withColumn("near", F.last("source_id", ignorenulls=True).over(so_far))
    edges = found.groupBy(PART).agg(F.min_by(key, LOCAL).alias("first"), F.max_by(
        F.struct(key.alias("key"), "near"), LOCAL).alias("last"))
    # One row for the start and one for the end of each range: starts take what earlier ends have.
    ends = edges.select(PART, F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("first").alias("key"),
                 F.lit(None).cast("long").alias("near")),
        F.struct(F.lit(1).alias("end"), F.col("last.key").alias("key"),
                 F.col("last.near").alias("near")))).alias("edge")).select(PART, "edge.*")
    earlier = Window.partitionBy("key").orderBy(PART, "end").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.withColumn("far", F.last("near", ignorenulls=True).over(earlier))
               .filter("end = 0 AND far IS NOT NULL").select(PART, F.col("key").alias("edge"), "far"))
    return (found.filter("asked IS NOT NULL").join(F.broadcast(carried), PART, "left")
            .select(*keys, "asked.*", F.coalesce("near", F.when(key == F.col("edge"), F.col("far")))
                    .alias("source_id")).filter("source_id IS NOT NULL"))


def link_quotes(read: DataFrame, asking: DataFrame) -> DataFrame:
    """(message_id, level, source_id, passages): which earlier messages those of ``asking`` quote.

    Both have message_id, which rises with time, and lines.  A passage belongs to the last message of
    ``read`` before that wrote it; quotes of unknown or later text are left out.
    """
    def lines(frame: DataFrame, own: bool) -> DataFrame:
        some = F.filter("lines", lambda x: (x["level"] == 0) == F.lit(own))
        return frame.select("message_id", F.inline(some))

    found = last_before(lines(asking, False), lines(read, True).drop("level"), ["key", "check"])
    return (found.groupBy("message_id", "level", "source_id")
            .agg(F.count(F.lit(1)).alias("passages")))


def quoted_messages(read: DataFrame) -> DataFrame:
    """(message_id, parent_id) of messages that quote an earlier one as a whole.

    ``read`` has message_id and lines.  Replies may leave out the deepest levels, so a message can be
    found by its text down to any level.  Of messages that read the same down to there, the last one
    before the reply counts.
    """
    deepest = F.array_max(F.transform("lines", lambda x: x["level"]))
    keys = [F.xxhash64("chain").alias("key"), F.hash("chain").alias("check")]
    sources = (read.select("message_id", "lines", F.explode(F.sequence(F.lit(0), deepest))
                           .alias("depth"))
               .select("message_id", F.filter("lines", lambda x: x["level"] <= F.col("depth"))
                       .alias("chain")).filter(F.size("chain") > 0)
               .select("message_id", *keys))
    quotes = (read.filter(deepest > 0).select("message_id", F.transform(
        F.filter("lines", lambda x: x["level"] > 0),
        lambda x: x.withField("level", x["level"] - 1)).alias("chain"))
              .select("message_id", *keys))
    return (last_before(quotes, sources, ["key", "check"]).groupBy("message_id")
            .agg(F.max("source_id").alias("parent_id")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """(thread_id, depth, message_id, parent_id, text) with quotes removed from the text.

    ``parent_id`` is the message quoted as a whole, else the latest one with a line quoted at the
    first level, or null; ``thread_id`` is the message that the thread starts with, and ``depth``
    counts the answers between them.  Ordered by depth and message_id, every message follows the
    one that it answers.  A null text stays null; rows that share a message_id share their place.
    """
    messages = stored(messages.select("message_id", "text"), "messages")
    read = stored(read_lines(messages), "lines")
    whole = stored(quoted_messages(read), "quoted")
    # Only messages that quote no other one as a whole are looked up line by line.
    parts = (link_quotes(read, read.join(whole, "message_id", "left_anti")).filter("level = 1")
             .groupBy("message_id").agg(F.max("source_id").alias("parent_id")))
    own = messages.select("message_id").distinct().join(whole.unionByName(parts), "message_id",
                                                        "left")
    place = stored(own.select("message_id", "parent_id",
                              F.coalesce("parent_id", "message_id").alias("top"),
                              F.col("parent_id").isNotNull().cast("int").alias("depth")), "threads")
    # Each round doubles the number of answers that ``top`` lies above a message.  Messages that have
    # reached the start of their thread are set aside, so only the others are joined again.
    arrived, climbing = place.filter("depth = 0"), place.filter("depth > 0")
    while not climbing.isEmpty():
        above = arrived.unionByName(climbing).filter("depth > 0").select(
            F.col("message_id").alias("top"), F.col("top").alias("higher"),
            F.col("depth").alias("more"))
        moved = stored(climbing.join(above, "top", "left").select(
            "message_id", "parent_id", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "threads")
        arrived = arrived.unionByName(moved.filter("NOT moved").drop("moved"))
        climbing = moved.filter("moved").drop("moved")
    place = arrived
    plain = F.array_join(F.filter(F.split("text", "\n"), lambda x: quote_level(x) == 0), "\n")
    return (messages.select("message_id", F.trim(plain).alias("text")).join(place, "message_id")
            .select(F.col("top").alias("thread_id"), "depth", "message_id", "parent_id", "text"))
