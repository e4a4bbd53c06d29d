"""Shared helpers for operators that read whole documents in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import new_workspace

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = "\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result no longer depends on the tasks that made it, so a lost executor costs a reread.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(sizes: Sequence[int], limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to about ``limit``; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                   else doc_id.cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int],
                    usable: Callable[[str], Column] | None = None) -> dict[int, list[str]]:
    """Texts of a bounded sample of labelled documents, by class.

    ``per_class`` gives each class and its largest number of texts; which ones are taken depends
    only on their ids.  Only ids are sorted, so the text of rejected rows never moves.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_class")).dropna()
    if usable is not None:
        known = known.filter(usable("doc_id"))
    chosen = None
    for value, most in per_class.items():
        part = (known.filter(F.col("_class") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = part if chosen is None else chosen.unionByName(part)
    found: dict[int, list[str]] = {value: [] for value in per_class}
    texts = (docs.select("doc_id", "text").filter(F.length("text") > 0)
             .join(F.broadcast(chosen), "doc_id"))
    for row in sorted(texts.collect(), key=lambda r: (r["doc_id"], r["text"])):
        found[row["_class"]].append(row["text"])
    return found
