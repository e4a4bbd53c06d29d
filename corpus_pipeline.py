"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import mixing, packing, parity_join, quality_cnn, toxicity
from starforge.llm.texts import read_table, stored

TOXIC = 0.7
GOOD = 0.5
TEMPER = 0.9    # how far the languages' shares move towards each other: 1 leaves them as they are


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with toxic spans."""
    model = toxicity.fit_from_labels(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, into="_toxicity")
    return scored.filter(F.col("_toxicity.score") < TOXIC).drop("_toxicity")


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely junk than not."""
    model = quality_cnn.fit_from_labels(docs, read_table(spark, folder, "labels"))
    scored = quality_cnn.score_quality(docs, model, into="_quality")
    return scored.filter(F.col("_quality") >= GOOD).drop("_quality")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = parity_join.similar_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop and repeat documents so that the languages' shares come closer to each other."""
    model = mixing.fit_domains(docs, read_table(spark, folder, "labels"))
    members = stored(docs.select(mixing.membership("text", model).alias("m")).select("m.*"),
                     "memberships")
    rates = mixing.fit_rates(members, temper=TEMPER)
    return mixing.drawn(docs, model, rates)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every document into token sequences whose lengths are powers of two."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_copies", without_copies),
    ("mixing", mixed_languages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
