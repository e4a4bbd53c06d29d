"""Mixing sources to target weights with soft domain membership.

A naive Bayes classifier, learned from a labelled table, gives every document a probability for
each domain.  Projected gradient steps then find non-negative document rates, as close to 1 as
possible, under which the expected tokens of every domain match its target.  A step only needs the
domains' totals, so each is one aggregation; all steps are DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import SPACES, read_table, stored

MAX_LABELLED = 4_000    # labelled documents that the classifier learns from
VOCABULARY = 1 << 11    # words are hashed to so many classifier weights
EVIDENCE_WORDS = 30.0   # a long text counts as so many independent words
TEMPER = 0.7            # default targets are the natural shares to this power
MAX_STEPS = 60
TOLERANCE = 1e-4        # largest deviation from a target, as a share of all tokens


@dataclass
class DomainModel:
    """``weights[k][h]`` is the log-probability of word hash h in domain k."""

    domains: list[str]
    priors: list[float]
    weights: list[list[float]]


@dataclass
class Rates:
    """Gradient steps; a document's rate follows from them and its domain probabilities."""

    targets: list[float]
    steps: list[list[float]] = field(default_factory=list)

    def column(self, posterior: Column) -> Column:
        rate = F.lit(1.0)
        for step in self.steps:
            change = sum((posterior[k] * v for k, v in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - change)
        return rate


def words_of(text: str) -> Column:
    value = F.lower(F.coalesce(F.col(text), F.lit("")))
    return F.array_remove(F.split(value, f"[{SPACES}]+"), "")


def fit_domains(docs: DataFrame, labels: DataFrame, domain: str = "lang") -> DomainModel:
    """Learn the values of ``domain`` from MAX_LABELLED of the documents listed in ``labels``.

    A domain that these miss adds one document, so every labelled domain is known.  At most
    VOCABULARY counts for each domain reach the driver.  Documents without a text or domain teach
    nothing.
    """
    first = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.select("doc_id").orderBy(*first).limit(MAX_LABELLED)
    worded = docs.filter(F.size(words_of("text")) > 0).select("doc_id", domain).dropna()
    each = worded.join(labels.select("doc_id"), "doc_id", "left_semi").groupBy(domain).agg(
        F.min_by("doc_id", F.struct(*first)).alias("doc_id"))
    chosen = chosen.union(each.select("doc_id"))
    known = (docs.select("doc_id", F.col(domain).alias("domain"), "text").dropna()
             .join(F.broadcast(chosen), "doc_id", "left_semi"))
    counts = (known.select("domain", F.explode(words_of("text")).alias("word"))
              .groupBy("domain", F.pmod(F.xxhash64("word"), F.lit(VOCABULARY)).alias("h")).count())
    rows = counts.collect()
    found: Counter[str] = Counter()
    for r in rows:
        found[r["domain"]] += r["count"]
    totals = dict(sorted(found.items()))
    seen = {(r["domain"], r["h"]): r["count"] for r in rows}
    every = sum(totals.values())

    return DomainModel(
        list(totals), [math.log(t / every) for t in totals.values()],
        [[math.log((seen.get((d, h), 0) + 0.5) / (t + 0.5 * VOCABULARY)) for h in range(VOCABULARY)]
         for d, t in totals.items()])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def membership(text: str, model: DomainModel) -> Column:
    """Struct of ``n_tokens`` (words) and ``posterior``, a probability for each domain.

    It is one expression, so that Spark can move filters past it without computing it again.  A
    text without words gets the domains' natural shares.
    """
    def evidence(hashes: Column, weights: list[float]) -> Column:
        # One text literal, which Spark folds into an array, instead of a literal for each weight.
        table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
        return F.aggregate(hashes, F.lit(0.0), lambda total, h: total + F.get(table, h))

    def shares(scores: Column) -> Column:
        raised = _let(F.array_max(scores), lambda top: F.transform(scores, lambda s: F.exp(s - top)))
        return _let(raised, lambda r: _let(
            F.aggregate(r, F.lit(0.0), lambda total, x: total + x),
            lambda total: F.transform(r, lambda x: x / total)))

    def judged(hashes: Column) -> Column:
        size = F.size(hashes)
        scale = F.least(F.lit(1.0), F.lit(EVIDENCE_WORDS) / F.greatest(size, F.lit(1)))
        scores = F.array(*[F.lit(prior) + scale * evidence(hashes, weights) for prior, weights
                           in zip(model.priors, model.weights, strict=True)])
        return F.struct(size.cast("long").alias("n_tokens"), _let(scores, shares).alias("posterior"))

    return _let(F.transform(words_of(text), lambda w: F.pmod(
        F.xxhash64(w), F.lit(VOCABULARY)).cast("int")), judged)


def fit_rates(members: DataFrame, targets: list[float] | None = None,
              temper: float = TEMPER) -> Rates:
    """Rates whose expected domain tokens match ``targets`` (shares of all tokens).

    Without targets, the natural shares are evened out by the power ``temper``.  Every step
    divides a domain's surplus by its natural tokens, which keeps the iteration stable whatever
    the domains' sizes.  A target that no document can serve is missed by what is lacking.
    """
    width = F.size("posterior")
    first = members.agg(F.max(width)).first()[0] or 0

    def totals(rate: Column) -> list[float]:
        row = members.select("n_tokens", "posterior", rate.alias("rate")).agg(*[
            F.coalesce(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[k]),
                       F.lit(0.0)).alias(str(k)) for k in range(first)]).first()
        return list(row)

    if not first or not sum(natural := totals(F.lit(1.0))):
        return Rates(targets or [])
    every = sum(natural)
    if targets is None:
        raised = [(n / every) ** temper for n in natural]
        targets = [r / sum(raised) for r in raised]
    rates, now = Rates(targets), natural
    while len(rates.steps) < MAX_STEPS:
        surplus = [n - t * every for n, t in zip(now, targets, strict=True)]
        if max(map(abs, surplus)) <= TOLERANCE * every:
            break
        rates.steps.append([s / max(n, 1e-9) for s, n in zip(surplus, natural, strict=True)])
        now = totals(rates.column(F.col("posterior")))
    return rates


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Domain probabilities and sampling rate of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    model = fit_domains(docs, read_table(spark, folder, "labels"))
    members = stored(docs.select("doc_id", membership("text", model).alias("m"))
                     .select("doc_id", "m.*"), "memberships")
    rates = fit_rates(members)
    return members.select("doc_id", "n_tokens", "posterior",
                          rates.column(F.col("posterior")).alias("rate"))


def drawn(docs: DataFrame, model: DomainModel, rates: Rates) -> DataFrame:
    """Repeat each document as often as its rate says; the same ids are drawn every time.

    A rate of 2.3 gives two copies, and a third with a chance of 0.3.  So the expected tokens of
    every domain meet their target, and no document with a rate of 1 or more is lost.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = _let(membership("text", model)["posterior"], rates.column)
    copies = _let(rate, lambda r: F.floor(r) + (chance < r - F.floor(r)).cast("long"))
    # A plain explode would compute the rate a second time, to filter out what has no copies.
    each = F.explode_outer(F.array_repeat(F.lit(True), copies.cast("int")))
    return docs.withColumn("_copy", each).filter("_copy").drop("_copy")
