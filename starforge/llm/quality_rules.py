"""Rule-based filtering with cutoffs whose false rejections are bounded by labelled documents.

Every rule compares one measure of a document with a cutoff.  For each stratum (a language) and
rule, the strictest cutoff is taken that is proven to reject at most a given share of good
documents: an exact binomial test on the labelled holdout must rule out a larger share.  A rule's
cutoffs are tested from the loosest to the strictest up to the first that fails, so they share one
allowed error, which is divided among the rules and strata only.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import SPACES, read_table, stored

WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Largest share of a stratum's good documents that a rule may reject, and the chance that any
# rule of any stratum rejects more.
FALSE_REJECTION = 0.005
ERROR = 0.05

# Each rule rejects documents whose measure is above its cutoff.
CUTOFFS = {
    "symbols_per_word": [0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "repeated_line_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "mean_word_chars": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
    "repeated_word_share": [0.01, 0.02, 0.05, 0.1, 0.15],
}


def _repeated_words(windows: Column, by_hash: Column) -> Column:
    """Words inside windows that occur more than once in the text.

    ``by_hash`` holds the (hash, position) pairs of all windows in order, so equal windows are
    neighbours.  Each repeated window adds the words that the one before it does not cover.
    """
    def repeated(pair: Column, k: Column) -> Column:
        return (F.get(by_hash, k - 1)["h"].eqNullSafe(pair["h"])
                | F.get(by_hash, k + 1)["h"].eqNullSafe(pair["h"]))

    positions = F.sort_array(F.transform(F.filter(by_hash, repeated), lambda pair: pair["i"]))
    covered = F.aggregate(
        positions,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(F.lit(WINDOW),
                                                                         i - acc["last"]))
                                .alias("words")),
        lambda acc: acc["words"])
    return F.when(F.size(windows) > 0, covered).otherwise(0).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its word, symbol and repetition counts (all long, never null).

    Words are runs of anything but ASCII white space.  A null text counts as empty.  Windows are
    compared by 64-bit hashes.  Columns of ``docs`` named like a count are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = [c for c in docs.columns if c != text and c.lower() not in counts]
    value = F.coalesce(F.col(text), F.lit(""))
    words, lines, windows = F.col("_words"), F.col("_lines"), F.col("_windows")
    split = docs.select(
        *others,
        F.array_remove(F.split(value, f"[{SPACES}]+"), "").alias("_words"),
        F.filter(F.split(value, "\n"), lambda x: x.rlike(f"[^{SPACES}]")).alias("_lines"),
        F.length(F.regexp_replace(value, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    hashed = split.select(
        *others, "n_symbols",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    ordered = hashed.withColumn("_by_hash", F.when(repeats, F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = F.coalesce(_repeated_words(windows, F.col("_by_hash")), F.lit(0).cast("long"))
    return ordered.select(*others, *counts[:4], found.alias("n_repeat_words"))


def rule_values() -> dict[str, Column]:
    """The measure that each rule compares with its cutoff, from the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_line_share": F.col("n_dup_lines") / words,
            "mean_word_chars": F.col("word_chars") / words,
            "repeated_word_share": F.col("n_repeat_words") / words}


def binomial_log_cdf(k: Column, n: Column, share: float) -> Column:
    """Logarithm of the chance of at most ``k`` hits in ``n`` trials, summed term by term."""
    odds = share / (1 - share)

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * F.lit(odds))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    none = n * F.log1p(F.lit(-share))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add,
                       lambda acc: acc["total"])


def certified_cutoffs(good: DataFrame, stratum: str, false_rejection: float = FALSE_REJECTION,
                      error: float = ERROR) -> DataFrame:
    """Strictest proven cutoff of every rule and stratum, from the measures of good documents.

    Returns (stratum, one column per rule); a rule without a proven cutoff is null and rejects
    nothing.  The result has one row per stratum.
    """
    rejected = [F.count_if(value > cut).alias(f"{rule}_{i}")
                for rule, value in rule_values().items() for i, cut in enumerate(CUTOFFS[rule])]
    counts = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *rejected)
    tests = F.broadcast(counts.agg((F.count(F.lit(1)) * len(CUTOFFS)).alias("tests")))
    counts = counts.join(tests)

    def proven(name: str) -> Column:
        k, n = F.col(name), F.col("n")
        # With an expected number of hits or more, the share can never be ruled out.
        return F.when(k < n * false_rejection,
                      binomial_log_cdf(k, n, false_rejection) <= F.log(error / F.col("tests")))

    # A stricter cutoff rejects no fewer documents, so all looser ones than a proven one are proven too.
    return counts.select(stratum, *[
        F.least(*[F.when(proven(f"{rule}_{i}"), F.lit(cut)) for i, cut in enumerate(cuts)],
                F.lit(None).cast("double")).alias(rule) for rule, cuts in CUTOFFS.items()])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept``; a stratum without cutoffs keeps what passes the base."""
    words = F.col("n_words")
    failed = ((words < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * words))
    limits = cutoffs.select(F.col(stratum).alias("_stratum"),
                            *[F.col(rule).alias(f"_{rule}") for rule in CUTOFFS])
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    passes = F.lit(True)
    for rule, value in rule_values().items():
        passes &= F.coalesce(value <= F.col(f"_{rule}"), F.lit(True))
    return (joined.withColumns({"base_failed": failed, "kept": ~failed & passes})
            .drop("_stratum", *[f"_{rule}" for rule in CUTOFFS]))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document under cutoffs certified per language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = stored(with_measures(docs), "text-measures")
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    cutoffs = certified_cutoffs(measured.join(good, "doc_id", "left_semi"), "lang")
    return judge(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
