"""Row-level quality rules and column profiles.

Rules are named SQL predicates.  A row passes a rule only when the predicate is TRUE, so a NULL
result fails.  Every report here is a single aggregation pass with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.expressions import has_at_sign


def rule_passes(rule: str) -> Column:
    """TRUE when the SQL predicate holds, FALSE when it is false or NULL."""
    return F.coalesce(F.expr(rule), F.lit(False))


def all_rules_pass(rules: dict[str, str]) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & rule_passes(rule)
    return cond


def expect_all_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep the rows that pass every rule (batch or streaming)."""
    return df.filter(all_rules_pass(rules))


def failed_rule_names(rules: dict[str, str]) -> Column:
    """Comma-joined names of the rules a row fails, in rule order; NULL if it fails none."""
    parts = [F.when(~rule_passes(rule), F.lit(name)) for name, rule in rules.items()]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def rejected_rows(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Rows failing at least one rule, unchanged, plus ``failed_rules``."""
    return df.filter(~all_rules_pass(rules)).withColumn("failed_rules", failed_rule_names(rules))


def rule_failure_counts(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per rule: ``rule``, ``expression``, ``failed_rows`` (one scan for all rules)."""
    counts = df.agg(*[F.count_if(~rule_passes(rule)).alias(name) for name, rule in rules.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule).alias("expression"),
                 F.col(name).cast("bigint").alias("failed_rows"))
        for name, rule in rules.items()])))


def valid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Rows whose e-mail contains ``@``; NULL is dropped.  No other check is made."""
    return df.filter(has_at_sign(column))


def invalid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """The complement of :func:`valid_emails`: NULL e-mails and those without ``@``."""
    return df.filter(~F.coalesce(has_at_sign(column), F.lit(False)))


def non_null_counts(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: ``dataset``, ``column_name``, ``rows`` and its ``non_null`` count.

    NaN and empty strings count as values.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                 F.col("__rows").alias("rows"), F.col(f"__nn_{i}").alias("non_null"))
        for i, c in enumerate(df.columns)])))


def describe_text(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Non-NULL values, smallest and largest value of each text column, by byte order."""
    one = df.agg(*[F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                            F.count(c).alias("n"), F.min(c).alias("min_value"),
                            F.max(c).alias("max_value")).alias(c) for c in columns])
    return one.select(F.inline(F.array(*columns)))


def describe_numeric(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Typed summary statistics per numeric column in one pass.

    ``n`` non-NULL values, ``mean``, sample ``stddev`` (NULL below two values), ``min_value``
    and ``max_value`` as doubles.  NaN counts as a value and propagates to mean, stddev and max.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                 F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min_value"),
                 F.col(f"max{i}").alias("max_value"))
        for i, c in enumerate(columns)])))
