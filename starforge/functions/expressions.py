"""Column expressions of the warehouse, all built-in Spark functions (no Python UDFs).

They run inside whole-stage code generation and work the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Factor applied to list prices to get the discounted price.
DISCOUNT_FACTOR = 0.90


# Greek letters with an iota below them and their capitals; upper() would write that iota apart.
IOTA_LETTERS = "".join(map(chr, [*range(0x1F80, 0x1F88), *range(0x1F90, 0x1F98),
                                 *range(0x1FA0, 0x1FA8), 0x1FB3, 0x1FC3, 0x1FF3]))
IOTA_CAPITALS = "".join(map(chr, [*range(0x1F88, 0x1F90), *range(0x1F98, 0x1FA0),
                                  *range(0x1FA8, 0x1FB0), 0x1FBC, 0x1FCC, 0x1FFC]))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """First letter of each space-separated word upper case, every other letter lower case.

    Only a space starts a word: ``o'NEIL`` -> ``O'neil``, ``mary-jane`` -> ``Mary-jane``.  A letter
    without a single upper-case letter stays as it is: ``ßen`` -> ``ßen``.
    """
    def title(word: Column) -> Column:
        first = F.translate(F.substring(word, 1, 1), IOTA_LETTERS, IOTA_CAPITALS)
        upper = F.upper(first)
        return F.concat(F.when(F.length(upper) == 1, upper).otherwise(first),
                        lower_case(F.substring(word, 2, 1 << 30)))

    return F.array_join(F.transform(F.split(_col(c), " ", -1), title), " ")


def lower_case(c: str | Column) -> Column:
    """Every letter mapped on its own: no final form of sigma, no dot split from a capital I."""
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def has_at_sign(c: str | Column) -> Column:
    """True when the value contains ``@``; NULL stays NULL (so a filter drops it)."""
    return _col(c).contains("@")


def email_domain(c: str | Column) -> Column:
    """The text between the first and second ``@``: ``a@b@c`` -> ``b``, ``a@`` -> ``''``.

    NULL when there is no ``@`` (``get`` is the ANSI-safe array access).
    """
    return F.get(F.split(_col(c), "@", -1), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def unit_price(total: str | Column, quantity: str | Column) -> Column:
    """Total divided by quantity, rounded half away from zero to 2 places; NULL on zero."""
    return F.round(F.try_divide(_col(total), _col(quantity)), 2)


def discounted_price(price: str | Column, factor: float = DISCOUNT_FACTOR) -> Column:
    """Price times the discount factor, rounded half away from zero to 2 places."""
    return F.round(_col(price) * F.lit(factor), 2)


def month_name(c: str | Column) -> Column:
    """Three-letter English month name (``Jan`` .. ``Dec``)."""
    return F.date_format(_col(c), "MMM")


def with_calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add integer ``year``, ``month``, ``quarter`` and the ``month_name`` of a date column."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "month_name": month_name(d),
    })


def register_discount_function(spark: SparkSession, schema: str,
                               factor: float = DISCOUNT_FACTOR) -> str:
    """Create (or replace) the catalog SQL function ``<schema>.discounted_price(price DOUBLE)``.

    SQL functions are inlined by the analyzer, so calls stay JVM-side.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {schema}.discounted_price(price DOUBLE) "
        f"RETURNS DOUBLE RETURN round(price * {factor!r}, 2)")
    return f"{schema}.discounted_price"
