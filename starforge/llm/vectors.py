"""Helpers for tables of vectors held as arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a long.

    Null for a null vector and for one with a null or non-finite component.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def of_usual_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the most frequent length, and that length (0 without vectors)."""
    length = rows.agg(F.mode(F.size(vector))).first()[0] or 0
    return rows.filter(F.size(vector) == length), length
