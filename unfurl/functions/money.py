"""Money as integer cents, so sums are exact and independent of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(c) -> Column:
    """``round(amount * 100)`` with halves away from zero, as ``bigint``; null stays null."""
    amount = F.col(c) if isinstance(c, str) else c
    return F.round(amount * F.lit(100), 0).cast("bigint")


def sum_cents(c) -> Column:
    """Sum of cents where null amounts add nothing and an empty input sums to 0."""
    return F.coalesce(F.sum(to_cents(c)), F.lit(0).cast("bigint"))
