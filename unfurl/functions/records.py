"""Small record-level predicates shared by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active(c="state") -> Column:
    """A record is active when its state, upper-cased and not trimmed, equals ``A``; null is not."""
    state = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(state.cast("string")) == F.lit("A"), F.lit(False))
