"""Joining a large frame with a small per-group table without shuffling the large one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a per-group table is broadcast (a few tens of MB at most for these tables).
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS, null_safe: bool = False) -> DataFrame:
    """Join ``big`` with ``small`` on ``on``, broadcasting ``small`` once its row count is known
    to be at most ``max_rows``. The large side then stays where it is, so a group holding a large
    share of its rows is never gathered into one task; above the bound it is an ordinary join
    (adaptive execution may still broadcast or split skewed partitions)."""
    rows = small.count()
    right = F.broadcast(small) if rows <= max_rows else small
    if not null_safe:
        return big.join(right, list(on), how)
    cond: Column | None = None
    for c in on:
        term = big[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return big.join(right, cond, how).select(big["*"], *[right[c] for c in right.columns if c not in set(on)])
