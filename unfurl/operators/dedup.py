"""Deduplication with an explicit order, since DataFrames have none.

``first_per_key`` / ``last_per_key`` keep one row per key by an order; they plan as a window group
limit, so each map task already trims its rows to one per key before the shuffle and a hot key
cannot pile up in one task. ``distinct_records`` keeps the first of identical records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, descending: bool = False) -> DataFrame:
    """Keep the first row per key by ``order`` (the last one when ``descending``).

    Rows whose key is null share one group, as SQL grouping does.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending))
    return (df.withColumn("_key_rank", F.row_number().over(w))
            .filter(F.col("_key_rank") == 1)
            .drop("_key_rank"))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the last row per key by ``order``."""
    return first_per_key(df, keys, order, descending=True)


def distinct_records(df: DataFrame, group: Sequence[str], record: str, order: Sequence[str],
                     count_col: str = "copies") -> DataFrame:
    """One row per distinct ``record`` text within ``group``: the first copy's ``order`` columns
    and the number of copies. A hash aggregate with map-side combining, so repeats collapse before
    the shuffle."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return (df.groupBy(*group, record)
            .agg(first, F.count(F.lit(1)).alias(count_col))
            .select(*group, record, *[F.col(f"_first.{c}").alias(c) for c in order], count_col))


def union_batches(frames: Sequence[DataFrame], batch_col: str = "batch_no") -> DataFrame:
    """Append batches in order (UNION ALL by name); fields may differ between batches, missing
    ones become null. ``batch_col`` numbers the batches from 1 so their order survives."""
    if not frames:
        raise ValueError("no batches")
    out = frames[0].withColumn(batch_col, F.lit(1))
    for i, f in enumerate(frames[1:], start=2):
        out = out.unionByName(f.withColumn(batch_col, F.lit(i)), allowMissingColumns=True)
    return out
