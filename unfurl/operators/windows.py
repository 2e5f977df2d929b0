"""Date windows of a request plan: an inclusive range cut into contiguous windows of ``days``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_windows_column(start, end, days: int = 30) -> Column:
    """``array<struct<window_no int, date_begin date, date_end date>>`` covering ``start`` to
    ``end`` inclusive: each window spans ``days`` dates, the next starts the day after, the last
    is clipped at ``end``; a reversed range gives an empty array."""
    s, e = _col(start).cast("date"), _col(end).cast("date")
    n = F.floor(F.datediff(e, s) / F.lit(days)).cast("int") + 1
    idx = F.sequence(F.lit(0), n - 1)

    def window(i):
        begin = F.date_add(s, i * days)
        return F.struct((i + 1).cast("int").alias("window_no"), begin.alias("date_begin"),
                        F.least(F.date_add(begin, days - 1), e).alias("date_end"))

    empty = F.array().cast("array<struct<window_no:int,date_begin:date,date_end:date>>")
    return F.when(s <= e, F.transform(idx, window)).otherwise(empty)


def date_windows(df: DataFrame, start, end, days: int = 30) -> DataFrame:
    """One row per window of each input row's range (input columns kept)."""
    return df.select("*", F.inline(date_windows_column(start, end, days)))
