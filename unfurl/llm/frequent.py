"""Which rows of a count table are frequent enough to be sent to every task within a fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 8  # a doubling of the count


def frequent(table: DataFrame, count: str, size: Column, room: int) -> Column:
    """A condition for the most frequent rows whose sizes add up to ``room`` at most.

    Rows are taken in steps of equal frequency, so at most a few hundred sums reach the caller. What the
    condition leaves out is rare, hence without hot keys, and can be joined by a shuffle.
    """
    step = F.floor(F.log2(F.col(count)) * STEPS)
    sums = table.groupBy(step.alias("step")).agg(F.sum(size).alias("size")).collect()
    least, taken = 64 * STEPS, 0
    for row in sorted(sums, reverse=True):
        taken += row["size"]
        if taken > room:
            break
        least = row["step"]
    return step >= least
