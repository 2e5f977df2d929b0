"""Late reading of wide columns: choose rows from their small columns, then read the rest of the chosen ones.

A landed response can be many megabytes, so its body should never travel with the comparison that decides
whether it is needed. ``addressed`` names every row of a Parquet table by file and position. The choice is made
on small columns and shuffles only those. ``read_chosen`` then scans the table again and keeps the
chosen rows where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.operators.joins import BROADCAST_ROWS
from unfurl.session import ensure_checkpoint_dir

ADDRESS = ("_file", "_row")


def addressed(table: DataFrame) -> DataFrame:
    """A table as read from Parquet files, with the address of every row."""
    return table.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def _kept_small(rows: DataFrame) -> tuple[DataFrame, int]:
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return rows, 1 + rows.count() // BROADCAST_ROWS


def read_chosen(table: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of an ``addressed`` table that ``chosen`` names, with the columns ``chosen`` adds.

    The addresses are broadcast. If there are too many for that, the table's files are dealt into groups, each with
    a bounded share of the addresses, so even then no wide column is shuffled.
    """
    chosen, groups = _kept_small(chosen)
    new = [c for c in chosen.columns if c not in table.columns]

    def part(i: int) -> DataFrame:
        mine = F.pmod("_file", F.lit(groups)) == i
        rows = F.broadcast(chosen.where(mine).select(*ADDRESS, *new))
        return table.where(mine).join(rows, list(ADDRESS)).drop(*ADDRESS)

    return reduce(DataFrame.unionByName, map(part, range(groups)))


def without_copies(table: DataFrame, key: str) -> DataFrame:
    """An ``addressed`` table with one row per ``key``, for tables whose rows of one key are exact copies.

    Only the addresses of the surplus copies are looked up, as they are few.
    """
    address = F.struct(*ADDRESS)
    groups = table.groupBy(key).agg(F.count("*").alias("n"), F.min(address).alias("first")).where("n > 1")
    copies, parts = _kept_small(groups.select(key, "first"))
    copies = copies.select(F.col(key).alias("_key"), "first")

    def part(i: int) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.lit(parts)) == i
        surplus = F.broadcast(copies.where(F.pmod(F.xxhash64("_key"), F.lit(parts)) == i))
        return table.where(mine).join(surplus, (F.col(key) == F.col("_key")) & (address != F.col("first")), "left_anti")

    return reduce(DataFrame.unionByName, map(part, range(parts))).drop(*ADDRESS)
