"""Upserts into a stored table keyed by one column, newest (or oldest) version winning.

The stored table keeps, per key, the winning row's columns, the first and last ``run_date`` seen
and the number of distinct landings. Merging is associative: applying batches one at a time in any
grouping gives the same table as applying them all at once. Idempotence comes from a log of
what was applied (run dates, or batch ids for streams) kept inside the same table version, so
data applied twice changes nothing and a stop between writing and publishing leaves the previous
version in place.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.sinks.tables import _write_text_atomic, current_version, POINTER

VERSION = ("run_date", "window_no", "pos")


def _fold(batch: DataFrame, key: str, payload: Sequence[str], version: Sequence[str], newest: bool,
          slot: Sequence[str] | None) -> DataFrame:
    """One row per key; landed copies (same ``slot``) count once through a distinct count inside
    the key's own aggregation, so no separate shuffle removes them."""
    order = F.struct(*[F.col(c) for c in version])
    pick = F.max_by if newest else F.min_by
    landings = F.count_distinct(F.struct(*[F.col(c) for c in slot])) if slot else F.count(F.lit(1))
    return batch.groupBy(key).agg(
        pick(F.struct(*[F.col(c) for c in payload], order.alias("_v")), order).alias("_win"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_seen_run_date"),
        landings.alias("n_landings"))


def merge_upsert(spark: SparkSession, table_path: str, batch: DataFrame, key: str, payload: Sequence[str],
                 version: Sequence[str] = VERSION, newest: bool = True, slot: Sequence[str] | None = None,
                 tag: str | None = None, tag_column: str | None = None) -> bool:
    """Merge ``batch`` (landed rows) into the table at ``table_path``; returns False when nothing
    new was applied.

    Idempotence: with ``tag_column`` (e.g. ``run_date``) the log holds the column values already
    merged and rows carrying them are skipped, so re-applying a run is a no-op however batches are
    cut; with ``tag`` (e.g. a streaming batch id) the whole batch is skipped when its tag was
    applied. ``slot`` names the columns that identify a landed row, so copies count once.
    """
    base = table_path.rstrip("/")
    cur = current_version(spark, base)
    applied: set[str] = set()
    if cur is not None:
        applied = {r["tag"] for r in spark.read.parquet(f"{cur}-log").collect()}
    if tag_column is not None:
        # One value per run: the distinct tags of a batch are a handful of dates.
        present = {str(r[0]) for r in batch.select(tag_column).distinct().collect()}
        fresh = sorted(present - applied)
        if not fresh:
            return False
        batch = batch.filter(F.col(tag_column).cast("string").isin(fresh))
        new_tags = set(fresh)
    else:
        if tag is None:
            raise ValueError("give tag or tag_column")
        if tag in applied:
            return False
        new_tags = {tag}
    new = _fold(batch, key, payload, version, newest, slot)
    if cur is not None:
        old = spark.read.parquet(cur)
        both = old.unionByName(new)
        order = F.col("_win._v")
        pick = F.max_by if newest else F.min_by
        new = both.groupBy(key).agg(pick("_win", order).alias("_win"),
                                    F.min("first_run_date").alias("first_run_date"),
                                    F.max("last_seen_run_date").alias("last_seen_run_date"),
                                    F.sum("n_landings").alias("n_landings"))
    all_tags = sorted(applied | new_tags)
    name = f"v-{len(all_tags):06d}-{zlib.crc32(','.join(all_tags).encode()):08x}"
    new.write.mode("overwrite").parquet(f"{base}/{name}")
    log = spark.createDataFrame([(t,) for t in all_tags], "tag string")
    log.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}-log")
    _write_text_atomic(spark, f"{base}/{POINTER}", name)
    return True


def read_merged(spark: SparkSession, table_path: str, key: str, payload: Sequence[str]) -> DataFrame:
    """The merged table as flat columns."""
    cur = current_version(spark, table_path)
    df = spark.read.parquet(cur)
    return df.select(key, *[F.col(f"_win.{c}").alias(c) for c in payload],
                     F.col("_win._v.run_date").alias("last_run_date"), "first_run_date",
                     F.col("n_landings").cast("bigint").alias("n_landings"))
