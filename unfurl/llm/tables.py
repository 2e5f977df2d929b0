"""Small Spark helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.session import scratch_dir

MARKS = 1 << 25
_BITMAP = 1 << 15  # positions held by one of Spark's bitmaps
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send texts to Python workers a few megabytes at a time: both sides hold a batch in memory, some copies of it."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def release_memory() -> None:
    """Return what earlier tasks of this Python worker have freed to the system; allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):  # only the GNU C library has this call
        ctypes.CDLL(None).malloc_trim(0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the session's shared scratch folder and read it back, cutting its lineage."""
    path = scratch_dir(df.sparkSession, name)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marks(keys: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of fixed size (4 MB) with a bit set for every key, to skip rows early inside tasks.

    Different keys can share a bit, so rows that pass still need an exact join.
    """
    slot = F.pmod(key, F.lit(MARKS))
    parts = (keys.groupBy((slot / _BITMAP).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(slot % _BITMAP).alias("bits")).collect())
    out = np.zeros((MARKS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in parts:
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which signed 64-bit keys have their bit set."""
    slot = np.mod(keys.astype(np.int64), MARKS)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in the first column of ``ids``, with all their columns as they were."""
    ids = ids.toDF("_wanted_id")
    return docs.join(ids, docs["doc_id"] == ids["_wanted_id"], "left_semi")
