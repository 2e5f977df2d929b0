"""Sums of large count arrays over all tasks: named arrays of fixed length, added up in chunks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 13
SCHEMA = "name string, chunk int, counts binary"


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.float64).tobytes(), 1)


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts))


def as_rows(counts: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A task's arrays as rows of ``SCHEMA``; chunks without any count are left out."""
    rows = [(name, i, _packed(chunk)) for name, array in counts.items()
            for i, chunk in enumerate(np.split(array, range(CHUNK, len(array), CHUNK))) if chunk.any()]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int32(), pa.binary()), strict=True)],
        ["name", "chunk", "counts"])


def add_up(parts: DataFrame, length: int) -> dict[str, np.ndarray]:
    """The sum of each named array over the rows of all tasks. Only the sums reach the caller."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, chunk, counts in batch.itertuples(index=False):
                sums[name, chunk] = sums.get((name, chunk), 0) + _unpacked(counts)
        yield pd.DataFrame([(*key, _packed(x)) for key, x in sums.items()], columns=["name", "chunk", "counts"])

    out: dict[str, np.ndarray] = {}
    for row in parts.repartition("name", "chunk").mapInPandas(add, SCHEMA).collect():
        array = out.setdefault(row.name, np.zeros(length))
        array[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = _unpacked(row.counts)
    return out
