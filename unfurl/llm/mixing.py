"""Mixing sources to target weights: raking by iterative proportional fitting, then sampling.

Documents fall into cells by source, language and topic. Raking scales the cells in turn until the
tokens to be kept match the target share of every source, every language and every topic at once.
A cell's scale is the probability with which its documents are kept, so none exceeds 1.

Topics are clusters of hashed word frequencies. Every document takes part in fitting them: its frequencies
are stored once, and each round of k-means is a job over them that returns only the sums per topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.tables import only, stored
from unfurl.llm.text import text_words

TOPICS = 8
TOPIC_CELLS = 1 << 10
TOPIC_ROUNDS = 10  # of k-means at most
PROFILED = 512  # documents whose profiles are held at a time
UNIT = 1 << 20  # frequencies are summed as whole multiples of 1 / UNIT, so that their order does not matter
BROADCAST_CELLS = 1_000_000  # a larger table of cells is joined by a shuffle
KEPT_TOKENS = 0.7  # share of all tokens that the mix should have
FLATTENING = 0.7  # target shares are the present ones to this power: small sources gain, large ones lose
MARGINS = ("source", "lang", "topic")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (x.slice(i, PROFILED) for x in batches for i in range(0, x.num_rows, PROFILED))


def profiles(docs: DataFrame) -> DataFrame:
    """Per document its source, language, number of tokens (words) and damped word frequencies on a unit sphere.

    Only cells with words are listed; their frequencies are whole multiples of 1 / UNIT.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            cells, shares, sizes = [], [], []
            for words in text_words(batch.column("text")):
                found = np.bincount((words & np.uint64(TOPIC_CELLS - 1)).astype(np.int64), minlength=TOPIC_CELLS)
                used = np.flatnonzero(found)
                cells.append(used.astype(np.uint16).tobytes())
                shares.append(np.rint(np.sqrt(found[used] / max(len(words), 1)) * UNIT).astype(np.float32).tobytes())
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("doc_id", "source", "lang")), pa.array(sizes, pa.int64()),
                 pa.array(cells, pa.binary()), pa.array(shares, pa.binary())],
                ["doc_id", "source", "lang", "tokens", "cells", "shares"])

    return docs.select("doc_id", "text", F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang")).mapInArrow(
        count, "doc_id long, source string, lang string, tokens long, cells binary, shares binary")


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, cell and frequency of everything that the documents of a batch list."""
    cells, shares = batch.column("cells").to_pylist(), batch.column("shares").to_pylist()
    return (np.repeat(np.arange(len(cells)), [len(x) // 2 for x in cells]),
            np.frombuffer(b"".join(cells), np.uint16), np.frombuffer(b"".join(shares), np.float32))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T).argmax(axis=1)


def _dense(n: int, rows: np.ndarray, cells: np.ndarray, shares: np.ndarray) -> np.ndarray:
    points = np.zeros((n, TOPIC_CELLS), np.float32)
    points[rows, cells] = shares
    return points


def _topic_sums(profiled: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The summed frequencies of the documents nearest to each centre."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.size, np.int64)
        for batch in _pieces(batches):
            rows, cells, shares = _listed(batch)
            nearest = _nearest(_dense(len(batch), rows, cells, shares), centres)
            sums += np.bincount(nearest[rows] * TOPIC_CELLS + cells, shares, minlength=centres.size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(centres.size)), pa.array(sums)], ["place", "total"])

    rows = (profiled.select("cells", "shares").mapInArrow(add, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
    sums = np.zeros(centres.size)
    sums[rows["place"].to_numpy(np.int64)] = rows["total"].to_numpy(np.float64) / UNIT
    return sums.reshape(centres.shape)


def fit_topics(profiled: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of the topics by k-means over all documents (as from ``profiles``).

    Documents are dealt by a hash of their words, and the first of each part is a centre to begin with, so copies
    of a text never begin as two topics.
    """
    key = F.xxhash64("cells", "shares")
    first = (profiled.where("tokens > 0").groupBy(F.pmod(key, F.lit(topics)).alias("part"))
             .agg(F.min_by(F.struct("cells", "shares"), key).alias("x")).orderBy("part").select("x.*").toArrow())
    if not len(first):
        return np.zeros((1, TOPIC_CELLS), np.float32)
    first = first.combine_chunks().to_batches()[0]
    centres = _dense(len(first), *_listed(first)) / np.float32(UNIT)
    for _ in range(TOPIC_ROUNDS):
        sums = _topic_sums(profiled, centres)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres).astype(np.float32)
        still = np.abs(moved - centres).max() < 1e-4
        centres = moved
        if still:
            break
    return centres


def measure(profiled: DataFrame, centres: np.ndarray) -> DataFrame:
    """Per document its source, language, topic and number of tokens."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            topics = pa.array(_nearest(_dense(len(batch), *_listed(batch)), centres).astype(str), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "source", "lang")), topics,
                                              batch.column("tokens")], ["doc_id", *MARGINS, "tokens"])

    return profiled.mapInArrow(assign, "doc_id long, source string, lang string, topic string, tokens long")


def _values(names: pd.Index) -> list[str | None]:
    return [None if pd.isna(x) else x for x in names]


def flattened_targets(cells: pd.DataFrame, power: float = FLATTENING) -> dict[str, dict[str, float]]:
    """Target shares for every margin: the present token shares to a power, made to sum to 1."""
    targets = {}
    for margin in MARGINS:
        shares = cells.groupby(margin, dropna=False)["tokens"].sum() ** power
        shares /= max(shares.sum(), 1)
        targets[margin] = dict(zip(_values(shares.index), shares, strict=True))
    return targets


def rake(cells: pd.DataFrame, targets: dict[str, dict[str, float]], kept: float = KEPT_TOKENS,
         rounds: int = 500) -> np.ndarray:
    """The probability of every cell with which the expected tokens meet all targets.

    Values without a target keep a share of 0. Where the targets ask for more tokens than a cell has,
    it is kept whole and the others make up for it as far as they can.
    """
    tokens = cells["tokens"].to_numpy(np.float64)
    chance, wanted = np.full(len(cells), kept), kept * tokens.sum()
    codes = {x: pd.factorize(cells[x], use_na_sentinel=False) for x in targets}
    for _ in range(rounds):
        before = chance.copy()
        for margin, (code, values) in codes.items():
            now = np.bincount(code, chance * tokens, minlength=len(values))
            goal = wanted * np.array([targets[margin].get(x, 0.0) for x in _values(values)])
            chance = np.minimum(chance * np.where(now > 0, goal / np.where(now > 0, now, 1), 1)[code], 1)
        if np.abs(chance - before).max(initial=0) < 1e-6:
            break
    return chance


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                  kept: float = KEPT_TOKENS) -> DataFrame:
    """Per document its cell, its probability and whether it is part of the mix.

    Takes ``doc_id`` (unique), ``text``, ``source`` and ``lang``; a null source or language is a value
    of its own, whose target is the one of ``None``. Every source and language is raked on its own; the driver holds a row for each combination
    of source, language and topic that occurs. The draw depends on the id only, so it can be repeated. Documents without words carry no
    tokens and are drawn like the others of their cell.
    """
    profiled = stored(profiles(docs), "profiles")
    measured = stored(measure(profiled, fit_topics(profiled)), "measured")
    cells = measured.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).orderBy(*MARGINS).toPandas()
    cells["probability"] = rake(cells, targets or flattened_targets(cells), kept)
    chances = docs.sparkSession.createDataFrame(pa.table(  # Arrow data needs no Python workers
        [*(pa.array(_values(cells[x]), pa.string()) for x in MARGINS), pa.array(cells["probability"].to_numpy())],
        [*MARGINS, "probability"]))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 53)) / float(1 << 53)
    if len(cells) <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    same = [measured[x].eqNullSafe(chances[x]) for x in MARGINS]
    return (measured.join(chances, reduce(Column.__and__, same))
            .select("doc_id", *(measured[x] for x in MARGINS), "tokens", "probability", (draw < F.col("probability")).alias("kept")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the table ``documents``, one row per document."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet"))


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are part of the mix."""
    return only(docs, mix_documents(docs).where("kept").select("doc_id"))
