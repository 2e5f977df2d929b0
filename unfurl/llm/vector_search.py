"""Exact top-k search of many query vectors against a whole table, in blocks of bounded size.

The top of the cover tree is made once, from a bounded sample: centres that lie far apart. Every
vector goes to its nearest centre, and the centres' cells are cut or joined into blocks. Each block of
queries then meets each block of data in one task, which builds both cover trees and searches them
together. The sample also gives every query a first k-th best score, so that a task prunes from its
start on. The sample decides speed only; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.llm.cover_tree import CoverTree, top_products
from unfurl.llm.tables import stored
from unfurl.llm.vectors import usable

SCALE = 64
SAMPLE_ROWS = 2048
CENTRES = 64
QUERY_BLOCK, DATA_BLOCK = 4096, 8192


def _whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """``floor(SCALE * x)`` of all components; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out, sizes = np.zeros((len(column), length)), column.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(column)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, places] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the points, each one the farthest from those before."""
    chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < n and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _blocks(cells: dict[int, int], size: int) -> tuple[Column, int]:
    """The number of a row's block: large cells are cut, small neighbouring ones share a block."""
    first, parts, before = {}, {}, 0
    number = 0
    for cell in sorted(cells):
        if before + cells[cell] > size and before:
            number, before = number + 1, 0
        first[cell], parts[cell] = number, 1 + (cells[cell] - 1) // size
        number, before = number + parts[cell] - 1, before + cells[cell] if parts[cell] == 1 else size
    table = F.create_map(*[F.lit(x) for cell in first for x in (cell, first[cell])])
    cut = F.create_map(*[F.lit(x) for cell in first for x in (cell, parts[cell])])
    return table[F.col("cell")] + F.pmod(F.hash("vec_id"), cut[F.col("cell")]), number + 1


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest integer inner products of every query vector with the other vectors.

    Takes ``vec_id`` (unique) and ``embedding``. Components become ``floor(64 * x)``. Vectors that are
    null or empty or hold a null or non-finite component take no part; missing components of a shorter
    vector count as zero. Scores have to fit into 64 bits. Ties go to the smaller ``vec_id``. A query
    with fewer than k others gets them all; one without any gets no row.
    """
    able = vectors.where(usable("embedding")).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    length = able.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = able.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    sample_ids, sample_points = sample["vec_id"].to_numpy(), _whole_numbers(sample["embedding"], length)
    centres = _far_apart(sample_points, CENTRES) if len(sample_ids) else np.zeros((1, length))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _whole_numbers(batch.column("embedding"), length)
            cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    placed = stored(able.mapInArrow(place, "vec_id long, embedding array<float>, is_query boolean, cell int"), "cells")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("all"), F.count_if("is_query").alias("asked")).collect()
    if not any(x.asked for x in sizes):
        sizes = []
    data_block, data_blocks = _blocks({x["cell"]: x["all"] for x in sizes} or {0: 1}, DATA_BLOCK)
    query_block, query_blocks = _blocks({x["cell"]: x["asked"] for x in sizes if x["asked"]} or {0: 1}, QUERY_BLOCK)

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        asked = rows["asks"].to_numpy()
        ids, points = rows["vec_id"].to_numpy(), _whole_numbers(rows["embedding"], length)
        if asked.all() or not asked.any():
            return pa.table({x: pa.array([], pa.int64()) for x in ("query_id", "vec_id", "score")})
        queries, data = CoverTree(ids[asked], points[asked]), CoverTree(ids[~asked], points[~asked])
        known = queries.points @ sample_points.T
        known[queries.ids[:, None] == sample_ids[None]] = -np.inf
        floor = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(known), -np.inf)
        best, scores = top_products(queries, data, k, floor)
        row, place = np.nonzero(best >= 0)
        return pa.table({"query_id": queries.ids[row], "vec_id": best[row, place], "score": scores[row, place]})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = placed.where("is_query").select("vec_id", "embedding", F.lit(True).alias("asks"),
                                              query_block.alias("query_block"), every(data_blocks).alias("data_block"))
    data = placed.select("vec_id", "embedding", F.lit(False).alias("asks"),
                         every(query_blocks).alias("query_block"), data_block.alias("data_block"))
    found = (queries.unionByName(data).groupBy("query_block", "data_block")
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every vector whose id is divisible by 20."""
    return top_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
