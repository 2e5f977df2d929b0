"""Near-duplicate embeddings: Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, projected on random directions and cut into steps of fixed width. Several
such numbers together name a bucket, and several tables of buckets make sure that similar vectors
meet in at least one. Equal vectors are merged first. The number of projections grows with the table,
so that buckets of unrelated vectors stay small, and the number of tables follows from it and the
accepted miss rate.

A bucket returns, for each member, how many vectors it links to and one link to its group there, never
its pairs. A pair that meets in several tables counts in the first one only. A crowded bucket is cut
into pieces, and each pair of pieces is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.components import connected_components
from unfurl.llm.tables import stored
from unfurl.llm.text import mix
from unfurl.llm.vectors import matrices, usable

COSINE = 0.93
WIDTH = 2.0  # of a projection's steps, in units of the normalised vectors
MISS = 0.005  # chance to miss a pair that is only just similar enough
BUCKET_ROWS = 64  # unrelated vectors that may share a bucket on average
PIECE_ROWS = 2048  # members of a bucket compared in one task
PART_ROWS = 50_000  # bucket members handled by one task


def same_step(distance: float, width: float = WIDTH) -> float:
    """Chance that one projection puts two vectors of this distance into the same step."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_shape(rows: int, cosine: float = COSINE, miss: float = MISS) -> tuple[int, int]:
    """Number of tables and of projections per table for so many vectors."""
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(rows, 1) / BUCKET_ROWS) / -math.log(far)))
    return math.ceil(math.log(miss) / math.log1p(-near**projections)), projections


def _bucket_names(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of each normalised vector in each table."""
    random = np.random.default_rng(unit.shape[1])
    directions = random.standard_normal((unit.shape[1], tables * projections))
    steps = np.floor((unit @ directions + random.uniform(0, WIDTH, tables * projections)) / WIDTH)
    factors = random.integers(1, 2**63, tables * projections, np.uint64) * np.uint64(2) + np.uint64(1)
    named = mix(steps.astype(np.int64).view(np.uint64) * factors).reshape(len(unit), tables, projections)
    return (named.sum(axis=2, dtype=np.uint64) + np.arange(tables, dtype=np.uint64)).view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _in_buckets(vectors: DataFrame, tables: int, projections: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("embedding")) if len(batch) else ():
                names = _bucket_names(_unit(matrix), tables, projections)
                for table in range(tables):
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[:, table]), pa.array(np.full(len(rows), table), pa.int32()), *part.columns],
                        ["bucket", "table", *part.schema.names])

    return vectors.mapInArrow(place, "bucket long, table int, vec_id long, label string, copies long, "
                                     "embedding array<float>")


def _groups_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it can reach."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] < 0:
            front = np.array([start])
            while len(front):
                group[front] = start
                front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
    return group


def link_bucket(table: int, ids: np.ndarray, copies: np.ndarray, pieces: np.ndarray, unit: np.ndarray,
                names: np.ndarray, cosine: float, two_pieces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that each member gains in this bucket, and the smallest id of its group there.

    Where two pieces meet, all members may still lie in one of them, since only those of one label are given.
    """
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if two_pieces:  # each one's own pairs are counted elsewhere
        linked &= pieces[:, None] != pieces[None, :]
    fresh = linked.copy()
    for earlier in range(table):
        fresh &= names[:, earlier, None] != names[None, :, earlier]
    order = np.argsort(ids)
    group = np.empty(len(ids), np.int64)
    group[order] = ids[order][_groups_of(linked[np.ix_(order, order)])]
    return fresh @ copies, group


def _compare(members: DataFrame, parts: int, tables: int, projections: int, cosine: float) -> DataFrame:
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        at = {x: rows.column(x).to_numpy() for x in ("bucket", "table", "low", "high", "vec_id", "copies", "piece")}
        label = np.unique(rows.column("label").to_numpy(), return_inverse=True)[1]
        out = [np.zeros((0, 3), np.int64)]
        for chosen, matrix in matrices(rows.column("embedding").combine_chunks()):
            keys = [x[chosen] for x in (at["high"], at["low"], at["table"], label, at["bucket"])]
            order = np.lexsort(keys)
            new = np.zeros(len(order), bool)
            for key in keys:
                new[1:] |= key[order][1:] != key[order][:-1]
            for run in np.split(order, np.flatnonzero(new)):
                if len(run) > 1:
                    unit, own = _unit(matrix[run]), chosen[run]
                    gained, group = link_bucket(
                        int(at["table"][own[0]]), at["vec_id"][own], at["copies"][own], at["piece"][own], unit,
                        _bucket_names(unit, tables, projections), cosine,
                        bool(at["low"][own[0]] != at["high"][own[0]]))
                    found = np.stack([at["vec_id"][own], gained, group], axis=1)
                    out.append(found[(gained > 0) | (group != at["vec_id"][own])])
        found = np.concatenate(out)
        return pa.table({"vec_id": found[:, 0], "links": found[:, 1], "group": found[:, 2]})

    part = F.pmod(F.hash("bucket", "low", "high"), F.lit(parts))
    return members.withColumn("part", part).groupBy("part").applyInArrow(compare, "vec_id long, links long, group long")


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: how many others it links to, its component and whether it is the one to keep.

    Takes ``vec_id`` (unique), ``embedding`` and ``label``; other columns are ignored. Vectors link if
    their labels are equal and not null and their cosine is high enough. Null, empty and zero vectors,
    those that hold a null or non-finite component, and vectors of different lengths link with nothing.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    able = vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    merged = stored(able.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                    .select("vec_id", "label", "copies", "embedding"), "distinct-vectors")
    rows = merged.count()
    tables, projections = table_shape(rows, cosine)

    members = _in_buckets(merged, tables, projections)
    crowded = (members.groupBy("bucket").count().where(F.col("count") > PIECE_ROWS)
               .select("bucket", F.ceil(F.col("count") / PIECE_ROWS).cast("int").alias("pieces")))
    cut = members.join(crowded, "bucket", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    cut = (cut.withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
           .withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other"))
           .drop("pieces", "other"))
    found = stored(_compare(cut, 1 + rows * tables // PART_ROWS, tables, projections, cosine), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("group").alias("b")))
    placed = merged.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return (vectors.join(placed, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings``, one row per vector."""
    return embedding_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
