"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning and exact confirmation.

A document's set holds its distinct five-word shingles. Documents with equal sets form a class at
once and only the class's smallest document is compared further, so copies cost nothing more.
Candidates share one of 20 bands of four MinHash values. Their signatures are then compared a batch
at a time: a pair is dropped as soon as the posterior chance that it is similar enough falls under
``MISS``. What is left is confirmed on the full sets.

Only reachability is asked for, so a bucket never emits all its pairs. Every member first meets the
bucket's smallest document; after that only documents that are still in different components are
compared. A group of thousands of near copies therefore costs a few pairs per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.components import connected_components
from unfurl.llm.tables import marked, marks, release_memory, stored
from unfurl.llm.text import mix, shingles, text_words

BANDS, BAND_HASHES = 20, 4
HASHES = BANDS * BAND_HASHES
BATCH = 16  # hashes compared before the posterior is looked at again
MISS = 1e-4  # chance at which a pair that could still be similar is given up
PIECE_ROWS = 2000  # of a bucket compared in one task
PART_ROWS = 4000  # bucket members handled by one task
PERCENT = 75  # least Jaccard similarity of a link

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, HASHES), np.uint64)
_FLIPS, _FACTORS = _SEEDS[0], _SEEDS[1] * np.uint64(2) + np.uint64(1)


def min_hashes(members: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, as 32-bit numbers."""
    out = np.empty(HASHES, np.uint32)
    for i in range(HASHES):
        out[i] = ((members ^ _FLIPS[i]) * _FACTORS[i]).min() >> np.uint64(32)
    return out


def least_matches(percent: int = PERCENT, miss: float = MISS) -> dict[int, int]:
    """For each number of hashes compared, the fewest matches with which a pair stays in play.

    The prior of the similarity is uniform; the posterior after m matches of n is a beta distribution.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    needed = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid))
            if density[grid >= percent / 100].sum() >= miss * density.sum():
                needed[n] = m
                break
    return needed


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        sizes, high, low, signatures = [], [], [], []
        for words in text_words(batch.column("text")):
            members = shingles(words)
            sizes.append(len(members))
            high.append(members.sum(dtype=np.uint64))
            low.append(mix(members).sum(dtype=np.uint64))
            signatures.append(min_hashes(members).tobytes() if len(members) else None)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()),
            pa.array(np.array(high, np.uint64).view(np.int64)), pa.array(np.array(low, np.uint64).view(np.int64)),
            pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_high", "set_low", "signature"])


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit fingerprint of it and its MinHash signature."""
    return docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_high long, set_low long, signature binary")


def _survivors(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices that survive every batch, and their matches."""
    alive, matches = np.arange(max(len(a), len(b))), np.zeros(max(len(a), len(b)), np.int64)
    a, b = np.broadcast_arrays(a, b)
    for n, least in needed.items():
        matches[alive] += (a[alive, n - BATCH:n] == b[alive, n - BATCH:n]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive, matches[alive]


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _keep_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed = least_matches()
    for batch in batches:
        if len(batch):
            alive, matches = _survivors(_signatures(batch.column("sign_a")), _signatures(batch.column("sign_b")), needed)
            kept = batch.take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b"), pa.array(matches)],
                                             ["a", "b", "matches"])


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The candidate pairs ``(a, b)`` that survive the comparison of signatures, with their matches."""
    side = signed.select("doc_id", "signature")
    return (pairs.join(side.toDF("b", "sign_b"), "b").join(side.toDF("a", "sign_a"), "a")
            .select("a", "b", "sign_a", "sign_b").mapInArrow(_keep_likely, "a long, b long, matches long"))


def shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets of at least the named documents. Other texts are skipped where possible."""
    bits = marks(ids, F.col("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked(bits, batch.column("doc_id").to_numpy())))
            members = [shingles(words).view(np.int64) for words in text_words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(members, pa.list_(pa.int64()))],
                                             ["doc_id", "members"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, members array<long>")


def confirm_pairs(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    named = shingle_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), docs)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b").join(named.toDF("b", "set_b"), "b").join(named.toDF("a", "set_a"), "a")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _band_members(classes: DataFrame) -> DataFrame:
    """Documents that share a band with another, with the smallest document of that bucket."""
    width = 4 * BAND_HASHES
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width))))
    members = classes.select("doc_id", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    return members.join(shared.where("head < last").drop("last"), "bucket")


def link_components(ids: np.ndarray, components: np.ndarray, asks: np.ndarray, signatures: np.ndarray,
                    sets: list[np.ndarray], needed: dict[int, int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join different components among a bucket's documents, one for each pair joined.

    Documents that ask meet all that do not. Signatures prune, full sets decide.
    """
    links, components, others = [], components.copy(), np.flatnonzero(~asks)
    sizes = np.array([len(x) for x in sets])
    for x in np.flatnonzero(asks):
        far = others[components[others] != components[x]]
        if not len(far):
            continue
        far = far[_survivors(signatures[x][None], signatures[far], needed)[0]]
        if not len(far):
            continue
        members = np.concatenate([sets[y] for y in far])
        place = np.minimum(np.searchsorted(sets[x], members), sizes[x] - 1)
        shared = np.add.reduceat(sets[x][place] == members, np.cumsum(sizes[far]) - sizes[far], dtype=np.int64)
        for y in far[100 * shared >= percent * (sizes[x] + sizes[far] - shared)]:
            if components[y] != components[x]:
                links.append((int(ids[x]), int(ids[y])))
                components[components == components[y]] = components[x]
    return links


def _links_between_components(members: DataFrame, found: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between documents of a bucket that are in different components so far.

    Members outside the bucket's largest component ask, and meet all its members. Both sides of a large
    bucket are cut into pieces, and every two pieces meet in a task.
    """
    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = (placed.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"),
                    F.sum("count").alias("rows"), F.max("count").alias("most")).where("n > 1")
               .select("bucket", "largest", F.expr(f"int(ceil((rows - most) / {PIECE_ROWS}))").alias("ask_pieces"),
                       F.expr(f"int(ceil(rows / {PIECE_ROWS}))").alias("pieces")))
    mixed = stored(placed.join(largest, "bucket"), "mixed-buckets")
    asking = (mixed.where("component != largest").withColumn("i", F.expr("pmod(hash(doc_id), ask_pieces)"))
              .withColumn("j", F.explode(F.expr("sequence(0, pieces - 1)"))).withColumn("asks", F.lit(True)))
    asked = (mixed.withColumn("i", F.explode(F.expr("sequence(0, ask_pieces - 1)")))
             .withColumn("j", F.expr("pmod(hash(doc_id), pieces)")).withColumn("asks", F.lit(False)))
    rows = asking.unionByName(asked)
    parts = 1 + rows.count() // PART_ROWS

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([(x, "ascending") for x in ("bucket", "i", "j", "doc_id")])
        keys = [table[x].to_numpy() for x in ("bucket", "i", "j")]
        new = np.zeros(len(table), bool)
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        needed, links = least_matches(), []
        for run in np.split(np.arange(len(table)), np.flatnonzero(new)):
            part = table.slice(run[0], len(run)).combine_chunks()
            links += link_components(
                part["doc_id"].to_numpy(), part["component"].to_numpy(), part["asks"].to_numpy(),
                _signatures(part["signature"]), [x.values.to_numpy() for x in part["members"]], needed)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    whole = shingle_sets(mixed.select("doc_id"), docs).join(classes.select("doc_id", "signature"), "doc_id")
    # Sets are compared in the order of signed numbers, as shingle hashes leave the tasks that made them.
    whole = whole.withColumn("members", F.array_sort("members"))
    return (rows.join(whole, "doc_id").select("bucket", "i", "j", "doc_id", "component", "asks", "signature", "members")
            .withColumn("part", F.expr(f"pmod(hash(bucket, i, j), {parts})"))
            .groupBy("part").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its set size, its component and whether it is the one to keep.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Null, empty and blank texts have
    no set, link with nothing and are kept. A text of fewer than five words is a single shingle.
    """
    signed = stored(sign_documents(docs), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("n_shingles", "set_high", "set_low")
                     .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id")),
                     "shingle-sets")
    members = stored(_band_members(classes), "buckets")

    first = members.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    best = likely_pairs(first, classes).groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    links = stored(confirm_pairs(stored(best, "first-pairs"), docs), "first-links")

    others = _links_between_components(members, connected_components(links), classes, docs)
    found = connected_components(links.unionByName(others))

    placed = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "n_shingles", "set_high", "set_low", F.coalesce("component", "doc_id").alias("component_id"))
    return (signed.join(placed, ["n_shingles", "set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``, one row per document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near copies of an earlier one: of each group, the smallest id stays."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
