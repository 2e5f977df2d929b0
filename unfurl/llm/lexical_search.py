"""Ranked lexical search with impact-sorted lists that are read in order, without random access.

Every query has a list of documents for each of its terms, highest scores first. All lists are read down
to a common score level that falls round by round. What has been read is a document's lower bound; the level
bounds what unread lists can still add. Documents whose upper bound cannot reach the best ``k`` drop out, and
reading ends when the scores of all others are final, so that ties are settled too.

Each task indexes its own documents, a few thousand at a time, and hands on its best ``k`` per query. Scores it
has already found let later documents drop out early. The task results are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.llm.counts import SCHEMA, add_up, as_rows
from unfurl.llm.text import text_buffer, text_words

BEST = 50
BLOCK_ITEMS = 2000  # queries answered in one pass over the documents
INDEX_POSTINGS = 2_000_000  # list entries indexed together; a single document may have more
FALL = 4  # how far the score level falls in a round

_CHARACTERS = np.arange(256, dtype=np.uint8)  # all but letters, digits and non-ASCII characters end a term
_CHARACTERS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def document_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """The hashed terms of every text in order: runs of ASCII letters, digits and all non-ASCII characters."""
    data, offsets = text_buffer(column)
    return text_words(pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_CHARACTERS[data])))


def _occurrences(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text its number of terms, and which of the wanted terms it holds how often."""
    for words in document_terms(texts):
        at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
        held = at[terms[at] == words] if len(terms) else at[:0]
        yield len(words), *np.unique(held, return_counts=True)


def term_statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, the number of all their terms, and how many hold each wanted one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms) + 2)
        for batch in batches:
            for size, found, _ in _occurrences(batch.column("text"), terms):
                sums[found] += 1
                sums[-2:] += size > 0, size
        yield as_rows({"sums": sums})

    size = len(terms) + 2
    sums = add_up(docs.select("text").mapInArrow(count, SCHEMA), size).get("sums", np.zeros(size)).astype(np.int64)
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class ImpactIndex:
    """Lists of documents for each term, highest impact first."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, documents: int):
        order = np.lexsort((-impact, term))
        self.document, self.fallen = document[order], -impact[order]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1)).tolist()
        self.documents = documents

    def best(self, terms: list[int], weights: list[int], ids: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents that reach the score ``least``; ties go to smaller ids."""
        lists = [[self.starts[t], self.starts[t], self.starts[t + 1], w] for t, w in zip(terms, weights, strict=True)
                 if w and self.starts[t] < self.starts[t + 1]]
        lower = np.zeros(self.documents, np.int64)
        known = np.zeros(self.documents, np.int64)  # lists still being read in which a document has been met
        level = max((-int(self.fallen[x[0]]) * x[3] for x in lists), default=0)
        while True:
            level //= FALL
            for entry in lists:
                first, at, end, weight = entry
                stop = at + int(np.searchsorted(self.fallen[at:end], -level // weight, "right")) if level else end
                met = self.document[at:stop]
                lower[met] -= weight * self.fallen[at:stop]
                if stop == end:  # what is not in the list by now never will be
                    known[self.document[first:at]] -= 1
                else:
                    known[met] += 1
                entry[1] = stop
            lists = [x for x in lists if x[1] < x[2]]
            upper = lower + max(level - 1, 0) * (len(lists) - known)
            bar = max(least, 1, int(np.partition(lower, -k)[-k]) if self.documents > k else 0)
            left = np.flatnonzero(upper >= bar)
            if not lists or (upper[left] == lower[left]).all():
                left = left[np.lexsort((ids[left], -lower[left]))][:k]
                return ids[left], lower[left]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents for a bounded number of queries."""
    rows = items.select("item_id", "text").toArrow().combine_chunks()
    held: dict[object, list[np.ndarray]] = {}
    for item, words in zip(rows["item_id"].to_pylist(), document_terms(rows["text"].combine_chunks()), strict=True):
        held.setdefault(item, []).append(words)
    names = list(held)
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for words in held.values() for x in words)]))
    queries = [np.searchsorted(terms, np.unique(np.concatenate(x))).tolist() for x in held.values()]
    documents, length, holders = term_statistics(docs, terms)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64).tolist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        ids, sizes, found, times, postings = [], [], [], [], 0

        def rank() -> None:
            m = 50 + 50 * np.array(sizes, np.int64) * documents // length
            count = np.array([len(x) for x in found])
            document, often = np.repeat(np.arange(len(ids)), count), np.concatenate(times)
            index = ImpactIndex(document, np.concatenate(found), 10**9 * often // (1000 * often + 20 * m[document]),
                                len(terms), len(ids))
            names = np.array(ids, np.int64)
            for i, query in enumerate(queries):
                least = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                new = index.best(query, [weights[x] for x in query], names, k, least)
                if len(new[0]):
                    best[i] = _first(*map(np.concatenate, zip(best[i], new, strict=True)), k)
            for x in (ids, sizes, found, times):
                x.clear()

        for batch in batches:
            for doc_id, (size, which, often) in zip(batch.column("doc_id").to_pylist(),
                                                    _occurrences(batch.column("text"), terms), strict=True):
                if len(which):
                    ids.append(doc_id)
                    sizes.append(size)
                    found.append(which)
                    times.append(often)
                    postings += len(which)
                if postings >= INDEX_POSTINGS:
                    rank()
                    postings = 0
        if ids:
            rank()
        item = np.repeat(np.arange(len(queries)), [len(x[0]) for x in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(x[i] for x in best)])) for i in (0, 1))],
            ["item", "doc_id", "score"])

    answers = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "item long, doc_id long, score long")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))  # many tasks' answers are first ranked in parts
    answers = _ranked(_ranked(answers.withColumn("part", part), ["item", "part"], k).drop("rank"), ["item"], k)
    kind = items.schema["item_id"].dataType.simpleString()
    ids = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item long, item_id {kind}")
    return answers.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document scores by each of the item's different terms that it holds: the term's rarity times a damped
    frequency that counts less in long documents, all in whole numbers. Equal scores are ranked by ``doc_id``.
    Items without terms, or without a document that scores above 0, have no rows; rows of ``items`` that share an
    id are one item. Documents with a null text or id take no part. Terms are compared by 64-bit hashes.
    """
    docs = docs.where("text is not null and doc_id is not null")
    blocks = 1 + items.count() // block_items
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search_block(docs, items.where(block == i), k) for i in range(blocks)])


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that come closest to each item of ``benchmark``."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
