"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are compared: one of target text, learned from
documents labelled as good, and one of the raw text of all documents. The log ratio of their
likelihoods is a document's importance. Sampling without replacement in proportion to it is done by
adding Gumbel noise and taking the k highest values.

k is not chosen by hand. Half of the labelled sample, which the target model has not seen, gives the
importance that best tells good documents from bad ones; k is the number of documents above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.counts import SCHEMA, add_up, as_rows
from unfurl.llm.tables import stored
from unfurl.llm.text import mix, text_words

CELLS = 1 << 20  # of each of the two halves: words, then pairs
LABELLED_ROWS = 50_000  # labelled documents used at most, taken by a hash of their id
LEAST_RATIO = 1.0  # cells whose log ratio is smaller count as equal in both models,
LEAST_ERRORS = np.array([[5.0], [13.0]])  # and so do those within so many standard errors (words, pairs)
FEW_ROWS = 10_000


def _cells(words: np.ndarray) -> np.ndarray:
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
    return np.concatenate([words & np.uint64(CELLS - 1), (pairs & np.uint64(CELLS - 1)) + np.uint64(CELLS)]).astype(np.int64)


def _gumbel(ids: np.ndarray) -> np.ndarray:
    """Noise that is fixed by the document's id, so that a repeated task draws the same."""
    uniform = (mix(ids.astype(np.int64).view(np.uint64) + np.uint64(0x51ED27)) >> np.uint64(11)) + 0.5
    return -np.log(-np.log(uniform / 2**53))


@dataclass
class Sampler:
    """Log ratios of the two models by cell, and the lowest noisy importance that is kept."""

    ratios: np.ndarray
    least: float = -np.inf

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Per document its importance (a log ratio) and the same with noise."""

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = self._weights(batch)
                noisy = weights + _gumbel(batch.column("doc_id").to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights), pa.array(noisy)],
                                                 ["doc_id", "importance", "drawn"])

        return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, importance double, drawn double")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The documents drawn, with all their columns."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                drawn = self._weights(batch) + _gumbel(batch.column("doc_id").to_numpy())
                yield batch.filter(pa.array(drawn >= self.least))

        return docs.mapInArrow(choose, docs.schema)

    def _weights(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.array([self.ratios[_cells(words)].sum(dtype=np.float64) for words in text_words(batch.column("text"))], np.float64)


def _models(docs: DataFrame, good: np.ndarray) -> np.ndarray:
    """Log ratio of target to raw probability of every cell; 0 where the models do not clearly differ.

    Without that rule the small errors of many plain words would hide a few telling ones in a long text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {"raw": np.zeros(2 * CELLS), "target": np.zeros(2 * CELLS)}
        pending: dict[str, list[np.ndarray]] = {"raw": [], "target": []}

        def flush(name: str) -> None:
            if pending[name]:
                counts[name] += np.bincount(np.concatenate(pending[name]), minlength=2 * CELLS)
                pending[name].clear()

        for batch in batches:
            chosen = np.isin(batch.column("doc_id").to_numpy(), good)
            for words, is_good in zip(text_words(batch.column("text")), chosen, strict=True):
                cells = _cells(words)
                for name in ("raw", "target")[:1 + is_good]:
                    pending[name].append(cells)
                    if len(pending[name]) >= 1000:
                        flush(name)
        for name in pending:
            flush(name)
        yield as_rows(counts)

    counts = add_up(docs.select("doc_id", "text").mapInArrow(count, SCHEMA), 2 * CELLS)
    target, raw = (counts.get(x, np.zeros(2 * CELLS)).reshape(2, CELLS) for x in ("target", "raw"))
    # Scaled to the size of the target counts and smoothed alike, rare cells say nothing in either model.
    raw = raw * target.sum(axis=1, keepdims=True) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    ratios, errors = np.log((target + 1) / (raw + 1)), np.abs(target - raw) / np.sqrt(raw + 1)
    return np.where((np.abs(ratios) > LEAST_RATIO) & (errors > LEAST_ERRORS), ratios, 0).ravel().astype(np.float32)


def _best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value that keeps the largest share of the good and drops the largest share of the bad."""
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), values) / len(good)
    dropped = np.searchsorted(np.sort(bad), values) / len(bad)
    best = int((kept + dropped).argmax())
    return float(values[best] + values[max(best - 1, 0)]) / 2


def kth_highest(table: DataFrame, column: str, k: int) -> float:
    """The k-th highest value of a column, by counting in ever narrower ranges until few rows are left."""
    table, value = table.select(column).where(F.col(column).isNotNull()), F.col(column)
    while True:
        low, high, rows = table.agg(F.min(column), F.max(column), F.count("*")).first()
        if rows <= FEW_ROWS or low == high:
            break
        place = F.floor((value - low) / ((high - low) / 1000))
        for row in table.groupBy(place.alias("place")).count().orderBy(F.desc("place")).collect():
            if k <= row["count"]:
                table = table.where(place == row["place"])
                break
            k -= row["count"]
    return table.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]


def fit_sampler(docs: DataFrame, labels: DataFrame) -> tuple[Sampler, DataFrame]:
    """The sampler for these documents, and every document's importance with and without noise.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic`` (1 is bad); nulls count as not good.
    Without both good and bad labels all documents are kept.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    rows = (labels.select("doc_id", good.alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(LABELLED_ROWS).toArrow())
    ids, is_good = rows["doc_id"].to_numpy(), rows["good"].to_numpy()
    learn = mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(1) == 0
    sampler = Sampler(_models(docs, ids[is_good & learn]))
    weighed = stored(sampler.weigh(docs), "importances")

    tests, test_good = ids[~learn], is_good[~learn]

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.isin(batch.column("doc_id").to_numpy(), tests)))

    known = weighed.select("doc_id", "importance").mapInArrow(tested, "doc_id long, importance double").toArrow()
    known_good = np.isin(known["doc_id"].to_numpy(), tests[test_good])
    importance = known["importance"].to_numpy()
    k = weighed.where(F.col("importance") >= _best_cut(importance[known_good], importance[~known_good])).count()
    if k:
        sampler.least = kth_highest(weighed, "drawn", k)
    return sampler, weighed


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance and whether it was drawn."""
    sampler, weighed = fit_sampler(*(spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels")))
    return weighed.select("doc_id", "importance", (F.col("drawn") >= sampler.least).alias("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that importance resampling keeps."""
    return fit_sampler(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))[0].keep(docs)
