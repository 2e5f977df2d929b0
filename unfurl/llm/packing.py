"""Best-fit packing of documents into training sequences of fixed length.

A document is its token ids and an end token. Only documents longer than a sequence are cut. Pieces
are packed by best-two-fit: a sequence is filled greedily with the largest piece that fits; if a gap
is left, its smallest piece is exchanged for the two unpacked pieces that fill the larger gap best.

Only lengths are packed, in shards of many thousand pieces, which wastes at most about one sequence a
shard. ``packed_tokens`` then builds the sequences themselves.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.tables import release_memory, stored
from unfurl.llm.tokens import WordTokenizer, tokenizer_json

CAPACITY = 4096
END_TOKEN = 1
SHARD_PIECES = 20_000


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                    with_ids: bool = False) -> DataFrame:
    """The pieces of every document: number, first token, length and checksum, and the ids if asked for.

    Null and empty texts are a single end token.
    """
    definition, end = tokenizer_json(tokenizer_dir), np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        tokenizer = WordTokenizer.shared(definition)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        pieces.append(np.frombuffer(part, "<u4").astype(np.int32))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            arrays = [pa.array(columns[i], pa.int32() if i == 1 else pa.int64()) for i in range(5)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(pieces, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


class _Unpacked:
    """Pieces that are still to be packed, by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.order = np.argsort(lengths, kind="stable").tolist()
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.ends = np.cumsum(self.counts).tolist()
        self.lengths = np.flatnonzero(self.counts).tolist()

    def largest(self, limit: int) -> int:
        """The largest length left up to the limit, 0 if there is none."""
        at = bisect_right(self.lengths, limit)
        return self.lengths[at - 1] if at else 0

    def take(self, length: int) -> int:
        """Remove a piece of this length and return its row."""
        self.ends[length] -= 1
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return self.order[self.ends[length]]

    def put_back(self, row: int, length: int) -> None:
        """Return a piece that was just taken."""
        if not self.counts[length]:
            insort(self.lengths, length)
        self.order[self.ends[length]] = row
        self.ends[length] += 1
        self.counts[length] += 1

    def best_two(self, gap: int, above: int) -> tuple[int, int] | None:
        """The two lengths left whose sum fits the gap best, if that is more than ``above``."""
        left = self.counts[:gap]
        lengths = np.flatnonzero(left[1:]) + 1
        if not len(lengths):
            return None
        at = np.searchsorted(lengths, gap - lengths, "right") - 1
        partner = np.where(at >= 0, lengths[at], 0)
        same = (partner == lengths) & (left[lengths] < 2)
        lower = np.where(at >= 1, lengths[np.maximum(at - 1, 0)], 0)
        partner = np.where(same, lower, partner)
        total = np.where(partner > 0, lengths + partner, 0)
        best = int(total.argmax())
        return (int(lengths[best]), int(partner[best])) if total[best] > above else None


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece."""
    left, sequence, offset = _Unpacked(lengths, capacity), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    packed = number = 0
    while packed < len(lengths):
        rows, sizes, gap = [], [], capacity
        while gap and (size := left.largest(gap)):
            rows.append(left.take(size))
            sizes.append(size)
            gap -= size
        if gap and len(rows) > 1 and (two := left.best_two(gap + sizes[-1], sizes[-1])):
            back = rows.pop()
            smallest = sizes.pop()
            for size in two:
                rows.append(left.take(size))
                sizes.append(size)
            left.put_back(back, smallest)
        sequence[rows] = number
        offset[rows] = np.cumsum([0, *sizes[:-1]])
        packed, number = packed + len(rows), number + 1
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes: ``sequence_id`` and ``offset``, without gaps.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.
    """
    pieces = stored(document_pieces(docs, capacity, tokenizer_dir), "pieces")
    shards = 1 + pieces.count() // SHARD_PIECES

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return (rows.drop_columns("shard").append_column("sequence_id", pa.array(sequence * shards + key[0].as_py()))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))).groupBy("shard")
            .applyInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long"))


def packed_tokens(docs: DataFrame, placed: DataFrame, capacity: int = CAPACITY,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every sequence of ``pack_documents``."""
    ids = document_pieces(docs, capacity, tokenizer_dir, with_ids=True).select("doc_id", "piece", "ids")
    return (placed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.flatten("pieces.ids").alias("ids")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing of the table ``documents``."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packing of the documents that earlier steps kept."""
    return pack_documents(docs)
