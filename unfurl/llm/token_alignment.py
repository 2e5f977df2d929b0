"""Alignment of two tokenizers: which of their tokens cover the same bytes of the same text.

Both token sequences of a document cover the same bytes, so they are merged like sorted lists: two
pointers name a token on either side, the one that ends first moves on, and where both end a group is cut.
One state vector holds the pointers of all documents of a batch and advances them in lockstep; finished
documents leave it. Long documents enter it as several stretches, so that none keeps the others waiting.

Corpus-wide, every pair of token ids has a count of its links. The frequent pairs go to every task within
a fixed size; rare ones are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.frequent import frequent
from unfurl.llm.pretokens import ByteLevel, Segments, read_file, shared
from unfurl.llm.tables import stored

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_CHARS = 3 << 20  # of texts that are merged together
STRETCH = 1024  # tokens after which a long document gets another pair of pointers
SEARCHED = 64  # tokens among which a common end is looked for
ID_BITS = 20  # a token id is smaller than 2 ** ID_BITS
KNOWN_PAIRS = 1 << 20  # pairs that every task holds

_SEPARATORS = (b",", b"|", b";")
_PAIRS = "a array<int>, b array<int>, n array<int>"
_tables: dict[int, list[bytes]] = {}


def _starts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pointers start: at every document, and after a common end in each stretch of a long one."""
    marks = np.arange(STRETCH, len(ends_a) - SEARCHED, STRETCH)[:, None] + np.arange(SEARCHED)
    partner = np.searchsorted(ends_b, ends_a[marks])
    common = ends_b[partner] == ends_a[marks]
    rows, at = np.flatnonzero(common.any(axis=1)), common.argmax(axis=1)
    start_a = np.concatenate([first_a, marks[rows, at[rows]] + 1])
    start_b = np.concatenate([first_b, partner[rows, at[rows]] + 1])
    start_a, order = np.unique(start_a, return_index=True)
    return start_a, start_b[order]


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All links and cuts between two token sequences that cover the same bytes.

    Takes the end of every token, counted over all documents, and each document's first token on either
    side. Returns the two tokens of every link and the two last tokens of every group, groups in order.
    """
    a, b = _starts(ends_a, ends_b, first_a, first_b)
    stop = np.append(a[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    links = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (links_a, links_b, cuts_a, cuts_b)]
    return links[0], links[1], np.sort(links[2]), np.sort(links[3])


def _group_codes(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """The tokens of both sides in the order of their groups, each as a code for its number and separator."""
    ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = ids_a * 3 + ends_a
    codes[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b * 3 + 2 * ends_b
    return codes


def _code_texts(ids: int) -> list[bytes]:
    """The text of every code below a number of ids."""
    if ids not in _tables:
        _tables[ids] = [str(i).encode() + x for i in range(ids) for x in _SEPARATORS]
    return _tables[ids]


class _Batch:
    """Documents that are merged together."""

    def __init__(self, first: ByteLevel, second: Segments):
        self.sides = first, second
        self.sizes = tuple(np.array([len(x.spelled[i]) for i in range(len(x.spelled))], np.int64) for x in self.sides)
        self.clear()

    def clear(self) -> None:
        self.keys, self.ids, self.chars = [], ([], []), 0

    def add(self, key: tuple, text: str) -> None:
        """Encode a text; one that the tokens do not spell counts as empty."""
        self.keys.append(key)
        self.chars += len(text)
        found = [x.encode(" " + text) if text else np.zeros(0, np.int32) for x in self.sides]
        if any((x < 0).any() for x in found):
            found = [x[:0] for x in found]
        for ids, new in zip(self.ids, found, strict=True):
            ids.append(new)

    def rows(self) -> pa.RecordBatch:
        """One row per document: its counts, the digest of its groups and how often it links each pair of ids."""
        n = len(self.keys)
        counts = [np.array([len(x) for x in side], np.int64) for side in self.ids]
        ids_a, ids_b = (np.concatenate([*side, np.zeros(0, np.int32)]).astype(np.int64) for side in self.ids)
        firsts = [np.cumsum(x) - x for x in counts]
        there = counts[0] > 0
        link_a, link_b, last_a, last_b = merge(np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b]),
                                               firsts[0][there], firsts[1][there])
        document = np.repeat(np.arange(n), counts[0])
        codes, texts = _group_codes(ids_a, ids_b, last_a, last_b), _code_texts(max(map(len, self.sizes)))
        digests, at = [], 0
        for size in (counts[0] + counts[1]).tolist():
            groups = b"".join(map(texts.__getitem__, codes[at:at + size].tolist()))[:-1]
            digests.append(hashlib.sha256(groups).hexdigest() if size else "")
            at += size
        keys, times = np.unique(document[link_a] << 2 * ID_BITS | ids_a[link_a] << ID_BITS | ids_b[link_b],
                                return_counts=True)
        offsets = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(n + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32)))
                 for x in ((keys >> ID_BITS) % (1 << ID_BITS), keys % (1 << ID_BITS), times)]
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in self.keys], pa.int64()), pa.array([x[1] for x in self.keys], pa.int64()),
             *map(pa.array, (*counts, np.bincount(document[last_a], minlength=n),
                             np.bincount(document[link_a], minlength=n))), pa.array(digests, pa.string()), *lists],
            ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "n"])


def align_documents(docs: DataFrame, first_file: str = FIRST_FILE, second_file: str = SECOND_FILE,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the tokens on both sides, groups and links, and the linked id pairs ``a``, ``b`` with
    their number ``n``; ``row`` names the row where ids repeat."""
    definition, model = read_file(first_file, tokenizer_dir), read_file(second_file, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Batch(shared(ByteLevel, definition, True), shared(Segments, model))
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                held.add((row.as_py(), doc_id.as_py()), text.as_py() or "")
                if held.chars >= BATCH_CHARS:
                    yield held.rows()
                    held.clear()
        if held.keys:
            yield held.rows()

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " + _PAIRS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each id pair (``count``), and whether it is the most frequent of its id ``b``."""
    pairs = stored(aligned.select(F.explode(F.arrays_zip("a", "b", "n")).alias("x")).groupBy("x.a", "x.b")
                   .agg(F.sum("x.n").alias("count")), "pairs")
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))  # a row for each id of the vocabulary
    return pairs.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def align_corpus(docs: DataFrame, first_file: str = FIRST_FILE, second_file: str = SECOND_FILE,
                 tokenizer_dir: str | None = None, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Per document how its tokens align, and how well its links agree with the whole corpus.

    Takes ``doc_id`` and ``text``; other columns are ignored, and repeated ids give repeated rows. ``n_best`` counts the
    links whose id pair is the most frequent one of its ``b`` id, ties included; ``count_sum`` adds up the
    corpus-wide counts of all links. Texts that are null, empty or not spelled by their tokens have no tokens:
    zeros and an empty digest.
    """
    aligned = stored(align_documents(docs, first_file, second_file, tokenizer_dir), "aligned")
    pairs = stored(pair_counts(aligned), "pair-counts")
    common = frequent(pairs, "count", F.lit(1), known_pairs)
    known = pairs.where(common).select((F.col("a").cast("long") * (1 << ID_BITS) + F.col("b")).alias("key"), "count",
                                       "best").toArrow()
    order = np.argsort(known["key"].to_numpy())
    keys, counts, best = (known[x].to_numpy()[order] for x in ("key", "count", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n = (batch.column(x).flatten().to_numpy() for x in ("a", "b", "n"))
            wanted = a.astype(np.int64) << ID_BITS | b
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            there = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            row = np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy())
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[there], n[there] * best[at[there]])
            np.add.at(sums[1], row[there], n[there] * counts[at[there]])
            rest = np.flatnonzero(~there)
            offsets = pa.array(np.searchsorted(row[rest], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums), *(pa.ListArray.from_arrays(offsets, pa.array(x[rest])) for x in (a, b, n))],
                ["row", "n_best", "count_sum", "a", "b", "n"])

    found = stored(aligned.select("row", "a", "b", "n").mapInArrow(
        look_up, "row long, n_best long, count_sum long, " + _PAIRS), "pair-sums")
    rare = (found.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("x")).select("row", "x.*")
            .join(pairs.where(~common), ["a", "b"])
            .select("row", F.when(F.col("best"), F.col("n")).otherwise(0).cast("long").alias("n_best"),
                    (F.col("n") * F.col("count")).alias("count_sum")))
    sums = (found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of every text in ``documents``."""
    return align_corpus(spark.read.parquet(f"{root}/documents.parquet"))
