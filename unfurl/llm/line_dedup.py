"""Line dedup by an exact set-similarity join over the whole corpus.

A line is the set of its words. Lines with equal sets are found by a fingerprint; sets that differ
are joined through the words in their prefix:

1. Words are ordered from rare to frequent. Two sets that are similar enough share a word among the
   first few of that order (the prefix filter), so only those words are indexed.
2. Sets that meet at a word are dropped if their sizes differ too much (length filter), if the words
   left after the shared one cannot make up the overlap (positional filter), or if their 64-bit
   parity sketches differ in more bits than they may differ in words.
3. The rest is compared by wider sketches, and what remains by its Jaccard similarity on the full sets.

A line goes as soon as one earlier line is similar, so a set first meets only a few of the earlier sets
that pass the filters. Sets that had more of them, and none similar, meet more in another pass over the
index entries of the words in question. Thousands of near copies of one line thus cost a few pairs each.
The entries of a frequent word are dealt out as blocks over several tasks. There a set first meets its own
block; sets still without a similar one then meet all the others, each in a task of its own.

The order needs no exact word counts, only one order for all tasks. It comes from a table of fixed
size that counts hashed words over all lines; words that share a cell merely rank as more frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.tables import marked, marks, only, release_memory, stored
from unfurl.llm.text import mix, text_buffer, word_hashes

PERCENT = 80  # least Jaccard similarity of two lines that count as copies
CELLS = 1 << 22  # of the word count table
CHUNK = 1 << 14  # cells per row while the table is summed
HEAVY_SHARE = 50_000  # a set on more than one line in so many is heavy, so there are at most that many
PART_BYTES = 12 << 20  # index entries joined in one task
BLOCK = 1 << 15  # index entries of one word that are kept together
CANDIDATES = 1 << 18  # pairs of entries looked at together

LINE_BYTES = 1 << 20  # of whole texts whose lines are handled together
PARTNERS = 4  # earlier sets that a set meets at each word in the first pass
MORE = 16  # times as many in each further pass
WIDE = 8  # longs of a wide sketch
SINGLE = 6  # rank of a cell that counted one word only
FEW = 1 << 19  # documents about which every task can be told; facts on more are joined by a shuffle

ENTRY = np.dtype([("word", "<u4"), ("position", "<u2"), ("size", "<i4"), ("id", "<i8"), ("sketch", "<u8"),
                  ("doc_id", "<i8"), ("line", "<i4"), ("cut", "?")])


def _by_line_and_word(lines: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The order of words by line and then by word; ``lines`` ascends. One short key is the fast way."""
    bits = np.uint64(int(lines[-1]).bit_length() if len(lines) and lines[-1] else 1)
    key = lines.astype(np.uint64) << (np.uint64(64) - bits) | words >> bits
    order = np.argsort(key)
    key, ordered_words = key[order], words[order]
    if ((key[1:] == key[:-1]) & (ordered_words[1:] != ordered_words[:-1])).any():  # the short key hides a difference
        return np.lexsort((words, lines))
    return order


def _packed(entries: np.ndarray) -> bytes:
    """Index entries with equal bytes of all of them side by side, so that a shuffle can compress them."""
    return entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(ENTRY.itemsize, -1).T).view(ENTRY).ravel()


class Lines:
    """The lines of a few texts: each one's text, number, distinct word count and words in order.

    ``words`` holds the lines' distinct words one after the other, rarest first; ``starts`` says where
    a line begins. A word is a number whose high byte is its rank of frequency.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray | None = None):
        at, hashes = word_hashes(data, offsets)
        self.hashes = hashes
        breaks = np.flatnonzero(data == 10)
        text = np.searchsorted(offsets, at, "right") - 1
        before = np.searchsorted(breaks, at)
        line = before - np.searchsorted(breaks, offsets)[text]
        unique_line = before + text
        words = hashes >> np.uint64(8)
        if ranks is not None:
            words |= ranks[(hashes & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
        order = _by_line_and_word(unique_line, words)
        words, lines = words[order], unique_line[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (lines[1:] != lines[:-1])
        words, lines, order = words[new], lines[new], order[new]
        first = np.ones(len(words), bool)
        first[1:] = lines[1:] != lines[:-1]
        self.starts = np.flatnonzero(first)
        self.sizes = np.diff(self.starts, append=len(words))
        self.words, self.text, self.line = words, text[order[self.starts]], line[order[self.starts]]
        plain = mix(words & np.uint64((1 << 56) - 1))
        self.id = self._sum(plain).view(np.int64)
        self.check = self._sum(mix(plain)).view(np.int64)
        self.plain = plain

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(self.starts) else np.zeros(0, np.uint64)

    def sketch(self) -> np.ndarray:
        """64 parity bits a line: two sets differ in at least as many words as their sketches in bits."""
        bits = np.uint64(1) << (self.plain & np.uint64(63))
        return np.bitwise_xor.reduceat(bits, self.starts) if len(self.starts) else np.zeros(0, np.uint64)


def _groups(column: pa.Array, ranks: np.ndarray | None = None) -> Iterator[tuple[int, Lines]]:
    """Lines of a few megabytes of texts at a time, with the row of the first text."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + LINE_BYTES, "right")) - 1)
        yield row, Lines(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], ranks)
        row = stop


LINE_SCHEMA = "doc_id long, line int, size int, id long, check long, again boolean, chunk int, counts binary"


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per line and whether its text had the same set before, then this task's word counts as rows of ``CHUNK`` cells."""
    release_memory()
    counts = np.zeros(CELLS, np.uint32)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, lines in _groups(batch.column("text")):
            np.add.at(counts, (lines.hashes & np.uint64(CELLS - 1)).astype(np.int64), np.uint32(1))
            n = len(lines.sizes)
            again = np.ones(n, bool)
            order = np.lexsort((lines.line, lines.id, lines.text))
            text, same = lines.text[order], lines.id[order]
            again[order[:1]] = False
            again[order[1:]] = (text[1:] == text[:-1]) & (same[1:] == same[:-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[row + lines.text]), pa.array(lines.line, pa.int32()),
                pa.array(lines.sizes, pa.int32()), pa.array(lines.id), pa.array(lines.check), pa.array(again),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                ["doc_id", "line", "size", "id", "check", "again", "chunk", "counts"])
    parts = counts.reshape(-1, CHUNK)
    used = np.flatnonzero(parts.any(axis=1))
    nothing = [pa.nulls(len(used), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_())]
    yield pa.RecordBatch.from_arrays(
        [*nothing, pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())],
        ["doc_id", "line", "size", "id", "check", "again", "chunk", "counts"])


def _frequency_ranks(read: DataFrame) -> np.ndarray:
    """The count table over all lines as one byte a cell, on a scale of eighths of a doubling."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"], strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.float64)
        yield pd.DataFrame({"chunk": list(sums), "ranks": [
            np.minimum(np.ceil(6 * np.log2(1 + x)), 255).astype(np.uint8).tobytes() for x in sums.values()]})

    ranks = np.zeros((CELLS // CHUNK, CHUNK), np.uint8)
    counted = read.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    for row in counted.mapInPandas(add, "chunk int, ranks binary").collect():
        ranks[row.chunk] = np.frombuffer(row.ranks, np.uint8)
    return ranks.ravel()


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of two sets with this sum of sizes."""
    return -(-percent * sizes // (100 + percent))


def _index(docs: DataFrame, ranks: np.ndarray, heavy: np.ndarray, parts: int, percent: int) -> DataFrame:
    """The prefix words of every set, packed into one array per part and megabyte of text.

    ``heavy`` names very frequent sets and the one document that speaks for each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, lines in _groups(batch.column("text"), ranks):
                # No other set is similar to one so small that a single word more is too much.
                use = 100 * lines.sizes >= percent * (lines.sizes + 1)
                if len(heavy):
                    at = np.minimum(np.searchsorted(heavy["id"], lines.id), len(heavy) - 1)
                    speaks = heavy["doc_id"][at] == ids[row + lines.text]
                    use &= (heavy["id"][at] != lines.id) | speaks
                prefix = np.where(use, lines.sizes + (-percent * lines.sizes // 100) + 1, 0)
                line = np.repeat(np.arange(len(prefix)), prefix)
                position = np.arange(len(line)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                words = lines.words[lines.starts[line] + position]
                shared = words >> np.uint64(56) > SINGLE  # a word seen once joins nothing
                line, position, words = line[shared], position[shared], words[shared]
                # The rank tells how often a word occurs at most.
                blocks = np.ceil(2 ** ((words >> np.uint64(56)) / 6) / BLOCK).astype(np.uint64)
                words = mix(words)
                entries = np.empty(len(line), ENTRY)
                entries["word"] = words >> np.uint64(32)
                entries["position"] = np.minimum(position, 65535)
                entries["size"], entries["id"] = lines.sizes[line], lines.id[line]
                entries["sketch"] = lines.sketch()[line]
                entries["doc_id"], entries["line"] = ids[row + lines.text[line]], lines.line[line]
                entries["cut"] = blocks > 1
                part = (mix(words + mix(lines.id.view(np.uint64))[line] % blocks) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                used, starts = np.unique(part[order], return_index=True)
                blocks = np.split(entries[order], starts[1:]) if len(used) else []
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
                    [_packed(x) for x in blocks], pa.binary())], ["part", "entries"])

    return docs.select("doc_id", "text").mapInArrow(pack, "part int, entries binary")


PAIR_SCHEMA = "a long, doc_a long, b long, doc_id long, line int, word long, part int, entries binary"


def ordered(entries: np.ndarray) -> np.ndarray:
    """Index entries by word and size, one for each set at a word: that of its first line."""
    entries = entries[np.lexsort([entries[x] for x in ("line", "doc_id", "id", "size", "word")])]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["word"][1:] != entries["word"][:-1]) | (entries["id"][1:] != entries["id"][:-1])
    return entries[new]


def earlier_at_words(asks: np.ndarray, entries: np.ndarray, percent: int,
                     most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where sets that ask meet earlier ones at an indexed word and pass all filters.

    Both arrays are ordered. At each word a set meets at most ``most`` others, those of its own size first.
    Returns the places of each pair in the two arrays, and which entries that ask could have met more.
    """
    ask = {x: np.ascontiguousarray(asks[x]) for x in ("size", "sketch", "doc_id", "line")}
    other = {x: np.ascontiguousarray(entries[x]) for x in ("size", "sketch", "doc_id", "line")}
    ask_rest, other_rest = asks["size"] - asks["position"], entries["size"] - entries["position"]
    key = entries["word"].astype(np.int64) << 31 | other["size"]
    word, size = asks["word"].astype(np.int64) << 31, ask["size"].astype(np.int64)
    at = np.searchsorted(key, word | size)
    low = np.searchsorted(key, word | -(-percent * size // 100))
    high = np.searchsorted(key, word | np.minimum(100 * size // percent, (1 << 31) - 1), "right")
    steps = 2 * np.maximum(high - at, at - low)  # upwards and downwards in turn
    met, more = np.zeros(len(asks), np.int64), np.zeros(len(asks), bool)
    found, done, width = [np.zeros((2, 0), np.int64)], 0, 8
    todo = np.flatnonzero(steps)
    while len(todo):
        for some in np.array_split(todo, 1 + len(todo) * width // CANDIDATES):
            count = np.minimum(steps[some] - done, width)
            b = np.repeat(some, count)
            step = done + np.arange(len(b)) - np.repeat(np.cumsum(count) - count, count)
            a = at[b] + np.where(step % 2, -1 - step // 2, step // 2)
            near = (a >= low[b]) & (a < high[b])
            a, b = a[near], b[near]
            earlier = (other["doc_id"][a] < ask["doc_id"][b]) | (
                (other["doc_id"][a] == ask["doc_id"][b]) & (other["line"][a] < ask["line"][b]))
            a, b = a[earlier], b[earlier]
            total = other["size"][a].astype(np.int64) + ask["size"][b]
            needed = _needed(total, percent)
            good = ((np.minimum(other_rest[a], ask_rest[b]) >= needed)
                    & (np.bitwise_count(other["sketch"][a] ^ ask["sketch"][b]) <= total - 2 * needed))
            a, b = a[good], b[good]
            fits = met[b] + np.arange(len(b)) - np.searchsorted(b, b) < most
            more[b[~fits]] = True
            found.append(np.stack([a[fits], b[fits]]))
            np.add.at(met, b[fits], 1)
        done, width = done + width, 2 * width
        todo = todo[(steps[todo] > done) & ~more[todo]]
    a, b = np.concatenate(found, axis=1)
    return a, b, more


def _pair_rows(asks: np.ndarray, entries: np.ndarray, a: np.ndarray, b: np.ndarray, more: np.ndarray,
               part: int = 0, unfinished: np.ndarray | None = None) -> pa.Table:
    """A row per pair of sets, one with only ``b`` per set that could meet more, one per unfinished word."""
    first = np.unique(np.stack([entries["id"][a], asks["id"][b]]), axis=1, return_index=True)[1]
    a, b = a[first], b[first]
    pairs = pa.table({"a": entries["id"][a], "doc_a": entries["doc_id"][a], "b": asks["id"][b],
                      "doc_id": asks["doc_id"][b], "line": asks["line"][b]})
    words = [] if unfinished is None or not len(unfinished) else np.split(
        unfinished, np.flatnonzero(np.diff(unfinished["word"])) + 1)
    rows = pa.table({"word": pa.array([int(x["word"][0]) for x in words], pa.int64()),
                     "part": pa.array([part] * len(words), pa.int32()),
                     "entries": pa.array([_packed(x) for x in words], pa.binary())})
    return pa.concat_tables([pairs, pa.table({"b": np.unique(asks["id"][more])}), rows], promote_options="default")


def _first_pass(index: DataFrame, percent: int) -> DataFrame:
    """Sets meet others of their block."""

    def join(table: pa.Table) -> pa.Table:
        entries = ordered(np.concatenate([_unpacked(x) for x in table.column("entries").to_pylist()]))
        a, b, more = earlier_at_words(entries, entries, percent, PARTNERS)
        more |= entries["cut"]
        unfinished = entries[np.isin(entries["word"], entries["word"][more])]
        return _pair_rows(entries, entries, a, b, more, table.column("part")[0].as_py(), unfinished)

    return index.groupBy("part").applyInArrow(join, PAIR_SCHEMA)


def _further_pass(blocks: DataFrame, percent: int, most: int, bits: np.ndarray) -> DataFrame:
    """The marked sets meet others of all blocks of their words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unpacked(x.as_py()) for x in batch.column("entries")]
            asks = [_packed(x[marked(bits, x["id"])]) or None for x in found]
            asks = pa.RecordBatch.from_arrays([batch.column("word"), pa.array(asks, pa.binary())], ["word", "asks"])
            yield asks.filter(asks.column("asks").is_valid())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asks, entries in zip(batch.column("asks"), batch.column("entries"), strict=True):
                asks, entries = _unpacked(asks.as_py()), _unpacked(entries.as_py())
                met = _pair_rows(asks, entries, *earlier_at_words(asks, entries, percent, most))
                yield from met.combine_chunks().to_batches()

    asking = blocks.select("word", "entries").mapInArrow(ask, "word long, asks binary")
    return (asking.join(blocks.select("word", "part"), "word").join(blocks, ["word", "part"])
            .select("asks", "entries").mapInArrow(join, PAIR_SCHEMA))


def _set_facts(docs: DataFrame, pairs: DataFrame, fact: str, values: Callable[[Lines, np.ndarray], list]) -> DataFrame:
    """``values`` of the sets in ``pairs``, a row per set. Texts without such a set are skipped."""
    bits = marks(pairs.select("a").union(pairs.select("b")), F.col("a"))
    ids, places = pairs.select("doc_a").union(pairs.select("doc_id")).distinct(), None
    if ids.count() <= FEW:
        docs = only(docs, F.broadcast(ids))
    else:
        places = marks(ids, F.col("doc_a"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if places is not None:
                batch = batch.filter(pa.array(marked(places, batch.column("doc_id").to_numpy())))
            for _, lines in _groups(batch.column("text")):
                _, first = np.unique(lines.id, return_index=True)
                chosen = first[marked(bits, lines.id[first])]
                yield pa.RecordBatch.from_arrays([pa.array(lines.id[chosen]), pa.array(
                    values(lines, chosen), pa.list_(pa.int64()))], ["id", fact])

    return docs.select("doc_id", "text").mapInArrow(read, f"id long, {fact} array<long>").dropDuplicates(["id"])


def _words(lines: Lines, chosen: np.ndarray) -> list[np.ndarray]:
    return [lines.words[lines.starts[i]:lines.starts[i] + lines.sizes[i]].view(np.int64) for i in chosen]


def _wide_sketches(lines: Lines, chosen: np.ndarray) -> list[np.ndarray]:
    """The size of each set, then ``WIDE`` times 64 parity bits that use other bits of the words than the index."""
    cells = lines.plain >> np.uint64(6) & np.uint64(64 * WIDE - 1)
    bits, word = np.uint64(1) << (cells & np.uint64(63)), cells >> np.uint64(6)
    parts = [np.bitwise_xor.reduceat(np.where(word == i, bits, np.uint64(0)), lines.starts)[chosen].view(np.int64)
             for i in range(WIDE)] if len(lines.starts) else []
    return list(np.stack([lines.sizes[chosen].astype(np.int64), *parts], axis=1)) if parts else []


def _near_pairs(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose wide sketches differ in no more bits than similar sets may differ in words.

    Few of the pairs that met are similar. This drops most of the others before whole sets are moved.
    """
    sketches = _set_facts(docs, pairs, "sketch", _wide_sketches)
    total = "(sketch_a[0] + sketch_b[0])"
    differ = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(1, WIDE + 1))
    return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .where(f"{differ} <= {total} - 2 * (({percent} * {total} + {99 + percent}) div {100 + percent})")
            .select(*pairs.columns))


def _similar_to_earlier(docs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The first line of every set that is similar to a set seen earlier."""
    passes, most = [], PARTNERS
    met = stored(_first_pass(index, percent), "line-pairs")
    blocks = met.where("entries is not null").select("word", "part", "entries")
    while True:
        pairs = stored(met.where("a is not null").groupBy("a", "b", "doc_id", "line").agg(F.min("doc_a").alias("doc_a")),
                       "met-lines")
        pairs = stored(_near_pairs(docs, pairs, percent), "near-lines")
        words = _set_facts(docs, pairs, "words", _words)
        shared = F.size(F.array_intersect("words_a", "words_b"))
        similar = (pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
                   .where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared)))
        passes.append(stored(similar.select("b", "doc_id", "line").distinct(), "similar-lines"))
        unsettled = met.where("a is null and b is not null").select("b").join(passes[-1], "b", "left_anti")
        bits = marks(unsettled, F.col("b"))
        if not bits.any():
            return reduce(DataFrame.unionByName, passes).select("doc_id", "line").distinct()
        most *= MORE
        met = stored(_further_pass(blocks, percent, most, bits), "line-pairs")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, line)`` of every line that is a copy of an earlier one.

    ``doc_id`` has to be unique. Earlier means a smaller document id or, within a document, a smaller line number (from 0).
    """
    read = stored(docs.select("doc_id", "text").mapInArrow(_read_lines, LINE_SCHEMA), "lines")
    lines = read.where("chunk is null").select("doc_id", "line", "size", "id", "check", "again")
    sets = stored(lines.groupBy("id", "check").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("size").alias("size")),
        "line-sets")

    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    total, entries = sets.agg(F.sum("copies"), F.sum(F.col("copies") * prefix)).first()
    heavy = sorted((x.id, x.first) for x in sets.where(F.col("copies") * HEAVY_SHARE > (total or 0))
                   .where("copies > 1").select("id", "first").collect())
    heavy = np.array(heavy, np.dtype([("id", "<i8"), ("doc_id", "<i8")]))
    parts = 1 + int(entries or 0) * ENTRY.itemsize // PART_BYTES

    index = _index(docs, _frequency_ranks(read), heavy, parts, percent)
    copies = (lines.join(sets.where("copies > 1").select("id", "check", "first"), ["id", "check"])
              .where("again or doc_id != first").select("doc_id", "line"))
    return copies.unionByName(_similar_to_earlier(docs, index, percent))


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents in ``rows`` without the lines that ``gone`` lists for them."""
    # The lines are a column of their own so that a text is split once, not once a line.
    lines = F.when(F.col("gone").isNotNull(), F.split("row.text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return (rows.join(gone, F.col("row.doc_id") == F.col("doc_id"), "left").withColumn("lines", lines)
            .select(F.col("row").withField("text", text).alias("row"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed")))


def dedup_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without repeated lines, with all their columns, and the number of lines removed.

    Returns ``row`` (the document as a struct, ``text`` cleaned) and ``lines_removed``. Lines end at a
    newline. Lines without words always stay; null texts stay null.
    """
    gone = stored(repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("gone")), "repeated-lines")
    if gone.count() <= FEW:
        return _without(docs.select(F.struct("*").alias("row")), F.broadcast(gone))
    bits = marks(gone, F.col("doc_id"))

    def with_lines_gone(some: bool) -> DataFrame:
        """The documents that may lose lines, which have to be joined, or all others."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(marked(bits, batch.column("doc_id").to_numpy()) == some))

        return docs.mapInArrow(choose, docs.schema).select(F.struct("*").alias("row"))

    return _without(with_lines_gone(True), gone).unionByName(with_lines_gone(False).withColumn("lines_removed", F.lit(0)))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` without repeated lines: id, cleaned text and how many lines went."""
    cleaned = dedup_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "row.text", "lines_removed")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without repeated lines; one that loses all it said is a copy and goes."""
    cleaned = dedup_lines(docs)
    return cleaned.where("lines_removed = 0 or trim(row.text) != ''").select("row.*")
