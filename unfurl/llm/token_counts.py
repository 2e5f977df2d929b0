"""Token counts of whole texts without making token ids.

A text's tokens are those of its pre-tokens, and a corpus repeats its pre-tokens. So every different
pre-token is measured once, and a document's count is the sum over its pre-token frequencies. The
frequent pre-tokens go to every task within a fixed size; rare ones are joined by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.frequent import frequent
from unfurl.llm.pretokens import ByteLevel, read_file, shared
from unfurl.llm.tables import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
KNOWN_BYTES = 24 << 20  # of pre-tokens that every task holds
ENTRY_BYTES = 60  # of a pre-token besides its letters
PENDING = 400_000  # different pre-tokens a task gathers before it hands them on

_FREQUENCY = pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())]))


def pretoken_sizes(docs: DataFrame, definition: bytes) -> DataFrame:
    """Every different pre-token of the texts: how often it occurs and its number of tokens."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, found = shared(ByteLevel, definition), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["piece", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update(tokenizer.split(text.as_py()))
                if len(found) > PENDING:
                    yield rows()
                    found.clear()
        yield rows()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared(ByteLevel, definition)
        for batch in batches:
            sizes = [len(tokenizer.encode_piece(x)) for x in batch.column("piece").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["piece", "n", "tokens"])

    pieces = docs.select("text").where("text is not null").mapInArrow(gather, "piece string, n long")
    return pieces.groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(measure, "piece string, n long, tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokenizer_dir: str | None = None,
                 known_bytes: int = KNOWN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no tokens. Rows
    are counted one by one, so repeated ids give repeated rows. Strings of special tokens inside a text count as
    one token. The tokenizer has to be a byte-level one with the usual split of words, numbers and signs.
    """
    definition = read_file(tokenizer_file, tokenizer_dir)
    sizes = stored(pretoken_sizes(docs, definition), "pretokens")
    common = frequent(sizes, "n", F.octet_length("piece") + ENTRY_BYTES, known_bytes)
    columns = sizes.where(common).select("piece", "tokens").toArrow().to_pydict()
    known = dict(zip(columns["piece"], columns["tokens"], strict=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared(ByteLevel, definition)
        for batch in batches:
            lengths, totals, others = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                total, rare = 0, []
                for piece, n in Counter(tokenizer.split(text)).items():
                    tokens = known.get(piece)
                    if tokens is None:
                        rare.append({"piece": piece, "n": n})
                    else:
                        total += n * tokens
                lengths.append(len(text.encode()))
                totals.append(total)
                others.append(rare)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(others, _FREQUENCY)], ["row", "doc_id", "n_bytes", "tokens", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = stored(rows.mapInArrow(add_up, "row long, doc_id long, n_bytes long, tokens long, "
                                           "rare array<struct<piece: string, n: long>>"), "token-counts")
    rare = (found.select("row", F.explode("rare").alias("x")).select("row", "x.piece", "x.n")
            .join(sizes.where(~common).select("piece", F.col("tokens").alias("each")), "piece")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("each")).alias("more")))
    return found.join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every text in ``documents``, and whether it has more than ``LIMIT`` tokens."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet")).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
