"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased; their runs of one to three characters are hashed into a table of fixed size.
Training adds up one such table per language over all labelled texts. The log-probability matrix goes
to the tasks, which sum the rows that a text's n-grams name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.counts import SCHEMA, add_up, as_rows

CELLS = 1 << 16
PIECE = 1 << 18  # characters handled at a time
SMOOTHING = 0.5
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def character_cells(text: str) -> Iterator[np.ndarray]:
    """The table cells of a text's n-grams, for long texts in several pieces."""
    text = text.lower()
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - 2):start + PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
        new = min(start, 2)
        grams, found = np.zeros(len(codes), np.uint32), []
        for n in range(3):
            if n < len(codes):
                grams = grams[:len(codes) - n] * _FACTORS[1] + codes[n:] * _FACTORS[0]
                grams ^= grams >> np.uint32(15)
                found.append((grams[max(0, new - n):] * _FACTORS[2]) >> np.uint32(16))
        yield np.concatenate(found)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probability matrix (cells x languages), last row the log-priors.

    ``labelled`` has ``text`` and ``lang``; rows where either is null teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                array = counts.setdefault(lang, np.zeros(CELLS + 1))
                array[CELLS] += 1
                for cells in character_cells(text.as_py()):
                    array[:CELLS] += np.bincount(cells, minlength=CELLS)
        yield as_rows(counts)

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = add_up(known.mapInArrow(count, SCHEMA), CELLS + 1)
    languages = sorted(counts)
    matrix = np.stack([counts[x] for x in languages], axis=1) if languages else np.zeros((CELLS + 1, 0))
    grams = matrix[:CELLS] + SMOOTHING
    return languages, np.log(np.concatenate([grams / grams.sum(axis=0), matrix[CELLS:] / matrix[CELLS:].sum()])
                             ).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """Per document the most probable language and its posterior probability.

    Texts that are null or hold no letter get ``und`` and the score 0, and so do all when no language
    was learned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if not languages or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = matrix[CELLS].astype(np.float64)
                for cells in character_cells(text):
                    total += matrix.take(cells, axis=0).sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                names.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by a checksum of their id, that the model never learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text in ``documents``, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, *train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
