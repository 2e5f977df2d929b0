"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and is written to the session's shared scratch
folder before the next one starts, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unfurl.llm.line_dedup import remove_repeated_lines
from unfurl.llm.mixing import sample_mix
from unfurl.llm.near_duplicates import drop_near_duplicates
from unfurl.llm.packing import pack_for_training
from unfurl.llm.quality import drop_low_quality
from unfurl.llm.tables import stored

STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", sample_mix),
    ("pack", pack_for_training),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; returns where every piece of the kept texts is packed."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
