"""Unwrap response bodies into one row per record, keeping each record's position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.functions.envelope import element_texts, record_array, split_array


def with_envelope(df: DataFrame, body: str = "body", entity: str = "entity") -> DataFrame:
    """Add ``envelope`` (the chosen key, ``array`` or null) and ``n_records`` (its length)."""
    out = df.withColumn("_found", record_array(body, entity))
    return out.withColumns({"envelope": F.col("_found.key"), "n_records": F.json_array_length("_found.text")}).drop("_found")


def unwrap_records(df: DataFrame, body: str = "body", entity: str = "entity",
                   keep_body: bool = False, rebalance: bool = False) -> DataFrame:
    """One row per element of each body's record array, with ``pos`` (0-based) and ``record``.

    ``record`` is compact JSON text in the document's field order; ``record_kind`` is the element's
    JSON type. Bodies without records give no rows. The explode is a narrow ``Generate``; a single huge body is
    still one task, so ``rebalance`` spreads the records over more partitions for the steps that follow.
    """
    split = df.withColumn("_array", record_array(body, entity)["text"]).withColumn("_raw", split_array("_array"))
    out = split.select(*[c for c in df.columns if keep_body or c != body],
                       F.posexplode(element_texts("_array", "_raw")).alias("pos", "record"))
    first = F.substring("record", 1, 1)
    kind = (F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string")).when(F.col("record") == "null", F.lit("null"))
            .when(first.isin("t", "f"), F.lit("boolean")).otherwise(F.lit("number")))
    out = out.withColumn("record_kind", kind)
    return out.hint("rebalance") if rebalance else out
