"""The landing zone of the daily sync, as Parquet tables in one folder.

``order_docs`` holds order records already unwrapped, one per row; ``api_responses`` holds the raw
responses of every other entity; ``endpoints`` lists the entities. Rows landed twice are exact
copies: in ``order_docs`` they share ``(filial_id, run_date, window_no, pos)``, in
``api_responses`` they share ``response_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_DOC_SLOT = ("filial_id", "run_date", "window_no", "pos")
RESPONSE_KEY = ("response_id",)
ORDER_VERSION = ("run_date", "window_no", "pos")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """A short text that changes whenever files of a landing table are added, replaced or removed."""
    files = read_table(spark, root, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.lower(F.hex(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))))).first()[0]


def order_docs(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Order records; with ``distinct`` exact landed copies count once."""
    df = read_table(spark, root, "order_docs")
    return df.dropDuplicates(list(ORDER_DOC_SLOT)) if distinct else df


def api_responses(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Raw responses; with ``distinct`` each ``response_id`` counts once."""
    df = read_table(spark, root, "api_responses")
    return df.dropDuplicates(list(RESPONSE_KEY)) if distinct else df


def endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The entity registry: ``entity``, ``url``, ``need_date``."""
    return read_table(spark, root, "endpoints")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a stream of newly landed files.

    Works whether the table is one Parquet file or a folder of them: the folder holding it is
    streamed with a file-name filter. The schema comes from the table itself.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
