"""Stored tables that are replaced atomically.

A stored table is a folder of versions. Writing puts a complete Parquet version in a new
sub-folder and then swaps a one-line ``_CURRENT`` pointer with a file-system rename, so a reader
sees either the old or the new version, never a half-written one, and a job stopped mid-write
leaves the previous version in place. The folder can live on any Hadoop file system (a shared
cluster path); paths are handled through the JVM's file-system API.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line.strip() if line else None
    finally:
        stream.close()


def _write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    fs, target = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # A rename that overwrites is one step, so there is a pointer at any time, the old one or the new.
    files = spark._jvm.org.apache.hadoop.fs
    rename = getattr(files, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    files.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(tmp), fs.makeQualified(target), overwrite)


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the table's current version, or None when the table was never written."""
    name = _read_text(spark, f"{table_path.rstrip('/')}/{POINTER}")
    return f"{table_path.rstrip('/')}/{name}" if name else None


def table_exists(spark: SparkSession, table_path: str) -> bool:
    return current_version(spark, table_path) is not None


def write_version(df: DataFrame, table_path: str, version: str) -> str:
    """Write ``df`` as version folder ``version`` of the table without publishing it.

    Rewrites the folder from scratch, so a version left half-written by a stopped job is
    simply redone.
    """
    folder = f"{table_path.rstrip('/')}/{version}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def staged_complete(spark: SparkSession, table_path: str, version: str) -> bool:
    """Whether version folder ``version`` was completely written (its job committed)."""
    fs, hpath = _fs(spark, f"{table_path.rstrip('/')}/{version}/_SUCCESS")
    return bool(fs.exists(hpath))


def delete_version(spark: SparkSession, table_path: str, version: str) -> None:
    """Remove an unpublished version folder written by ``write_version``."""
    fs, hpath = _fs(spark, f"{table_path.rstrip('/')}/{version}")
    if fs.exists(hpath):
        fs.delete(hpath, True)


def publish_version(spark: SparkSession, table_path: str, version: str) -> None:
    """Make ``version`` the table's current version with one atomic pointer swap."""
    if not staged_complete(spark, table_path, version):
        raise FileNotFoundError(f"version {version} of {table_path} is not complete")
    _write_text_atomic(spark, f"{table_path.rstrip('/')}/{POINTER}", version)


def retire_table(spark: SparkSession, table_path: str) -> None:
    """Leave the table without a current version, in one step; its files stay."""
    if table_exists(spark, table_path):
        _write_text_atomic(spark, f"{table_path.rstrip('/')}/{POINTER}", "")


def replace_table(df: DataFrame, table_path: str, version: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``table_path``; returns its folder."""
    name = version or f"v-{uuid.uuid4().hex}"
    folder = write_version(df, table_path, name)
    publish_version(df.sparkSession, table_path, name)
    return folder


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a stored table."""
    folder = current_version(spark, table_path)
    if folder is None:
        raise FileNotFoundError(f"no stored table at {table_path}")
    return spark.read.parquet(folder)


def drop_old_versions(spark: SparkSession, table_path: str) -> int:
    """Delete version folders other than the current one (all written by this module)."""
    fs, root = _fs(spark, table_path)
    current = _read_text(spark, f"{table_path.rstrip('/')}/{POINTER}")
    removed = 0
    if not fs.exists(root):
        return 0
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and name != current:
            fs.delete(status.getPath(), True)
            removed += 1
    return removed


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batchsize: int = 1000) -> int:
    """Replace a JDBC table with ``df`` (inserts in batches of ``batchsize``, one connection per
    partition); returns the rows written. Databases without transactional DDL cannot make this
    atomic, so compute the whole frame (or a checkpoint of it) before calling."""
    props = dict(properties or {})
    df.write.mode("overwrite").option("batchsize", batchsize).jdbc(url, table, properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=props).count()
