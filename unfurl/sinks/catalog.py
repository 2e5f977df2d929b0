"""Catalog walk: register tables or find the stored ones, and list them with their row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows one spreadsheet holds, header included.
SPREADSHEET_ROWS = 1_048_576
# Description of the tables registered here, by which they are known again.
REGISTERED = "landing table registered by unfurl"


def register_parquet_tables(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Register Parquet folders as external tables of ``database``.

    Entries made here before are replaced; the files themselves are never touched. A table of the
    same name that someone else made stays as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in tables.items():
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            if spark.catalog.getTable(f"`{database}`.`{name}`").description != REGISTERED:
                continue
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", description=REGISTERED)


def catalog_row_counts(spark: SparkSession, database: str, cap: int = SPREADSHEET_ROWS,
                       names: Sequence[str] | None = None) -> DataFrame:
    """Every base table of ``database`` (views excluded) with its row count and whether it
    exceeds ``cap``; the counts run as one job of per-table aggregates."""
    tables = [t.name for t in spark.catalog.listTables(database)
              if (t.tableType or "").upper() != "VIEW" and not t.isTemporary]
    if names is not None:
        tables = [t for t in tables if t in set(names)]
    parts = [spark.table(f"`{database}`.`{t}`").select(F.lit(t).alias("table_name"),
                                                       F.count(F.lit(1)).alias("row_count"))
             for t in sorted(tables)]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, over_cap boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("over_cap", F.col("row_count") > F.lit(cap))


def stored_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Names of the stored tables in a folder: those whose pointer names a current version. Nothing else is opened, so a
    damaged table is listed too."""
    from unfurl.sinks.tables import _fs, table_exists
    fs, root = _fs(spark, warehouse)
    folders = sorted(x.getPath().getName() for x in fs.listStatus(root) if x.isDirectory()) if fs.exists(root) else []
    return [x for x in folders if not x.startswith("_") and table_exists(spark, f"{warehouse.rstrip('/')}/{x}")]
