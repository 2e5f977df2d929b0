"""Stored tables as inputs: catalog tables, Parquet folders and JDBC tables read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Every row and column of a JDBC table. With ``partition_column`` (numeric or date) the read
    is split into ``num_partitions`` range queries, bounds taken from one ``min``/``max`` query
    that the database answers."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
              .load().first())
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1], numPartitions=num_partitions, properties=props)


def read_stored_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet folder by path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
