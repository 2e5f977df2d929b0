import math
import os

import pytest
from pyspark.sql import functions as F

from unfurl.plans import orders
from unfurl.sinks.tables import current_version, read_current, replace_table, write_version
from unfurl.sources import landing


def test_replace_table_keeps_old_version_until_published(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(3), path)
    first = current_version(spark, path)
    write_version(spark.range(10), path, "v-staged")
    assert current_version(spark, path) == first
    assert read_current(spark, path).count() == 3


def test_merge_one_run_at_a_time_equals_all_at_once(spark, sf001, scratch):
    docs = landing.order_docs(spark, sf001, distinct=False)
    runs = sorted(r.run_date for r in docs.select("run_date").distinct().collect())[:4]
    docs = docs.filter(F.col("run_date").isin(runs))
    orders.merge_order_runs(spark, f"{scratch}/all", docs)
    for run in runs:
        orders.merge_order_runs(spark, f"{scratch}/each", docs.filter(F.col("run_date") == run))
    assert not orders.merge_order_runs(spark, f"{scratch}/each", docs.filter(F.col("run_date") == runs[0]))
    assert not orders.merge_order_runs(spark, f"{scratch}/all", docs)
    a, b = (orders.read_order_history(spark, f"{scratch}/{x}") for x in ("all", "each"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_own_table_of_the_same_name_stays(spark, scratch):
    from unfurl.sinks.catalog import register_parquet_tables

    spark.range(3).write.parquet(f"{scratch}/landed")
    register_parquet_tables(spark, "own_tables", {"landed": f"{scratch}/landed"})
    register_parquet_tables(spark, "own_tables", {"landed": f"{scratch}/landed"})
    spark.range(5).write.mode("overwrite").saveAsTable("own_tables.mine")
    register_parquet_tables(spark, "own_tables", {"mine": f"{scratch}/landed"})
    assert (spark.table("own_tables.mine").count(), spark.table("own_tables.landed").count()) == (5, 3)


def test_stream_reads_a_folder_named_by_uri(spark, scratch):
    from unfurl.sources.landing import stream_table

    spark.range(4).repartition(2).write.parquet(f"{scratch}/many.parquet")
    query = (stream_table(spark, f"file://{scratch}", "many").writeStream.format("memory").queryName("many_rows")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("many_rows").count() == 4
