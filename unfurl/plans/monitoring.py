"""Monitoring of the landing zone: how fresh each entity is and how many rows landed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.plans.responses import SLOT, slot_requests
from unfurl.sources import landing


def entity_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and entity: the latest run, the latest run whose every request was answered,
    how many runs were incomplete and how many days the complete data lags behind.

    A run is complete for an entity when each of its slots (one per window, or the snapshot) has a
    good response. Built from the per-slot request statistics, so only small columns shuffle.
    """
    per_slot = slot_requests(spark, root).groupBy(*SLOT).agg(F.max("good").alias("answered"))
    per_run = per_slot.groupBy("filial_id", "entity", "run_date").agg(F.min("answered").alias("complete"))
    out = per_run.groupBy("filial_id", "entity").agg(
        F.max("run_date").alias("last_run_date"),
        F.max(F.when(F.col("complete"), F.col("run_date"))).alias("last_complete_run"),
        F.count_if(~F.col("complete")).alias("incomplete_runs"))
    return out.withColumn("days_behind", F.datediff("last_run_date", "last_complete_run"))


def landing_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per landing table and run: rows landed, distinct rows and rows landed more than once
    (copies share ``response_id`` in ``api_responses`` and the slot in ``order_docs``)."""
    parts = []
    for table, key in (("api_responses", list(landing.RESPONSE_KEY)), ("order_docs", list(landing.ORDER_DOC_SLOT))):
        df = landing.read_table(spark, root, table)
        parts.append(df.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*key)).alias("n_distinct"))
            .select(F.lit(table).alias("table_name"), "run_date", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_copies")))
    return parts[0].unionByName(parts[1])
