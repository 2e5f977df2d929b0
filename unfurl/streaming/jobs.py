"""Streaming jobs over the landing tables, read as streams of newly landed files.

Every job keeps its progress in a checkpoint folder, so a stop and restart resumes where it left
off. Sinks are exactly-once: the file sink's commit log for appends, and for upserts a
``foreachBatch`` merge whose applied batch ids are logged inside the stored table's version, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators import answers as ans
from unfurl.operators.envelope import unwrap_records
from unfurl.session import scratch_dir
from unfurl.sinks.merge import merge_upsert, read_merged
from unfurl.sources import landing

RECORD_COLS = ["response_id", "entity", "filial_id", "run_date", "window_no", "pos", "record"]


def _run(writer, checkpoint: str, runs: int = 2) -> None:
    """Run a query until the available input is processed, then again from the same checkpoint
    (a restart that must add nothing)."""
    for _ in range(runs):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()


def unwrap_stream(responses: DataFrame) -> DataFrame:
    """Streaming unwrap: good responses, each response_id once, one row per record."""
    good = ans.with_outcome(responses).filter(F.col("good"))
    return unwrap_records(good.dropDuplicates(["response_id"])).select(*RECORD_COLS)


def stream_unwrap_responses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Unwrap responses as they land into an append-only records table, exactly once."""
    base = out_dir or scratch_dir(spark, "stream_records")
    stream = unwrap_stream(landing.stream_table(spark, root, "api_responses"))
    _run(stream.writeStream.format("parquet").option("path", f"{base}/records"), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/records")


ORDER_SLOT = list(landing.ORDER_DOC_SLOT)
LATEST_PAYLOAD = ["filial_id", "state", "person_id", "total_amount"]
FIRST_PAYLOAD = ["filial_id", "window_no", "pos", "deal_date", "state"]


def _upsert_stream(spark: SparkSession, root: str, base: str, payload: list[str], newest: bool) -> None:
    docs = landing.stream_table(spark, root, "order_docs")
    distinct = docs.dropDuplicates(ORDER_SLOT)
    table = f"{base}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_upsert(batch.sparkSession, table, batch, "deal_id", payload,
                     newest=newest, slot=ORDER_SLOT, tag=f"batch:{batch_id}")

    _run(distinct.writeStream.foreachBatch(apply), f"{base}/_checkpoint")


def stream_order_latest_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current-orders table upserted by ``deal_id`` as order rows stream in; an older row
    arriving late never replaces a newer one, and landed copies count once."""
    base = out_dir or scratch_dir(spark, "stream_latest")
    _upsert_stream(spark, root, base, LATEST_PAYLOAD, newest=True)
    merged = read_merged(spark, f"{base}/table", "deal_id", LATEST_PAYLOAD)
    return merged.select("deal_id", "filial_id", F.col("last_run_date").alias("run_date"), "state",
                         "person_id", "total_amount", "n_landings")


def stream_first_seen_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each order once, from its first landed row, kept by a streaming upsert of the oldest
    version (so rows arriving out of order still settle on the first landing)."""
    base = out_dir or scratch_dir(spark, "stream_first")
    _upsert_stream(spark, root, base, FIRST_PAYLOAD, newest=False)
    merged = read_merged(spark, f"{base}/table", "deal_id", FIRST_PAYLOAD)
    return merged.select("deal_id", "filial_id", F.col("last_run_date").alias("run_date"), "window_no", "pos",
                         "deal_date", "state")


def stream_failed_requests_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Requests and failures per entity and hour of ``requested_at``, each response once and no
    row dropped as late (complete-mode aggregate; its state is one row per entity and hour)."""
    base = out_dir or scratch_dir(spark, "stream_failures")
    resp = ans.with_outcome(landing.stream_table(spark, root, "api_responses"))
    counts = (resp.dropDuplicates(["response_id"])
              .groupBy("entity", F.date_trunc("hour", "requested_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("good")).alias("n_failed")))
    table = f"{base}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        from unfurl.sinks.tables import replace_table
        replace_table(batch, table, version=f"v-{batch_id:09d}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/_checkpoint")
    from unfurl.sinks.tables import read_current
    return read_current(spark, table).select("entity", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
                                             "n_requests", "n_failed")
