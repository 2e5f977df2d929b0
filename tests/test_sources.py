import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import model
from unfurl.operators.dedup import union_batches
from unfurl.operators.envelope import unwrap_records
from unfurl.plans.responses import request_plan
from unfurl.sinks.tables import write_jdbc_table
from unfurl.sources.export_api import fetch_responses
from unfurl.sources.tables import read_jdbc_table


def _save_bodies(root, folder):
    """Saved responses of the latest run: the good bodies of its answers, one file per request."""
    rows = pq.read_table(f"{root}/api_responses.parquet").to_pylist()
    run = max(r["run_date"] for r in rows)
    best = {}
    for r in rows:
        if r["run_date"] != run or r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            json.loads(r["body"])
        except ValueError:
            continue
        k = (r["entity"], r["window_no"])
        if k not in best or (r["requested_at"], r["response_id"]) > (best[k]["requested_at"], best[k]["response_id"]):
            best[k] = r
    for (entity, window), r in best.items():
        os.makedirs(os.path.join(folder, entity), exist_ok=True)
        name = "snapshot" if window is None else str(window)
        with open(os.path.join(folder, entity, f"{name}.json"), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    return best


def test_export_source_replays_saved_responses(spark, sf001, scratch):
    saved = _save_bodies(sf001, f"{scratch}/saved")
    plan = request_plan(spark, sf001, start="2026-05-02", end="2026-06-01", days=30)
    got = fetch_responses(spark, plan, max_concurrent=3, transport="folder", folder=f"{scratch}/saved").cache()
    assert got.count() == plan.count()
    answered = got.filter(F.col("http_status") == 200)
    assert answered.count() == len([k for k in saved if k[1] is None or k[1] <= 2])
    missing = got.filter(F.col("http_status") != 200)
    assert missing.filter(F.col("error").isNull()).count() == 0
    expected = sum(len(model.envelope(json.loads(r["body"]), e)[1] or [])
                   for (e, w), r in saved.items() if w is None or w <= 2)
    assert unwrap_records(answered).count() == expected


def test_jdbc_round_trip_in_process(spark, sf001):
    # In-memory embedded Derby lives inside this JVM; no server or port is involved.
    url = "jdbc:derby:memory:unfurl_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = spark.read.parquet(f"{sf001}/endpoints.parquet").select("entity", "url", F.col("need_date").cast("int").alias("need_date"))
    src = src.withColumn("id", F.monotonically_increasing_id())
    assert write_jdbc_table(src, url, "ENDPOINTS", props) == src.count()
    back = read_jdbc_table(spark, url, "ENDPOINTS", partition_column="id", num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert back.select("ENTITY").exceptAll(src.select("entity")).count() == 0


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 5)], "id int, b int")
    got = sorted((r.batch_no, r.id, r.a, r.b) for r in union_batches([a, b]).collect())
    assert got == [(1, 1, "x", None), (2, 2, None, 5)]
