from pyspark.sql import functions as F

from unfurl.plans import common, responses
from unfurl.streaming import jobs


def _split_landing(spark, src, dst, table, n):
    """Copy a landing table into ``n`` files, as if it had landed in ``n`` deliveries."""
    spark.read.parquet(f"{src}/{table}.parquet").repartition(n, "run_date").write.parquet(f"{dst}/{table}.parquet")


def test_stream_unwrap_restarts_without_loss_or_repeats(spark, sf001, scratch):
    land = f"{scratch}/landing"
    _split_landing(spark, sf001, land, "api_responses", 4)
    out = f"{scratch}/out"
    stream = jobs.unwrap_stream(jobs.landing.stream_table(spark, land, "api_responses", max_files_per_trigger=1))
    q = (stream.writeStream.format("parquet").option("path", f"{out}/records")
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    got = jobs.stream_unwrap_responses(spark, land, out)
    expected = responses.unwrap_landed_records(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_stream_latest_state_matches_batch(spark, sf001, scratch):
    got = jobs.stream_order_latest_state(spark, sf001, f"{scratch}/s")
    cur = common.current_orders(spark, sf001)
    assert got.count() == cur.count()
    joined = got.join(cur.select("deal_id", F.col("run_date").alias("r"), F.col("state").alias("s")), "deal_id")
    assert joined.filter(~F.col("run_date").eqNullSafe(F.col("r")) | ~F.col("state").eqNullSafe(F.col("s"))).count() == 0


def test_stream_first_seen_equals_first_landing(spark, sf001, scratch):
    from unfurl.plans import orders
    got = jobs.stream_first_seen_orders(spark, sf001, f"{scratch}/f")
    expected = orders.first_landing_per_order(spark, sf001).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_stream_hourly_failures_match_batch(spark, sf001, scratch):
    from tests import model
    rows = model.distinct_responses(model.load(sf001, "api_responses"))
    expected = {}
    for r in rows:
        k = (r["entity"], r["requested_at"].replace(minute=0, second=0, microsecond=0))
        n, f = expected.get(k, (0, 0))
        expected[k] = (n + 1, f + (model.failure(r) is not None))
    got = {(r.entity, r.hour_start): (r.n_requests, r.n_failed)
           for r in jobs.stream_failed_requests_hourly(spark, sf001, f"{scratch}/h").collect()}
    assert got == expected
