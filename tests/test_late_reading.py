"""Bodies are read late: no shuffle carries them, whatever their size. All rows are made up for the tests."""

import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from unfurl.functions.envelope import is_json
from unfurl.operators import late
from unfurl.plans import entities, responses

JOBS = [responses.unwrap_landed_records, responses.answers, responses.answer_records, responses.envelope_census,
        responses.land_response_outcomes, responses.bad_responses, responses.entity_volume_by_run,
        responses.snapshot_records_latest, responses.windowed_records_skip_failed, responses.resolve_dedup_keys,
        responses.first_record_per_key, responses.distinct_keyless_records, responses.record_field_census,
        entities.customer_receivables, entities.legal_person_history]


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_no_body_is_shuffled(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = re.findall(r"\n\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffles or "Exchange" not in plan.replace("BroadcastExchange", "")
    assert not any(re.search(r"\bbody#", x) for x in shuffles), shuffles


@pytest.mark.parametrize("room", [1, 10, late.BROADCAST_ROWS])
def test_chosen_rows_and_copies(spark, scratch, monkeypatch, room):
    monkeypatch.setattr(late, "BROADCAST_ROWS", room)
    rows = [(i // 2 if i < 40 else i, f"b{i // 2 if i < 40 else i}") for i in range(100)]
    spark.createDataFrame(rows, "id long, body string").repartition(5).write.parquet(f"{scratch}/t")
    table = late.addressed(spark.read.parquet(f"{scratch}/t"))
    got = late.without_copies(table, "id").collect()
    assert sorted(map(tuple, got)) == sorted(set(rows))
    chosen = table.where("id % 7 = 3").select(*late.ADDRESS, (F.col("id") * 2).alias("twice"))
    got = late.read_chosen(table, chosen).collect()
    assert sorted(map(tuple, got)) == sorted((i, b, 2 * i) for i, b in rows if i % 7 == 3)


def test_json_documents(spark):
    bodies = {'{"a":1}]': False, '{"a":1}] junk': False, '{"a":1,"a":2}': True, '{"a":1},{"b":2}': False, "[1,2]": True,
              "": False, " ": False, "{'a':1}": False, '{"a":NaN}': False, '"x"': True, '{"a":1},': False, "null": True, "[1": False}
    df = spark.createDataFrame([(x,) for x in bodies], "body string").select("body", is_json("body"))
    assert {x[0]: x[1] for x in df.collect()} == bodies


LARGE_BODY = """
from pyspark.sql import functions as F
from unfurl.operators.answers import pick_answers
from unfurl.operators.envelope import unwrap_records
from unfurl.session import build_session

spark = build_session("local[1]", extra={"spark.driver.memory": "6g"})
record = '{"id":1,"note":"' + "x" * 980 + '"}'
body = F.concat(F.lit('{"data":['), F.repeat(F.lit(record + ","), 140_999), F.lit(record + "]}"))
row = spark.range(1).select(F.lit("cashin").alias("entity"), F.lit(200).alias("http_status"), body.alias("body"),
                            *[F.lit(1).alias(c) for c in ("filial_id", "run_date", "window_no", "requested_at", "response_id")])
row.write.parquet(PATH)
print("records:", unwrap_records(pick_answers(spark.read.parquet(PATH))).where("record_kind = 'object'").count())
"""


def test_a_body_of_141_megabytes_gives_all_its_records(scratch):
    # A session of its own, as the body needs more memory than the other tests.
    run = subprocess.run([sys.executable, "-c", f"PATH = {scratch + '/large'!r}\n{LARGE_BODY}"], capture_output=True, text=True)
    assert "records: 141000" in run.stdout, run.stderr[-2000:]
