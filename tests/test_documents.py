"""Merging runs into current documents, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from tests import model
from unfurl.plans import orders
from unfurl.sources import landing

DATES = "first_run_date", "last_run_date", "n_runs"


def text(value):
    return value if value is None or isinstance(value, str) else model.jtext(value)


def current_documents(root):
    dated = {x["entity"] for x in model.load(root, "endpoints") if x["need_date"]}
    rows = [x for x in model.records(model.answers(model.load(root, "api_responses"))) if x["entity"] in dated]
    rows.sort(key=lambda x: (x["run_date"], x["window_no"] or 0, x["pos"]))
    fields, found = {}, {}
    for x in rows:
        scope = x["filial_id"], x["entity"]
        names = f"{x['entity']}_id", "order_id", "deal_id", "id", "code"
        field = fields.setdefault(scope, next((name for name in names if name in x["rec"]), None))
        if field and x["rec"].get(field) is not None:
            runs = found.get((*scope, text(x["rec"][field])), (None, set()))[1] | {x["run_date"]}
            found[*scope, text(x["rec"][field])] = x["rec"].get("state"), runs
    return {k: (text(state), min(runs), max(runs), len(runs)) for k, (state, runs) in found.items()}


def test_late_rows_and_repeated_runs(spark, sf001, scratch):
    docs = landing.order_docs(spark, sf001, distinct=False)
    runs = sorted(x[0] for x in docs.select("run_date").distinct().collect())[:3]
    docs = docs.where(F.col("run_date").isin(runs))
    late = (F.col("run_date") == runs[1]) & (F.col("pos") % 3 == 0)
    assert orders.merge_order_runs(spark, f"{scratch}/late", docs.where(~late))
    assert orders.merge_order_runs(spark, f"{scratch}/late", docs.where(late))
    assert not orders.merge_order_runs(spark, f"{scratch}/late", docs.where(F.col("run_date") == runs[1]))
    assert orders.merge_order_runs(spark, f"{scratch}/whole", docs)
    a, b = (orders.read_order_history(spark, f"{scratch}/{x}") for x in ("late", "whole"))
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
