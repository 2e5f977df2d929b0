"""Held-out checks of the cancellation model and the order forecast."""

import datetime as dt

from tests import model
from unfurl.plans import models
from unfurl.sinks.tables import read_current


def test_scores_rank_unseen_orders(spark, sf001, scratch):
    got = {x.deal_id: (x.cancelled, x.p_cancel) for x in models.cancel_risk_check(spark, sf001, scratch).collect()}
    states = {x["deal_id"]: (x["state"] or "").upper() for x in model.current_orders(model.load(sf001, "order_docs"))}
    assert {k: v[0] for k, v in got.items()} == {k: s == "C" for k, s in states.items() if s in ("A", "C")}
    assert all(0 <= p <= 1 for _, p in got.values())
    good, other = ([p for c, p in got.values() if c is kind] for kind in (True, False))
    measure = sum((a > b) + (a == b) / 2 for a in good for b in other) / len(good) / len(other)
    stored = read_current(spark, f"{scratch}/measure").first()
    assert measure > 0.6 and abs(stored.ranked_rightly - measure) < 1e-6 and stored.orders == len(got)


def test_forecast_beats_the_mean(spark, sf001):
    docs = model.load(sf001, "order_docs")
    last = max(x["run_date"] for x in docs)
    days = {}
    for x in model.current_orders(docs):
        day = model.parse_date(x["deal_date"])
        if day:
            counts = days.setdefault(x["filial_id"], {})
            counts[day.date()] = counts.get(day.date(), 0) + 1
    wanted = {}
    for branch, counts in days.items():
        begin, first = last - dt.timedelta(6), min(counts)
        before = [first + dt.timedelta(i) for i in range((begin - first).days)]
        for day in (begin + dt.timedelta(i) for i in range(7)) if before else ():
            same = [counts.get(x, 0) for x in before if x.weekday() == day.weekday()]
            mean = sum(counts.get(x, 0) for x in before) / len(before)
            wanted[branch, day] = counts.get(day, 0), mean, sum(same) / len(same) if same else mean
    got = {(x.filial_id, x.order_day): tuple(x)[2:] for x in models.forecast_check(spark, sf001).collect()}
    assert got.keys() == wanted.keys()
    assert all(abs(a - b) < 1e-9 for k in got for a, b in zip(got[k], wanted[k], strict=True))
    assert sum(abs(x[2] - x[0]) for x in got.values()) <= sum(abs(x[1] - x[0]) for x in got.values())
