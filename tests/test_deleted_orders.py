import datetime as dt

import pytest

from tests import model
from unfurl.plans import orders


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_deleted_orders_match_the_model(spark, data_root, name):
    docs = model.load(f"{data_root}/{name}", "order_docs")
    latest, answered = {}, set()
    for x in docs:
        latest[x["filial_id"]] = max(latest.get(x["filial_id"], x["run_date"]), x["run_date"])
        answered.add((x["filial_id"], x["run_date"], x["window_no"]))

    def status(x):
        run, day = latest[x["filial_id"]], model.parse_date(x["deal_date"])
        if x["run_date"] == run:
            return "returned"
        window = None if day is None else 2 if day.date() == run else 1 if dt.timedelta(0) < run - day.date() <= dt.timedelta(30) else None
        if window is None:
            return "not_asked"
        return "deleted" if (x["filial_id"], run, window) in answered else "unanswered"

    got = {tuple(x) for x in orders.detect_deleted_orders(spark, f"{data_root}/{name}").collect()}
    assert got == {(x["deal_id"], x["filial_id"], x["run_date"], status(x)) for x in model.current_orders(docs)}
