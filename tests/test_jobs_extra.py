"""Approximate jobs within their stated error, and the entity syncs' row counts."""

import pytest

from tests import model
from unfurl.plans import orders


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(root):
    return model.load(root, "order_docs")


def test_line_amount_quantiles_within_two_percent(spark, root, docs):
    groups = {}
    for d, x in model.current_active_lines(docs):
        if x["amount"] is not None:
            groups.setdefault(d["currency_code"], []).append(x["amount"])
    got = {(r.currency_code, r.q): (r.amount, r.n_lines) for r in orders.approx_line_amount_quantiles(spark, root).collect()}
    assert {k[0] for k in got} == set(groups)
    for cur, vals in groups.items():
        for q in (0.5, 0.9, 0.99):
            exact = model.nearest_rank(vals, q)
            amount, n = got[(cur, q)]
            assert n == len(vals)
            assert abs(amount - exact) <= 0.02 * abs(exact)


def test_top_products_within_error(spark, root, docs):
    counts = {}
    for _, x in model.current_active_lines(docs):
        if x["product_id"] is not None:
            counts[x["product_id"]] = counts.get(x["product_id"], 0) + 1
    got = {r.product_id: r.approx_lines for r in orders.approx_top_products(spark, root).collect()}
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for p, c in counts.items():
        if c > twentieth * 1.02:
            assert p in got
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.02 * counts[p]


def test_distinct_customers_within_five_percent(spark, root, docs):
    months = {}
    for d in model.current_orders(docs):
        ts = model.parse_date(d["deal_date"])
        key = ts.date().replace(day=1) if ts else None
        months.setdefault(key, set())
        if d["person_id"] is not None:
            months[key].add(d["person_id"])
    got = {r.month: r.approx_customers for r in orders.approx_distinct_customers_by_month(spark, root).collect()}
    assert set(got) == set(months)
    for m, people in months.items():
        assert abs(got[m] - len(people)) <= 0.05 * len(people)
