"""Versions of an order are compared and ranked without moving whole documents."""

import pytest

from unfurl.plans import common, entities, models, orders

JOBS = [orders.run_to_run_order_diff, orders.window_boundary_duplicates, orders.null_profile_orders, orders.order_version_changes,
        orders.order_value_by_month, orders.manager_performance, orders.order_total_mismatch, orders.top_customers_by_amount,
        entities.customer_receivables, models.cancel_features]


def _exchanges(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield node.schema().catalogString()
    for i in range(node.children().size()):
        yield from _exchanges(node.children().apply(i))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_order_lines_are_not_shuffled(spark, sf001, job):
    moved = list(_exchanges(job(spark, sf001)._jdf.queryExecution().executedPlan()))
    assert moved and not [x for x in moved if "array<struct" in x]


def test_digest_is_equal_where_content_is(spark):
    rows = [(0.0, ("a", None), [None, "x"]), (-0.0, ("a", None), [None, "x"]), (0.0, (None, "a"), [None, "x"]),
            (0.0, ("a", None), ["x"]), (0.0, None, [None, "x"]), (0.0, (None, None), [None, "x"]), (None, ("a", None), [None, "x"]),
            (0.0, ("a", None), None), (0.0, ("a", None), [])]
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "pos int, n double, s struct<a string, b string>, t array<string>")
    found = [bytes(x.d) for x in df.select("pos", common.content_digest(df).alias("d")).orderBy("pos").collect()]
    assert found[0] == found[1] and len(set(found)) == len(rows) - 1
