"""Plan checks: no Python evaluation in any job, and no rows funnelled into one partition except
for partial aggregates, explicit limits and the small inputs of a dense ordinal."""

import pytest

from unfurl.plans import entities, models, monitoring, orders, responses

JOBS = [getattr(m, n) for m, names in [
    (orders, ["active_order_value_by_price_type", "active_orders_latest_run", "approx_distinct_customers_by_month",
              "approx_line_amount_quantiles", "approx_top_products", "customer_as_json", "daily_order_counts",
              "deal_no_variants", "drop_sparse_order_columns", "explode_order_products", "first_landing_per_order",
              "flatten_order_customer", "in_page_repeats", "late_order_arrivals", "manager_performance",
              "null_profile_orders", "order_total_mismatch", "order_value_by_month", "order_version_changes",
              "parse_order_dates", "run_to_run_order_diff", "sales_by_product", "shred_order_charges",
              "top_customers_by_amount", "window_boundary_duplicates"]),
    (responses, ["response_failure_rates", "retry_resolution", "envelope_census", "window_bounds_check",
                 "entity_volume_by_run", "request_plan", "unwrap_landed_records", "snapshot_records_latest",
                 "windowed_records_skip_failed", "resolve_dedup_keys", "first_record_per_key",
                 "distinct_keyless_records", "last_record_per_key_snapshot", "null_profile_entities",
                 "shape_profile_entities", "record_field_census", "date_format_census", "records_outside_window"]),
    (entities, ["cashin_by_payment_kind", "customer_receivables", "return_rate_by_product", "orphan_return_orders",
                "orphan_order_customers", "legal_person_history", "product_price_changes", "visits_per_agent_day",
                "stock_balance_latest", "stocktaking_discrepancies", "orders_of_inactive_customers"]),
    (models, ["order_volume_forecast"]),
    (monitoring, ["entity_freshness", "landing_copies"]),
] for n in names]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_jvm_side_and_parallel(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert "partial_" in child or "Limit" in child or "TakeOrdered" in child, (line, child)


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(orders.active_order_value_by_price_type(spark, sf001))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan
    assert "ReadSchema: struct<deal_id:bigint,run_date:date,window_no:int,pos:int,state:string,price_type_id" in plan
    assert "WindowGroupLimit" in plan
