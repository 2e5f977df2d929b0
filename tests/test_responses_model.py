"""Response and entity jobs against the plain-Python model, on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

import json

import pytest

from tests import model
from tests.compare import cell
from unfurl.plans import entities, responses


def _norm(v, kind):
    if kind == "json":
        return None if v is None else json.dumps(json.loads(v), sort_keys=True)
    if kind == "ordered":
        return None if v is None else repr(json.loads(v, object_pairs_hook=list))
    return cell(v)


def check(df, expected, kinds=None):
    kinds = kinds or {}
    cols = df.columns
    got = sorted((tuple(_norm(r[c], kinds.get(c)) for c in cols) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(v, kinds.get(c)) for c, v in zip(cols, row)) for row in expected), key=repr)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:3]
        extra = [r for r in got if r not in set(exp)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(exp)}; missing {missing}; extra {extra}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(root):
    return model.load(root, "api_responses")


def test_unwrap_records(spark, root, rows):
    check(responses.unwrap_landed_records(spark, root), model.unwrap_records(rows), {"record": "json"})


def test_envelope_census(spark, root, rows):
    check(responses.envelope_census(spark, root), model.envelope_census(rows))


def test_land_responses(spark, root, rows, scratch):
    check(responses.land_responses(spark, root, scratch), model.land_responses(rows))


def test_retry_resolution(spark, root, rows):
    check(responses.retry_resolution(spark, root), model.retry_resolution(rows))


def test_bad_responses(spark, root, rows):
    check(responses.bad_responses(spark, root), model.bad_responses(rows))


def test_resolve_dedup_keys(spark, root, rows):
    check(responses.resolve_dedup_keys(spark, root), model.resolve_dedup_keys(rows))


def test_first_record_per_key(spark, root, rows):
    check(responses.first_record_per_key(spark, root), model.first_record_per_key(rows),
          {"record": "json", "key_value": "json"})


def test_distinct_keyless_records(spark, root, rows):
    check(responses.distinct_keyless_records(spark, root), model.distinct_keyless_records(rows),
          {"record": "ordered"})


def test_null_profile_entities(spark, root, rows):
    check(responses.null_profile_entities(spark, root), model.null_profile_entities(rows))


def test_shape_profile_entities(spark, root, rows):
    check(responses.shape_profile_entities(spark, root), model.shape_profile_entities(rows))


def test_record_field_census(spark, root, rows):
    check(responses.record_field_census(spark, root), model.record_field_census(rows))


def test_date_format_census(spark, root, rows):
    check(responses.date_format_census(spark, root), model.date_format_census(rows, model.load(root, "order_docs")))


def test_records_outside_window(spark, root, rows):
    check(responses.records_outside_window(spark, root), model.records_outside_window(rows))


def test_cashin_by_payment_kind(spark, root, rows):
    check(entities.cashin_by_payment_kind(spark, root), model.cashin_by_payment_kind(rows))


def test_stocktaking_discrepancies(spark, root, rows):
    check(entities.stocktaking_discrepancies(spark, root), model.stocktaking_discrepancies(rows))


def test_stock_balance_latest(spark, root, rows):
    check(entities.stock_balance_latest(spark, root), model.stock_balance_latest(rows))


def test_visits_per_agent_day(spark, root, rows):
    check(entities.visits_per_agent_day(spark, root), model.visits_per_agent_day(rows))


@pytest.fixture(scope="module")
def docs(root):
    return model.load(root, "order_docs")


def test_response_failure_rates(spark, root, rows):
    check(responses.response_failure_rates(spark, root), model.response_failure_rates(rows))


def test_entity_volume_by_run(spark, root, rows, docs):
    check(responses.entity_volume_by_run(spark, root), model.entity_volume_by_run(rows, docs))


def test_snapshot_records_latest(spark, root, rows):
    check(responses.snapshot_records_latest(spark, root), model.snapshot_records_latest(rows), {"record": "json"})


def test_windowed_records_skip_failed(spark, root, rows):
    check(responses.windowed_records_skip_failed(spark, root), model.windowed_records_skip_failed(rows),
          {"record": "json"})


def test_last_record_per_key_snapshot(spark, root, rows):
    check(responses.last_record_per_key_snapshot(spark, root), model.last_record_per_key_snapshot(rows))


def test_customer_receivables(spark, root, rows, docs):
    check(entities.customer_receivables(spark, root), model.customer_receivables(rows, docs))


def test_return_rate_by_product(spark, root, rows, docs):
    check(entities.return_rate_by_product(spark, root), model.return_rate_by_product(rows, docs))


def test_orphan_return_orders(spark, root, rows, docs):
    check(entities.orphan_return_orders(spark, root), model.orphan_return_orders(rows, docs))


def test_orphan_order_customers(spark, root, rows, docs):
    check(entities.orphan_order_customers(spark, root), model.orphan_order_customers(rows, docs))


def test_legal_person_history(spark, root, rows):
    check(entities.legal_person_history(spark, root), model.legal_person_history(rows))


def test_product_price_changes(spark, root, rows):
    check(entities.product_price_changes(spark, root), model.product_price_changes(rows))


def test_product_group_paths(spark, root, rows):
    check(entities.product_group_paths(spark, root), model.product_group_paths(rows))


def test_normalize_field_names(spark, root, rows):
    from unfurl.plans.responses import _struct_paths
    order_paths = [p for p, _ in _struct_paths(spark.read.parquet(f"{root}/order_docs.parquet").schema)]
    check(responses.normalize_field_names(spark, root), model.normalize_field_names(rows, order_paths))


def test_scalar_array_fields(spark, root, rows, docs):
    check(responses.scalar_array_fields(spark, root), model.scalar_array_fields(rows, docs))


def test_orders_of_inactive_customers(spark, root, rows, docs):
    check(entities.orders_of_inactive_customers(spark, root), model.orders_of_inactive_customers(rows, docs))
