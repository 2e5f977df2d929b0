"""Fetching through the export source, with saved replies in place of the API."""

import json

import pytest

from tests import model
from unfurl.plans import fetch, responses
from unfurl.sources import landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def replies(root):
    """The replies of every request in the order they came, copies once."""
    found = {}
    for row in model.load(root, "branch_responses"):
        found.setdefault(model.slot(row), {})[row["requested_at"], row["response_id"]] = row
    return {request: [rows[x] for x in sorted(rows)] for request, rows in found.items()}


def test_fetched_replies_land_unchanged(spark, root, replies, scratch):
    got = fetch.fetch_saved_exports(spark, root, scratch).collect()
    urls = {x["entity"]: x["url"] for x in model.load(root, "endpoints")}
    assert len(got) == len(replies)
    for x in got:
        row = replies[model.slot(x.asDict())][-1]
        records = (model.envelope(json.loads(row["body"]), x.entity)[1] or []) if model.good(row) else []
        assert (x.url, x.http_status, x.n_records) == (urls.get(x.entity), row["http_status"], len(records))
        assert x.body_chars == (None if row["body"] is None else len(row["body"]))
    landed = landing.read_table(spark, scratch, "api_responses")
    assert landed.columns == landing.read_table(spark, root, "api_responses").columns
    bodies = {model.slot(x.asDict()): (x.body, x.error, x.date_begin) for x in landed.collect()}
    assert bodies == {k: (v[-1]["body"], v[-1]["error"], v[-1]["date_begin"]) for k, v in replies.items()}
    assert responses.answer_records(spark, scratch, "cashin").count() > 0  # later jobs read what was landed


def test_second_fetch_sends_only_what_is_open(spark, root, replies, scratch):
    got = {model.slot(x.asDict()): (x.n_replies, x.answered)
           for x in fetch.resume_export_fetch(spark, root, scratch).collect()}
    wanted = {}
    for request, rows in replies.items():
        sent = rows[:1] if model.good(rows[0]) else [rows[0], rows[min(1, len(rows) - 1)]]
        wanted[request] = len(sent), any(map(model.good, sent))
    assert got == wanted
    ids = [x.response_id for x in landing.read_table(spark, scratch, "api_responses").select("response_id").collect()]
    assert len(set(ids)) == len(ids) == sum(n for n, _ in wanted.values())
