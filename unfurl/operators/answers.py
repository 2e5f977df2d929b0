"""Landed API responses: classify each request and pick the answer of every requested slot.

A slot is one request of a sync run: ``(filial_id, run_date, entity, window_no)``, where
``window_no`` is null for snapshot entities; nulls match nulls when grouping. A request may be
retried within a run, so a slot can hold several responses. Its *answer* is the good response
(HTTP 200 with a body that parses as JSON) with the latest ``requested_at``, ties going to the
greater ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.functions.envelope import is_json

SLOT = ("filial_id", "run_date", "entity", "window_no")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``good`` (200 and valid JSON) and ``failure``: timeout, http_error, malformed or null."""
    status = F.col("http_status")
    parsed = is_json("body")
    failure = (F.when(status.isNull(), F.lit("timeout"))
               .when(status != 200, F.lit("http_error"))
               .when(F.col("body").isNull() | ~parsed, F.lit("malformed")))
    return (responses
            .withColumn("failure", failure)
            .withColumn("good", F.col("failure").isNull()))


def pick_answers(responses: DataFrame, slot=SLOT) -> DataFrame:
    """One row per answered slot: its latest good response.

    Exact copies of a response tie on every column, so the input need not be deduplicated. The
    ``row_number() = 1`` filter plans as a window group limit, which trims each slot map-side
    before the shuffle.
    """
    scored = responses if "good" in responses.columns else with_outcome(responses)
    w = Window.partitionBy(*slot).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return (scored.filter(F.col("good"))
            .withColumn("_answer_rank", F.row_number().over(w))
            .filter(F.col("_answer_rank") == 1)
            .drop("_answer_rank"))
