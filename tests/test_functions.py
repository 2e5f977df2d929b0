import datetime as dt


from unfurl.functions.dates import date_form_class, parse_day_first
from unfurl.functions.envelope import element_texts, is_json, record_array
from unfurl.functions.money import to_cents
from unfurl.functions.records import is_active


def _one(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_day_first_dates(spark):
    texts = ["05.03.2024", "5.3.2024 7:05", "05.03.2024 10:11:12", "2024-03-05", "31.04.2026",
             " 05.03.2024", "005.03.2024", "05.03.24", "", None, "05.03.2024 10:11:60", "2024-3-5",
             "30.01.2024", "29.02.2024", "29.02.2023", "05.03.02024"]
    got = _one(spark, [(t,) for t in texts], "t string", parse_day_first("t"))
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 7, 5), dt.datetime(2024, 3, 5, 10, 11, 12),
                   dt.datetime(2024, 3, 5), None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 29), None, None]


def test_date_form_classes(spark):
    texts = ["05.03.2024", "05.03.2024 10:11", "2024-03-05", "31.04.2026", "", None, "x"]
    got = _one(spark, [(t,) for t in texts], "t string", date_form_class("t"))
    assert got == ["dmy", "dmy_time", "iso", "invalid", "empty", "null", "invalid"]


def test_cents_round_half_away_from_zero(spark):
    got = _one(spark, [(0.125,), (-0.125,), (1.005,), (None,), (12.5,)], "a double", to_cents("a"))
    # 1.005 is 1.00499999... in binary, so it rounds down, as any double arithmetic would.
    assert got == [13, -13, 100, None, 1250]


def test_active_state(spark):
    got = _one(spark, [("A",), ("a",), ("P",), (None,), (" A",)], "s string", is_active("s"))
    assert got == [True, True, False, False, False]


def _envelope(spark, body, entity="order"):
    df = spark.createDataFrame([(body, entity)], "body string, entity string")
    found = record_array("body", "entity")
    row = df.select(found["key"].alias("k"), element_texts(found["text"]).alias("e"),
                    is_json("body").alias("ok")).first()
    return row["k"], row["e"], row["ok"]


def test_envelope_rules(spark):
    assert _envelope(spark, '{"data":[{"id":1}],"order":[]}')[:2] == ("order", [])
    assert _envelope(spark, '{"z":[{"id":1}],"a":[{"id":2}]}')[:2] == ("z", ['{"id":1}'])
    assert _envelope(spark, '{"data":{"rows":[{"id":1}]}}')[:2] == (None, None)
    assert _envelope(spark, '[{"b":2,"a":1}, 3, "s", null, [1]]')[:2] == (
        "array", ['{"b":2,"a":1}', "3", '"s"', "null", "[1]"])
    assert _envelope(spark, '{"meta":{"p":1},"records":[{"x":"\\u0431"}]}')[:2] == ("records", ['{"x":"б"}'])
    assert _envelope(spark, '{"data":[{"id":1}')[2] is False
    assert _envelope(spark, "<html></html>")[2] is False


def test_envelope_prefers_entity_then_fixed_keys(spark):
    assert _envelope(spark, '{"items":[{"a":1}],"list":[],"data":[{"b":1}]}', "cashin")[0] == "data"
    assert _envelope(spark, '{"data":5,"cashin":[{"a":1}]}', "cashin")[0] == "cashin"
    assert _envelope(spark, '{"x":1,"y":"s"}', "cashin")[0] is None


def test_string_that_looks_like_an_array_is_not_an_envelope(spark):
    assert _envelope(spark, '{"note":"[1,2]","z":[{"a":1}]}', "x")[:2] == ("z", ['{"a":1}'])
    assert _envelope(spark, '{"data":"[{\\"a\\":1}]","rows":[]}', "x")[:2] == ("rows", [])


def test_text_after_a_date_or_document_counts(spark):
    from unfurl.functions.dates import parse_day_first
    from unfurl.functions.envelope import is_json

    rows = spark.createDataFrame([("05.03.2024\n", '{"a":1}x'), ("2024-03-05\n", '{"a":1}{"b":2}'), ("05.03.2024", '{"a":1} ')],
                                 "day string, body string")
    got = rows.select(parse_day_first("day").isNotNull(), is_json("body")).collect()
    assert [tuple(x) for x in got] == [(False, False), (False, False), (True, True)]
