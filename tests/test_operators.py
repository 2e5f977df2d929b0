import datetime as dt

from unfurl.operators.clean import (coerce_dates, drop_sparse_columns, filter_active
                                    )
from unfurl.operators.dedup import distinct_records, first_per_key, last_per_key
from unfurl.operators.windows import date_windows


def test_filter_active_some_and_none(spark):
    some = spark.createDataFrame([(i, s) for i, s in enumerate(["A", "a", "P", None, " A"])], "i int, state string")
    assert sorted(r.i for r in filter_active(some).collect()) == [0, 1]
    none = spark.createDataFrame([(0, "P"), (1, None)], "i int, state string")
    assert sorted(r.i for r in filter_active(none).collect()) == [0, 1]
    no_state = spark.createDataFrame([(0,)], "i int")
    assert filter_active(no_state).count() == 1


def test_filter_active_per_scope(spark):
    df = spark.createDataFrame([(1, "A"), (1, "P"), (2, "P"), (None, "P"), (None, "a")], "g int, state string")
    got = sorted((r.g if r.g is not None else -1, r.state) for r in filter_active(df, scope=["g"]).collect())
    assert got == [(-1, "a"), (1, "A"), (2, "P")]


def test_sparse_boundary(spark):
    rows = [(i, None if i < 98 else 1, None if i < 99 else 1, None) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, c98 int, c99 int, c100 int")
    assert drop_sparse_columns(df).columns == ["k", "c98"]


def test_dedup_first_last(spark):
    df = spark.createDataFrame([(1, 1, "v1"), (1, 2, "v2"), (2, 1, "w")], "id int, seq int, v string")
    assert sorted(r.v for r in first_per_key(df, ["id"], ["seq"]).collect()) == ["v1", "w"]
    assert sorted(r.v for r in last_per_key(df, ["id"], ["seq"]).collect()) == ["v2", "w"]
    nulls = spark.createDataFrame([(None, 1, "a"), (None, 2, "b")], "id int, seq int, v string")
    assert [r.v for r in first_per_key(nulls, ["id"], ["seq"]).collect()] == ["a"]


def test_distinct_records_keeps_field_order(spark):
    df = spark.createDataFrame([('{"a":1,"b":2}', 1), ('{"b":2,"a":1}', 2), ('{"a":1,"b":2}', 3)],
                               "record string, pos int")
    got = sorted((r.record, r.pos, r.copies) for r in distinct_records(df, [], "record", ["pos"]).collect())
    assert got == [('{"a":1,"b":2}', 1, 2), ('{"b":2,"a":1}', 2, 1)]


def test_date_windows_tile_and_clip(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 3, 2))], "s date, e date")
    got = [(r.window_no, r.date_begin, r.date_end) for r in date_windows(df, "s", "e", 30).collect()]
    assert got == [(1, dt.date(2023, 1, 1), dt.date(2023, 1, 30)), (2, dt.date(2023, 1, 31), dt.date(2023, 3, 1)),
                   (3, dt.date(2023, 3, 2), dt.date(2023, 3, 2))]
    rev = spark.createDataFrame([(dt.date(2023, 2, 1), dt.date(2023, 1, 1))], "s date, e date")
    assert date_windows(rev, "s", "e", 30).count() == 0


def test_coerce_dates_keeps_unreadable_text(spark):
    df = spark.createDataFrame([("30.01.2024", "admin", "x"), ("31.02.2024", "ops", "y")],
                               "order_date string, updated_by string, note string")
    out = coerce_dates(df)
    assert [r.order_date for r in out.collect()] == [dt.datetime(2024, 1, 30), None]
    assert [r.updated_by for r in out.collect()] == ["admin", "ops"]
