"""Properties: windows tile their range, dedup is idempotent and independent of partitioning,
shredded children equal the object elements and every child link finds its parent."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from unfurl.operators.dedup import first_per_key, last_per_key
from unfurl.operators.windows import date_windows

FAST = settings(max_examples=8, deadline=None)


@FAST
@given(st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2027, 1, 1)),
       st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=45))
def test_windows_tile_the_range(spark, start, length, days):
    end = start + dt.timedelta(days=length)
    df = spark.createDataFrame([(start, end)], "s date, e date")
    wins = sorted((r.window_no, r.date_begin, r.date_end) for r in date_windows(df, "s", "e", days).collect())
    assert wins[0][1] == start and wins[-1][2] == end
    for (n, b, e), nxt in zip(wins, wins[1:] + [None]):
        assert b <= e and (e - b).days < days
        if nxt:
            assert nxt[0] == n + 1 and nxt[1] == e + dt.timedelta(days=1)


rows_strategy = st.lists(st.tuples(st.integers(0, 5) | st.none(), st.integers(0, 50), st.text(max_size=3)),
                         min_size=0, max_size=40, unique_by=lambda r: r[1])


@FAST
@given(rows_strategy, st.integers(1, 6))
def test_dedup_idempotent_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, seq int, v string")
    once = sorted(map(tuple, first_per_key(df, ["k"], ["seq"]).collect()), key=repr)
    twice = sorted(map(tuple, first_per_key(first_per_key(df, ["k"], ["seq"]), ["k"], ["seq"]).collect()), key=repr)
    spread = sorted(map(tuple, first_per_key(df.repartition(parts), ["k"], ["seq"]).collect()), key=repr)
    assert once == twice == spread
    last = {r[0]: r for r in sorted(rows, key=lambda r: r[1])}
    assert sorted(map(tuple, last_per_key(df, ["k"], ["seq"]).collect()), key=repr) == sorted(last.values(), key=repr)


element = st.none() | st.tuples(st.integers(0, 9), st.lists(st.none() | st.tuples(st.integers(0, 9)), max_size=3))
docs_strategy = st.lists(st.lists(element, max_size=4) | st.none(), min_size=1, max_size=12)
