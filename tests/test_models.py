import datetime as dt

from pyspark.sql import functions as F

from unfurl.plans import models


def test_cancel_model_generalises(spark, sf001):
    held_out, trained = models.holdout_auc(spark, sf001)
    assert held_out > 0.65, (held_out, trained)


def test_cancel_risk_scores_open_orders_only(spark, sf001):
    out = models.order_cancel_risk(spark, sf001)
    states = {r.s for r in out.select(F.upper("current_state").alias("s")).distinct().collect()}
    assert states <= {"P", "B", None}
    assert out.filter((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0


def _write_orders(spark, folder, rows):
    # Made-up order rows for the test: one branch, an order a day with a weekday pattern.
    schema = ("deal_id bigint, run_date date, window_no int, pos int, filial_id bigint, state string, "
              "deal_date string")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/order_docs.parquet")


def test_forecast_repeats_weekday_means(spark, scratch):
    last_run = dt.date(2026, 6, 1)
    rows, deal = [], 1
    for back in range(31, 31 + 28):
        day = last_run - dt.timedelta(days=back)
        for _ in range(day.isoweekday()):  # Monday 1 order ... Sunday 7 orders
            rows.append((deal, last_run, 1, deal, 7, "A", day.strftime("%d.%m.%Y")))
            deal += 1
    _write_orders(spark, scratch, rows)
    got = {r.forecast_date: r.expected_orders for r in models.order_volume_forecast(spark, scratch).collect()}
    assert len(got) == 7
    for day, expected in got.items():
        assert expected == day.isoweekday()
