"""Learned and forecast figures over the order history.

``order_cancel_risk`` fits a logistic regression (Spark MLlib, trained on the executors) on what
is known when an order first lands, labelled by whether its current version is cancelled, and
scores the orders that are still open. ``order_volume_forecast`` projects daily order counts per
branch for the week after the latest run from weekday means of the last complete weeks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.dates import parse_day_first
from unfurl.plans import common
from unfurl.session import scratch_dir
from unfurl.sinks.tables import read_current, replace_table
from unfurl.sources import landing

CATEGORICAL = ["first_state", "currency_code", "price_type", "filial"]
NUMERIC = ["n_lines", "log_total", "has_manager", "has_note", "has_delivery", "lag_days", "weekday"]


def _norm_state(c) -> F.Column:
    s = F.upper(F.col(c))
    return F.when(s.isin("A", "C", "P", "B"), s).otherwise(F.lit("other"))


def cancel_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: features of its first landing, its current state, label and whether it
    is still open. Two shuffles on ``deal_id`` (first and current version) and one join on it."""
    cur = common.current_orders(spark, root).select("deal_id", F.col("state").alias("current_state"))
    deal_day = parse_day_first("deal_date").cast("date")
    feats = common.first_landings(
        spark, root, "filial_id",
        _norm_state("state").alias("first_state"),
        F.coalesce("currency_code", F.lit("none")).alias("currency_code"),
        F.coalesce(F.col("price_type_id").cast("string"), F.lit("none")).alias("price_type"),
        F.col("filial_id").cast("string").alias("filial"),
        common.line_count().cast("double").alias("n_lines"),
        F.log1p(F.greatest(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0))).alias("log_total"),
        F.col("sales_manager_id").isNotNull().cast("double").alias("has_manager"),
        F.col("note").isNotNull().cast("double").alias("has_note"),
        F.col("delivery_date").isNotNull().cast("double").alias("has_delivery"),
        F.coalesce(F.greatest(F.datediff("run_date", deal_day), F.lit(0)), F.lit(-1))
        .cast("double").alias("lag_days"),
        F.coalesce(F.dayofweek(deal_day), F.lit(0)).cast("double").alias("weekday")).drop(*common.VERSION)
    joined = feats.join(cur, "deal_id")
    now = F.upper(F.col("current_state"))
    return (joined.withColumn("label", (now == "C").cast("double"))
            .withColumn("is_open", F.coalesce(now.isin("P", "B"), F.lit(True))))


def cancel_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_cancel_model(train: DataFrame) -> PipelineModel:
    """Fit the cancellation model on settled orders (features as from ``cancel_features``)."""
    return cancel_pipeline().fit(train)


def holdout_auc(spark: SparkSession, root: str, buckets: int = 5) -> tuple[float, float]:
    """Area under the ROC curve on held-out settled orders (every ``buckets``-th by a hash of
    ``deal_id``) and on the training part, for checking the model generalises."""
    settled = cancel_features(spark, root).filter(~F.col("is_open")).checkpoint(eager=True)
    fold = F.abs(F.xxhash64("deal_id")) % buckets
    train, test = settled.filter(fold != 0), settled.filter(fold == 0)
    model = fit_cancel_model(train)
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return ev.evaluate(model.transform(test)), ev.evaluate(model.transform(train))


def order_cancel_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each open order ends cancelled, learned from settled orders' first landings."""
    feats = cancel_features(spark, root).checkpoint(eager=True)
    model = fit_cancel_model(feats.filter(~F.col("is_open")))
    scored = model.transform(feats.filter(F.col("is_open")))
    p_cancel = F.get(vector_to_array("probability"), 1)
    return scored.select("deal_id", "filial_id", "current_state", p_cancel.alias("p_cancel"))


def order_volume_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Expected orders per branch and day for the ``horizon`` days after the latest run.

    The forecast is the mean of the same weekday over the branch's whole history, up to
    its newest order day before the latest run, with days without orders counted as zero. Every step is a per-branch expansion or an
    aggregate: no join fans out.
    """
    first = common.first_landings(spark, root)
    day = parse_day_first("deal_date").cast("date")
    counts = (first.filter(day.isNotNull()).groupBy("filial_id", day.alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    latest = first.groupBy("filial_id").agg(F.max("run_date").alias("last_run"))
    began = counts.groupBy("filial_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    ended = F.least("last_day", F.date_sub("last_run", 1))  # the day of the run itself is not over
    calendar = latest.join(began, "filial_id").where("first_day < last_run").select(
        "filial_id", F.explode(F.sequence("first_day", ended)).alias("day"))
    filled = calendar.join(counts, ["filial_id", "day"], "left").fillna(0, ["n"])
    by_weekday = filled.groupBy("filial_id", F.dayofweek("day").alias("weekday")).agg(
        F.avg("n").alias("expected_orders"), F.count(F.lit(1)).alias("n_weeks"))
    future = latest.select("filial_id", F.explode(F.sequence(
        F.date_add("last_run", 1), F.date_add("last_run", horizon))).alias("forecast_date"))
    future = future.withColumn("weekday", F.dayofweek("forecast_date"))
    return (future.join(by_weekday, ["filial_id", "weekday"], "left")
            .select("filial_id", "forecast_date", "weekday",
                    F.coalesce("expected_orders", F.lit(0.0)).alias("expected_orders"),
                    F.coalesce("n_weeks", F.lit(0)).cast("bigint").alias("n_weeks")))


def _scored_apart(settled: DataFrame, fold: int, folds: int) -> DataFrame:
    """Scores of one fold's orders by a model of the other folds; their share of cancelled ones if that is all or none."""
    mine = F.pmod(F.xxhash64("deal_id"), F.lit(folds)) == fold
    others = settled.where(~mine)
    share = others.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return settled.where(mine).select("deal_id", "label", F.lit(0.5 if share is None else share).alias("p_cancel"))
    scored = fit_cancel_model(others).transform(settled.where(mine))
    return scored.select("deal_id", "label", F.get(vector_to_array("probability"), 1).alias("p_cancel"))


def cancel_risk_check(spark: SparkSession, root: str, out_dir: str | None = None, folds: int = 5) -> DataFrame:
    """Score every settled order by a model that has not seen it, and measure how well the scores rank.

    The orders fall into ``folds`` by a hash of their id; each fold is scored by a model of the others. Both the
    scores and the measure (the share of pairs of a cancelled and another order that are ranked rightly, table ``measure``)
    are stored; the scores are returned.
    """
    out = out_dir or scratch_dir(spark, "cancel-risk")
    settled = cancel_features(spark, root).where(F.upper("current_state").isin("A", "C")).checkpoint(eager=True)
    scores = reduce(DataFrame.unionByName, [_scored_apart(settled, i, folds) for i in range(folds)])
    replace_table(scores, f"{out}/scores")
    scores = read_current(spark, f"{out}/scores")
    both = scores.agg(F.count_distinct("label")).first()[0] == 2
    measure = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_cancel", numBins=0).evaluate(scores) if both else None
    replace_table(spark.createDataFrame([(measure, scores.count())], "ranked_rightly double, orders bigint"), f"{out}/measure")
    return scores.select("deal_id", (F.col("label") == 1).alias("cancelled"), "p_cancel")


def forecast_check(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` days up to the latest run from the orders dated before them, next to what came.

    ``expected_orders`` is the branch's mean on the same weekday, ``mean_orders`` its mean on all days; days without
    orders count as none. A weekday that the history does not have gets the mean of all days.
    """
    current = common.current_orders(spark, root).select(
        "filial_id", "run_date", parse_day_first("deal_date").cast("date").alias("order_day"))
    last = common.latest_run_date(landing.order_docs(spark, root, distinct=False))
    if last is None:
        return spark.createDataFrame([], "filial_id bigint, order_day date, actual_orders bigint, mean_orders double, "
                                         "expected_orders double")
    counts = current.where("order_day is not null").groupBy("filial_id", "order_day").agg(F.count("*").alias("n"))
    begin = F.date_sub(F.lit(last), days - 1)
    before = counts.where(F.col("order_day") < begin)
    # The calendar of a branch is a row per weekday, so nothing grows with the length of its history.
    weekday = F.dayofweek("order_day")
    seen = before.groupBy("filial_id").agg(F.min("order_day").alias("first_day"), F.sum("n").alias("total"),
                                           *[F.sum(F.when(weekday == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(1, 8)])
    length = F.datediff(begin, "first_day")
    held_out = seen.select("*", length.alias("length"), F.explode(F.sequence(begin, F.lit(last))).alias("order_day"))
    # How often the weekday occurs from the first day to the day before the forecast.
    back = F.pmod(F.datediff(F.date_sub(begin, 1), "order_day"), F.lit(7))
    times = F.floor((F.col("length") - 1 - back) / 7) + 1
    same = F.element_at(F.array(*[F.col(f"n{i}") for i in range(1, 8)]), weekday)
    mean = F.col("total") / F.col("length")
    forecast = held_out.select("filial_id", "order_day", mean.alias("mean_orders"),
                               F.when(times > 0, same / times).otherwise(mean).alias("expected_orders"))
    return forecast.join(counts, ["filial_id", "order_day"], "left").select(
        "filial_id", "order_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_orders"), "mean_orders", "expected_orders")
