"""Business jobs over the other entities' records: cash receipts, returns, legal persons, prices,
product groups, visits and stock.

Records come from the answers of the landed responses (see ``unfurl.plans.responses``) and are
parsed with ``from_json`` against the few fields each job reads, so only those fields are
materialised. "Current" records are, per branch and key, the latest landed version by
``(run_date, window_no, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions.dates import parse_day_first
from unfurl.functions.envelope import canonical_json
from unfurl.functions.money import sum_cents
from unfurl.functions.records import is_active
from unfurl.operators.dedup import last_per_key
from unfurl.plans import common
from unfurl.plans.responses import answer_records, answers
from unfurl.operators.envelope import unwrap_records
from unfurl.sources import landing

VERSION = ["run_date", "window_no", "pos"]


def object_elements(texts: Column, ddl: str) -> Column:
    """Object elements of an array parsed as ``array<string>``, each parsed with ``ddl``;
    null, scalar and array elements are dropped."""
    objs = F.filter(texts, lambda e: e.isNotNull() & F.startswith(e, F.lit("{")))
    return F.transform(objs, lambda e: F.from_json(e, ddl))


def parsed_records(spark: SparkSession, root: str, entity: str, ddl: str, **kw) -> DataFrame:
    """Object records of an entity's answers with their fields parsed as ``ddl`` into ``r``."""
    recs = answer_records(spark, root, entity=entity, **kw)
    return recs.select("filial_id", "run_date", "window_no", "pos", "record",
                       F.from_json("record", ddl).alias("r"))


def current_records(spark: SparkSession, root: str, entity: str, key: str, ddl: str) -> DataFrame:
    """Per branch and key, the latest version of an entity's records; records without the key
    are ignored."""
    recs = parsed_records(spark, root, entity, ddl).filter(F.col(f"r.{key}").isNotNull())
    recs = recs.withColumn("_key", F.col(f"r.{key}"))
    return last_per_key(recs, ["filial_id", "_key"], VERSION).drop("_key")


CASHIN = "struct<cashin_id bigint, person_id bigint, amount double, currency_code string, state string, payments array<string>>"
RETURN = "struct<return_id bigint, order_id bigint, state string, products array<string>>"


def cashin_by_payment_kind(spark: SparkSession, root: str) -> DataFrame:
    """Cash received per branch, currency and payment kind from current active receipts."""
    cur = current_records(spark, root, "cashin", "cashin_id", CASHIN).filter(is_active("r.state"))
    pays = cur.select("filial_id", F.col("r.currency_code").alias("currency_code"),
                      F.explode(object_elements(F.col("r.payments"), "struct<kind string, amount double>")).alias("p"))
    return pays.groupBy("filial_id", "currency_code", F.col("p.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_payments"), sum_cents("p.amount").alias("amount_cents"))


def customer_receivables(spark: SparkSession, root: str, currency: str = "UZS") -> DataFrame:
    """What active orders billed against what active receipts paid, per branch and customer."""
    orders = common.current_orders(spark, root, "state", "currency_code", "filial_id", "person_id",
                                   common.lines_cents().alias("cents"))
    orders = orders.filter(is_active("state") & (F.col("currency_code") == currency))
    billed = (orders.filter(F.col("person_id").isNotNull()).groupBy("filial_id", "person_id")
              .agg(F.sum("cents").cast("bigint").alias("billed_cents")))
    cash = current_records(spark, root, "cashin", "cashin_id", CASHIN).filter(
        is_active("r.state") & (F.col("r.currency_code") == currency) & F.col("r.person_id").isNotNull())
    paid = (cash.groupBy("filial_id", F.col("r.person_id").alias("person_id"))
            .agg(sum_cents("r.amount").alias("paid_cents")))
    both = billed.join(paid, ["filial_id", "person_id"], "full")
    zero = F.lit(0).cast("bigint")
    return both.select("filial_id", "person_id", F.coalesce("billed_cents", zero).alias("billed_cents"),
                       F.coalesce("paid_cents", zero).alias("paid_cents"),
                       (F.coalesce("billed_cents", zero) - F.coalesce("paid_cents", zero)).alias("balance_cents"))


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Returned against ordered quantity per product over current active orders and returns."""
    orders = common.current_orders(spark, root, "state", common.lines_with("product_id", "quantity"))
    lines = common.order_lines(orders.filter(is_active("state")), [])
    ordered = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(F.sum("quantity").alias("ordered_qty")))
    rets = current_records(spark, root, "return", "return_id", RETURN).filter(is_active("r.state"))
    rlines = rets.select(F.explode(object_elements(F.col("r.products"),
                                                   "struct<product_id bigint, quantity double>")).alias("l"))
    returned = (rlines.filter(F.col("l.product_id").isNotNull())
                .groupBy(F.col("l.product_id").alias("product_id")).agg(F.sum("l.quantity").alias("returned_qty")))
    both = ordered.join(returned, "product_id", "full")
    o = F.coalesce("ordered_qty", F.lit(0.0))
    r = F.coalesce("returned_qty", F.lit(0.0))
    return both.select("product_id", o.alias("ordered_qty"), r.alias("returned_qty"),
                       F.when(o != 0, r / o).alias("return_rate"))


def orphan_return_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current returns whose order_id is missing or never landed as an order."""
    rets = current_records(spark, root, "return", "return_id", RETURN).select(
        "filial_id", F.col("r.return_id").alias("return_id"), F.col("r.order_id").alias("order_id"))
    deals = landing.order_docs(spark, root, distinct=False).select("deal_id")
    return rets.join(deals, rets["order_id"] == deals["deal_id"], "left_anti")


def latest_snapshot_answers(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Per branch, the snapshot answer of the latest run that has one."""
    snap = answers(spark, root, entity=entity, dated=False)
    w = Window.partitionBy("filial_id").orderBy(F.col("run_date").desc())
    return snap.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def orphan_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers on current orders missing from their branch's latest legal-person snapshot."""
    orders = common.current_orders(spark, root).filter(F.col("person_id").isNotNull())
    per = orders.groupBy("filial_id", "person_id").agg(F.count(F.lit(1)).alias("n_orders"))
    snap = unwrap_records(latest_snapshot_answers(spark, root, "legal_person")).filter(F.col("record_kind") == "object")
    ids = snap.select("filial_id", F.from_json("record", "struct<legal_person_id bigint>")
                      .getField("legal_person_id").alias("person_id")).filter(F.col("person_id").isNotNull())
    return per.join(ids, ["filial_id", "person_id"], "left_anti")


LEGAL_PERSON = "struct<legal_person_id bigint, name string, state string>"


def legal_person_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history of legal persons per branch from the daily snapshots.

    One shuffle on ``(filial_id, legal_person_id)``: each person's per-run records are compared
    with its previous ones (``lag``) and with the branch's previous answered run, a running sum
    numbers the versions, and each version ends at the branch's next answered run after its last
    sighting.
    """
    snap_answers = answers(spark, root, entity="legal_person", dated=False)
    runs = snap_answers.select("filial_id", "run_date").distinct()
    rw = Window.partitionBy("filial_id").orderBy("run_date")
    runs = runs.select("filial_id", "run_date", F.lag("run_date").over(rw).alias("_prev_run"),
                       F.lead("run_date").over(rw).alias("_next_run"))
    recs = unwrap_records(snap_answers).filter(F.col("record_kind") == "object")
    recs = recs.select("filial_id", "run_date", "pos", "record", F.from_json("record", LEGAL_PERSON).alias("r"))
    recs = recs.select("filial_id", "run_date", "pos", F.col("r.legal_person_id").alias("legal_person_id"),
                       F.col("r.name").alias("name"), F.col("r.state").alias("state"),
                       canonical_json("record").alias("_content"))
    per_run = last_per_key(recs, ["filial_id", "run_date", "legal_person_id"], ["pos"])
    per_run = per_run.join(runs, ["filial_id", "run_date"])
    pw = Window.partitionBy("filial_id", "legal_person_id").orderBy("run_date")
    starts = (F.lag("run_date").over(pw).isNull()
              | (F.lag("run_date").over(pw) != F.col("_prev_run"))
              | ~F.lag("_content").over(pw).eqNullSafe(F.col("_content")))
    flagged = per_run.withColumn("_start", starts.cast("int"))
    flagged = flagged.withColumn("_version", F.sum("_start").over(pw.rowsBetween(Window.unboundedPreceding, 0)))
    versions = flagged.groupBy("filial_id", "legal_person_id", "_version").agg(
        F.min("run_date").alias("valid_from"), F.max_by("_next_run", "run_date").alias("valid_to"),
        F.min_by("name", "run_date").alias("name"), F.min_by("state", "run_date").alias("state"))
    return versions.select("filial_id", "legal_person_id", "valid_from", "valid_to", "name", "state")


PRODUCT_PRICE = "struct<product_id bigint, prices array<string>>"


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price change events per branch, product and price type from the daily price snapshots."""
    recs = parsed_records(spark, root, "product_price", PRODUCT_PRICE, dated=False)
    prices = recs.select("filial_id", "run_date", "pos", F.col("r.product_id").alias("product_id"),
                         F.posexplode(object_elements(F.col("r.prices"),
                                                      "struct<price_type_id bigint, price double>")).alias("_e", "p"))
    prices = prices.select("filial_id", "run_date", "pos", "_e", "product_id",
                           F.col("p.price_type_id").alias("price_type_id"), F.col("p.price").alias("price"))
    per_run = last_per_key(prices, ["filial_id", "product_id", "price_type_id", "run_date"], ["pos", "_e"])
    w = Window.partitionBy("filial_id", "product_id", "price_type_id").orderBy("run_date")
    with_prev = per_run.select("filial_id", "product_id", "price_type_id", "run_date", "price",
                               F.lag("price").over(w).alias("prev_price"),
                               F.lag("run_date").over(w).alias("_prev_run"))
    changed = F.col("_prev_run").isNull() | ~F.col("prev_price").eqNullSafe(F.col("price"))
    return with_prev.filter(changed).select("filial_id", "product_id", "price_type_id", "run_date",
                                            "prev_price", "price")


PRODUCT_GROUP = "struct<product_group_id bigint, parent_id bigint, name string>"


def product_group_paths(spark: SparkSession, root: str) -> DataFrame:
    """Depth, root and name path of every product group in each branch's latest snapshot.

    Breadth-first from the roots: each level is one join of the frontier with the groups whose
    parent it holds, checkpointed to keep the plan short. Groups on or under a cycle are never
    reached and get nulls.
    """
    snap = unwrap_records(latest_snapshot_answers(spark, root, "product_group")).filter(F.col("record_kind") == "object")
    groups = snap.select("filial_id", "pos", F.from_json("record", PRODUCT_GROUP).alias("g"))
    groups = groups.select("filial_id", "pos", "g.product_group_id", "g.parent_id", "g.name")
    groups = last_per_key(groups.filter(F.col("product_group_id").isNotNull()),
                          ["filial_id", "product_group_id"], ["pos"]).drop("pos").checkpoint(eager=True)
    parents = groups.select("filial_id", F.col("product_group_id").alias("parent_id"))
    roots = groups.join(parents, ["filial_id", "parent_id"], "left_anti")
    frontier = roots.select("filial_id", "product_group_id", F.lit(0).alias("depth"),
                            F.col("product_group_id").alias("root_id"), F.col("name").alias("path"))
    levels = [frontier.checkpoint(eager=True)]
    while True:
        cur = levels[-1]
        nxt = (groups.alias("c").join(cur.alias("p"), (F.col("c.filial_id") == F.col("p.filial_id"))
                                      & (F.col("c.parent_id") == F.col("p.product_group_id")))
               .select(F.col("c.filial_id").alias("filial_id"), F.col("c.product_group_id").alias("product_group_id"),
                       (F.col("p.depth") + 1).alias("depth"), F.col("p.root_id").alias("root_id"),
                       F.concat_ws(" / ", F.col("p.path"), F.col("c.name")).alias("path"))).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
    resolved = levels[0]
    for lv in levels[1:]:
        resolved = resolved.unionByName(lv)
    out = groups.select("filial_id", "product_group_id").join(resolved, ["filial_id", "product_group_id"], "left")
    return out.select("filial_id", "product_group_id", F.col("depth").cast("int").alias("depth"), "root_id", "path")


def visits_per_agent_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct field visits per branch, agent and day; a visit landed in many runs counts once."""
    recs = answer_records(spark, root, entity="visit")
    v = recs.select("filial_id", canonical_json("record").alias("_visit"),
                    F.from_json("record", "struct<agent_id bigint, visit_date string>").alias("r"))
    v = v.select("filial_id", F.col("r.agent_id").alias("agent_id"),
                 parse_day_first("r.visit_date").cast("date").alias("visit_day"), "_visit")
    return (v.dropDuplicates(["filial_id", "agent_id", "visit_day", "_visit"])
            .groupBy("filial_id", "agent_id", "visit_day").agg(F.count(F.lit(1)).alias("n_visits")))


STOCK_BALANCE = "struct<warehouse_code string, product_code string, quantity double, balance_date string>"


def stock_balance_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported quantity per branch, warehouse and product from keyless balance records."""
    recs = parsed_records(spark, root, "stock_balance", STOCK_BALANCE)
    b = recs.select("filial_id", "run_date", "window_no", "pos", "r.warehouse_code", "r.product_code",
                    "r.quantity", parse_day_first("r.balance_date").alias("_ts"))
    b = b.filter(F.col("_ts").isNotNull() & F.col("warehouse_code").isNotNull() & F.col("product_code").isNotNull())
    last = last_per_key(b, ["filial_id", "warehouse_code", "product_code"], ["_ts", *VERSION])
    return last.select("filial_id", "warehouse_code", "product_code",
                       F.col("_ts").cast("date").alias("balance_day"), "quantity")


STOCKTAKING = "struct<stocktaking_id bigint, warehouse_code string, lines array<string>>"


def stocktaking_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Counted minus expected stock per branch, warehouse and product from current stocktakings."""
    cur = current_records(spark, root, "stocktaking", "stocktaking_id", STOCKTAKING)
    lines = cur.select("filial_id", F.col("r.warehouse_code").alias("warehouse_code"),
                       F.explode(object_elements(F.col("r.lines"),
                                                 "struct<product_id bigint, counted double, expected double>")).alias("l"))
    agg = lines.groupBy("filial_id", "warehouse_code", F.col("l.product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("l.counted"), F.lit(0.0)).alias("counted"),
        F.coalesce(F.sum("l.expected"), F.lit(0.0)).alias("expected"))
    return agg.withColumn("diff", F.col("counted") - F.col("expected"))


def orders_of_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current active orders whose customer the branch's latest legal-person snapshot lists with
    a state other than active: per branch, customer and that state, the orders and their line
    amount. Orders are aggregated per customer before the join, so a customer on a large share of
    the orders is one row by then."""
    orders = common.current_orders(spark, root).filter(is_active("state") & F.col("person_id").isNotNull())
    per = orders.groupBy("filial_id", "person_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(common.lines_cents()).cast("bigint").alias("amount_cents"))
    snap = unwrap_records(latest_snapshot_answers(spark, root, "legal_person")).filter(F.col("record_kind") == "object")
    people = snap.select("filial_id", "pos", F.from_json("record", LEGAL_PERSON).alias("r")).select(
        "filial_id", "pos", F.col("r.legal_person_id").alias("person_id"), F.col("r.state").alias("customer_state"))
    people = last_per_key(people.filter(F.col("person_id").isNotNull()), ["filial_id", "person_id"], ["pos"])
    inactive = people.filter(~is_active("customer_state")).select("filial_id", "person_id", "customer_state")
    return per.join(inactive, ["filial_id", "person_id"]).select(
        "filial_id", "person_id", "customer_state", "n_orders", "amount_cents")
