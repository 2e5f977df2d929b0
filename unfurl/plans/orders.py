"""Jobs over the landed order records (``order_docs``): current versions, values, checks.

"Current" orders are the latest landed version of each ``deal_id``; "active" means the state,
upper-cased and not trimmed, is ``A``. Money is summed as integer cents. Line-level figures are
computed from the products array inside each order row (higher-order functions), so no job
explodes and re-joins lines unless it needs the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions.dates import parse_day_first
from unfurl.functions.money import sum_cents, to_cents
from unfurl.functions.records import is_active
from unfurl.operators.clean import filter_active
from unfurl.operators.dedup import first_per_key
from unfurl.operators.ordinal import row_ordinal
from unfurl.plans import common
from unfurl.sources import landing

LINE_FIELDS = ["line_no", "product_id", "product_code", "quantity", "price", "amount"]


def cleaned_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The latest run as the daily sync cleans it: first row per deal by (window_no, pos), then
    the active filter."""
    orders = common.first_per_deal_in_run(common.latest_run_orders(spark, root, distinct=False))
    return filter_active(orders)


def active_order_value_by_price_type(spark: SparkSession, root: str) -> DataFrame:
    """What the latest run's active orders are worth per price type.

    Each order's split lines (the non-null ``products`` elements, i.e. the ``order_products``
    rows linked by ``order_row_id = deal_id``) are aggregated inside the order row with
    higher-order functions. That is the child-to-parent join without moving any data: the plan is
    one shuffle on ``deal_id`` for the dedup and a map-side combined aggregate per price type.
    """
    orders = cleaned_latest_run(spark, root)
    return (orders.groupBy("price_type_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum(common.line_count()).cast("bigint").alias("line_count"),
                 F.sum(common.lines_cents()).cast("bigint").alias("amount_cents")))


def active_orders_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Active order records of the latest run (all of them when none is active), no dedup."""
    orders = common.latest_run_orders(spark, root)
    return filter_active(orders).select("filial_id", "window_no", "pos", "deal_id", "state")


def _month(col) -> F.Column:
    return F.trunc(parse_day_first(col).cast("date"), "month")


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month of order date."""
    cur = common.current_orders(spark, root)
    return (cur.groupBy(_month("deal_date").alias("month"))
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_customers")))


def _current_active_lines(spark: SparkSession, root: str, carry: list[str], *fields: str) -> DataFrame:
    cur = common.current_orders(spark, root, "state", *[c for c in carry if c != "deal_id"], common.lines_with(*fields))
    return common.order_lines(cur.filter(is_active("state")), carry)


def approx_line_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line amounts per currency (Greenwald-Khanna
    sketches merged map-side), with the exact line count."""
    qs = [0.5, 0.9, 0.99]
    lines = _current_active_lines(spark, root, ["currency_code"], "amount").filter(F.col("amount").isNotNull())
    agg = lines.groupBy("currency_code").agg(
        F.percentile_approx("amount", qs, accuracy).alias("_q"), F.count(F.lit(1)).alias("n_lines"))
    return agg.select("currency_code",
                      F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("a")))
                      .alias("_i", "_z"), "n_lines").select(
        "currency_code", F.col("_z.q").alias("q"), F.col("_z.a").alias("amount"), "n_lines")


def approx_top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Best sellers by number of order lines. Counting per product is a map-side combined
    aggregate, cheap enough to be exact, so the top ``k`` carries no estimation error."""
    lines = _current_active_lines(spark, root, [], "product_id").filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product_id").asc()).limit(k)


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per order day, all and active; unreadable dates form the null day."""
    cur = common.current_orders(spark, root)
    return (cur.groupBy(parse_day_first("deal_date").cast("date").alias("deal_day"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(is_active("state")).alias("n_active")))


def deal_no_variants(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers written differently within a branch (case, surrounding white space)."""
    docs = landing.order_docs(spark, root, distinct=False).filter(F.col("deal_no").isNotNull())
    norm = F.upper(F.regexp_replace("deal_no", r"(?U)^\s+|\s+$", ""))
    grouped = (docs.select("filial_id", norm.alias("norm_no"), "deal_no", "deal_id")
               .groupBy("filial_id", "norm_no")
               .agg(F.count_distinct("deal_no").alias("n_texts"),
                    F.count_distinct("deal_id").alias("n_deals"),
                    F.sort_array(F.collect_set("deal_no")).alias("texts")))
    return grouped.filter((F.col("n_texts") > 1) | (F.col("n_deals") > 1))


def null_share_table(df: DataFrame) -> DataFrame:
    """Per column of ``df``: ``n_rows``, ``n_null``, ``null_share``; one aggregate, then unpivot."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = wide.select(F.col("__rows").alias("n_rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(cols)
    ])).alias("_c"))
    return stacked.select(F.col("_c.column_name").alias("column_name"), "n_rows",
                          F.col("_c.n_null").alias("n_null"),
                          F.when(F.col("n_rows") > 0, F.col("_c.n_null") / F.col("n_rows")).alias("null_share"))


def null_profile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every top-level column of the distinct landed order records."""
    docs = landing.order_docs(spark, root, distinct=False)
    return null_share_table(common.null_marks(docs, landing.ORDER_DOC_SLOT).dropDuplicates(list(landing.ORDER_DOC_SLOT)))


def drop_sparse_order_columns(spark: SparkSession, root: str, threshold: float = 0.99) -> DataFrame:
    """Which order columns the daily sync drops: null share at or above ``threshold`` after the
    active filter of the latest run."""
    prof = null_share_table(cleaned_latest_run(spark, root))
    return prof.select("column_name", "null_share",
                       F.coalesce(F.col("null_share") >= F.lit(threshold), F.lit(False)).alias("dropped"))


def explode_order_products(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as a child table linked to the parent order (``order_row_id = deal_id``)."""
    docs = landing.order_docs(spark, root).withColumnRenamed("deal_id", "order_row_id")
    lines = common.order_lines(docs, ["filial_id", "run_date", "window_no", "pos", "order_row_id"])
    return lines.select("filial_id", "run_date", "window_no", "pos", "elem_pos", "order_row_id", *LINE_FIELDS)


def shred_order_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges of every order line as a grandchild table linked to its direct parent line."""
    docs = landing.order_docs(spark, root)
    slot = ["filial_id", "run_date", "window_no", "pos"]
    lines = common.order_lines(docs, slot).select(*slot, "elem_pos", "charges")
    charges = (lines.select(*slot, "elem_pos", F.posexplode("charges").alias("charge_pos", "_c"))
               .filter(F.col("_c").isNotNull()))
    return charges.select(*slot, "elem_pos", "charge_pos", F.col("_c.kind").alias("kind"),
                          F.col("_c.rate").alias("rate"), F.col("_c.amount").alias("amount"))


def first_landing_per_order(spark: SparkSession, root: str) -> DataFrame:
    """First landed version of every order over the whole history."""
    return common.first_landings(spark, root).select(
        "deal_id", "filial_id", "run_date", "window_no", "pos", "state", "deal_date", "total_amount")


def flatten_order_customer(spark: SparkSession, root: str) -> DataFrame:
    """The embedded customer object as plain columns named by their path."""
    docs = landing.order_docs(spark, root)
    return docs.select("filial_id", "run_date", "window_no", "pos", "deal_id",
                       F.col("customer.id").alias("customer_id"),
                       F.col("customer.name").alias("customer_name"),
                       F.col("customer.tin").alias("customer_tin"),
                       F.col("customer.region.code").alias("customer_region_code"),
                       F.col("customer.region.name").alias("customer_region_name"))


def customer_as_json(spark: SparkSession, root: str) -> DataFrame:
    """The embedded customer object as JSON text, null fields kept, non-ASCII letters unescaped."""
    docs = landing.order_docs(spark, root)
    return docs.select("filial_id", "run_date", "window_no", "pos",
                       F.to_json("customer", {"ignoreNullFields": "false"}).alias("customer_json"))


def in_page_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Orders the API repeated inside one window's response."""
    docs = landing.order_docs(spark, root, distinct=False)
    grouped = (docs.groupBy("filial_id", "run_date", "window_no", "deal_id")
               .agg(F.count_distinct("pos").alias("n_positions"), F.min("pos").alias("first_pos")))
    return grouped.filter(F.col("n_positions") > 1)


def order_date_reason(text) -> F.Column:
    """Why an order date text is unreadable: null, empty, bad_calendar or bad_format."""
    from unfurl.functions.dates import DMY_PATTERN, ISO_PATTERN
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull(), F.lit("null"))
            .when(t == "", F.lit("empty"))
            .when(parse_day_first(t).isNotNull(), F.lit(None).cast("string"))
            .when(t.rlike(DMY_PATTERN) | t.rlike(ISO_PATTERN), F.lit("bad_calendar"))
            .otherwise(F.lit("bad_format")))


def invalid_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose ``deal_date`` is null or unreadable, with the reason."""
    docs = landing.order_docs(spark, root)
    return (docs.select("filial_id", "run_date", "window_no", "pos", "deal_id", "deal_date",
                        order_date_reason("deal_date").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def invalid_date_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write unreadable-date order rows to a quarantine table and return what was stored."""
    from unfurl.sinks.tables import replace_table, read_current
    from unfurl.session import scratch_dir
    path = quarantine_path or scratch_dir(spark, "order_date_quarantine")
    replace_table(invalid_date_rows(spark, root), path)
    return read_current(spark, path)


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Days between the order date and the first landing of each order."""
    first = common.first_landings(spark, root)
    lag = F.datediff(F.col("run_date"), parse_day_first("deal_date").cast("date")).cast("int")
    return first.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_orders"))


def manager_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per sales manager: current orders, active ones, their share and active line amount."""
    cur = common.current_orders(spark, root, "sales_manager_id", "state", common.lines_cents().alias("cents"))
    active = is_active("state")
    agg = cur.groupBy("sales_manager_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(active).alias("n_active"),
        F.coalesce(F.sum(F.when(active, F.col("cents"))), F.lit(0)).cast("bigint").alias("active_cents"))
    return agg.select("sales_manager_id", "n_orders", "n_active",
                      (F.col("n_active") / F.col("n_orders")).alias("active_share"), "active_cents")


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose stated total differs from the sum of their lines (or is missing)."""
    cur = common.current_orders(spark, root, "filial_id", to_cents("total_amount").alias("stated_cents"),
                                common.lines_cents().alias("lines_cents"))
    out = cur.select("deal_id", "filial_id", "stated_cents", "lines_cents")
    return out.filter(F.col("stated_cents").isNull() | (F.col("stated_cents") != F.col("lines_cents")))


def order_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current active orders per month of order date and currency: orders, lines, amount."""
    cur = common.current_orders(spark, root, "state", "deal_date", "currency_code", common.line_count().alias("lines"),
                                common.lines_cents().alias("cents")).filter(is_active("state"))
    return (cur.groupBy(_month("deal_date").alias("month"), "currency_code")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("lines").cast("bigint").alias("line_count"),
                 F.sum("cents").cast("bigint").alias("amount_cents")))


def order_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per order: landed rows, distinct versions, first and last state and state changes.

    One shuffle on ``deal_id`` and no separate removal of landed copies: a copy shares its
    row's landing position, sits next to it in the deal's order and has the same state and
    content, so it is only left out of the row count. Versions are compared by a digest of their
    content.
    """
    docs = landing.order_docs(spark, root, distinct=False)
    docs = docs.select("deal_id", "state", *common.VERSION, common.content_digest(docs).alias("_content"))
    w = Window.partitionBy("deal_id").orderBy(*common.VERSION)
    prev_state = F.lag("state").over(w)
    is_first = F.row_number().over(w) == 1
    prev_version = F.lag(F.struct(*[F.col(c) for c in common.VERSION])).over(w)
    with_change = docs.select("deal_id", "state", "run_date", "window_no", "pos",
                              "_content",
                              F.coalesce(prev_version == F.struct(*[F.col(c) for c in common.VERSION]),
                                         F.lit(False)).alias("_copy"),
                              F.when(is_first, F.lit(0))
                              .when(prev_state.eqNullSafe(F.col("state")), F.lit(0))
                              .otherwise(F.lit(1)).alias("_changed"))
    order = F.struct(*[F.col(c) for c in common.VERSION])
    return with_change.groupBy("deal_id").agg(
        F.count_if(~F.col("_copy")).alias("n_rows"),
        F.count_distinct("_content").alias("n_versions"),
        F.min_by("state", order).alias("first_state"),
        F.max_by("state", order).alias("last_state"),
        F.sum("_changed").cast("bigint").alias("n_state_changes"))


def parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order and delivery date texts as ``timestamp_ntz`` (day first; unreadable gives null)."""
    docs = landing.order_docs(spark, root)
    return docs.select("filial_id", "run_date", "window_no", "pos",
                       parse_day_first("deal_date").alias("deal_ts"),
                       parse_day_first("delivery_date").alias("delivery_ts"))


def run_to_run_order_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders added, removed, changed and unchanged between consecutive runs of each branch.

    One shuffle on ``(filial_id, deal_id)``: ``lag``/``lead`` over a deal's per-run views find
    its neighbouring views, which are compared with the branch's previous/next run. Landed
    copies tie in the per-run pick, so they need no removal of their own.
    """
    docs = landing.order_docs(spark, root, distinct=False)
    rows = docs.select("filial_id", "run_date", "deal_id", "window_no", "pos", common.content_digest(docs).alias("_content"))
    view = first_per_key(rows, ["filial_id", "run_date", "deal_id"], ["window_no", "pos"])
    runs = docs.select("filial_id", "run_date").distinct()
    rw = Window.partitionBy("filial_id").orderBy("run_date")
    runs = runs.select("filial_id", "run_date", F.lag("run_date").over(rw).alias("prev_run_date"),
                       F.lead("run_date").over(rw).alias("next_run_date"))
    dw = Window.partitionBy("filial_id", "deal_id").orderBy("run_date")
    seq = view.select("filial_id", "run_date", "deal_id", "_content",
                      F.lag("run_date").over(dw).alias("_prev_seen"),
                      F.lag("_content").over(dw).alias("_prev_content"),
                      F.lead("run_date").over(dw).alias("_next_seen"))
    seq = seq.join(runs, ["filial_id", "run_date"])
    in_prev = F.col("_prev_seen").isNotNull() & (F.col("_prev_seen") == F.col("prev_run_date"))
    changed = in_prev & ~F.col("_content").eqNullSafe(F.col("_prev_content"))
    gone_next = F.col("next_run_date").isNotNull() & (
        F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("next_run_date")))
    here = seq.groupBy("filial_id", "run_date").agg(
        F.count_if(~in_prev).alias("n_added"), F.count_if(changed).alias("n_changed"),
        F.count_if(in_prev & ~changed).alias("n_unchanged"))
    removed = (seq.filter(gone_next)
               .groupBy("filial_id", F.col("next_run_date").alias("run_date"))
               .agg(F.count(F.lit(1)).alias("n_removed")))
    out = (runs.filter(F.col("prev_run_date").isNotNull())
           .join(here, ["filial_id", "run_date"], "left")
           .join(removed, ["filial_id", "run_date"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("filial_id", "run_date", "prev_run_date",
                      F.coalesce("n_added", zero).alias("n_added"),
                      F.coalesce("n_removed", zero).alias("n_removed"),
                      F.coalesce("n_changed", zero).alias("n_changed"),
                      F.coalesce("n_unchanged", zero).alias("n_unchanged"))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Sold quantity, amount and order count per product and currency over current active orders."""
    lines = _current_active_lines(spark, root, ["deal_id", "currency_code"], "product_id", "quantity", "amount")
    return lines.groupBy("product_id", "currency_code").agg(
        F.count_distinct("deal_id").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"), sum_cents("amount").alias("amount_cents"))


def top_customers_by_amount(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers per currency by active order amount; the rank filter plans as a window
    group limit, so each map task forwards at most ``k`` rows per currency."""
    cur = (common.current_orders(spark, root, "state", "person_id", "currency_code", common.lines_cents().alias("cents"))
           .filter(is_active("state") & F.col("person_id").isNotNull() & F.col("currency_code").isNotNull()))
    per = cur.groupBy("currency_code", "person_id").agg(
        F.sum("cents").cast("bigint").alias("amount_cents"),
        F.count(F.lit(1)).alias("n_orders"))
    w = Window.partitionBy("currency_code").orderBy(F.col("amount_cents").desc(), F.col("person_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("currency_code", "rank", "person_id", "amount_cents", "n_orders")


def window_boundary_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Orders returned in both windows of one run, and whether the first copies agree."""
    docs = landing.order_docs(spark, root, distinct=False)
    content = common.content_digest(docs, exclude=("window_no", "pos"))
    w1, w2 = F.col("window_no") == 1, F.col("window_no") == 2
    agg = (docs.select("filial_id", "run_date", "deal_id", "window_no", "pos", content.alias("_c"))
           .groupBy("filial_id", "run_date", "deal_id")
           .agg(F.min_by(F.when(w1, F.col("_c")), F.when(w1, F.col("pos"))).alias("_first1"),
                F.min_by(F.when(w2, F.col("_c")), F.when(w2, F.col("pos"))).alias("_first2"),
                F.count_if(w1).alias("_n1"), F.count_if(w2).alias("_n2")))
    return (agg.filter((F.col("_n1") > 0) & (F.col("_n2") > 0))
            .select("filial_id", "run_date", "deal_id",
                    F.col("_first1").eqNullSafe(F.col("_first2")).alias("same_content")))


def order_row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of each order surviving the latest run's cleaning, in
    ``(filial_id, window_no, pos)`` order, computed without a single-partition window."""
    kept = cleaned_latest_run(spark, root).select("deal_id", "filial_id", "window_no", "pos")
    return row_ordinal(kept, ["filial_id", "window_no", "pos"]).select("deal_id", "ordinal")


def order_cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each cleaning step of the latest order sync and rows per written table,
    each count a scalar subquery of one lazy plan."""
    fetched = common.latest_run_orders(spark, root)
    first = common.first_per_deal_in_run(fetched)
    active = filter_active(first)
    lines = common.order_lines(active, ["deal_id"])
    n_charges = F.coalesce(F.size(F.filter("charges", lambda x: x.isNotNull())), F.lit(0))
    counts = {
        "fetched": fetched.select(F.count(F.lit(1))).scalar(),
        "first_per_key": first.select(F.count(F.lit(1))).scalar(),
        "active": active.select(F.count(F.lit(1))).scalar(),
        "order_products": lines.select(F.count(F.lit(1))).scalar(),
        "order_products_charges": lines.select(F.coalesce(F.sum(n_charges), F.lit(0))).scalar(),
    }
    one = active.sparkSession.range(1)
    rows = [one.select(F.lit(step).alias("step"), c.cast("bigint").alias("rows"))
            for step, c in [("fetched", counts["fetched"]), ("first_per_key", counts["first_per_key"]),
                            ("active", counts["active"]), ("orders", counts["active"]),
                            ("order_products", counts["order_products"]),
                            ("order_products_charges", counts["order_products_charges"])]]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


HISTORY_PAYLOAD = ["filial_id", "state", "deal_date", "person_id", "total_amount"]


def merge_order_runs(spark: SparkSession, table_path: str, batch: DataFrame) -> bool:
    """Upsert landed order rows into the current-orders table keyed by ``deal_id``; rows that have been merged
    before change nothing, and late rows of a merged run are taken in. False if there was nothing new."""
    from unfurl.sinks.buckets import merge_rows, neighbour_bucket
    rows = batch.select("deal_id", F.struct(*HISTORY_PAYLOAD).alias("current"),
                        F.struct(*common.VERSION).alias("version"),
                        F.array(F.struct(*common.VERSION, "filial_id")).alias("seen"))
    return merge_rows(table_path, rows, ["deal_id"], neighbour_bucket(key="deal_id"))


def read_order_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-orders table: the newest version of every order, its first and last run and its landings."""
    from unfurl.sinks.buckets import read_rows
    return read_rows(spark, table_path).select(
        "deal_id", "current.*", F.col("version.run_date").alias("last_run_date"),
        F.array_min("seen")["run_date"].alias("first_run_date"), F.size("seen").cast("bigint").alias("n_landings"))


def merge_order_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Upsert every landed run into one current-orders table (newest landing wins, nothing is
    deleted), then apply the latest run again to show the merge is idempotent."""
    from unfurl.session import scratch_dir
    path = table_path or scratch_dir(spark, "current_orders")
    docs = landing.order_docs(spark, root, distinct=False)
    merge_order_runs(spark, path, docs)
    latest = docs.agg(F.max("run_date")).first()[0]
    merge_order_runs(spark, path, docs.filter(F.col("run_date") == F.lit(latest)))
    return read_order_history(spark, path)


def detect_deleted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that the branch's latest run did not return, and why: ``deleted`` at the source, ``not_asked``
    for by the run's two windows, or their window stayed ``unanswered``. The others are ``returned``."""
    from unfurl.operators.joins import join_small
    docs = landing.order_docs(spark, root, distinct=False)
    runs = docs.groupBy("filial_id", "run_date").agg(*[F.max(F.col("window_no") == i).alias(f"answered_{i}") for i in (1, 2)])
    latest = runs.groupBy("filial_id").agg(F.max_by(F.struct("run_date", "answered_1", "answered_2"), "run_date").alias("run"))
    current = common.current_orders(spark, root).select(
        "deal_id", "filial_id", F.col("run_date").alias("last_run_date"), parse_day_first("deal_date").cast("date").alias("day"))
    joined = join_small(current, latest, ["filial_id"], "left", null_safe=True)
    age = F.datediff("run.run_date", "day")
    answered = F.when(age == 0, F.col("run.answered_2")).when(age.between(1, 30), F.col("run.answered_1"))
    status = (F.when(F.col("last_run_date") == F.col("run.run_date"), F.lit("returned"))
              .when(answered.isNull(), F.lit("not_asked")).when(~answered, F.lit("unanswered")).otherwise(F.lit("deleted")))
    return joined.select("deal_id", "filial_id", "last_run_date", status.alias("status"))
