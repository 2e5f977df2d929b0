"""Jobs over the landed API responses: request health, envelopes, records and their fields.

Shared steps: a response is *good* when it is HTTP 200 with a body that parses as JSON; the
*answer* of a requested slot ``(filial_id, run_date, entity, window_no)`` is its latest good
response; an answer's *records* are the elements of the array its envelope holds. Bodies are tested and
counted where they are read, and answers are chosen from small columns, so no shuffle carries a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions.dates import DMY_PATTERN, date_form_class, parse_day_first
from unfurl.operators import answers as ans
from unfurl.operators.envelope import unwrap_records, with_envelope
from unfurl.operators.late import ADDRESS, addressed, read_chosen, without_copies
from unfurl.sources import landing

SLOT = list(ans.SLOT)
RECORD_COLS = ["response_id", "entity", "filial_id", "run_date", "window_no", "pos", "record"]


# ---------------------------------------------------------------- shared steps

def slot_responses(spark: SparkSession, root: str, entity: str | None = None, dated: bool | None = None,
                   run_date=None, table: str = "api_responses") -> DataFrame:
    """Landed responses with their address, optionally of one entity, of dated or snapshot slots or of one run;
    these filters reach the Parquet scan."""
    df = landing.read_table(spark, root, table)
    if entity is not None:
        df = df.filter(F.col("entity") == entity)
    if dated is True:
        df = df.filter(F.col("window_no").isNotNull())
    elif dated is False:
        df = df.filter(F.col("window_no").isNull())
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(run_date))
    return addressed(df)


def answers(spark: SparkSession, root: str, entity: str | None = None, dated: bool | None = None,
            run_date=None, table: str = "api_responses") -> DataFrame:
    """Answers of the requested slots, with their bodies; takes the filters of ``slot_responses``."""
    landed = slot_responses(spark, root, entity, dated, run_date, table)
    return read_chosen(landed, ans.pick_answers(landed).select(*ADDRESS))


def distinct_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response once, with its body."""
    return without_copies(slot_responses(spark, root), "response_id")


def answer_records(spark: SparkSession, root: str, entity: str | None = None, dated: bool | None = None,
                   run_date=None, objects_only: bool = True, table: str = "api_responses") -> DataFrame:
    """Records of the answers: one row per element with ``pos`` and ``record`` JSON text."""
    recs = unwrap_records(answers(spark, root, entity, dated, run_date, table))
    if objects_only:
        recs = recs.filter(F.col("record_kind") == "object")
    return recs


def latest_response_run(spark: SparkSession, root: str, table: str = "api_responses"):
    return landing.read_table(spark, root, table).agg(F.max("run_date")).first()[0]


def slot_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests with their outcome, clustered by slot: one shuffle serves both the
    removal of landed copies and every per-slot statistic. Only small columns are shuffled."""
    df = ans.with_outcome(landing.api_responses(spark, root, distinct=False))
    small = df.select(*SLOT, "response_id", "requested_at", "http_status", "failure", "good")
    return small.repartition(*SLOT).dropDuplicates([*SLOT, "response_id"])


# ---------------------------------------------------------------- response health

def land_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct response: ``failed``, ``malformed``, ``no_array``, ``empty`` or ``ok`` and the
    number of records its envelope yields; without the bodies."""
    df = with_envelope(ans.with_outcome(landing.api_responses(spark, root, distinct=False)))
    df = df.drop("body").dropDuplicates(list(landing.RESPONSE_KEY))
    outcome = (F.when(F.col("failure").isin("timeout", "http_error"), F.lit("failed"))
               .when(F.col("failure") == "malformed", F.lit("malformed"))
               .when(F.col("envelope").isNull(), F.lit("no_array"))
               .when(F.col("n_records") == 0, F.lit("empty"))
               .otherwise(F.lit("ok")))
    return df.withColumn("outcome", outcome)


def land_responses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Classify every landed response, write the records of ok responses to a records table and
    quarantine failed and malformed ones with their reason; returns one row per response."""
    from unfurl.session import scratch_dir
    from unfurl.sinks.tables import read_current, replace_table
    base = out_dir or scratch_dir(spark, "landed")
    classified = land_response_outcomes(spark, root).checkpoint(eager=True)
    replace_table(unwrap_landed_records(spark, root), f"{base}/records")
    bad = classified.filter(F.col("outcome").isin("failed", "malformed"))
    replace_table(bad.select("response_id", *SLOT, "http_status", "error",
                             F.coalesce("failure", F.lit("malformed")).alias("reason")), f"{base}/quarantine")
    report = classified.select("response_id", "entity", "outcome",
                               F.when(F.col("outcome") == "ok", F.col("n_records"))
                               .otherwise(F.lit(0)).cast("int").alias("n_records"))
    replace_table(report, f"{base}/responses")
    return read_current(spark, f"{base}/responses")


def bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Failed or unreadable responses with the reason, and whether a later good response of the
    same slot recovered the window."""
    df = ans.with_outcome(landing.api_responses(spark, root, distinct=False)).drop("body")
    df = df.dropDuplicates(list(landing.RESPONSE_KEY))
    good_last = (df.filter(F.col("good")).groupBy(*SLOT)
                 .agg(F.max("requested_at").alias("_last_good")))
    bad = df.filter(~F.col("good"))
    cond = [bad[c].eqNullSafe(good_last[c]) for c in SLOT]
    joined = bad.join(good_last, cond, "left").select(bad["*"], good_last["_last_good"])
    recovered = F.coalesce(F.col("_last_good") > F.col("requested_at"), F.lit(False))
    return joined.select("response_id", "entity", "filial_id", "run_date", "window_no",
                         F.col("failure").alias("reason"), recovered.alias("recovered"))


def quarantine_bad_responses(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write bad responses to a quarantine table (they never reach the records) and return it."""
    from unfurl.session import scratch_dir
    from unfurl.sinks.tables import read_current, replace_table
    path = quarantine_path or scratch_dir(spark, "response_quarantine")
    replace_table(bad_responses(spark, root), path)
    return read_current(spark, path)


def response_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Request health per entity: failures by kind, slots and unanswered slots."""
    req = slot_requests(spark, root)
    per_slot = req.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("failure") == "timeout").alias("t"),
        F.count_if(F.col("failure") == "http_error").alias("h"),
        F.count_if(F.col("failure") == "malformed").alias("m"), F.max("good").alias("answered"))
    agg = per_slot.groupBy("entity").agg(
        F.sum("n").alias("n_requests"), F.sum("t").alias("n_timeout"), F.sum("h").alias("n_http_error"),
        F.sum("m").alias("n_malformed"), F.count(F.lit(1)).alias("n_slots"),
        F.count_if(~F.col("answered")).alias("n_unanswered"))
    return agg.select("entity", *[F.col(c).cast("bigint").alias(c) for c in
                                  ["n_requests", "n_timeout", "n_http_error", "n_malformed", "n_slots", "n_unanswered"]],
                      ((F.col("n_timeout") + F.col("n_http_error") + F.col("n_malformed")) / F.col("n_requests"))
                      .alias("fail_share"))


def retry_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per requested slot: attempts, the answering response and how the slot ended."""
    req = slot_requests(spark, root)
    order = F.struct("requested_at", "response_id")
    per_slot = req.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.when(F.col("good"), F.col("response_id")), F.when(F.col("good"), order)).alias("answer_id"),
        F.min_by("good", order).alias("_first_good"), F.max("good").alias("_any_good"))
    outcome = (F.when(F.col("_first_good"), F.lit("first_try"))
               .when(F.col("_any_good"), F.lit("after_retry")).otherwise(F.lit("unanswered")))
    return per_slot.select(*SLOT, "attempts", "answer_id", outcome.alias("outcome"))


def envelope_census(spark: SparkSession, root: str) -> DataFrame:
    """Which envelope each entity's good responses use, with response and record counts."""
    df = with_envelope(ans.with_outcome(landing.api_responses(spark, root, distinct=False)).filter(F.col("good")))
    df = df.select("response_id", "entity", "envelope", "n_records").dropDuplicates(list(landing.RESPONSE_KEY))
    return (df.groupBy("entity", F.coalesce("envelope", F.lit("none")).alias("envelope"))
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records")))


def window_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    """Were the landed window bounds the two trailing windows their run should have asked for?"""
    df = landing.api_responses(spark, root).filter(F.col("window_no").isNotNull())
    r = F.col("run_date")
    exp_begin = (F.when(F.col("window_no") == 1, F.date_sub(r, 30)).when(F.col("window_no") == 2, r))
    exp_end = (F.when(F.col("window_no") == 1, F.date_sub(r, 1)).when(F.col("window_no") == 2, r))

    def sent(c):
        return F.when(F.col(c).rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(F.col(c), "dd.MM.yyyy"))

    out = df.select("response_id", exp_begin.alias("expected_begin"), exp_end.alias("expected_end"),
                    sent("date_begin").alias("sent_begin"), sent("date_end").alias("sent_end"))
    ok = F.coalesce((F.col("sent_begin") == F.col("expected_begin")) & (F.col("sent_end") == F.col("expected_end")),
                    F.lit(False))
    return out.withColumn("ok", ok)


def entity_volume_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered per entity, branch, run and window; unanswered slots show null."""
    resp = ans.with_outcome(landing.api_responses(spark, root, distinct=False))
    slots = resp.select(*SLOT).distinct()
    counted = with_envelope(resp.filter(F.col("good"))).drop("body")
    answered = ans.pick_answers(counted).select(
        *SLOT, F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
    cond = [slots[c].eqNullSafe(answered[c]) for c in SLOT]
    api = slots.join(answered, cond, "left").select(*[slots[c] for c in SLOT], answered["n_records"])
    orders = (landing.order_docs(spark, root).groupBy("filial_id", "run_date", "window_no")
              .agg(F.count(F.lit(1)).alias("n_records"))
              .select("filial_id", F.lit("order").alias("entity"), "run_date", "window_no", "n_records"))
    return api.select("filial_id", "entity", "run_date", "window_no", "n_records").unionByName(orders)


def request_plan(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2026-06-01",
                 days: int = 30) -> DataFrame:
    """Every dated entity times every window of ``days`` dates from ``start`` to ``end`` (the last
    window clipped), plus one request per snapshot entity. Each endpoint row expands into its own
    windows, so no join is needed."""
    from unfurl.operators.windows import date_windows_column
    ep = landing.endpoints(spark, root)
    windows = date_windows_column(F.to_date(F.lit(start)), F.to_date(F.lit(end)), days)
    dated = (ep.filter(F.col("need_date"))
             .select("entity", "url", F.inline(windows))
             .select("entity", "window_no", "date_begin", "date_end", "url"))
    snap = ep.filter(~F.col("need_date")).select(
        "entity", F.lit(None).cast("int").alias("window_no"), F.lit(None).cast("date").alias("date_begin"),
        F.lit(None).cast("date").alias("date_end"), "url")
    return dated.unionByName(snap)


# ---------------------------------------------------------------- records

def unwrap_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every distinct good response, whatever its envelope."""
    good = ans.with_outcome(distinct_responses(spark, root)).filter(F.col("good"))
    return unwrap_records(good).select(*RECORD_COLS)


def snapshot_records_latest(spark: SparkSession, root: str) -> DataFrame:
    """Records of each snapshot entity's latest answered run, per branch."""
    from unfurl.operators.dedup import last_per_key
    landed = slot_responses(spark, root, dated=False)
    latest = last_per_key(ans.pick_answers(landed).select("filial_id", "entity", "run_date", *ADDRESS),
                          ["filial_id", "entity"], ["run_date"])
    return unwrap_records(read_chosen(landed, latest)).select("filial_id", "entity", "run_date", "pos", "record")


def windowed_records_skip_failed(spark: SparkSession, root: str) -> DataFrame:
    """Records of every dated answer with ``seq``, the record's rank within its branch, entity and
    run. ``seq`` is the record's position plus the sizes of the earlier windows' answers, so no
    sort over the records themselves is needed."""
    landed = slot_responses(spark, root, dated=True)
    counted = with_envelope(ans.with_outcome(landed).filter(F.col("good")))
    ansd = ans.pick_answers(counted.select(*SLOT, "requested_at", "response_id", "good", "n_records", *ADDRESS))
    w = (Window.partitionBy("filial_id", "entity", "run_date").orderBy("window_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    ansd = ansd.withColumn("_offset", F.coalesce(F.sum(F.coalesce("n_records", F.lit(0))).over(w), F.lit(0)))
    recs = unwrap_records(read_chosen(landed, ansd.select("_offset", *ADDRESS)))
    return recs.select("filial_id", "entity", "run_date", "window_no", "pos",
                       (F.col("_offset") + F.col("pos") + 1).cast("bigint").alias("seq"), "record")


def key_candidates(entity) -> F.Column:
    """Dedup key candidates of an entity, in order: ``<entity>_id``, order_id, deal_id, id, code."""
    return F.array(F.concat(entity, F.lit("_id")), F.lit("order_id"), F.lit("deal_id"), F.lit("id"), F.lit("code"))


def run_keys(records: DataFrame) -> DataFrame:
    """Per (filial_id, entity, run_date): the first object record's key field and the record count."""
    order = F.struct("window_no", "pos")
    per_run = records.groupBy("filial_id", "entity", "run_date").agg(
        F.min_by("record", order).alias("_first"), F.count(F.lit(1)).alias("n_records"))
    keys = F.json_object_keys("_first")
    key_field = F.try_element_at(F.filter(key_candidates(F.col("entity")),
                                          lambda k: F.array_contains(keys, k)), F.lit(1))
    return per_run.select("filial_id", "entity", "run_date", key_field.alias("key_field"), "n_records")


def resolve_dedup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dedup key of each dated entity per branch and run, from its first record."""
    return run_keys(answer_records(spark, root, dated=True))


def field_json(record, field) -> F.Column:
    """A top-level field's value as JSON text (so 1 and "1" differ); null when absent or JSON null."""
    v = F.try_element_at(F.from_json(record, "map<string,variant>"), field)
    return F.when(~F.is_variant_null(v), F.to_json(v))


def first_record_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First version of each keyed record across the two windows of a run (dated entities)."""
    from unfurl.operators.dedup import first_per_key
    recs = answer_records(spark, root, dated=True, objects_only=False)
    keys = run_keys(recs.filter(F.col("record_kind") == "object")).filter(F.col("key_field").isNotNull())
    keyed = recs.join(keys.select("filial_id", "entity", "run_date", "key_field"),
                      ["filial_id", "entity", "run_date"])
    keyed = keyed.withColumn("key_value", field_json(F.col("record"), F.col("key_field")))
    first = first_per_key(keyed, ["filial_id", "entity", "run_date", "key_value"], ["window_no", "pos"])
    return first.select("filial_id", "entity", "run_date", "key_value", "window_no", "pos", "record")


def distinct_keyless_records(spark: SparkSession, root: str) -> DataFrame:
    """Identical records of keyless dated runs collapsed to their first copy, field order kept."""
    from unfurl.operators.dedup import distinct_records
    recs = answer_records(spark, root, dated=True, objects_only=False)
    keys = run_keys(recs.filter(F.col("record_kind") == "object")).filter(F.col("key_field").isNull())
    keyless = recs.join(keys.select("filial_id", "entity", "run_date"), ["filial_id", "entity", "run_date"], "left_semi")
    return distinct_records(keyless, ["filial_id", "entity", "run_date"], "record", ["window_no", "pos"])


def last_record_per_key_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Legal-person snapshot cleaning per branch and run: active members first, then the last
    record per ``legal_person_id``."""
    from unfurl.operators.clean import filter_active
    from unfurl.operators.dedup import last_per_key
    recs = answer_records(spark, root, entity="legal_person", dated=False)
    parsed = recs.select("filial_id", "run_date", "pos", F.from_json(
        "record", "struct<legal_person_id bigint, name string, state string>").alias("r"))
    flat = parsed.select("filial_id", "run_date", "pos", "r.legal_person_id", "r.name", "r.state")
    active = filter_active(flat, scope=["filial_id", "run_date"])
    last = last_per_key(active, ["filial_id", "run_date", "legal_person_id"], ["pos"])
    return last.select("filial_id", "run_date", "legal_person_id", "pos", "name", "state")


# ---------------------------------------------------------------- record fields

def top_level_fields(records: DataFrame, keep=("filial_id", "entity", "run_date")) -> DataFrame:
    """One row per (record, top-level field) with the value as a variant."""
    return records.select(*keep, F.explode(F.from_json("record", "map<string,variant>")).alias("field", "value"))


def json_type(value) -> F.Column:
    """JSON type name of a variant value."""
    first = F.substring(F.to_json(value), 1, 1)
    return (F.when(F.is_variant_null(value), F.lit("null")).when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array")).when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean")).otherwise(F.lit("number")))


def _latest_run_fields(spark: SparkSession, root: str):
    run = latest_response_run(spark, root)
    recs = answer_records(spark, root, run_date=run)
    n_per_entity = recs.groupBy("entity").agg(F.count(F.lit(1)).alias("n_records"))
    return top_level_fields(recs), n_per_entity


def null_profile_entities(spark: SparkSession, root: str) -> DataFrame:
    """Null share of every top-level record field per entity in the latest run's answers."""
    fields, n_per_entity = _latest_run_fields(spark, root)
    present = fields.groupBy("entity", "field").agg(F.count_if(~F.is_variant_null("value")).alias("_present"))
    out = present.join(n_per_entity, "entity")
    return out.select("entity", "field", "n_records", (F.col("n_records") - F.col("_present")).alias("n_null"),
                      ((F.col("n_records") - F.col("_present")) / F.col("n_records")).alias("null_share"))


def shape_profile_entities(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and field of the latest run: non-null count, any arrays, any objects, all strings."""
    fields, _ = _latest_run_fields(spark, root)
    typed = fields.select("entity", "field", json_type("value").alias("t"))
    non_null = F.col("t") != "null"
    agg = typed.groupBy("entity", "field").agg(
        F.count_if(non_null).alias("n_non_null"), F.count_if(F.col("t") == "array").alias("_a"),
        F.count_if(F.col("t") == "object").alias("_o"), F.count_if(F.col("t") == "string").alias("_s"))
    return agg.select("entity", "field", "n_non_null", (F.col("_a") > 0).alias("has_array"),
                      (F.col("_o") > 0).alias("has_object"),
                      ((F.col("n_non_null") > 0) & (F.col("_s") == F.col("n_non_null"))).alias("all_strings"))


def record_field_census(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift census: per entity and top-level field, when it was seen and its JSON types."""
    fields = top_level_fields(answer_records(spark, root))
    return (fields.select("entity", "field", "run_date", json_type("value").alias("t"))
            .groupBy("entity", "field")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"), F.sort_array(F.collect_set("t")).alias("json_types")))


def date_format_census(spark: SparkSession, root: str) -> DataFrame:
    """Text forms found in every date-named field per entity (records of all answers, plus the
    order date texts of the distinct order rows)."""
    recs = answer_records(spark, root)
    n_per_entity = recs.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"))
    fields = top_level_fields(recs).filter(F.lower("field").contains("date"))
    t = json_type("value")
    cls = (F.when(t == "null", F.lit("null"))
           .when(t == "string", date_form_class(F.variant_get("value", "$", "string")))
           .otherwise(F.lit("non_string")))
    present = fields.groupBy("entity", "field", cls.alias("format_class")).agg(F.count(F.lit(1)).alias("n"))
    seen = present.groupBy("entity", "field").agg(F.sum("n").alias("_seen"))
    absent = (seen.join(n_per_entity, "entity")
              .select("entity", "field", F.lit("null").alias("format_class"), (F.col("_n") - F.col("_seen")).alias("n")))
    api = (present.unionByName(absent).groupBy("entity", "field", "format_class")
           .agg(F.sum("n").cast("bigint").alias("n")))
    docs = landing.order_docs(spark, root)
    orders = (docs.select(F.explode(F.array(
        F.struct(F.lit("deal_date").alias("field"), date_form_class("deal_date").alias("format_class")),
        F.struct(F.lit("delivery_date").alias("field"), date_form_class("delivery_date").alias("format_class"))))
        .alias("c"))
        .groupBy(F.lit("order").alias("entity"), F.col("c.field").alias("field"), F.col("c.format_class").alias("format_class"))
        .agg(F.count(F.lit(1)).alias("n")))
    return api.unionByName(orders).filter(F.col("n") > 0)


def _object_map(value) -> F.Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def field_paths(records: DataFrame, keep=("entity",)) -> DataFrame:
    """One row per (record, leaf path): objects are descended, arrays and scalars are leaves and
    an empty object adds nothing. Each level is one narrow explode over the objects of the level
    above, which are checkpointed so the next level (and the stop test) starts from them instead
    of re-parsing the records."""
    level = top_level_fields(records, keep=keep).select(*keep, F.col("field").alias("path"), "value")
    leaves = []
    while True:
        is_obj = (F.substring(F.to_json("value"), 1, 1) == "{") & ~F.is_variant_null("value")
        leaves.append(level.filter(~is_obj))
        objects = level.filter(is_obj).checkpoint(eager=True)
        if objects.isEmpty():
            break
        level = objects.select(*keep, "path", F.explode(_object_map("value")).alias("_k", "value")).select(
            *keep, F.concat_ws(".", "path", "_k").alias("path"), "value")
    out = leaves[0]
    for lf in leaves[1:]:
        out = out.unionByName(lf)
    return out


def _struct_paths(dtype, prefix=()):
    from pyspark.sql import types as T
    out = []
    for f in dtype.fields:
        p = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(_struct_paths(f.dataType, p))
        else:
            out.append((".".join(p), f.dataType))
    return out


def normalize_field_names(spark: SparkSession, root: str) -> DataFrame:
    """Every flattened field path per entity with its stored column name and collision flag."""
    paths = field_paths(answer_records(spark, root)).select("entity", "path").distinct()
    order_paths = spark.createDataFrame(
        [("order", p) for p, _ in _struct_paths(landing.order_docs(spark, root, distinct=False).schema)],
        "entity string, path string")
    allp = paths.unionByName(order_paths).distinct()
    norm = F.regexp_replace(F.lower("path"), r"[ \-.]", "_")
    named = allp.select("entity", F.col("path").alias("field_path"), norm.alias("column_name"))
    w = Window.partitionBy("entity", "column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def scalar_array_fields(spark: SparkSession, root: str) -> DataFrame:
    """Array fields the sync discards because no record holds an object element there."""
    paths = field_paths(answer_records(spark, root))
    arr = F.try_variant_get("value", "$", "array<variant>")
    has_obj = F.exists(arr, lambda e: F.substring(F.to_json(e), 1, 1) == "{")
    per = paths.select("entity", "path", arr.isNotNull().alias("is_arr"),
                       F.coalesce(has_obj, F.lit(False)).alias("obj_elem"),
                       F.coalesce(F.size(arr) > 0, F.lit(False)).alias("nonempty"))
    api = per.groupBy("entity", F.col("path").alias("field_path")).agg(
        F.max("is_arr").alias("_any_arr"), F.max("obj_elem").alias("_any_obj"),
        F.count_if(F.col("is_arr") & F.col("nonempty")).alias("n_nonempty"))
    from pyspark.sql import types as T
    docs = landing.order_docs(spark, root)
    order_parts = []
    for path, dtype in _struct_paths(docs.schema):
        if isinstance(dtype, T.ArrayType):
            c = F.col(path)
            obj = (F.exists(c, lambda e: e.isNotNull()) if isinstance(dtype.elementType, T.StructType)
                   else F.lit(False))
            order_parts.append(docs.select(F.lit(path).alias("field_path"), c.isNotNull().alias("is_arr"),
                                           F.coalesce(obj, F.lit(False)).alias("obj_elem"),
                                           F.coalesce(F.size(c) > 0, F.lit(False)).alias("nonempty")))
    out = api
    for part in order_parts:
        out = out.unionByName(part.groupBy("field_path").agg(
            F.max("is_arr").alias("_any_arr"), F.max("obj_elem").alias("_any_obj"),
            F.count_if(F.col("is_arr") & F.col("nonempty")).alias("n_nonempty"))
            .select(F.lit("order").alias("entity"), "field_path", "_any_arr", "_any_obj", "n_nonempty"))
    return (out.filter(F.col("_any_arr") & ~F.col("_any_obj"))
            .select("entity", "field_path", F.col("n_nonempty").cast("bigint").alias("n_nonempty")))


def records_outside_window(spark: SparkSession, root: str) -> DataFrame:
    """Dated records whose own date lies outside the window they came in, per entity and run."""
    recs = answer_records(spark, root, dated=True)
    keys = F.json_object_keys("record")
    texts = F.from_json("record", "map<string,string>")
    dated_key = F.try_element_at(F.filter(keys, lambda k: F.lower(k).contains("date")
                                          & parse_day_first(F.try_element_at(texts, k)).isNotNull()), F.lit(1))
    rec_day = parse_day_first(F.try_element_at(texts, dated_key)).cast("date")

    def bound(c):
        return parse_day_first(F.when(F.col(c).rlike(DMY_PATTERN), F.col(c))).cast("date")

    flagged = recs.select("filial_id", "entity", "run_date", rec_day.alias("d"),
                          bound("date_begin").alias("b"), bound("date_end").alias("e"))
    return flagged.groupBy("filial_id", "entity", "run_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("d").isNull()).alias("n_undated"),
        F.count_if(F.col("d") < F.col("b")).alias("n_before"), F.count_if(F.col("d") > F.col("e")).alias("n_after"))

