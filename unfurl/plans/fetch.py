"""Fetching the export: send requests, land every reply, and later send only what is still unanswered.

The landing table itself is the record of what has been asked. A request ``(filial_id, run_date, entity,
window_no)`` is answered once a reply with status 200 and a JSON body has landed for it. Replies are appended and never
changed, failed ones too, so a fetch can stop anywhere and go on later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.operators.answers import SLOT, with_outcome
from unfurl.operators.envelope import with_envelope
from unfurl.session import scratch_dir
from unfurl.sources import landing
from unfurl.sources.export_api import fetch_responses

RESPONSE_COLUMNS = ("response_id", "filial_id", "entity", "run_date", "window_no", "date_begin", "date_end",
                    "requested_at", "http_status", "error", "body")


def _same_request(a: DataFrame, b: DataFrame) -> F.Column:
    """Whether two rows are about the same request; snapshots have no window and match each other."""
    return (a["filial_id"].eqNullSafe(b["filial_id"]) & a["run_date"].eqNullSafe(b["run_date"])
            & a["entity"].eqNullSafe(b["entity"]) & a["window_no"].eqNullSafe(b["window_no"]))


def _landed(spark: SparkSession, root: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(landing.table_path(root, "api_responses"))
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return landing.read_table(spark, root, "api_responses") if there else None


def land_replies(replies: DataFrame, root: str) -> None:
    """Append fetched replies to the landing table in ``root``, each under a new ``response_id``."""
    spark = replies.sparkSession
    landed = _landed(spark, root)
    last = (landed.agg(F.max("response_id")).first()[0] if landed is not None else None) or 0
    numbered = replies.withColumn("response_id", F.monotonically_increasing_id() + last + 1)
    numbered.select(*RESPONSE_COLUMNS).write.mode("append").parquet(landing.table_path(root, "api_responses"))


def request_state(spark: SparkSession, root: str) -> DataFrame:
    """Per request in the landing table: how many replies have landed and whether one of them answers it."""
    return with_outcome(landing.read_table(spark, root, "api_responses")).groupBy(*SLOT).agg(
        F.count("*").alias("n_replies"), F.max("good").alias("answered"))


def open_requests(requests: DataFrame, root: str) -> DataFrame:
    """The requests that the landing table in ``root`` does not answer yet, with ``sent``, the replies they have got."""
    spark = requests.sparkSession
    if _landed(spark, root) is None:
        return requests.withColumn("sent", F.lit(0).cast("bigint"))
    state = request_state(spark, root)
    return (requests.join(state, _same_request(requests, state), "left").where(~F.coalesce("answered", F.lit(False)))
            .select(requests["*"], F.coalesce("n_replies", F.lit(0)).alias("sent")))


# ---------------------------------------------------------------- repeating saved replies

def saved_replies(spark: SparkSession, root: str, table: str = "branch_responses") -> DataFrame:
    """Where the replies of every request are saved, numbered by the time they came; copies count once."""
    rows = landing.read_table(spark, root, table).select(
        *SLOT, "date_begin", "date_end", "requested_at", "response_id",
        F.col("_metadata.file_path").alias("reply_file"), F.col("_metadata.row_index").alias("reply_row"))
    once = rows.dropDuplicates([*SLOT, "requested_at", "response_id"])
    request = Window.partitionBy(*SLOT)
    return once.select("*", F.row_number().over(request.orderBy("requested_at", "response_id")).alias("number"),
                       F.count("*").over(request).alias("replies"))


def with_next_reply(requests: DataFrame, saved: DataFrame) -> DataFrame:
    """Requests with the saved reply they get this time: the next one, or the last one again."""
    due = F.least(requests["sent"] + 1, saved["replies"])
    return requests.join(saved, _same_request(requests, saved) & (saved["number"] == due)).select(
        requests["*"], "reply_file", "reply_row")


def _listed(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    urls = F.broadcast(landing.endpoints(spark, root).select("entity", "url"))  # one row for each kind of export
    return requests.join(urls, "entity", "left")


def fetch_saved_exports(spark: SparkSession, root: str, land_dir: str | None = None) -> DataFrame:
    """Fetch every request of ``branch_responses`` once, with its last saved reply, and land the replies.

    Returns what has landed per request: the address asked, the status, the length of the body and its number of records.
    """
    land = land_dir or scratch_dir(spark, "fetched")
    last = saved_replies(spark, root).where("number = replies")
    land_replies(fetch_responses(spark, _listed(spark, root, last), transport="saved"), land)
    landed = with_envelope(with_outcome(landing.read_table(spark, land, "api_responses")))
    records = F.when(F.col("good"), F.coalesce("n_records", F.lit(0))).otherwise(0).cast("bigint")
    return _listed(spark, root, landed).select(*SLOT, "url", "http_status", F.length("body").cast("bigint").alias("body_chars"),
                                               records.alias("n_records"))


def resume_export_fetch(spark: SparkSession, root: str, land_dir: str | None = None, fetches: int = 2) -> DataFrame:
    """Fetch the requests of ``branch_responses`` repeatedly; each fetch sends only what the landing table leaves open.

    Returns the landed replies of every request and whether it is answered by now.
    """
    land = land_dir or scratch_dir(spark, "resumed")
    saved = saved_replies(spark, root)
    requests = saved.where("number = 1").select(*SLOT, "date_begin", "date_end")
    for _ in range(fetches):
        due = with_next_reply(open_requests(requests, land), saved)
        land_replies(fetch_responses(spark, _listed(spark, root, due), transport="saved"), land)
    return request_state(spark, land)
