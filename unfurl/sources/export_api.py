"""The ERP's export API as a Spark data source: requests are sent on the executors.

``fetch_responses`` takes a table of requests and returns one row per request in the layout of the landing
table: what was asked, the HTTP status, the error text of a failed request and the body. A failed request is a
row with ``error`` set, never a lost task, so a sync can decide what a failure means. The requests are dealt into at
most ``max_concurrent`` partitions, each of which sends its own one after another; that bounds the load on the API. They
reach the executors through the shared scratch folder, so the driver holds none of them.

The transport is replaceable: ``http`` calls the API with Basic authentication and the ``project_code`` /
``filial_id`` headers; ``folder`` reads saved bodies (``<entity>/<window>.json``); ``saved`` repeats replies from the
files of a landing table, named per request by ``reply_file`` and ``reply_row``. Credentials are options named
``username`` and ``password``; Spark redacts ``password`` in plans and logs, and neither is landed.
"""

from __future__ import annotations

import base64
import datetime as dt
import glob
import os
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from unfurl.session import scratch_dir

REQUEST_SCHEMA = ("filial_id bigint, entity string, run_date date, window_no int, date_begin string, date_end string, "
                  "url string, reply_file string, reply_row bigint")
RESPONSE_SCHEMA = ("filial_id bigint, entity string, run_date date, window_no int, date_begin string, date_end string, "
                   "requested_at timestamp_ntz, http_status int, error string, body string")
SAVED_ROWS = 1024  # neighbouring saved replies that one partition repeats


class _Requests(InputPartition):
    """The requests of one partition, as a folder of Parquet files."""


Reply = tuple[int | None, str | None, str | None]


def _fetch_http(req: dict, options: dict) -> Reply:
    import requests as http

    user, password = options.get("username", ""), options.get("password", "")
    headers = {"Authorization": "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode(),
               "Content-Type": "application/json",
               "project_code": options.get("project_code", ""), "filial_id": str(req.get("filial_id") or options.get("filial_id", ""))}
    dated = req.get("window_no") is not None
    params = {"date_begin": req["date_begin"], "date_end": req["date_end"]} if dated else None
    timeout = float(options.get("timeout_dated", 120) if dated else options.get("timeout_snapshot", 180))
    try:
        resp = http.get(req["url"], headers=headers, params=params, timeout=timeout)
    except Exception as exc:  # network failures become rows, not lost tasks
        return None, f"{type(exc).__name__}: {exc}", None
    error = None if resp.status_code == 200 else f"{resp.status_code} {resp.reason}"
    return resp.status_code, error, resp.text


def _fetch_folder(req: dict, options: dict) -> Reply:
    window = "snapshot" if req.get("window_no") is None else str(req["window_no"])
    path = os.path.join(options["folder"], req["entity"], f"{window}.json")
    if not os.path.exists(path):
        return 404, "404 Not Found", None
    with open(path, encoding="utf-8") as fh:
        return 200, None, fh.read()


def _open(path: str):
    """A Parquet file by path or URI."""
    from pyarrow import fs
    from pyarrow.parquet import ParquetFile

    if urlsplit(path).scheme in ("", "file"):
        return ParquetFile(unquote(urlsplit(path).path) if path.startswith("file:") else path)
    system, name = fs.FileSystem.from_uri(path)
    return ParquetFile(system.open_input_file(name))


def _repeat_saved(requests: list[dict]) -> Iterator[tuple[dict, Reply]]:
    """The saved reply of every request; each file is opened once, and only groups of rows with a reply are read."""
    requests.sort(key=lambda x: (x["reply_file"], x["reply_row"]))
    for path, wanted in groupby(requests, key=lambda x: x["reply_file"]):
        file, wanted, first = _open(path), list(wanted), 0
        for group in range(file.num_row_groups):
            size = file.metadata.row_group(group).num_rows
            here = [x for x in wanted if first <= x["reply_row"] < first + size]
            if here:
                rows = file.read_row_group(group, ["http_status", "error", "body"])
                for req in here:
                    yield req, tuple(x[0].as_py() for x in rows.slice(req["reply_row"] - first, 1).columns)
            first += size


class ExportApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [_Requests(i) for i in range(int(self.options["parts"]))]

    def _replies(self, requests: list[dict]) -> Iterator[tuple[dict, Reply]]:
        transport = self.options.get("transport", "http")
        if transport == "saved":
            yield from _repeat_saved(requests)
        else:
            for req in requests:
                yield req, (_fetch_folder if transport == "folder" else _fetch_http)(req, self.options)

    def read(self, partition: _Requests) -> Iterator[tuple]:
        folder = urlsplit(self.options["requests"]).path
        requests = [row for name in sorted(glob.glob(f"{folder}/part={partition.value}/*.parquet"))
                    for row in _open(name).read().to_pylist()]
        asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        for req, (status, error, body) in self._replies(requests):
            yield (*(req[x] for x in ("filial_id", "entity", "run_date", "window_no", "date_begin", "date_end")), asked,
                   status, error, body)
            asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ExportApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "erp_export"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ExportApiReader(dict(self.options))


def _as_requests(plan: DataFrame) -> DataFrame:
    """A plan with all columns of a request. Dates become the text that is sent, and only dated requests have
    bounds; columns the plan lacks are null."""
    kinds = dict(plan.dtypes)

    def column(name: str, kind: str) -> F.Column:
        if name not in kinds:
            value = F.lit(None)
        elif name.startswith("date_") and kinds[name] == "date":
            value = F.date_format(name, "dd.MM.yyyy")
        else:
            value = F.col(name)
        return (F.when(F.col("window_no").isNotNull(), value) if name.startswith("date_") else value).cast(kind).alias(name)

    return plan.select(*[column(*x.split()) for x in REQUEST_SCHEMA.split(", ")])


def fetch_responses(spark: SparkSession, plan: DataFrame, max_concurrent: int = 8, **options) -> DataFrame:
    """Send every request of ``plan`` (``entity``, ``url``, ``window_no``, ``date_begin``, ``date_end`` and, with several
    branches or runs, ``filial_id`` and ``run_date``). Land the result before using it, since each action over this frame
    sends the requests again."""
    place = ("reply_file", F.floor(F.col("reply_row") / SAVED_ROWS)) if options.get("transport") == "saved" else (
        "filial_id", "run_date", "entity", "window_no")
    folder = scratch_dir(spark, "requests")
    (_as_requests(plan).withColumn("part", F.pmod(F.xxhash64(*place), F.lit(max_concurrent))).repartition("part")
     .write.partitionBy("part").parquet(folder))
    spark.dataSource.register(ExportApiSource)
    return spark.read.format("erp_export").options(requests=folder, parts=max_concurrent, **options).load()
