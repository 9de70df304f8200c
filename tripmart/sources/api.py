"""The paged trip API as a Spark data source, fetched in parallel pickup slices.

``spark.read.format("trip_api")`` returns a page log: one row per HTTP fetch,
failures included, in the layout the core loads read. The load window is
split into half-open pickup slices; each slice is one input partition, paged
on an executor at offsets 0, L, 2L, ... until a short page. The request asks
only for the five trip columns (``$select``), lets the server apply the slice
(``$where``) and orders by every selected column (``$order``), so ties cannot
move across a page boundary. A failed or cut-off response is logged and
retried with an exponential backoff; after ``max_retries`` the task fails,
and with it the job, so a partial load is never taken for a finished one.

Options: ``url`` (an ``http(s)://`` endpoint), ``fleet``, ``start`` and ``end`` (ISO text,
the half-open window), ``slice_minutes`` (default 1440), ``slices`` (a JSON
list of ``[start, end]`` pairs instead of regular slicing), ``page_size``
(default 50000), ``pause_seconds`` (between any two requests, default 0),
``lanes`` (how many tasks share the slices and the pause; by default every slice has
a task of its own),
``max_retries`` (default 3), ``timeout_seconds`` (default 60), ``token_env``
(name of an environment variable holding the app token, so the token never
appears in a plan or log) and ``run_id`` (any text; load and page ids derive
from it, from the fleet and from the slice, and by default every run gets ids
of its own, so that logs of several runs can be kept in one table).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripmart.fleets import fleet as as_fleet

PAGE_LOG_SCHEMA = (
    "page_id BIGINT, load_id BIGINT, fleet STRING, slice_start TIMESTAMP, slice_end TIMESTAMP, "
    "page_offset BIGINT, page_limit INT, fetched_at TIMESTAMP, status INT, body STRING"
)
ISO = "%Y-%m-%dT%H:%M:%S"


class Lane(InputPartition):
    """Slices that one task fetches one after another."""

    def __init__(self, index: int, slices: list[tuple[str, str]]):
        super().__init__(index)
        self.index = index
        self.slices = slices


def _parse(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def regular_slices(start: str, end: str, minutes: int) -> list[tuple[str, str]]:
    """Half-open pickup slices of ``minutes`` covering [start, end)."""
    lo, hi, step = _parse(start), _parse(end), dt.timedelta(minutes=minutes)
    out = []
    while lo < hi:
        out.append((lo.strftime(ISO), min(lo + step, hi).strftime(ISO)))
        lo += step
    return out


def request_params(fleet_name: str, start: str, end: str, offset: int, limit: int) -> dict[str, str]:
    fl = as_fleet(fleet_name)
    columns = ", ".join(fl.api_keys)
    return {
        "$select": columns,
        "$where": f"{fl.pickup} >= '{start}' AND {fl.pickup} < '{end}'",
        "$order": ", ".join(f"{c} ASC" for c in (fl.pickup, fl.dropoff, "vendorid", "total_amount", "passenger_count")),
        "$limit": str(limit),
        "$offset": str(offset),
    }


def http_fetch(url: str, params: dict[str, str], token: str | None, timeout: float) -> tuple[int, str | None]:
    """One GET; returns the status and the body text, never raising on HTTP errors."""
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request

    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    if token:
        request.add_header("X-App-Token", token)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error  # an answer too, with a status and a body
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (http.client.HTTPException, OSError) as error:  # no answer, or one cut off midway
        return 599, str(error)


def _is_array(body: str | None) -> int | None:
    """Number of objects in a body that is a JSON array of objects, else None."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
        return None
    return len(value)


def _id_of(name: str) -> int:
    """A positive 63-bit id for a name, so ids of different runs, fleets, slices and fetches don't meet."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) >> 1


class TripApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.fleet = as_fleet(options.get("fleet", "yellow")).name
        self.page_size = int(options.get("page_size", 50000))
        self.pause = float(options.get("pause_seconds", 0))
        self.max_retries = int(options.get("max_retries", 3))
        self.timeout = float(options.get("timeout_seconds", 60))
        self.token_env = options.get("token_env")
        self.run_id = options.get("run_id") or uuid.uuid4().hex
        if "slices" in options:
            self.slices = [tuple(s) for s in json.loads(options["slices"])]
        else:
            self.slices = regular_slices(options["start"], options["end"], int(options.get("slice_minutes", 1440)))

        self.lanes = max(1, min(int(options.get("lanes", len(self.slices))), len(self.slices)))

    def partitions(self) -> list[Lane]:
        return [Lane(i, self.slices[i :: self.lanes]) for i in range(self.lanes)]

    def _fetch(self, start: str, end: str, offset: int) -> tuple[int, str | None]:
        token = os.environ.get(self.token_env) if self.token_env else None
        return http_fetch(self.url, request_params(self.fleet, start, end, offset, self.page_size), token, self.timeout)

    def read(self, partition: Lane) -> Iterator[tuple]:
        # Each lane waits long enough for all others to send a request of theirs.
        time.sleep(self.pause * partition.index)
        for number, (start, end) in enumerate(partition.slices):
            if number:
                time.sleep(self.pause * self.lanes)
            yield from self._slice(start, end)

    def _slice(self, start: str, end: str) -> Iterator[tuple]:
        load = f"{self.run_id}/{self.fleet}/{start}/{end}"
        load_id = _id_of(load)
        slice_start, slice_end = _parse(start), _parse(end)
        fetch_no, offset = 0, 0
        while True:
            for attempt in range(self.max_retries + 1):
                status, body = self._fetch(start, end, offset)
                fetch_no += 1
                yield (
                    _id_of(f"{load}/{fetch_no}"), load_id, self.fleet, slice_start, slice_end,
                    offset, self.page_size, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body,
                )
                rows = _is_array(body) if status == 200 else None
                if rows is not None:
                    break
                if attempt == self.max_retries:
                    raise RuntimeError(
                        f"{self.fleet} slice {start} offset {offset}: no good response "
                        f"after {self.max_retries + 1} attempts (last status {status})"
                    )
                # Exponential backoff, since throttled (429) and busy (503) answers come in bursts.
                time.sleep(max(self.pause * self.lanes, min(60.0, (self.pause or 1.0) * 2**attempt)))
            if rows < self.page_size:
                return
            offset += self.page_size
            time.sleep(self.pause * self.lanes)


class TripApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "trip_api"

    def schema(self) -> str:
        return PAGE_LOG_SCHEMA

    def reader(self, schema) -> TripApiReader:
        return TripApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TripApiSource)


def fetch_pages(spark: SparkSession, url: str, fleet: str, slices: list[tuple[str, str]] | None = None,
                start: str | None = None, end: str | None = None, **options) -> DataFrame:
    """The page log of one fleet's window fetched from the API in parallel slices.

    The frame fetches when it is evaluated; write it to a table once (as the
    page log) rather than evaluating it twice, since a second evaluation is a
    second set of requests.
    """
    register(spark)
    reader = spark.read.format("trip_api").option("url", url).option("fleet", fleet)
    if slices is not None:
        reader = reader.option("slices", json.dumps(slices))
    else:
        reader = reader.option("start", start).option("end", end)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
