"""Executor-side sinks for event batches, and readers for batches that were written to files."""

from __future__ import annotations

import base64
import hashlib
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Sequence
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, regexp_extract

from growthlens.sources.folders import Folder
from growthlens.sources.task_files import create_file, file_exists

# Takes a batch number and its JSON array. Returns None to accept the batch, or the reason for rejecting it.
Receiver = Callable[[int, str], str | None]


class Throttled(Exception):
    """Raised by a receiver to request that the batch be retried after at least `retry_after` seconds."""

    def __init__(self, retry_after: float = 0):
        super().__init__(retry_after)
        self.retry_after = retry_after


def http_receiver(url: str, secret: str, *, timeout_seconds: float = 30) -> Receiver:
    """Return a receiver that posts each batch to an import endpoint, with `secret` as the basic auth username.

    HTTP 429 raises `Throttled`. Any other non-200 status rejects the batch.
    """
    credentials = base64.b64encode(f"{secret}:".encode()).decode()

    def send(batch_no: int, payload: str) -> str | None:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}, method="POST"
        )
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
            if response.status == HTTPStatus.TOO_MANY_REQUESTS:
                raise Throttled(
                    _seconds_to_wait(response.headers.get("Retry-After", ""))
                )
            return (
                None
                if response.status == HTTPStatus.OK
                else f"HTTP {response.status}: {body}"
            )

    return send


def _seconds_to_wait(retry_after: str) -> float:
    """Parse a Retry-After header, which holds either a number of seconds or an HTTP date, into a delay."""
    if retry_at := parsedate_tz(retry_after):
        return max(0, mktime_tz(retry_at) - time.time())
    return int(retry_after) if retry_after.isdecimal() else 0


def folder_receiver(
    spark: SparkSession, folder: str, *, keep_repeats: bool = False
) -> Receiver:
    """Return a receiver that writes each batch to a shared `folder` as `batch-<number>-<digest>.json`.

    Files are created atomically. Resent batches are deduplicated by file name unless `keep_repeats`
    is set. Another upload's batch with the same number but different content is always kept.
    """
    root = Folder(spark, folder).make()

    def send(batch_no: int, payload: str) -> None:
        content = payload.encode()
        digest = (
            uuid.uuid4().hex if keep_repeats else hashlib.sha256(content).hexdigest()
        )
        uri = f"{root}/batch-{batch_no:09d}-{digest[:16]}.json"
        if not file_exists(uri):
            with create_file(uri) as stream:
                stream.write(content)

    return send


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """`shard`, `batch_no` and the key fields of the `envelopes` of each file `shard=*/batch-*.json`."""
    shard, batch_no = (
        regexp_extract("_metadata.file_path", r"/shard=([^/]+)/batch-(\d+)\.json\z", n)
        for n in (1, 2)
    )
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    columns = {
        "shard": shard,
        "batch_no": batch_no.cast("long"),
        "envelopes": _parsed("value"),
    }
    return files_df.withColumns(columns).drop("value")


def read_envelopes(
    spark: SparkSession, folder: str, *, properties: Sequence[str] = ()
) -> DataFrame:
    """Read one row per envelope in `folder`, with `event_type`, `distinct_id`, `time`, `insert_id` and `properties`."""
    return (
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(inline(_parsed("value", properties)))
        .select(col("event").alias("event_type"), "properties.*")
        .withColumnRenamed("$insert_id", "insert_id")
    )


def _parsed(payload_col: str, properties: Sequence[str] = ()) -> Column:
    string_fields = ", ".join(
        f"`{name}`: string" for name in ("$insert_id", *properties)
    )
    envelope_schema = f"struct<event: string, properties: struct<distinct_id: string, time: long, {string_fields}>>"
    return from_json(payload_col, f"array<{envelope_schema}>", {"mode": "FAILFAST"})
