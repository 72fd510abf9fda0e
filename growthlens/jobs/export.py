"""Export events to an analytics service."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
    when,
)

from growthlens.functions.dates import epoch_to_date
from growthlens.functions.numeric import zero_if_null, integer_divide
from growthlens.operators.batching import (
    BATCH_SIZE,
    REQUESTS_PER_SECOND,
    SENT,
    BatchSender,
    batch_events,
    group_into_batches,
)
from growthlens.operators.checksums import checksum, with_checksum
from growthlens.operators.export import (
    EXPORT_KEY_COLUMNS,
    event_envelopes,
    flatten_events,
)
from growthlens.operators.reshape import running_total
from growthlens.runtime import ship_package_to_workers, temporary_folder
from growthlens.sources.csv_files import read_csv_files, read_written_csv, write_csv
from growthlens.sources.file_sets import FileSet
from growthlens.sources.folders import Folder
from growthlens.sources.publishing import (
    is_published,
    materialize,
    resolve_published_path,
    publishing,
)
from growthlens.sources.receivers import Receiver, read_batches
from growthlens.sources.table import Table
from growthlens.sources.task_files import create_file, file_exists, open_file

_BATCH_SIZES_SCHEMA = "batch_no long, event_count long"
# `file` is set only for batches written before their number was assigned. The rest are named by batch number.
_MANIFEST_SCHEMA = f"{_BATCH_SIZES_SCHEMA}, file string"

# Metadata file, stored alongside an upload's batches, that identifies their source data and settings.
_ORIGIN_FILE = "_origin.json"

# Number of batches per window partition, so that the ledger's running totals are computed in parallel.
_LEDGER_PAGE_SIZE = 100_000


def prepare_export_file(events: DataFrame, users: DataFrame, target: str) -> DataFrame:
    """Publish the wide export as CSV files with headers and return the rows read back from them."""
    spark = events.sparkSession
    wide_events = flatten_events(events, users)
    with publishing(spark, target) as folder:
        write_csv(wide_events, folder)
    return read_written_csv(spark, folder, wide_events.schema.toNullable())


def write_event_batches(
    wide_events: DataFrame, target: str, *, token: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Publish envelopes as time-ordered JSON arrays, one per `shard=<yyyy-MM>/batch-<number>.json` file.

    Returns the event count and time range of each batch, read back from the written files.
    """
    spark = wide_events.sparkSession
    month = substring_index(epoch_to_date(col("epoch_seconds")).cast("string"), "-", 2)
    envelopes = event_envelopes(wide_events, constants={"token": token}).withColumn(
        "shard", month
    )
    with publishing(spark, target) as folder, temporary_folder(
        spark, "batches"
    ) as scratch:
        batches = batch_events(
            envelopes,
            size=size,
            shard=["shard"],
            order_by=["epoch_seconds"],
            scratch=scratch,
        )
        _write_batch_files(batches, folder).count()
    return (
        read_batches(spark, folder)
        .select("shard", "batch_no", col("envelopes.properties.time").alias("times"))
        .select(
            "shard",
            "batch_no",
            F.size("times").cast("long").alias("event_count"),
            element_at("times", 1).alias("first_epoch"),
            element_at("times", -1).alias("last_epoch"),
        )
    )


def _batch_file_path(folder: str, batch_no: int) -> str:
    return f"{folder}/batch-{batch_no:09d}.json"


def _write_batch_files(batches: DataFrame, folder: str) -> DataFrame:
    """Lazily write one file per batch, under its `shard` folder if any, and return the batch numbers and sizes.

    Files are written when the result is evaluated. Task retries are idempotent because persisted
    row numbers determine the content of each batch.
    """
    root = Folder(batches.sparkSession, folder).make()

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for batch in chunk.to_pylist():
                batch_folder = (
                    f"{root}/shard={batch['shard']}" if "shard" in batch else root
                )
                with create_file(
                    _batch_file_path(batch_folder, batch["batch_no"])
                ) as stream:
                    stream.write(batch["payload"])
            yield chunk.select(["batch_no", "event_count"])

    ship_package_to_workers(batches.sparkSession)
    return batches.withColumn("payload", col("payload").cast("binary")).mapInArrow(
        write_partition, _BATCH_SIZES_SCHEMA
    )


def _write_full_batches(envelopes: DataFrame, folder: str, size: int) -> DataFrame:
    """Lazily write each partition's full batches, returning a row per `file` and then per leftover `envelope`.

    File names are unique to each task attempt, so only the committed attempt's files are referenced.
    """
    root = Folder(envelopes.sparkSession, folder).make()

    def write_batch(joined_envelopes: pa.StringScalar) -> str:
        file_name = f"batch-{uuid.uuid4().hex}.json"
        with create_file(f"{root}/{file_name}") as stream:
            stream.writelines([b"[", joined_envelopes.as_buffer(), b"]"])
        return file_name

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = pa.array([], pa.string())
        for chunk in chunks:
            pending = pa.concat_arrays([pending, chunk["envelope"].cast(pa.string())])
            offsets = range(0, len(pending) + 1, size)
            payloads = pc.binary_join(
                pa.ListArray.from_arrays(list(offsets), pending), ","
            )
            files = pa.array(map(write_batch, payloads), pa.string())
            pending = pending[offsets[-1] :]
            yield pa.record_batch(
                {"file": files, "envelope": pa.nulls(len(files), pa.string())}
            )
        yield pa.record_batch(
            {"file": pa.nulls(len(pending), pa.string()), "envelope": pending}
        )

    ship_package_to_workers(envelopes.sparkSession)
    return envelopes.select("envelope").mapInArrow(
        write_partition, "file string, envelope string"
    )


def _write_batches_and_manifest(envelopes: DataFrame, folder: str, size: int) -> None:
    """Write unordered batches and their manifest, shuffling only leftover rows (less than one batch per task).

    Only three aggregates per task are collected to the driver to number the files and leftover rows.
    """
    spark = envelopes.sparkSession
    row_id = col("serial")
    id_columns = {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
    with temporary_folder(spark, "batches") as scratch:
        staged = materialize(
            _write_full_batches(envelopes, folder, size).withColumns(id_columns),
            f"{scratch}/rows",
        )
        task_stats = (
            staged.groupBy("task")
            .agg(F.min(row_id), count("file"), count("envelope"))
            .toArrow()
        )
        task_ids, min_row_ids, n_files, n_leftover = (
            column.to_numpy() for column in task_stats.columns
        )
        offsets = {
            "file_shift": np.cumsum(n_files) - n_files,
            "rest_shift": np.cumsum(n_leftover) - n_leftover - n_files,
        }
        offsets = pa.table(
            {"task": task_ids}
            | {name: offset - min_row_ids for name, offset in offsets.items()}
        )
        with_offsets = staged.join(spark.createDataFrame(offsets), "task")
        full_batches = with_offsets.filter(col("file").isNotNull()).select(
            (row_id + col("file_shift") + 1).alias("batch_no"),
            lit(size).cast("long").alias("event_count"),
            "file",
        )
        leftovers = with_offsets.filter(col("file").isNull()).withColumn(
            "position", row_id + col("rest_shift")
        )
        leftover_batches = group_into_batches(leftovers, size=size).withColumn(
            "batch_no", col("batch_no") + int(n_files.sum())
        )
        manifest = full_batches.unionByName(
            _write_batch_files(leftover_batches, folder), allowMissingColumns=True
        )
        manifest.write.parquet(f"{folder}/manifest")


class ResumableUpload:
    """Manages the batches, receipts and ledger of the current upload under `state_path`.

    Batches are built once and persisted as files, so their numbers and contents are stable across
    restarts and retries. A receipt is written immediately after each response, so a crash or a lost
    executor resends at most one in-flight request per task.

    An upload is identified by its events and token. Changing either starts a new upload with its own
    ledger, in a new folder alongside the previous ones.
    """

    def __init__(self, spark: SparkSession, state_path: str):
        self._spark = spark
        self._state = state_path

    def prepare(
        self,
        wide_events: DataFrame,
        *,
        token: str,
        size: int = BATCH_SIZE,
        files_version: str | None = None,
    ) -> None:
        """Split `wide_events` into batches for a new upload, unless the events and settings are unchanged.

        Events are compared using an order-independent checksum. This requires a full scan, which is
        skipped if the source's `files_version` matches that of the current upload.
        """
        settings_hash = hashlib.sha256(
            json.dumps([token, size, wide_events.columns]).encode()
        ).hexdigest()
        metadata = (
            json.loads(self._folder().read_text(_ORIGIN_FILE))
            if is_published(self._spark, self._state)
            else {}
        )
        if metadata.get("settings") == settings_hash:
            if (files_version and files_version == metadata["files"]) or checksum(
                wide_events
            ) == metadata["events"]:
                return
        with publishing(self._spark, self._state) as folder:
            observed, get_checksum = with_checksum(wide_events)
            _write_batches_and_manifest(
                event_envelopes(observed, constants={"token": token}), folder, size
            )
            metadata = {
                "settings": settings_hash,
                "files": files_version,
                "events": get_checksum(),
            }
            Folder(self._spark, folder).create_text(_ORIGIN_FILE, json.dumps(metadata))

    def batches(self) -> DataFrame:
        """Return the `batch_no`, `event_count` and `file` of each batch in the manifest."""
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._folder().path}/manifest"
        )

    def send(
        self,
        receiver: Receiver,
        *,
        requests_per_second: float = REQUESTS_PER_SECOND,
        up_to_batch: int | None = None,
        resend_failed: bool = False,
    ) -> None:
        """Send batches that have no receipt to `receiver`, rate-limited to `requests_per_second` across all tasks.

        `up_to_batch` caps the batch number, for example to stay within a daily quota. Throttled requests
        are retried until they succeed or fail. Failed batches are skipped unless `resend_failed` is set,
        which retries each of them once.
        """
        sender = BatchSender.for_job(
            receiver, requests_per_second, self._spark, self._state
        )
        upload_uri = self._folder().uri()
        ledger = self._ledger()
        ledger_version = ledger.version

        def send_once(
            batch_no: int, event_count: int, file: str | None, status: str | None = None
        ) -> dict:
            receipt_uri = _batch_file_path(f"{upload_uri}/receipts", batch_no)
            if file_exists(receipt_uri):
                with open_file(receipt_uri) as stream:
                    receipt = json.load(stream)
                # Resend only failures already recorded in the ledger, and only once even if the task is retried.
                if (
                    not status
                    or receipt["status"] == SENT
                    or receipt["ledger_version"] == ledger_version
                ):
                    return receipt
            with open_file(
                f"{upload_uri}/{file}"
                if file
                else _batch_file_path(upload_uri, batch_no)
            ) as stream:
                outcome = sender.send(batch_no, event_count, stream.read().decode())
            with create_file(receipt_uri) as stream:
                stream.write(
                    json.dumps(outcome | {"ledger_version": ledger_version}).encode()
                )
            return outcome

        pending = self.batches()
        if up_to_batch is not None:
            pending = pending.filter(col("batch_no") <= up_to_batch)
        if ledger.exists:
            should_send = col("status").isNull() | (
                (col("status") != SENT) & resend_failed
            )
            pending = pending.join(
                ledger.read().select("batch_no", "status"), "batch_no", "left"
            ).filter(should_send)
            if pending.isEmpty():
                return
        ledger.append(sender.for_each(pending, send_once))

    def _folder(self) -> Folder:
        return Folder(self._spark, resolve_published_path(self._spark, self._state))

    def _ledger(self) -> Table:
        return Table(self._spark, f"{self._folder().path}/ledger", key=["batch_no"])

    def ledger(self) -> DataFrame:
        """Return the latest status of each attempted batch with running event totals. Does not send any requests."""
        is_sent = col("status") == SENT
        conditions = {"sent_so_far": is_sent, "failed_so_far": ~is_sent}
        entries = (
            self._ledger()
            .read()
            .withColumns(
                {
                    name: when(condition, col("event_count")).otherwise(0)
                    for name, condition in conditions.items()
                }
                | {"page": integer_divide(col("batch_no"), _LEDGER_PAGE_SIZE)}
            )
        )
        # Compute running totals per page, so only one row per page goes through the unpartitioned window.
        preceding_pages = Window.orderBy("page").rowsBetween(
            Window.unboundedPreceding, -1
        )
        page_offsets = entries.groupBy("page").agg(
            *[
                zero_if_null(F.sum(F.sum(name)).over(preceding_pages)).alias(
                    f"carried_{name}"
                )
                for name in conditions
            ]
        )
        return entries.join(page_offsets, "page").select(
            "batch_no",
            "event_count",
            "status",
            "message",
            *[
                (
                    col(f"carried_{name}") + running_total(name, ["page"], "batch_no")
                ).alias(name)
                for name in conditions
            ],
        )


def export_events(
    spark: SparkSession,
    source: str,
    state_path: str,
    *,
    token: str,
    receiver: Receiver,
    requests_per_second: float = REQUESTS_PER_SECOND,
    resend_failed: bool = False,
    ragged: bool = False,
) -> DataFrame:
    """Upload the wide CSV export in `source` through `receiver` and return the ledger.

    All columns other than the four key columns are event properties. Rerunning with the same
    `state_path` sends only unsent batches, plus failed ones if `resend_failed` is set. If the events
    in `source` or the token have changed, everything is sent as a new upload.

    With `ragged`, property columns may differ between files (for example, when clients add properties
    over time) and records may omit trailing fields. Every file must contain the key columns.
    """
    files = FileSet(spark, [resolve_published_path(spark, source)])
    upload = ResumableUpload(spark, state_path)
    wide_events = read_csv_files(
        files, by_name=ragged, required=EXPORT_KEY_COLUMNS, pad_short_rows=ragged
    )
    upload.prepare(wide_events, token=token, files_version=files.summary.version)
    upload.send(
        receiver, requests_per_second=requests_per_second, resend_failed=resend_failed
    )
    return upload.ledger()
