"""Group event envelopes into numbered batches and send them to a receiver."""

from __future__ import annotations

import math
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from growthlens.functions.numeric import integer_divide
from growthlens.operators.reshape import join_groups, running_total
from growthlens.runtime import scratch_folder, ship_package_to_workers
from growthlens.sources.folders import Folder
from growthlens.sources.pauses import SharedBackoff
from growthlens.sources.publishing import materialize
from growthlens.sources.receivers import Receiver, Throttled

# Service limits on events per request and requests per second, and the truncation length for rejection messages.
BATCH_SIZE = 2_000
REQUESTS_PER_SECOND = 5
MAX_ERROR_MESSAGE_CHARS = 200

SENT = "sent"
REJECTED = "rejected"
ERROR = "error"

DELIVERY_RESULT_SCHEMA = (
    "batch_no long, event_count long, status string, message string"
)
_DELIVERY_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "batch_no": pa.int64(),
        "event_count": pa.int64(),
        "status": pa.string(),
        "message": pa.string(),
    }
)


def number_rows(
    df: DataFrame,
    *,
    within: Sequence[str] = (),
    order_by: Sequence[str] = (),
    scratch: str | None = None,
) -> DataFrame:
    """Add `position`, a consecutive zero-based row number per group. The order is arbitrary without `order_by`.

    Unlike a window, this never forces a group into one task: it range-partitions and sorts if needed, then
    calls `number_presorted_rows`. The result depends on tables in `scratch`, which defaults to a new folder.
    """
    sort_keys = [*within, *order_by]
    if sort_keys:
        # Use the input partition ID as a tiebreaker so rows with equal keys can be split across partitions.
        df = (
            df.withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .drop("origin")
        )
    return number_presorted_rows(
        df,
        within=within,
        scratch=scratch or scratch_folder(df.sparkSession, "numbered"),
    )


def number_presorted_rows(
    df: DataFrame, *, within: Sequence[str], scratch: str
) -> DataFrame:
    """Add each row's `position` in its group. Within a partition, the rows of a group must be contiguous.

    Rows are numbered within each partition, then offset by the group's row count in earlier
    partitions. The local IDs are first materialized in the shared folder `scratch`, so recomputation
    after an executor loss cannot change them between computing and applying the offsets.
    """
    local_ids = {"piece": spark_partition_id(), "serial": monotonically_increasing_id()}
    materialized = materialize(df.withColumns(local_ids), f"{scratch}/rows")
    # One row per group and partition.
    offsets = (
        materialized.groupBy(*within, "piece")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            *within,
            "piece",
            (running_total("size", within, "piece") - 1 - col("last_serial")).alias(
                "shift"
            ),
        )
    )
    # Materialize the offsets so Spark knows their size and, if small, broadcasts them without first shuffling the rows.
    return (
        join_groups(
            materialized, materialize(offsets, f"{scratch}/shifts"), [*within, "piece"]
        )
        .withColumn("position", col("serial") + col("shift"))
        .drop("piece", "serial", "shift")
    )


def batch_events(
    envelopes: DataFrame,
    *,
    size: int = BATCH_SIZE,
    shard: Sequence[str] = (),
    order_by: Sequence[str] = (),
    scratch: str | None = None,
) -> DataFrame:
    """Split each shard's envelopes into batches of `size`, with a 1-based `batch_no`, `event_count` and JSON `payload`.

    Only the last batch of a shard can be partial. Shards are coarse partitions such as months, numbering
    in the thousands at most. The result depends on tables in `scratch`, which defaults to a new folder.
    """
    df = envelopes.select(*shard, *order_by, "envelope")
    return group_into_batches(
        number_rows(df, within=shard, order_by=order_by, scratch=scratch),
        size=size,
        shard=shard,
    )


def group_into_batches(
    envelopes: DataFrame, *, size: int, shard: Sequence[str] = ()
) -> DataFrame:
    """Group envelopes that already have a `position` into batches, as described in `batch_events`."""
    position = col("position")
    sorted_envelopes = sort_array(collect_list(struct(position, "envelope")))[
        "envelope"
    ]
    batches = envelopes.groupBy(
        *shard, (integer_divide(position, size) + 1).alias("batch_no")
    )
    return batches.agg(count("*").alias("event_count"), _json_array(sorted_envelopes))


def pack_envelopes(envelopes: DataFrame, *, size: int = BATCH_SIZE) -> DataFrame:
    """Pack consecutive rows of each partition into unnumbered JSON arrays (`payload`) of 1 to `size` envelopes."""
    numbered = envelopes.select(
        "envelope",
        integer_divide(monotonically_increasing_id(), size).alias("array_no"),
    )
    return (
        numbered.groupBy("array_no")
        .agg(_json_array(collect_list("envelope")))
        .drop("array_no")
    )


def _json_array(envelopes: Column) -> Column:
    return concat(lit("["), array_join(envelopes, ","), lit("]")).alias("payload")


class _RateLimiter:
    """Per-task rate limiter that allows at most one request every `interval` seconds.

    The interval is measured from the start of a request, so processing time counts toward it. A request
    can reach the service at any time before its response, so the next one also waits until the number
    of responses in the last second is below the task's quota. This prevents latency from causing bursts.
    """

    def __init__(self, interval: float):
        self._interval = interval
        self._share = max(1, round(1 / interval)) if interval else 1
        # Delay the first request, since a previous attempt of this task may have just used up its quota.
        self._next_start = time.monotonic() + self._share * interval
        self._answers: deque[float] = deque(maxlen=self._share)

    def seconds_left(self) -> float:
        """Return the seconds remaining until the next request is allowed."""
        return self._next_start - time.monotonic()

    def request(self, receiver: Receiver, batch_no: int, payload: str) -> str | None:
        """Call `receiver`, counting the request against the rate limit even if it fails."""
        self._next_start = time.monotonic() + self._interval
        try:
            return receiver(batch_no, payload)
        finally:
            self._answers.append(time.monotonic())
            if len(self._answers) == self._share:
                self._next_start = max(
                    self._next_start, self._answers[0] + self._share * self._interval
                )


@dataclass(frozen=True)
class BatchSender:
    """Sends batches to a `receiver` from parallel tasks, with a combined rate limit of `requests_per_second`.

    Each task has a fixed quota that applies to every request, including retries and the first one.
    Tasks therefore need no coordination, and a restarted task cannot cause a burst. Throttled batches
    are retried with exponential backoff, and the job fails if that takes longer than `patience_seconds`.

    A retry-after delay from the service applies to the whole job. It is shared through `pause`, which
    every task checks before each request.
    """

    receiver: Receiver
    requests_per_second: float = REQUESTS_PER_SECOND
    max_tasks: int = 1
    patience_seconds: float = 3_600
    pause: SharedBackoff | None = None

    @classmethod
    def for_job(
        cls,
        receiver: Receiver,
        requests_per_second: float,
        spark: SparkSession,
        folder: str,
    ) -> BatchSender:
        """Create a sender with up to one task per core and shared backoff state in `folder`."""
        shared_backoff = SharedBackoff(f"{Folder(spark, folder).make()}/paused_until")
        return cls(
            receiver,
            requests_per_second,
            spark.sparkContext.defaultParallelism,
            pause=shared_backoff,
        )

    def __post_init__(self) -> None:
        if not self.requests_per_second > 0:
            raise ValueError("requests_per_second must be positive.")

    @property
    def tasks(self) -> int:
        """The number of concurrent tasks, reduced by up to half if that raises the sum of their integer quotas."""
        task_limit = int(max(1, min(self.max_tasks, self.requests_per_second)))
        if math.isinf(self.requests_per_second):
            return task_limit
        return max(
            range(task_limit, (task_limit - 1) // 2, -1),
            key=lambda n: self.requests_per_second // n * n,
        )

    @property
    def interval(self) -> float:
        """The seconds between a task's requests. Integer quotas keep every one-second window within the limit."""
        task_rate = self.requests_per_second / self.tasks
        return 0 if math.isinf(task_rate) else 1 / (math.floor(task_rate) or task_rate)

    @cached_property
    def _pace(self) -> _RateLimiter:
        """The rate limiter. Each task has its own copy of the sender, and therefore its own limiter."""
        return _RateLimiter(self.interval)

    def send(self, batch_no: int, event_count: int, payload: str) -> dict:
        """Send one all-or-nothing batch and return its `DELIVERY_RESULT_SCHEMA` row. Only throttling is retried."""
        result = {"batch_no": batch_no, "event_count": event_count}
        wait_for_backoff = self.pause.wait if self.pause else time.sleep
        backoff_seconds = 0
        waited_seconds = 0
        deadline = time.monotonic() + self.patience_seconds
        while True:
            time.sleep(
                max(0, backoff_seconds - waited_seconds, self._pace.seconds_left())
            )
            wait_for_backoff(0)
            try:
                rejection = self._pace.request(self.receiver, batch_no, payload)
            except Throttled as throttled:
                if time.monotonic() + throttled.retry_after > deadline:
                    raise
                wait_for_backoff(waited_seconds := throttled.retry_after)
                backoff_seconds = min(
                    1.5 * max(backoff_seconds, 1 / self.requests_per_second) + 0.01, 60
                )
            except Exception as error:
                return result | {"status": ERROR, "message": str(error)}
            else:
                status = SENT if rejection is None else REJECTED
                return result | {
                    "status": status,
                    "message": rejection and rejection[:MAX_ERROR_MESSAGE_CHARS],
                }

    def for_each(self, batches: DataFrame, deliver: Callable[..., dict]) -> DataFrame:
        """Call `deliver` with each batch's columns in at most `tasks` tasks, returning `DELIVERY_RESULT_SCHEMA` rows."""

        def deliver_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                rows = (
                    record_batch.slice(i, 1).to_pylist()[0]
                    for i in range(len(record_batch))
                )
                yield pa.RecordBatch.from_pylist(
                    [deliver(**row) for row in rows], _DELIVERY_RESULT_ARROW_SCHEMA
                )

        ship_package_to_workers(batches.sparkSession)
        # Assign batches round-robin with a hashed offset per round, so periodic slow batches don't skew a few tasks.
        offset = F.hash(integer_divide(col("batch_no"), self.tasks)).cast("long")
        partitioned = batches.repartitionById(
            self.tasks, pmod(offset + col("batch_no"), lit(self.tasks)).cast("int")
        )
        return partitioned.sortWithinPartitions("batch_no").mapInArrow(
            deliver_partition, DELIVERY_RESULT_SCHEMA
        )


def deliver_batches(
    batches: DataFrame,
    receiver: Receiver,
    *,
    requests_per_second: float = REQUESTS_PER_SECOND,
) -> DataFrame:
    """Send every batch to `receiver` from the executors, returning one row with `status` and `message` per batch.

    Failures are recorded without stopping the other batches. Every action on the result resends the batches,
    as does a task retry; `jobs.export.ResumableUpload` stores delivery receipts to guard against both.
    """
    spark = batches.sparkSession
    sender = BatchSender.for_job(
        receiver, requests_per_second, spark, scratch_folder(spark, "senders")
    )
    return sender.for_each(
        batches.select("batch_no", "event_count", "payload"), sender.send
    )
