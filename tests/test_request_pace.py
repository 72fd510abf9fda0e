"""Batch senders use the full rate limit without exceeding it."""

import math
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from growthlens.operators.batching import BatchSender
from tests.builders import values


@pytest.mark.parametrize("cores", [1, 3, 6, 8, 12, 16, 64])
def test_per_task_rates_sum_to_rate_limit(cores):
    sender = BatchSender(print, 20, max_tasks=cores)
    assert sender.tasks <= cores and sender.tasks / sender.interval == pytest.approx(20)


@pytest.mark.parametrize(
    ("delays", "most_seconds"), [([0.05], 11.6), ([0.09, 0, 0, 0.02, 0, 0, 0.3], 16)]
)
def test_slow_requests_maintain_throughput_without_bursts(
    monkeypatch, delays, most_seconds
):
    elapsed, arrival_times = [], []

    def receive(batch_no: int, payload: str) -> None:
        elapsed.append(delays[batch_no % len(delays)])
        arrival_times.append(sum(elapsed))

    fake_clock = SimpleNamespace(monotonic=lambda: sum(elapsed), sleep=elapsed.append)
    monkeypatch.setattr("growthlens.operators.batching.time", fake_clock)
    sender = BatchSender(receive, 10)
    for batch_no in range(100):
        sender.send(batch_no, 1, "[]")
    assert (
        min(
            later - earlier for earlier, later in zip(arrival_times, arrival_times[10:])
        )
        >= 1 - 1e-9
    )
    assert arrival_times[-1] < most_seconds


def test_every_tenth_batch_is_distributed_evenly_across_tasks(spark):
    sender = BatchSender(lambda batch_no, payload: None, math.inf, max_tasks=4)
    batches = spark.range(2_000).selectExpr(
        "id AS batch_no", "1L AS event_count", "'[]' AS payload"
    )
    sent = values(
        sender.for_each(batches, sender.send).withColumn("task", spark_partition_id()),
        "batch_no",
        "task",
    )
    assert Counter(task for _, task in sent) == dict.fromkeys(range(4), 500)
    assert (
        max(Counter(task for batch_no, task in sent if batch_no % 10 == 1).values())
        < 200 / 4 * 1.5
    )
