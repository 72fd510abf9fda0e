"""Backfill a streaming job by replaying a stored table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    percentile,
    pmod,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from growthlens.functions.dates import day_start
from growthlens.functions.text import column_named
from growthlens.runtime import run_concurrently, temporary_folder
from growthlens.sources.folders import Folder
from growthlens.streaming.plumbing import run_available_now, read_inbox


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    *,
    arrival: str | None = None,
    n_batches: int = 3,
    state_stores: int | None = None,
) -> None:
    """Backfill a streaming `job` with the unmodified rows of `df`, split into `n_batches` of similar size.

    The job stops after each batch and restarts from its checkpoint for the next, as it would under
    a scheduler. Batches are ordered by the `arrival` timestamp column, if given. The number of
    `state_stores` is fixed for the lifetime of the checkpoint, so size it for the live stream.
    """
    spark = df.sparkSession
    batch_filters = (
        _arrival_range_filters(df, arrival, n_batches)
        if arrival
        else _content_hash_filters(df, n_batches)
    )
    with temporary_folder(spark, "replay") as temp_dir:
        staging = Folder(spark, temp_dir)

        def stage_batch(index: int) -> None:
            df.filter(batch_filters[index]).write.parquet(f"{temp_dir}/waiting/{index}")

        run_concurrently(spark, stage_batch, range(n_batches))
        staging.make("inbox")
        writer = job(read_inbox(spark, f"{temp_dir}/inbox", df.schema))
        for index in range(n_batches):
            staging.move(f"waiting/{index}", f"inbox/{index}")
            run_available_now(spark, writer, state_stores=state_stores)


def _arrival_range_filters(df: DataFrame, arrival: str, n_batches: int) -> list[Column]:
    """Return one filter per batch: consecutive whole-day ranges, the first and last unbounded to cover every row."""
    epoch_day = unix_date(to_date(arrival))
    quantiles = [index / n_batches for index in range(1, n_batches)]
    days = (
        df.groupBy(epoch_day.alias("day"))
        .count()
        .agg(percentile("day", quantiles, col("count")))
        .first()[0]
    )
    cutoffs = [
        day_start(date_from_unix_date(lit(int(day))))
        for day in days or [0] * len(quantiles)
    ]
    has_arrived = [
        lit(False),
        *[col(arrival).isNotNull() & (col(arrival) < ts) for ts in cutoffs],
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(has_arrived)]


def _content_hash_filters(df: DataFrame, n_batches: int) -> list[Column]:
    """Return one row-hash filter per batch, for data with no arrival timestamp. Each row matches exactly one."""
    batch_index = pmod(F.hash(*map(column_named, df.columns)), lit(n_batches))
    return [batch_index == index for index in range(n_batches)]
