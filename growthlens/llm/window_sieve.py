"""Detection of candidate duplicate windows in pieces of text, when each window is its own anchor.

One row per window would take many times the size of the text, and incur that cost twice. Instead,
anchors are shuffled once as packed records, and only duplicates are unpacked into rows. As elsewhere,
anchors are only used to partition text: the suffix arrays determine which windows match exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, length

from growthlens.llm.anchors import find_anchor_runs
from growthlens.llm.arrays import (
    split_batches_by_size,
    to_binary_array,
    flatten_bytes,
    run_bounds,
)
from growthlens.llm.frames import map_batches

_RECORD = np.dtype(
    [("anchor", "<i8"), ("piece", "<i8"), ("start", "<i4"), ("n_windows", "<i4")]
)
_WINDOWS_PER_BUCKET = 500_000
# Odd multiplier that spreads piece IDs over the 64-bit range, so different pieces do not get adjacent owner IDs.
_OWNER_STEP = 0x2545F4914F6CDD1D
_RUNS = "piece long, runs array<struct<start: long, n_windows: long, owner: long>>"


def find_duplicate_runs(
    pieces: DataFrame, *, window: int, block: int, seed: int
) -> DataFrame:
    """Return, for each `piece`, the `runs` of windows in its `bytes` whose hash occurs more than once.

    A run's `owner` identifies the `block` of the first piece with that hash. Hashes are partitioned
    into buckets with a bounded number of distinct values, and a bucket retains only the first record
    per hash, so its state stays small even when a window occurs in every piece.
    """
    n_buckets = math.ceil(
        pieces.agg(F.sum(length("bytes") - window + 1)).first()[0] / _WINDOWS_PER_BUCKET
    )
    n_partitions = min(
        n_buckets, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket_hashes = partial(
        _bucket_window_hashes, window=window, seed=seed, n_buckets=n_buckets
    )
    packed = map_batches(
        pieces.select("piece", "bytes"),
        bucket_hashes,
        "bucket long, first_piece long, records binary",
    )
    partitioned = packed.repartitionById(
        n_partitions, (col("bucket") % n_partitions).cast("int")
    )
    duplicates = map_batches(
        partitioned.sortWithinPartitions("bucket", "first_piece"),
        partial(_find_duplicate_hashes, block=block),
        _RUNS,
    )
    return duplicates.groupBy("piece").agg(flatten(collect_list("runs")).alias("runs"))


def _bucket_window_hashes(
    batches: Iterator[pa.RecordBatch], window: int, seed: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bytes", _WINDOWS_PER_BUCKET):
        runs = find_anchor_runs(*flatten_bytes(batch["bytes"]), window, window, seed)
        fields = [
            runs.anchor,
            batch["piece"].to_numpy()[runs.row],
            runs.start,
            runs.n_windows,
        ]
        records = np.rec.fromarrays(fields, dtype=_RECORD)[
            np.argsort(runs.anchor % n_buckets, kind="stable")
        ]
        offsets = run_bounds(records["anchor"] % n_buckets)
        first_records = records[offsets[:-1]]
        packed = to_binary_array(
            np.asarray(records).view(np.uint8), offsets * _RECORD.itemsize
        )
        columns = [
            first_records["anchor"] % n_buckets,
            first_records["piece"].copy(),
            packed,
        ]
        yield pa.record_batch(columns, ["bucket", "first_piece", "records"])


def _find_duplicate_hashes(
    batches: Iterator[pa.RecordBatch], block: int
) -> Iterator[pa.RecordBatch]:
    current_bucket = None
    first_records = np.empty(0, _RECORD)
    is_duplicate = np.empty(0, bool)
    for batch in split_batches_by_size(
        batches, "records", _WINDOWS_PER_BUCKET * _RECORD.itemsize
    ):
        (data, offsets), buckets = (
            flatten_bytes(batch["records"]),
            batch["bucket"].to_numpy(),
        )
        for start, stop in pairwise(run_bounds(buckets)):
            if buckets[start] != current_bucket:
                current_bucket = buckets[start]
                first_records = first_records[:0]
                is_duplicate = is_duplicate[:0]
            records = np.concatenate(
                [first_records, data[offsets[start] : offsets[stop]].view(_RECORD)]
            )
            order = np.argsort(records["anchor"], kind="stable")
            records, was_emitted = (
                records[order],
                np.pad(is_duplicate, (0, len(records) - len(first_records)))[order],
            )
            group_offsets = run_bounds(records["anchor"])
            first_records = records[group_offsets[:-1]]
            group_sizes = np.diff(group_offsets)
            is_duplicate = (
                (group_sizes > 1)
                | (first_records["n_windows"] > 1)
                | was_emitted[group_offsets[:-1]]
            )
            owners = np.repeat(
                first_records["piece"] * _OWNER_STEP + first_records["start"] // block,
                group_sizes,
            )
            should_emit = np.repeat(is_duplicate, group_sizes) & ~was_emitted
            yield _group_runs_by_piece(records[should_emit], owners[should_emit])


def _group_runs_by_piece(records: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(records["piece"])
    piece, start, n_windows = (
        records[name][order].astype(np.int64)
        for name in ("piece", "start", "n_windows")
    )
    runs = pa.StructArray.from_arrays(
        [start, n_windows, owners[order]], ["start", "n_windows", "owner"]
    )
    offsets = run_bounds(piece)
    return pa.record_batch(
        {"piece": piece[offsets[:-1]], "runs": pa.ListArray.from_arrays(offsets, runs)}
    )
