"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its squared
piece lengths). Pieces are placed in descending order of length. Among the sequences where a piece fits
all three limits, it is assigned to the one that minimizes the weighted norm of the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from growthlens.llm.arrays import (
    split_batches_by_size,
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
)
from growthlens.llm.frames import map_batches, temp_column_name, stored, id_as_long
from growthlens.llm.segments import BATCH_BYTES
from growthlens.llm.vocabulary import Vocabulary
from growthlens.runtime import scratch_folder

# Number of low bits in a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_BITS = 36


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, documents and attention cost, with weights for scoring unused capacity.

    `attention` defaults to the cost of a single full-length piece. If it is set lower, a piece that
    exceeds it cannot be split further and is placed in its own sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    def demand(self, length: int) -> tuple[int, int, int]:
        """Return the token, document and attention capacity required by a piece of `length` tokens."""
        if length > self.tokens:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.tokens}."
            )
        return length, 1, min(length**2, self.limits[2])


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, *, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id` and split only documents longer than `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian unsigned 32-bit
    integers). Only the first piece of a document can be shorter than `max_tokens`. Every row is treated
    as a document, including duplicates and rows with a null id. Null or empty text yields only `end_id`.
    Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, doc_bounds = vocabulary.encode(batch["text"], end_id)
            n_full, remainder = np.divmod(np.diff(doc_bounds) - 1, max_tokens)
            rows = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_index = concat_ranges(np.zeros_like(n_full), n_full + 1)
            length = np.where(piece_index == 0, remainder[rows] + 1, max_tokens)
            piece_bounds = lengths_to_bounds(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_bounds[:-1] - doc_bounds[rows],
                    "length": length,
                    "ids": to_binary_array(ids, piece_bounds),
                }
            )

    texts = docs.select(id_as_long(docs), "text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`; pieces are contiguous from offset 0 in each sequence.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, which are packed independently.
    Each shard has a representative length distribution, and sharding wastes less than one sequence per shard.
    The input is materialized first so that tokenization runs once and task retries are deterministic.

    Pieces of equal length are ordered by `doc_id` and `piece`, and ties between sequences go to the one
    opened first. Duplicate rows are packed individually, and null ids get no special handling. Existing
    `sequence_id` and `offset` columns are overwritten; all others are preserved. Empty input yields no sequences.
    """
    shard_col = temp_column_name("shard")
    input_df = pieces.drop("sequence_id", "offset")
    # Hash the row position rather than the content so that duplicate rows also spread across shards.
    hashed = input_df.withColumn(shard_col, xxhash64(monotonically_increasing_id()))
    hashed = stored(hashed, scratch_folder(pieces.sparkSession, "pieces"))
    n_shards = max(1, math.ceil(hashed.count() / pieces_per_shard))
    sharded = hashed.withColumn(shard_col, pmod(shard_col, lit(n_shards)))
    n_tasks = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = sharded.repartitionById(
        n_tasks, (col(shard_col) % n_tasks).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(
        shard_col, desc("length"), "doc_id", "piece"
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sequences = None, None
        for batch in batches:
            shards, lengths = batch[shard_col].to_numpy(), batch["length"].to_pylist()
            placements = np.empty((len(batch), 2), np.int64)
            for start, stop in pairwise(run_bounds(shards)):
                if shards[start] != current_shard:
                    current_shard, sequences = shards[start], OpenSequences(capacity)
                placements[start:stop] = [
                    sequences.place(length) for length in lengths[start:stop]
                ]
            batch = batch.append_column(
                "sequence_id", pa.array(shards << _SEQUENCE_BITS | placements[:, 0])
            )
            yield batch.append_column(
                "offset", pa.array(placements[:, 1])
            ).drop_columns(shard_col)

    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return map_batches(
        ordered,
        pack_batches,
        StructType([*input_df.schema.toNullable(), *placement_fields]),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus per-piece `doc_ids` and `lengths` for the attention mask."""
    members = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )


class OpenSequences:
    """Tracks the remaining capacity of a shard's open sequences, with one matrix column per sequence."""

    def __init__(self, capacity: SequenceCapacity):
        self._capacity = capacity
        self._limits = np.array(capacity.limits, float)[:, None]
        self._weights = np.array(capacity.weights) / self._limits[:, 0] ** 2
        self._room = np.empty((3, 0))
        self._numbers: list[int] = []
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence, opening one if needed, and return the sequence index and offset."""
        demand = np.array(self._capacity.demand(length), float)[:, None]
        candidates = np.flatnonzero((self._room >= demand).all(axis=0))
        if len(candidates):
            slot = candidates[
                np.argmin(
                    self._weights @ (self._room.take(candidates, axis=1) - demand) ** 2
                )
            ]
        else:
            slot = len(self._numbers)
            self._room = np.hstack([self._room, self._limits])
            self._numbers.append(self._opened)
            self._opened += 1
        placement = self._numbers[slot], self._capacity.tokens - int(
            self._room[0, slot]
        )
        self._room[:, slot] -= demand[:, 0]
        if not self._room[:, slot].all():
            self._room = np.delete(self._room, slot, axis=1)
            del self._numbers[slot]
        return placement
