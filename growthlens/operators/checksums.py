"""Table checksums that are independent of row order and sensitive to duplicate rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, shiftright, xxhash64

from growthlens.functions.numeric import total
from growthlens.functions.text import column_named

# Row hashes are summed in chunks of this many bits, so the sums do not overflow even for trillions of rows.
_HASH_CHUNK_BITS = 21


def checksum(rows: DataFrame, values: Sequence[Column] = ()) -> str:
    """Compute the checksum of `values` (all columns by default) over `rows`. Triggers a full scan."""
    hashed, _, aggregates = _prepare_checksum(rows, values)
    return _format_checksum(hashed.agg(*aggregates).first().asDict())


def with_checksum(
    rows: DataFrame, values: Sequence[Column] = ()
) -> tuple[DataFrame, Callable[[], str]]:
    """Return `rows` and a function that returns their `checksum` after they are written, without an extra scan.

    There must be no shuffle between this call and the write: retried tasks are counted once only in a job's final stage.
    """
    hashed, hash_column, aggregates = _prepare_checksum(rows, values)
    observation = Observation()
    return hashed.observe(observation, *aggregates).drop(
        hash_column
    ), lambda: _format_checksum(observation.get)


def _prepare_checksum(
    rows: DataFrame, values: Sequence[Column]
) -> tuple[DataFrame, str, list[Column]]:
    hash_column = f"hash_{uuid.uuid4().hex}"
    # xxhash64 skips nulls, so include null flags to detect a value moving into a null column.
    hash_inputs = [
        expr
        for value in values or map(column_named, rows.columns)
        for expr in (value.isNull(), value)
    ]
    hash_chunks = [
        shiftright(hash_column, i * _HASH_CHUNK_BITS).bitwiseAND(
            2**_HASH_CHUNK_BITS - 1
        )
        for i in range(3)
    ]
    aggregates = [
        expr.alias(f"sum_{i}")
        for i, expr in enumerate([count("*"), *map(total, hash_chunks)])
    ]
    return rows.withColumn(hash_column, xxhash64(*hash_inputs)), hash_column, aggregates


def _format_checksum(sums: dict[str, int]) -> str:
    """Format `sums` as hex. Missing sums default to 0, as Spark reports no metrics for input it knows is empty."""
    return "-".join(f"{sums.get(f'sum_{i}', 0):x}" for i in range(4))
