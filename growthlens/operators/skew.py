"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from growthlens.runtime import estimated_bytes

# Keys above this share of the rows are salted, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001

# Salts are hashed to partitions, so too few of them would be distributed unevenly.
MIN_SALTS = 1_024
SALTS_PER_PARTITION = 4

# Flag column in loaded sessions that marks hot accounts, which have too many sessions for one bucket.
IS_HOT_ACCOUNT = "is_crowded"

# Target number of rows per deduplication task.
ROWS_PER_TASK = 250_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension`, which must have at most one row per join key.

    A dimension within the session's broadcast threshold is joined directly, without shuffling the
    facts. Otherwise one pass over the join key detects the hot keys. Each is salted across its share
    of the shuffle partitions, and only its dimension row is replicated. The salt is derived from
    `spread_by` and the input partition id, so it also spreads exact duplicates and is stable on retry.

    `hot_keys_from` is a cheaper DataFrame to scan for hot keys, such as `facts` before
    deduplication. `how` must be `left` or `inner`.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}.")
    if _fits_broadcast(dimension):
        return facts.join(dimension, list(on), how)

    salt_counts = _hot_key_salt_counts(
        facts if hot_keys_from is None else hot_keys_from, on
    )
    n_salts = coalesce(salt_counts[xxhash64(*on)], lit(1))
    fact_salt = pmod(F.hash(spread_by, spark_partition_id()), n_salts)
    dimension_salts = sequence(lit(0), n_salts - 1)
    return (
        facts.withColumn("salt", fact_salt)
        .join(
            dimension.withColumn("salt", explode(dimension_salts)), [*on, "salt"], how
        )
        .drop("salt")
    )


def rollup_per_account(
    sessions: DataFrame, rollup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `rollup`, which must aggregate each account independently, to `sessions`.

    If hot accounts were flagged at load time, only they are shuffled. All other accounts are
    aggregated within their buckets.
    """
    if IS_HOT_ACCOUNT not in sessions.columns:
        return rollup(sessions)
    return rollup(sessions.filter(~col(IS_HOT_ACCOUNT))).union(
        rollup(sessions.filter(IS_HOT_ACCOUNT))
    )


def repartition_by_key(
    df: DataFrame, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by a nearly unique key, scaling the partition count with `n_rows`.

    Without this, Spark first deduplicates within each input split. That partial aggregation holds
    the whole split uncompressed in memory and barely reduces the shuffle.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*key_columns)
    return df.repartition(n_tasks, *key_columns)


def estimate_frequent_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[dict[int, int], int]:
    """Return estimated row counts of the 1,000 most frequent keys, keyed by `xxhash64`, and the total row count."""
    max_keys = round(1 / HOT_KEY_SHARE)
    top_keys = call_function(
        "approx_top_k", xxhash64(*key_columns), lit(max_keys), lit(10 * max_keys)
    )
    counts, n_rows = df.agg(top_keys, F.count("*")).first()
    return dict(counts or []), n_rows


def _hot_key_salt_counts(df: DataFrame, on: Sequence[str]) -> Column:
    """Map the hash of each key above `HOT_KEY_SHARE` to a salt count proportional to its row count."""
    counts, n_rows = estimate_frequent_keys(df, on)
    total_salts = max(
        SALTS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_SALTS,
    )
    threshold = max(1, HOT_KEY_SHARE * n_rows)
    salts = {
        key: math.ceil(total_salts * count / n_rows)
        for key, count in counts.items()
        if count > threshold
    }
    return map_from_arrays(
        lit(list(salts)).cast("array<long>"),
        lit(list(salts.values())).cast("array<int>"),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
