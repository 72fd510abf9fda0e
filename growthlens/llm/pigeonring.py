"""Link 64-bit fingerprints within a given Hamming distance using the pigeonring principle.

Arrange the bits as a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of k consecutive segments differs in at most k * d / m bits.
Chains with a distance budget below one bit must match exactly, so they serve as shuffle keys. Within
each bucket, longer chains prune candidates one segment at a time before the full distance is computed.

Fingerprints in an oversized bucket share the key bits, so they can differ only in the remaining bits.
Building a new ring from those bits splits the bucket without losing any links.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, sequence, xxhash64

from growthlens.llm.arrays import run_bounds, rebatch_by_group
from growthlens.llm.components import LINKS_SCHEMA, contract_edges
from growthlens.llm.frames import map_batches, stored

_UINT64_MASK = 2**64 - 1
_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class Chain:
    """Chains starting at one segment: the exact-match bitmask `equal` and a (mask, budget) per longer chain."""

    equal: int
    budgets: tuple[tuple[int, int], ...] = ()


def build_ring_chains(
    matched_mask: int, max_distance: int, n_segments: int
) -> list[Chain]:
    """Split the bits outside `matched_mask` into a ring of segments and return a `Chain` starting at each."""
    bits = [1 << bit for bit in range(64) if not matched_mask >> bit & 1]
    bounds = [len(bits) * i // n_segments for i in range(n_segments + 1)]
    segments = [sum(bits[first:stop]) for first, stop in itertools.pairwise(bounds)]
    chains = []
    for start in range(n_segments):
        masks = itertools.accumulate(segments[start:] + segments[:start])
        budgets = [
            (mask, length * max_distance // n_segments)
            for length, mask in enumerate(masks, 1)
        ]
        exact_mask = max(mask for mask, budget in budgets if budget == 0)
        chains.append(
            Chain(
                matched_mask | exact_mask,
                tuple(chain for chain in budgets[:-1] if chain[1] > 0),
            )
        )
    return chains


def find_hamming_links(
    fingerprints: DataFrame, folder: str, *, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return `LINKS_SCHEMA` edges that connect all distinct `fingerprint` values within `max_distance` bits.

    Pairwise comparison is limited to buckets of at most `max_bucket` fingerprints, unless too few bits
    remain to split a bucket further. The result depends on intermediate tables written under `folder`.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31.")
    n_segments = 2 * max_distance + 1
    chains, link_dfs = {0: Chain(0)}, []
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("chain")
    ).distinct()
    for depth in itertools.count():
        chains = {
            parent_id * n_segments + start: child
            for parent_id, chain in chains.items()
            for start, child in enumerate(
                build_ring_chains(chain.equal, max_distance, n_segments)
            )
        }
        entries = _entries(pending, chains, n_segments)
        splittable_ids = [
            chain_id
            for chain_id, chain in chains.items()
            if 64 - chain.equal.bit_count() >= n_segments
        ]
        bucket_sizes = entries.groupBy("chain", "key").count()
        hot_keys = bucket_sizes.filter(
            (col("count") > max_bucket) & col("chain").isin(splittable_ids)
        )
        hot_keys = stored(hot_keys, f"{folder}/crowded-{depth}")
        buckets = entries.join(hot_keys, ["chain", "key"], "left_anti")
        buckets = buckets.repartition(xxhash64("chain", "key")).sortWithinPartitions(
            "chain", "key"
        )
        link_dfs.append(
            map_batches(
                buckets,
                partial(_link_buckets, chains=chains, max_distance=max_distance),
                LINKS_SCHEMA,
            )
        )
        chains = {
            row.chain: chains[row.chain]
            for row in hot_keys.select("chain").distinct().collect()
        }
        if not chains:
            return reduce(DataFrame.union, link_dfs)
        pending = stored(
            entries.join(hot_keys, ["chain", "key"], "left_semi").drop("key"),
            f"{folder}/crowd-{depth}",
        )


def _entries(
    fingerprints: DataFrame, chains: dict[int, Chain], n_segments: int
) -> DataFrame:
    """Explode each fingerprint into one row per child of its current chain, with that child's bucket `key`."""
    first_child = col("chain") * n_segments
    entries = fingerprints.select(
        "fingerprint",
        explode(sequence(first_child, first_child + n_segments - 1)).alias("chain"),
    )
    pairs = (
        (chain_id, _to_signed_int64(chain.equal)) for chain_id, chain in chains.items()
    )
    mask_by_chain = create_map(
        *(lit(value).cast("long") for pair in pairs for value in pair)
    )
    return entries.withColumn(
        "key", col("fingerprint").bitwiseAND(mask_by_chain[col("chain")])
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], chains: dict[int, Chain], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, _ in rebatch_by_group(batches, ["chain", "key"]):
            chain_ids, keys, fingerprints = (
                rows[name].to_numpy() for name in ("chain", "key", "fingerprint")
            )
            for start, stop in itertools.pairwise(run_bounds(chain_ids)):
                yield from find_close_pairs(
                    fingerprints[start:stop],
                    keys[start:stop],
                    chains[chain_ids[start]],
                    max_distance,
                )

    return contract_edges(iter_pairs(), _PAIRS_PER_BATCH)


def find_close_pairs(
    fingerprints: np.ndarray, keys: np.ndarray, chain: Chain, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-key fingerprint pairs within the chain's budgets and `max_distance`. Input must be sorted by key."""
    left = np.arange(len(keys))
    for step in itertools.count(1):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return
        candidates = left
        diff_bits = (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
        for mask, budget in (*chain.budgets, (_UINT64_MASK, max_distance)):
            within_budget = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        yield fingerprints[candidates], fingerprints[candidates + step]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
