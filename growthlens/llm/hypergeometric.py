"""The communication matrix of a uniform shuffle: how many rows each partition sends to each block.

Under a uniformly random permutation, the matrix is multivariate hypergeometric, with the partition
and block sizes as its marginals (Gustedt, "Efficient sampling of random permutations", 2008). It can
be sampled by recursive bisection: draw the share of every block that comes from the first half of
the partitions, then split each half in the same way. Each split has its own seed, so a task computes
its row by following a single branch, and the full matrix is never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the number drawn from each category.

    The population has `counts[i]` items of category i. NumPy's sampler is limited to a billion items.
    Here each item is selected with equal probability, and any shortfall or excess is corrected in the
    same way. Every step treats all items equally, so the distribution is exact, and each step reduces
    the error to roughly its square root.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


@dataclass(frozen=True, eq=False)
class CommunicationMatrix:
    """Lazily sampled counts of the rows that each partition sends to each block.

    Partition i holds rows `partition_bounds[i]:partition_bounds[i + 1]`, and block j receives `block_sizes[j]` rows.
    """

    partition_bounds: np.ndarray
    block_sizes: np.ndarray
    seed: int

    def row(self, partition: int) -> np.ndarray:
        """Return the number of rows that `partition` sends to each block."""
        start = 0
        stop = len(self.partition_bounds) - 1
        counts = self.block_sizes
        while stop - start > 1:
            mid = (start + stop) // 2
            n_lower = int(self.partition_bounds[mid] - self.partition_bounds[start])
            lower_counts = sample_multivariate_hypergeometric(
                self._random(start, stop), counts, n_lower
            )
            start, stop, counts = (
                (start, mid, lower_counts)
                if partition < mid
                else (mid, stop, counts - lower_counts)
            )
        return counts

    def destinations(self, partition: int) -> np.ndarray:
        """Return the destination block of each row in `partition`, assigned at random to match the sampled counts."""
        block_ids = np.repeat(
            np.arange(len(self.block_sizes), dtype=np.int32), self.row(partition)
        )
        return self._random(partition, partition + 1).permutation(block_ids)

    def _random(self, start: int, stop: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, start, stop])
