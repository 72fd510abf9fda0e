"""Suffix array construction by induced sorting (SA-IS) and permuted LCP arrays for a single shard of text."""

from __future__ import annotations

import numpy as np

from growthlens.llm.arrays import lengths_to_bounds, key_change_mask, concat_ranges

_UNFILLED = -2
_NOTHING = -1
# Below this many suffixes, a vectorized step is not worth the overhead.
_MIN_VECTORIZED_LENGTH = 16
# Maximum number of elements examined in one prefix comparison step.
_COMPARISON_BUDGET = 1 << 20


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the lexicographically sorted suffix positions of `text`, an array of small non-negative integers.

    A suffix is S-type if it is smaller than the next one, and L-type otherwise. The order of the
    leftmost S-type (LMS) suffixes determines the order of all others. A first induced sort orders the
    LMS substrings, the reduced string of their ranks is sorted recursively, and a second induced
    sort propagates that order to every suffix.
    """
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in `suffixes`, in text order.

    If both suffixes are preceded by the same byte, the length is the previous position's minus one,
    so only the remaining (irreducible) positions are compared.
    """
    size = len(text)
    if not size:
        return np.empty(0, np.int32)
    previous = np.empty(size, np.int32)
    previous[suffixes] = np.concatenate([[size], suffixes[:-1]])
    is_irreducible = (
        (text[previous - 1] != np.roll(text, 1)) | (previous == 0) | (previous == size)
    )
    is_irreducible[0] = True
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _common_prefix_lengths(
        text, positions, previous[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        suffixes = np.empty(len(bucket_sizes), np.int32)
        suffixes[text] = np.arange(len(text))
        return suffixes[bucket_sizes > 0]
    buckets = _SuffixBuckets(text, bucket_sizes)
    is_lms = buckets.is_small & ~np.roll(buckets.is_small, 1)
    lms = np.flatnonzero(is_lms).astype(np.int32)
    initial_order = buckets.induce(lms[_counting_argsort(text[lms], len(bucket_sizes))])
    ranks = _rank_lms_substrings(
        text,
        lms,
        (np.cumsum(is_lms, dtype=np.int32) - 1)[initial_order[is_lms[initial_order]]],
    )
    return buckets.induce(lms[_sort_suffixes(ranks)])


class _SuffixBuckets:
    """Suffix array buckets keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, bucket_sizes: np.ndarray):
        self._text = text
        run_starts = np.flatnonzero(key_change_mask(text))
        is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
        self.is_small = np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))
        self._n_small = np.bincount(text[self.is_small], minlength=len(bucket_sizes))
        self._n_large = bucket_sizes - self._n_small
        # Target bucket of the predecessor that each suffix induces. The right-to-left pass numbers buckets in reverse.
        self._upward = np.roll(np.where(self.is_small, _NOTHING, text), 1)
        self._downward = np.roll(
            np.where(self.is_small, len(bucket_sizes) - 1 - text, _NOTHING), 1
        )
        self._downward[0] = _NOTHING

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from `lms`: L-type left to right, then S-type right to left."""
        max_symbol = len(self._n_large) - 1
        l_suffixes = _induction_pass(lms, self._text[lms], self._n_large, self._upward)
        seeds = l_suffixes[self._downward[l_suffixes] != _NOTHING][::-1]
        s_suffixes = _induction_pass(
            seeds, max_symbol - self._text[seeds], self._n_small[:0:-1], self._downward
        )
        is_l_type = np.repeat(
            np.tile([True, False], max_symbol + 1),
            np.column_stack([self._n_large, self._n_small]).ravel(),
        )
        suffixes = np.empty(len(self._text), np.int32)
        suffixes[is_l_type] = l_suffixes
        suffixes[~is_l_type] = np.append(s_suffixes, len(self._text) - 1)[::-1]
        return suffixes


def _induction_pass(
    seeds: np.ndarray,
    seed_buckets: np.ndarray,
    capacities: np.ndarray,
    target_buckets: np.ndarray,
) -> np.ndarray:
    """Scan buckets in order, appending the predecessor of each suffix to bucket `target_buckets[suffix]`, if any.

    Each bucket has `capacities[bucket]` slots for induced suffixes, followed by its seeds. Slots before the next
    unfilled one are final, so they are scanned in one vectorized step. Returns the induced suffixes in order.
    """
    seed_slots = np.cumsum(capacities)[seed_buckets] + np.arange(len(seeds))
    bounds = lengths_to_bounds(
        capacities + np.bincount(seed_buckets, minlength=len(capacities))
    )
    heads, total = bounds[:-1], int(bounds[-1])
    queue = np.full(total + 1, _UNFILLED, np.int64)
    queue[seed_slots] = seeds
    indices = np.arange(total + 1)
    cursor, window_size = 0, 1024
    while cursor < total:
        window = queue[cursor : cursor + window_size]
        gap = int(window.argmin())
        ready = window[:gap] if window[gap] == _UNFILLED else window
        if len(ready) < _MIN_VECTORIZED_LENGTH:
            cursor = _induce_sequentially(
                queue,
                heads,
                target_buckets,
                range(cursor, min(total, cursor + 8 * _MIN_VECTORIZED_LENGTH)),
            )
            continue
        cursor = cursor + len(ready)
        window_size = 4 * len(ready)
        targets = target_buckets.take(ready)
        order = _counting_argsort(targets + 1, len(capacities) + 1)[
            np.count_nonzero(targets == _NOTHING) :
        ]
        targets = targets.take(order)
        ranks = indices[: len(order)]
        slots = (
            heads.take(targets)
            + ranks
            - np.maximum.accumulate(ranks * key_change_mask(targets))
        )
        queue[slots] = ready.take(order) - 1
        np.add.at(heads, targets, 1)
    queue[seed_slots] = _UNFILLED
    return queue[queue != _UNFILLED]


def _induce_sequentially(
    queue: np.ndarray, heads: np.ndarray, target_buckets: np.ndarray, slots: range
) -> int:
    """Scan `slots` one at a time, for cases like single-symbol runs, where each suffix fills the very next slot."""
    queue = queue.data
    heads = heads.data
    target_buckets = target_buckets.data
    for slot in slots:
        if (bucket := target_buckets[queue[slot]]) != _NOTHING:
            queue[heads[bucket]] = queue[slot] - 1
            heads[bucket] += 1
    return slots.stop


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given the `order` that sorts them."""
    starts = lms[order]
    lengths = (np.diff(lms, append=lms[-1]) + 1)[order]
    is_new = key_change_mask(lengths, text[starts])
    ties = np.flatnonzero(~is_new)
    if len(ties):
        positions = concat_ranges(starts[ties], lengths[ties])
        differs = (
            text[positions]
            != text[
                positions + np.repeat(starts[ties - 1] - starts[ties], lengths[ties])
            ]
        )
        is_new[np.repeat(ties, lengths[ties])[differs]] = True
    ranks = np.empty(len(lms), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _counting_argsort(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Stably argsort `symbols` in linear time. NumPy radix-sorts 16-bit keys, so wider keys take two passes."""
    order = symbols.astype(np.uint16).argsort(kind="stable")
    if n_symbols > 1 << 16:
        order = order.take(
            (symbols.take(order) >> 16).astype(np.uint16).argsort(kind="stable")
        )
    return order


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair of a byte string, comparing 8-byte words in doubling windows."""
    size = len(text)
    words = np.ndarray(
        size + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,)
    )
    max_lengths = size - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        difference = words[np.minimum(left[active, None] + offsets, size)]
        difference ^= words[np.minimum(right[active, None] + offsets, size)]
        first_mismatch = (difference != 0).argmax(axis=1)
        word = difference[np.arange(len(active)), first_mismatch]
        equal_bytes = np.bitwise_count(~word & (word - np.uint64(1))) // 8
        lengths[active] += np.where(
            word == 0, 8 * width, 8 * first_mismatch + equal_bytes
        )
        active = active[(word == 0) & (lengths[active] < max_lengths[active])]
        width = max(1, min(2 * width, _COMPARISON_BUDGET // max(1, len(active))))
    return np.minimum(lengths, max_lengths)
