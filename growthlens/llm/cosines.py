"""Exact cosine similarity between a block of queries and a block of vectors, computed within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthlens.llm.arrays import concat_ranges, run_bounds

# Maximum number of scores or vector components that a task holds in one array.
_MAX_BLOCK_CELLS = 1 << 21
# Matrix products only select candidates. This tolerance is well above their rounding error.
_TOLERANCE = 1e-9


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def top_k_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, the indices of their `k` nearest vectors, and the exact cosine similarities.

    Vectors with the same id as the query are excluded.
    """
    if not len(ids):
        return
    # Among duplicate vectors, only those with the k + 1 smallest ids can be in any query's top k.
    duplicate_groups = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    candidates = _limit_per_group(
        np.lexsort((ids, duplicate_groups)), duplicate_groups, k + 1
    )
    unit_vectors = l2_normalize(vectors[candidates])
    kth = max(0, len(candidates) - k)
    batch_size = max(1, _MAX_BLOCK_CELLS // len(candidates))
    for start in range(0, len(queries), batch_size):
        approx_scores = (
            l2_normalize(queries[start : start + batch_size]) @ unit_vectors.T
        )
        approx_scores[
            query_ids[start : start + batch_size, None] == ids[candidates]
        ] = -np.inf
        threshold = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth, None], -1)
            - _TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(approx_scores >= threshold)
        query_idx, row_idx = start + query_idx, candidates[candidate_idx]
        chunks = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * vectors.shape[1] // _MAX_BLOCK_CELLS + 1,
        )
        scores = np.concatenate(
            [
                _cosine_similarity(queries[query_idx[chunk]], vectors[row_idx[chunk]])
                for chunk in chunks
            ]
        )
        top_k = _limit_per_group(
            np.lexsort((ids[row_idx], -scores, query_idx)), query_idx, k
        )
        yield query_idx[top_k], row_idx[top_k], scores[top_k]


def _limit_per_group(order: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """Return the first `limit` indices of each group. Groups must be contiguous in `order`."""
    sizes = np.diff(run_bounds(groups[order]))
    return order[concat_ranges(np.zeros_like(sizes), sizes) < limit]


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
