"""Detect near-duplicate documents using SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from growthlens.llm.components import connected_components
from growthlens.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    filter_and_deduplicate_documents,
    stored,
    with_arrow_column,
)
from growthlens.llm.pigeonring import find_hamming_links
from growthlens.runtime import scratch_folder, temporary_folder

_SEED = 42
_CHUNK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash of UTF-8 text by a strict bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Only distinct
    fingerprints are compared, so exact duplicates add no comparisons. `max_bucket` limits the work
    per task without affecting the result.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved. Rows with null ids are also matched, and `component_id` is null only if every id in the
    group is null. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, max_bucket)
    component_ids = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component_ids = stored(
        component_ids, scratch_folder(docs.sparkSession, "simhash-names")
    )
    return groups.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from `find_near_duplicate_groups`.

    Ties on id are broken by a hash of the text. Rows are deduplicated but otherwise unchanged.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, max_bucket)
    canonical_keys = groups.groupBy("group").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    canonical_keys = stored(
        canonical_keys, scratch_folder(docs.sparkSession, "simhash-firsts")
    )
    is_canonical = struct(*DOC_KEY_COLUMNS) == col("first")
    return filter_and_deduplicate_documents(
        docs,
        groups.join(canonical_keys, "group").select(
            *DOC_KEY_COLUMNS, is_canonical.alias("is_wanted")
        ),
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's id, `DOC_KEY_COLUMNS`, `fingerprint` and `group` (its component's root fingerprint)."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", *document_key(docs), col("text").cast("binary"))
    hashed = with_arrow_column(
        keyed,
        "fingerprint",
        partial(_compute_fingerprints, shingle_words),
        "text",
        "long",
    )
    with temporary_folder(spark, "simhash") as folder:
        fingerprints = stored(hashed.drop("text"), f"{folder}/fingerprints")
        edges = find_hamming_links(
            fingerprints, folder, max_distance=max_distance, max_bucket=max_bucket
        )
        roots = stored(connected_components(edges, folder), f"{folder}/roots")
        joined = fingerprints.join(roots, col("fingerprint") == col("node"), "left")
        groups = joined.select(
            *fingerprints.columns, coalesce("parent", "fingerprint").alias("group")
        )
        return stored(groups, scratch_folder(spark, "simhash-groups"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = (
        compute_simhash(text.as_py() or b"", shingle_words) for text in texts
    )
    return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of word shingles for each chunk of `text`."""
    start, words, is_short = 0, [], True
    while start < len(text):
        stop = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES).start()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:stop].lower().split()
        )
        start = stop
        is_short = is_short and len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield iter([b" ".join(words)])
