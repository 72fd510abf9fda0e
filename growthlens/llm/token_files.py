"""Store token ids in seekable Zstandard files with random access to individual documents.

A file stores consecutive documents in frames, and no document spans two frames. Each frame is
byte-shuffled into planes (all lowest bytes, then all second bytes, ...), so unused high bytes compress
away. The frames are followed by a document index and the seek table. The manifest lists the files in
order, with each file's `start` offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from growthlens.llm.arrays import (
    split_batches_by_size,
    slice_by_size,
    to_binary_array,
    lengths_to_bounds,
    run_bounds,
)
from growthlens.llm.files import MANIFEST, new_file, create_output_folder
from growthlens.llm.frames import map_batches, id_as_long
from growthlens.llm.seekable import SeekableReader, SeekableWriter
from growthlens.llm.segments import BATCH_BYTES
from growthlens.llm.vocabulary import TOKEN_ID, Vocabulary
from growthlens.sources.folders import Folder
from growthlens.sources.task_files import open_file

_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("frame", "<u4")]
)
_MANIFEST_SCHEMA = "file string, task int, number int, first_id long, last_id long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    target: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    frame_tokens: int = 16_384,
    file_tokens: int = 1 << 27,
    level: int = 1,
) -> None:
    """Write the untruncated token ids of each `text`, followed by `end_id`, in ascending `doc_id` order.

    A frame holds up to `frame_tokens` tokens, or a single longer document; files roll over at
    `file_tokens`. The manifest is written last and lists only files from committed tasks, so
    readers never see partial output from a lost executor.

    Every row is a document, including duplicates, and a null or empty text encodes to just `end_id`.
    Rows with the same id are ordered by text hash, and null ids sort last. Other columns are
    ignored. An empty table produces an empty manifest.
    """
    folder = create_output_folder(docs.sparkSession, target)
    sort_keys = col("doc_id").asc_nulls_last(), "variant"
    # Duplicate rows stay sorted however they are split, so the source partition id can safely salt the range key.
    tie_breakers = {"variant": xxhash64("text"), "origin": spark_partition_id()}
    keyed_docs = docs.select(id_as_long(docs), "text").withColumns(tie_breakers)
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop(*tie_breakers)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        frames = _encode_frames(batches, vocabulary, end_id, frame_tokens)
        for file_number, first_frame in enumerate(frames):
            with new_file(
                folder, f"tokens-{partition_id:06}-{file_number:04}", ".zst"
            ) as (file_name, stream):
                index = _write_frames(
                    SeekableWriter(stream, level),
                    chain([first_frame], frames),
                    file_tokens,
                )
            yield _build_manifest_entry(file_name, partition_id, file_number, index)

    # There is only one row per file, so a single-partition window is fine for the running total.
    cumulative_window = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    manifest.write.parquet(f"{target}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, source: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read the documents under `source` as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_ids` is given, only files that may contain
    those documents are opened and only their frames are decompressed; unknown ids return no rows. A frame
    checksum mismatch fails the job.
    """
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{source}/{MANIFEST}"
    )
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    folder = Folder(spark, source).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with open_file(f"{folder}/{entry['file']}") as stream:
                    yield from read_documents(
                        SeekableReader(stream), entry["start"], requested_ids
                    )

    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_partition, _DOCUMENT_SCHEMA
    )


def read_documents(
    reader: SeekableReader, start: int = 0, wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Read the documents of a file that begins at token offset `start`, optionally filtered to the ids in `wanted`."""
    index = np.frombuffer(reader.metadata(), _INDEX_ENTRY_DTYPE)
    starts = start + lengths_to_bounds(index["n_tokens"])
    is_requested = (
        np.ones(len(index), bool)
        if wanted is None
        else np.isin(index["doc_id"], wanted) & index["has_id"]
    )
    rows_to_read = np.flatnonzero(np.isin(index["frame"], index["frame"][is_requested]))
    frame_bounds = run_bounds(index["frame"][rows_to_read])
    for frame_slice in slice_by_size(
        lengths_to_bounds(index["n_tokens"][rows_to_read])[frame_bounds],
        _TOKENS_PER_BATCH,
    ):
        rows = rows_to_read[
            frame_bounds[frame_slice.start] : frame_bounds[frame_slice.stop]
        ]
        token_ids = np.concatenate(
            [
                _from_byte_planes(reader.frame(frame_number))
                for frame_number in np.unique(index["frame"][rows])
            ]
        )
        n_tokens = index["n_tokens"][rows]
        columns = [
            _doc_ids(index[rows]),
            starts[rows],
            n_tokens,
            to_binary_array(token_ids, lengths_to_bounds(n_tokens)),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"]).filter(
            is_requested[rows]
        )


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    frame_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize `batches` and yield the index entries and token ids of each frame."""
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        token_ids, bounds = vocabulary.encode(batch["text"], end_id)
        index = np.zeros(len(batch), _INDEX_ENTRY_DTYPE)
        index["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        index["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        index["n_tokens"] = np.diff(bounds)
        for rows in slice_by_size(bounds, frame_tokens):
            yield index[rows], token_ids[bounds[rows.start] : bounds[rows.stop]]


def _write_frames(
    writer: SeekableWriter,
    frames: Iterator[tuple[np.ndarray, np.ndarray]],
    token_budget: int,
) -> np.ndarray:
    """Write frames until `token_budget` or the input is exhausted, then finalize the file and return its index."""
    index_parts = []
    for entries, token_ids in frames:
        entries["frame"] = writer.add_frame(_to_byte_planes(token_ids))
        index_parts.append(entries)
        token_budget -= len(token_ids)
        if token_budget <= 0:
            break
    index = np.concatenate(index_parts)
    writer.finish(index.tobytes())
    return index


def _build_manifest_entry(
    file_name: str, partition_id: int, file_number: int, index: np.ndarray
) -> pa.RecordBatch:
    id_range = pc.min_max(_doc_ids(index))
    return pa.record_batch(
        {
            "file": [file_name],
            "task": pa.array([partition_id], pa.int32()),
            "number": pa.array([file_number], pa.int32()),
            "first_id": pa.repeat(id_range["min"], 1),
            "last_id": pa.repeat(id_range["max"], 1),
            "n_documents": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
        }
    )


def _may_contain_ids(entry: dict, wanted: np.ndarray) -> bool:
    if entry["first_id"] is None:
        return False
    return np.searchsorted(wanted, entry["first_id"]) < np.searchsorted(
        wanted, entry["last_id"], "right"
    )


def _doc_ids(index: np.ndarray) -> pa.Array:
    return pa.array(index["doc_id"].copy(), mask=~index["has_id"])


def _to_byte_planes(token_ids: np.ndarray) -> bytes:
    return token_ids.view(np.uint8).reshape(-1, TOKEN_ID.itemsize).T.copy().tobytes()


def _from_byte_planes(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(TOKEN_ID.itemsize, -1)
    return np.stack(list(planes), axis=1).view(TOKEN_ID).ravel()
