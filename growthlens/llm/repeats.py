"""Exact substring deduplication using suffix arrays over corpus shards.

A byte is removed if it lies in a window of `min_bytes` that also occurs earlier, either in a document
with a smaller id or at a lower offset in the same document. A suffix array only finds duplicates within
its own shard, so the text is partitioned to co-locate identical windows:

1. Each window gets an anchor derived only from its bytes. If the anchor occurs once in the corpus,
   the window is unique and needs no further processing.
2. Each recurring anchor is assigned an owner: the text block with the smallest hash among those that
   contain it. Spans are partitioned by owner, so all copies of a passage reach the same shard
   intact.
3. Each shard's suffix array is built by induced sorting. Suffixes with a common prefix of at least
   `min_bytes` start identical windows, and all but the earliest are marked as duplicates.
4. A skewed owner with too much text for one shard, such as a passage with a million copies, is salted
   across several. The first occurrences in each shard go through all steps again, using the whole
   window as the anchor. Each such round leaves at most half of an owner's windows unresolved.

Anchors are only used to route text to shards. Collisions affect performance but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    flatten,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from growthlens.llm.anchors import find_anchor_runs
from growthlens.llm.arrays import (
    split_batches_by_size,
    slice_by_size,
    lengths_to_bounds,
    key_change_mask,
    flatten_bytes,
    run_bounds,
    find_true_runs,
    rebatch_by_group,
)
from growthlens.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    map_batches,
    temp_column_name,
    stored,
    with_arrow_column,
    join_by_document_key,
)
from growthlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from growthlens.llm.window_sieve import find_duplicate_runs
from growthlens.operators.reshape import union_all
from growthlens.runtime import estimated_bytes, scratch_folder, temporary_folder

_BATCH_BYTES = 4 << 20
_SUSPECTS = "array<struct<start: long, end: long, owner: long>>"
_STRETCHES = "doc long, variant long, start long, owner long, bytes binary"
_FINDINGS = "doc long, variant long, start long, end long, bytes binary"
_CUT = "struct<kept: binary, spans: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class _RoundConfig:
    """Settings for one round: its zero-based `number` and the window, first-round anchor and shard sizes in bytes."""

    number: int
    window: int
    gram: int
    shard_bytes: int

    @property
    def block(self) -> int:
        """The size of an owner block in bytes. Runs that start in different blocks are never merged."""
        return max(1, self.shard_bytes // 32)


def find_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    anchor_bytes: int | None = None,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Return UTF-8 byte spans (`start`, `end`) whose union is all repeated text, keyed by `DOC_KEY_COLUMNS`.

    Spans may overlap. A larger `anchor_bytes` (by default about a third of `min_bytes`) produces more
    anchors and sends less text to the shards. Neither it nor `shard_bytes` affects the union.
    """
    anchor_bytes = anchor_bytes or max(1, min_bytes * 8 // 25)
    if not 1 <= anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must lie between 1 and min_bytes.")
    spark = docs.sparkSession
    full_text_cols = [
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("bytes"),
    ]
    pieces = docs.filter(octet_length("text") >= min_bytes).select(
        *document_key(docs), *full_text_cols
    )
    span_dfs = []
    is_resolved = col("bytes").isNull()
    with temporary_folder(spark, "repeats") as folder:
        for round_number in count():
            this_round = _RoundConfig(
                round_number, min_bytes, anchor_bytes, shard_bytes
            )
            results = _compare_pieces(pieces, this_round, f"{folder}/{round_number}")
            span_dfs.append(
                results.filter(is_resolved).select(*DOC_KEY_COLUMNS, "start", "end")
            )
            pieces = results.filter(~is_resolved).drop("end")
            if pieces.isEmpty():
                return stored(
                    union_all(span_dfs), scratch_folder(spark, "repeated-spans")
                )


def cut_repeats(
    docs: DataFrame, *, whole_characters: bool = False, **settings: int
) -> DataFrame:
    """Add `removed_spans` (merged duplicate spans) and `kept` (remaining bytes); see `find_repeats` for `settings`.

    Matches are computed on the original input, may overlap, and never cross document boundaries. A span
    can split a multi-byte character; with `whole_characters`, the rest of that character is also removed.

    Null and empty texts yield no bytes and no spans. Rows with the same id and text are treated as one
    document and get the same result. Other rows that share an id are ordered by a hash of their text,
    and null ids sort last. Existing `removed_spans` and `kept` columns are overwritten; all others are
    preserved. Empty input yields no rows.
    """
    spans_col = temp_column_name("spans")
    result_col = temp_column_name("outcome")
    spans_by_doc = (
        find_repeats(docs, **settings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(array("start", "end")).alias(spans_col))
    )
    udf_input = struct(
        col("text").cast("binary").alias("text"), flatten(spans_col).alias("edges")
    )
    deduped = with_arrow_column(
        join_by_document_key(docs, spans_by_doc),
        result_col,
        partial(_remove_spans, whole=whole_characters),
        udf_input,
        _CUT,
    )
    return deduped.withColumns(
        {"removed_spans": col(result_col).spans, "kept": col(result_col).kept}
    ).drop(spans_col, result_col)


def remove_repeats(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove repeated substrings from `text` at character boundaries and drop rows that become blank as a result.

    Texts without repeats, including null and empty ones, are unchanged. Other columns are preserved.
    """
    row_col = temp_column_name("row")
    wrapped = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias(row_col)
    )
    deduped = cut_repeats(wrapped, whole_characters=True, **settings)
    is_unchanged = size("removed_spans") == 0
    deduped_text = col("kept").cast("string")
    original_columns = {name: col(row_col).getField(name) for name in docs.columns}
    columns = {
        **original_columns,
        "text": when(is_unchanged, col("text")).otherwise(deduped_text),
    }
    return deduped.filter(is_unchanged | deduped_text.rlike(r"\S")).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _compare_pieces(
    pieces: DataFrame, this_round: _RoundConfig, folder: str
) -> DataFrame:
    """Run one round and materialize its duplicate spans, plus unresolved pieces with `bytes` for the next round."""
    candidates = stored(
        _find_candidate_spans(pieces, this_round, folder), f"{folder}/suspects"
    )
    with_bytes = pieces.join(candidates, candidates.drop("stretches").columns)
    spans = map_batches(with_bytes, _extract_span_bytes, _STRETCHES)
    spans = stored(
        spans.withColumn("serial", monotonically_increasing_id()), f"{folder}/stretches"
    )
    compare = partial(
        _compare_in_shards, window=this_round.window, shard_bytes=this_round.shard_bytes
    )
    results = map_batches(
        _partition_spans(spans, this_round, folder), compare, _FINDINGS
    )
    return stored(
        results.withColumn("piece", monotonically_increasing_id()), f"{folder}/findings"
    )


def _find_candidate_spans(
    pieces: DataFrame, this_round: _RoundConfig, folder: str
) -> DataFrame:
    """Return each piece's spans (start, end, owner) covering windows with a recurring anchor, as `stretches`."""
    if this_round.number:
        runs_by_piece = find_duplicate_runs(
            pieces,
            window=this_round.window,
            block=this_round.block,
            seed=this_round.number,
        )
    else:
        runs_by_piece = _find_recurring_anchor_runs(pieces, this_round, folder)
    schema = f"{runs_by_piece.drop('runs').schema.toNullable().toDDL()}, stretches {_SUSPECTS}"
    return map_batches(
        runs_by_piece, partial(_merge_adjacent_runs, this_round=this_round), schema
    )


def _find_recurring_anchor_runs(
    texts: DataFrame, this_round: _RoundConfig, folder: str
) -> DataFrame:
    """Return each document's `runs` of windows with a recurring anchor, along with the anchor's owner."""

    def extract_runs(
        batches: Iterator[pa.RecordBatch], columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "bytes", _BATCH_BYTES):
            runs = find_anchor_runs(
                *flatten_bytes(batch["bytes"]), this_round.window, this_round.gram
            )
            yield pa.record_batch(
                {name: batch[name].take(runs.row) for name in DOC_KEY_COLUMNS}
                | runs._asdict()
            ).select(columns)

    def compute_runs(count_col: str) -> DataFrame:
        """Compute the anchor runs with `count_col`. Recomputing them is cheaper than materializing them."""
        columns = ["anchor", *DOC_KEY_COLUMNS, "start", count_col]
        return map_batches(
            texts,
            partial(extract_runs, columns=columns),
            ", ".join(f"{name} long" for name in columns),
        )

    owner = F.min(
        xxhash64(*DOC_KEY_COLUMNS, floor(col("start") / this_round.block))
    ).alias("owner")
    anchors = (
        compute_runs("n_grams")
        .groupBy("anchor")
        .agg(owner, F.sum("n_grams").alias("n_grams"))
    )
    # Materialize first: Spark only splits a skewed join key if neither side comes directly from an aggregate.
    owners = stored(
        anchors.filter(col("n_grams") > 1).drop("n_grams"), f"{folder}/owners"
    )
    candidates = compute_runs("n_windows").join(owners, "anchor")
    return candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "n_windows", "owner")).alias("runs")
    )


def _merge_adjacent_runs(
    batches: Iterator[pa.RecordBatch], this_round: _RoundConfig
) -> Iterator[pa.RecordBatch]:
    """Merge runs within a piece that share an owner and whose byte ranges touch or overlap.

    Merging also includes the windows between the runs. Later rounds must shrink their input, so they
    only merge runs with no windows between them.
    """
    overlap = this_round.window - 1
    min_overlap = overlap if this_round.number else 0
    for batch in batches:
        rows = batch["runs"].value_parent_indices().to_numpy()
        start, n_windows, owner = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        order = np.lexsort((start, owner, rows))
        rows, start, end, owner = (
            rows[order],
            start[order],
            (start + n_windows + overlap)[order],
            owner[order],
        )
        has_gap = np.roll(end, 1) - start < min_overlap
        group_starts = np.flatnonzero(
            key_change_mask(rows, owner, start // this_round.block) | has_gap
        )
        fields = [
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            owner[group_starts],
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "owner"])
        spans_by_piece = pa.ListArray.from_arrays(run_bounds(rows[group_starts]), spans)
        yield batch.drop_columns("runs").append_column("stretches", spans_by_piece)


def _extract_span_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bytes", _BATCH_BYTES):
        data, bounds = flatten_bytes(batch["bytes"])
        rows = batch["stretches"].value_parent_indices().to_numpy()
        start, end, owner = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        columns = {"start": batch["start"].to_numpy()[rows] + start, "owner": owner}
        columns["bytes"] = _slice_bytes(data, bounds[rows] + start, bounds[rows] + end)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
        )


def _partition_spans(
    spans: DataFrame, this_round: _RoundConfig, folder: str
) -> DataFrame:
    """Partition spans into per-owner buckets (`lot`), each roughly capped at a shard or a task's share of the bytes.

    Skewed owners are salted across several buckets and flagged with `is_split`. After the first round,
    an owner has at most as many distinct windows as a block has bytes. Buckets are then sized for four
    times that many windows, so that most are resolved within their bucket.
    """
    # Suffix sorting is expensive per byte, so small partitions must not be coalesced.
    n_tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bytes = min(
        this_round.shard_bytes, max(this_round.block, estimated_bytes(spans) // n_tasks)
    )
    n_buckets = F.sum(length("bytes")) / bucket_bytes
    if this_round.number:
        n_buckets = least(
            n_buckets,
            F.sum(length("bytes") - this_round.window + 1) / (4 * this_round.block),
        )
    skewed_owners = (
        spans.groupBy("owner")
        .agg(ceil(n_buckets).alias("n_lots"))
        .filter(col("n_lots") > 1)
    )
    with_bucket_counts = spans.join(
        stored(skewed_owners, f"{folder}/crowded"), "owner", "left"
    )
    salted_key = xxhash64("owner", pmod(xxhash64("serial"), "n_lots")).alias("lot")
    bucketed = with_bucket_counts.select(
        *DOC_KEY_COLUMNS,
        "start",
        "bytes",
        salted_key,
        col("n_lots").isNotNull().alias("is_split"),
    )
    return bucketed.repartition(n_tasks, "lot").sortWithinPartitions("lot")


def _compare_in_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows, bucket_bounds in rebatch_by_group(batches, ["lot"]):
        for bucket_slice in slice_by_size(
            flatten_bytes(rows["bytes"])[1][bucket_bounds], shard_bytes // 2
        ):
            yield from _find_shard_repeats(
                rows[
                    bucket_bounds[bucket_slice.start] : bucket_bounds[bucket_slice.stop]
                ],
                window,
            )


def _find_shard_repeats(shard: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the shard's duplicate spans, followed by the unresolved spans of split owners with their bytes."""
    shard = shard.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    data, bounds = flatten_bytes(shard["bytes"])
    doc, variant, start, is_split = (
        shard[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start", "is_split")
    )
    span_index = np.repeat(np.arange(len(shard)), np.diff(bounds))
    positions = np.arange(len(data))
    shift = start - bounds[:-1]
    is_window = positions + window <= bounds[1:][span_index]
    # Spans can overlap, so order windows by their position in the corpus rather than in the shard.
    corpus_order = np.where(
        is_window,
        positions
        + ((np.cumsum(key_change_mask(doc, variant)) << 32) + shift)[span_index],
        np.iinfo(np.int64).max,
    )
    is_repeat = _repeated_window_mask(data, corpus_order, window)
    # Duplicate rows or overlapping spans can supply the same window more than once; carry only one into the next round.
    first_occurrences = np.flatnonzero(is_window & ~is_repeat & is_split[span_index])
    carry_forward = np.zeros(len(data), bool)
    carry_forward[
        first_occurrences[
            np.unique(corpus_order[first_occurrences], return_index=True)[1]
        ]
    ] = True
    for mask, is_unresolved in ((is_window & is_repeat, False), (carry_forward, True)):
        run_starts, run_stops = find_true_runs(mask, within=span_index)
        rows = span_index[run_starts]
        ends = run_stops + window - 1
        unresolved_bytes = (
            _slice_bytes(data, run_starts, ends)
            if is_unresolved
            else pa.nulls(len(rows), pa.binary())
        )
        columns = [
            doc[rows],
            variant[rows],
            run_starts + shift[rows],
            ends + shift[rows],
            unresolved_bytes,
        ]
        yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "start", "end", "bytes"])


def _repeated_window_mask(
    data: np.ndarray, corpus_order: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of positions whose next `window` bytes also occur at a position earlier in `corpus_order`."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(
        permuted_common_prefixes(data, suffixes)[suffixes] < window
    )
    corpus_positions = corpus_order[suffixes]
    is_repeat = np.empty(len(data), bool)
    is_repeat[suffixes] = corpus_positions > np.repeat(
        np.minimum.reduceat(corpus_positions, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return is_repeat


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def _remove_spans(documents: pa.StructArray, whole: bool) -> pa.StructArray:
    """Merge each text's spans (alternating start and end offsets in `edges`) and concatenate the bytes outside them."""
    texts, edges = documents.flatten()
    data, bounds = flatten_bytes(texts)
    rows = edges.value_parent_indices().to_numpy()[::2]
    spans = edges.flatten().to_numpy().reshape(-1, 2) + bounds[rows, None]
    starts, ends = np.sort(spans, axis=0).T
    is_group_start = key_change_mask(rows) | (starts > np.roll(ends, 1))
    rows, starts, ends = (
        rows[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )
    span_bounds = lengths_to_bounds(np.bincount(rows, minlength=len(texts)))

    def concat_kept_bytes(row: int, first: int, stop: int) -> bytes:
        gaps = zip(
            [bounds[row], *ends[first:stop]], [*starts[first:stop], bounds[row + 1]]
        )
        parts = (data[start:end].tobytes() for start, end in gaps)
        return b"".join(
            part.decode(errors="ignore").encode() if whole and stop > first else part
            for part in parts
        )

    merged_spans = pa.StructArray.from_arrays(
        [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
    )
    kept_bytes = (
        concat_kept_bytes(row, *span_range)
        for row, span_range in enumerate(pairwise(span_bounds))
    )
    columns = [
        pa.array(kept_bytes, pa.binary(), size=len(texts)),
        pa.ListArray.from_arrays(span_bounds, merged_spans),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "spans"])
