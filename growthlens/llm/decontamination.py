"""Benchmark decontamination of training text, using only built-in DataFrame functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A window is `window_words` consecutive words of a benchmark item, or all of a shorter item.
Every document window is looked up in the set of benchmark window hashes, and each hash match is
verified by comparing the words.

In all three operators, null and empty texts have no words, in both documents and the benchmark.
Duplicate items count once. An item with a null id matches words but is not listed. Duplicate
documents and those with a null id are checked like any other. An empty benchmark matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from growthlens.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    temp_column_name,
    stored,
    join_by_document_key,
    exclude_documents,
)
from growthlens.runtime import scratch_folder

_WORD_CHARACTERS = r"\p{Alnum}\P{ASCII}"
_WORD_PATTERN = f"[{_WORD_CHARACTERS}]++"
_SEPARATOR_PATTERN = f"[^{_WORD_CHARACTERS}]*+"

# Maximum number of window hashes to broadcast. Above this, a Bloom filter of this many 64-bit words is used.
MAX_BROADCAST_WINDOWS = 10_000_000
# The six hash bits at each of these offsets select one bit of the hash's Bloom filter word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    describe: Callable[[Column], Mapping[str, Column]] = lambda items: {"items": items},
    **options: int,
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted 0-based positions of matched words) and `items` (sorted matched item ids).

    A phrase shared by thousands of items makes `items` a large array for many documents. `describe`
    can derive other columns from the array instead, such as its size. It is evaluated once for all
    documents with the same matches, so the array is never copied to each of them.

    Existing columns with these names are replaced, and all others are kept. `options` are passed to `occurrences`.
    """
    matches, windows = occurrences(docs, benchmark, **options)
    item_lists = array_sort(collect_set("item_list")).alias("item_lists")
    folder = scratch_folder(docs.sparkSession, "benchmark-hits")
    hits = stored(
        matches.groupBy(*DOC_KEY_COLUMNS).agg(
            _collect_hit_positions().alias("hit_words"), item_lists
        ),
        f"{folder}/documents",
    )
    matched_items = (
        hits.select("item_lists")
        .distinct()
        .withColumn("item_list", explode("item_lists"))
    )
    matched_items = matched_items.join(
        windows.select("item_list", "items").distinct(), "item_list"
    )
    agg_exprs = [
        value.alias(name)
        for name, value in describe(_collect_array_union(col("items"))).items()
    ]
    descriptions = stored(
        matched_items.groupBy("item_lists").agg(*agg_exprs), f"{folder}/descriptions"
    )

    docs_with_counts = docs.withColumn(
        "n_words",
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long"),
    )
    docs_with_hits = join_by_document_key(
        docs_with_counts, hits.join(descriptions, "item_lists").drop("item_lists")
    )
    defaults = {
        "hit_words": array(),
        **describe(array().cast(windows.schema["items"].dataType)),
    }
    return docs_with_hits.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window, unchanged. Item ids are never looked up."""
    matches, _ = occurrences(docs, benchmark, **options)
    return exclude_documents(
        docs,
        stored(
            matches.select(*DOC_KEY_COLUMNS).distinct(),
            scratch_folder(docs.sparkSession, "leaks"),
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, leaving everything else unchanged."""
    hit_col = temp_column_name("hit_words")
    hits = (
        occurrences(docs, benchmark, **options)[0]
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(_collect_hit_positions().alias(hit_col))
    )
    docs_with_hits = join_by_document_key(
        docs, stored(hits, scratch_folder(docs.sparkSession, "benchmark-hits"))
    )

    def remove_hit_words(tokens: Column) -> Column:
        clean_positions = array_except(sequence(lit(0), size(tokens) - 1), hit_col)
        return array_join(transform(clean_positions, lambda pos: tokens[pos]), "")

    # Wrap the tokens in an array so they are extracted once per document rather than once per word.
    remaining_text = transform(
        array(regexp_extract_all("text", lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)),
        remove_hit_words,
    )[0]
    cleaned_text = concat(
        regexp_extract("text", f"^{_SEPARATOR_PATTERN}", 0), remaining_text
    )
    return docs_with_hits.withColumn(
        "text", when(col(hit_col).isNull(), col("text")).otherwise(cleaned_text)
    ).drop(hit_col)


def occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all verified window matches and the materialized windows. `benchmark` must have `item_id` and `text`.

    Each match has its document's `DOC_KEY_COLUMNS`, its starting word position `at`, its `length` and its `item_list`.
    """
    spark = docs.sparkSession
    windows = stored(
        _benchmark_windows(benchmark, window_words),
        scratch_folder(spark, "benchmark-windows"),
    )
    counts_by_length = dict(windows.groupBy("length").count().collect())
    doc_windows = _document_windows(docs, sorted(counts_by_length) or [window_words])
    if sum(counts_by_length.values()) <= max_broadcast_windows:
        candidates = doc_windows.join(
            broadcast(windows.select("hash")), "hash", "left_semi"
        )
    else:
        candidates = apply_bloom_filter(
            doc_windows, windows, n_words=max(1, max_broadcast_windows)
        )
    verified = candidates.join(
        windows.select("window", "length", "item_list"), "window"
    )
    return verified.select(*DOC_KEY_COLUMNS, "at", "length", "item_list"), windows


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, *, n_words: int
) -> DataFrame:
    """Return the rows of `probe_df` whose `hash` may be in `build_df`, without shuffling `probe_df`.

    Each hash sets four bits in one of `n_words` 64-bit words, and only those words are broadcast. There
    are no false negatives. At five hashes per word, the false positive rate is about 1%.
    """
    bit_positions = (
        shiftright("hash", shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    slot = pmod("hash", lit(n_words))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = broadcast(
        build_df.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("word"))
    )
    return probe_df.join(
        bloom_df,
        (slot == col("slot")) & (col("word").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` with its `length`, `hash`, `items` and `item_list` (a hash key for `items`)."""
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        size("words") > 0
    )
    items = items.withColumn("length", least(size("words"), lit(window_words)))
    positions = items.withColumn(
        "at", explode(sequence(lit(0), size("words") - col("length")))
    )
    windows = positions.withColumns(_window_and_hash(window_words))
    windows = windows.groupBy("window", "length", "hash").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return windows.withColumn("item_list", sha2(to_json("items"), 256))


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return a `window` for each of the `lengths` at each word position `at`.

    Spark's generated code builds the window text only after a hash match.
    """
    tokenized = docs.select(*document_key(docs), _extract_words().alias("words"))
    positions = tokenized.withColumn("length", explode(lit(lengths)))
    last_start = size("words") - col("length")
    positions = positions.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return positions.withColumns(_window_and_hash(max(lengths))).select(
        *DOC_KEY_COLUMNS, "at", "hash", "window"
    )


def _window_and_hash(max_length: int) -> dict[str, Column]:
    """Build the `window` and `hash` expressions. Null padding beyond a window's `length` affects neither."""
    words = [
        when(col("length") > offset, col("words")[col("at") + offset])
        for offset in range(max_length)
    ]
    # Keep the window non-nullable so the optimizer has no null check to push down ahead of the hash lookup.
    window = concat_ws(" ", F.slice("words", col("at") + 1, col("length")))
    return {"window": window, "hash": xxhash64(*words)}


def _extract_words() -> Column:
    return regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    )


def _collect_hit_positions() -> Column:
    """Aggregate a document's matches into a sorted array of distinct word positions."""
    spans = collect_set(struct("at", "length"))
    positions = flatten(
        transform(spans, lambda span: sequence(span.at, span.at + span.length - 1))
    )
    return sort_array(array_distinct(positions))


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_list(arrays))))
