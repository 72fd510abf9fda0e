"""Shared DataFrame helpers for corpus operators: Arrow transforms, materialization and document-key joins.

Python workers are reused across tasks, so each Arrow transform releases unused memory back to the OS.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NullType

from growthlens.runtime import scratch_folder, session_default, ship_package_to_workers

# Composite document key. The text hash distinguishes rows with duplicate or null ids.
DOC_KEY_COLUMNS = ("doc", "variant")

_NULL_ID_SENTINEL = 2**63 - 1

# Single-entry cache per Python worker, keyed by (factory, source).
_worker_cache: dict = {}


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Apply `transform` to each partition of `rows` as an iterator of Arrow batches."""
    ship_package_to_workers(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply, schema)


def with_arrow_column(
    rows: DataFrame,
    name: str,
    transform: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
    result_type: str,
) -> DataFrame:
    """Add or replace the column `name` by applying `transform` to `input_col` as an Arrow UDF."""
    ship_package_to_workers(rows.sparkSession)

    def apply(values: pa.Array) -> pa.Array:
        result = transform(values)
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and projection that uses it.
    return rows.withColumn(
        name, arrow_udf(apply, result_type).asNondeterministic()(input_col)
    )


def get_or_build_cached[Source: Hashable, Tool](
    factory: Callable[[Source], Tool], source: Source
) -> Tool:
    """Return `factory(source)`, cached on the Python worker across tasks until a different entry is requested.

    The previous entry is evicted first so that the new one can reuse its memory.
    """
    if (factory, source) not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[factory, source] = factory(source)
    return _worker_cache[factory, source]


def stored(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet at a new shared path and read it back, avoiding recomputation on executor loss.

    Upstream shuffle files are cleaned up immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    with session_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def temp_column_name(prefix: str) -> str:
    """Return a column name with a random suffix to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def id_as_long(rows: DataFrame, name: str = "doc_id") -> Column:
    """Cast the id column to long. Non-integral ids raise `TypeError` before any job starts."""
    data_type = rows.select(name).schema[0].dataType
    if not isinstance(data_type, IntegralType | NullType):
        raise TypeError(
            f"{name} must be a whole number, not {data_type.simpleString()}; number or hash other ids first."
        )
    return col(name).cast("long")


def document_key(docs: DataFrame) -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`. They are never null, and null ids sort last."""
    doc_id = coalesce(id_as_long(docs), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64("text").alias("variant")]


def join_by_document_key(docs: DataFrame, doc_results: DataFrame) -> DataFrame:
    """Left join `docs` with `doc_results`, which must have at most one row per document key.

    The non-key columns of `doc_results` replace columns of the same name and are null for unmatched documents.
    """
    docs, doc_results, join_keys = _add_join_keys(docs, doc_results)
    added_columns = [name for name in doc_results.columns if name not in join_keys]
    return (
        docs.drop(*added_columns).join(doc_results, join_keys, "left").drop(*join_keys)
    )


def filter_and_deduplicate_documents(
    docs: DataFrame, filter_results: DataFrame
) -> DataFrame:
    """Return one row of `docs` for each document key with `is_wanted` true in any row of `filter_results`.

    `filter_results` must have one row per row of `docs`. Duplicate keys are detected in that narrow table,
    and only their documents are deduplicated. The rest are selected with a semi join on the included
    keys or an anti join on the excluded keys, whichever set is smaller.
    """
    key_stats = filter_results.groupBy(*DOC_KEY_COLUMNS).agg(
        bool_or("is_wanted").alias("is_wanted"), count("*").alias("copies")
    )
    key_stats = stored(key_stats, scratch_folder(docs.sparkSession, "verdicts"))
    is_unique, is_duplicate = (
        col("is_wanted") & condition
        for condition in (col("copies") == 1, col("copies") > 1)
    )
    n_unique, n_duplicate, n_keys = key_stats.agg(
        count_if(is_unique), count_if(is_duplicate), count("*")
    ).first()

    def join_on_keys(predicate: Column, how: str) -> tuple[DataFrame, list[str]]:
        # Materialize the keys so Spark knows their size and can broadcast a small set instead of shuffling the text.
        selected_keys = stored(
            key_stats.filter(predicate).select(*DOC_KEY_COLUMNS),
            scratch_folder(docs.sparkSession, "keys"),
        )
        rows, selected_keys, join_keys = _add_join_keys(docs, selected_keys)
        return rows.join(selected_keys, join_keys, how), join_keys

    unique_docs, join_keys = (
        join_on_keys(is_unique, "left_semi")
        if 2 * n_unique < n_keys
        else join_on_keys(~is_unique, "left_anti")
    )
    if not n_duplicate:
        return unique_docs.drop(*join_keys)
    duplicate_docs, duplicate_join_keys = join_on_keys(is_duplicate, "left_semi")
    return unique_docs.drop(*join_keys).union(
        duplicate_docs.dropDuplicates(duplicate_join_keys).drop(*duplicate_join_keys)
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `excluded_keys`."""
    docs, excluded_keys, join_keys = _add_join_keys(docs, excluded_keys)
    return docs.join(excluded_keys, join_keys, "left_anti").drop(*join_keys)


def _add_join_keys(
    docs: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    join_keys = [temp_column_name(name) for name in DOC_KEY_COLUMNS]
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key(docs))))
    return (
        keyed_docs,
        other.withColumnsRenamed(dict(zip(DOC_KEY_COLUMNS, join_keys))),
        join_keys,
    )
