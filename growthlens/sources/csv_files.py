"""Read and write CSV files with a header row: UTF-8, quotes escaped by doubling, nulls as empty fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    initcap,
    lag,
    lit,
    lower,
    posexplode,
    raise_error,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from growthlens.functions.dates import DATE_PATTERN, day_start, whole_seconds_between
from growthlens.functions.numeric import zero_if_null
from growthlens.functions.text import column_named, null_if_empty
from growthlens.operators.checksums import checksum, with_checksum
from growthlens.operators.reshape import running_total, create_local_dataframe
from growthlens.sources.csv_blocks import CsvBlockParser, column_names, record_texts
from growthlens.sources.csv_ranges import (
    BlockReader,
    resolve_boundary_quote_states,
    scan_quote_state,
    read_blocks,
    read_header,
    read_range,
)
from growthlens.sources.file_sets import (
    FileSet,
    split_into_ranges,
    has_codec,
    max_task_bytes,
)

# By default, Spark escapes quotes with a backslash and trims values on write.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the rows per output file, because most readers cannot split a CSV with multiline fields.
ROWS_PER_FILE = 1_000_000

# Maximum number of distinct columns across all files when matching columns by name.
MAX_COLUMNS = 10_000

# Candidate types for schema inference, in priority order, with the regex that their values must match.
_INFERRED_TYPES = {
    "boolean": "(?i)true|false",
    "bigint": "[+-]?[0-9]++",
    "double": "[+-]?[0-9.]++([eE][+-]?[0-9]++)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN}([ T][0-9:.]++)?",
}

_RANGE = ("path", "start", "stop")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new folder of CSV files with headers, formatting booleans as `True` and `False`."""
    columns = [
        (
            initcap(column_named(field.name).cast("string")).alias(field.name)
            if field.dataType == BooleanType()
            else column_named(field.name)
        )
        for field in rows.schema
    ]
    writer = rows.select(*columns).write.options(
        **_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.csv(path, dateFormat="yyyy-MM-dd", emptyValue="")


def write_csv_with_checksum(rows: DataFrame, path: str) -> str:
    """Write `rows` with `write_csv` and return a checksum, computed during the write, for `verify_round_trip`."""
    observed_df, get_checksum = with_checksum(
        rows, _csv_normalized_columns(rows.schema)
    )
    write_csv(observed_df, path)
    return get_checksum()


def verify_round_trip(expected_checksum: str, actual_df: DataFrame) -> None:
    """Raise `ValueError` unless `actual_df` matches the checksum of the written rows, ignoring row order.

    Lossy CSV conversions are tolerated: empty strings become null, and timestamps lose fractional seconds.
    """
    if (
        checksum(actual_df, _csv_normalized_columns(actual_df.schema))
        != expected_checksum
    ):
        raise ValueError(
            "The CSV files do not read back as the rows that were written."
        )


def _csv_normalized_columns(schema: StructType) -> list[Column]:
    def normalize_column(field: StructField) -> Column:
        value = column_named(field.name)
        if field.dataType == TimestampNTZType():
            return struct(
                to_date(value), whole_seconds_between(day_start(value), value)
            )
        return null_if_empty(value) if field.dataType == StringType() else value

    return list(map(normalize_column, schema))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output with Spark's built-in CSV reader. The files are small, so they are not split."""
    return spark.read.options(
        **_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    ).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    by_name: bool = False,
    required: Sequence[str] = (),
    pad_short_rows: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with headers, failing the job on a malformed record or header mismatch.

    Without a `schema`, columns come from the header and are strings unless `infer_types` is set,
    which requires a full scan. Lines may end in LF or CRLF, and blank lines are skipped.
    With `pad_short_rows`, missing trailing fields are filled with nulls.

    With `by_name`, files may have different columns in any order. Columns missing from a file are
    null, but each file must contain at least one selected column and all `required` columns.
    A `schema` limits which columns are converted and returned; without one, the union of all headers is used.

    Uncompressed files are split across tasks, even if they contain multiline fields. Each byte range
    first reports its quote parity, and a running sum determines whether it starts inside a quoted
    field. Each task then reads the records that start in its ranges. A large compressed file is
    decompressed by a single task, and its blocks of complete records are shuffled to other tasks.

    Use `growthlens.sources.deliveries` for files that may be malformed.
    """
    parse_options = {
        "by_name": by_name,
        "required": required,
        "pad_short_rows": pad_short_rows,
    }
    return read_csv_files(
        FileSet(spark, [path]), schema, infer_types=infer_types, **parse_options
    )


def read_csv_files(
    files: FileSet,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    by_name: bool = False,
    required: Sequence[str] = (),
    pad_short_rows: bool = False,
) -> DataFrame:
    """Read CSV files from an existing `FileSet`. See `read_csv` for the options."""
    if not files.summary.n_files and schema:
        return create_local_dataframe(files.spark, [], schema)
    if schema:
        header = schema.names
    else:
        header = (
            _collect_header_columns(files)
            if by_name
            else files.summary.n_files and read_header(files.summary.first)
        )
    if not header:
        raise ValueError("There is no header to take the columns from.")
    parser = CsvBlockParser(header, by_name, required, pad_short_rows)
    raw_df = _map_blocks(
        files,
        parser,
        StructType([StructField(name, StringType()) for name in parser.columns]),
    )
    types = (
        [field.dataType for field in schema or raw_df.schema]
        if schema or not infer_types
        else _infer_types(raw_df)
    )
    return raw_df.select(
        *map(_cast_or_raise, raw_df.columns, types, column_names(header))
    )


def read_raw_records(files: FileSet) -> DataFrame:
    """Return the `path` and raw `value` of every non-header record, splitting files across tasks like `read_csv`.

    Records are not validated or filtered. After an unclosed quote, the rest of the file becomes a single record.
    """
    if not files.summary.n_files:
        return create_local_dataframe(files.spark, [], "path string, value string")
    records_df = _map_blocks(
        files, record_texts, "path string, value binary", strict=False
    )
    return records_df.withColumn("value", col("value").cast("string"))


def _collect_header_columns(files: FileSet) -> list[str]:
    """Return the union of all header columns, in first-seen order and casing. Only reads the start of each file."""

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [
                column_names(read_header(path)) for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("names", pa.array(names, pa.list_(pa.string())))

    paths_df = files.rows.select("path").coalesce(
        files.spark.sparkContext.defaultParallelism
    )
    headers_df = paths_df.mapInArrow(read_headers, "path string, names array<string>")
    exploded_df = headers_df.select("path", posexplode("names").alias("at", "name"))
    first_seen_df = exploded_df.groupBy(lower("name")).agg(
        F.min(struct("path", "at", "name")).alias("first")
    )
    names = [
        row.first.name for row in first_seen_df.orderBy("first").take(MAX_COLUMNS + 1)
    ]
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS:,} columns, as if they had no headers."
        )
    return names


def _map_blocks(
    files: FileSet, parser: BlockReader, columns: StructType | str, strict: bool = True
) -> DataFrame:
    """Apply `parser` to every block of complete records in `files`."""

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                quote_states = (
                    {}
                    if "ends_quoted" in byte_range
                    else resolve_boundary_quote_states(**byte_range)
                )
                yield from read_range(
                    parser, **byte_range, **quote_states, strict=strict
                )

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block_index, records in zip(*batch.columns):
                yield from parser(
                    path.as_py(), records.as_py(), not block_index.as_py()
                )

    df = files.deal_ranges(_plan_byte_ranges(files)).mapInArrow(parse_ranges, columns)
    return (
        df.union(_decompressed_blocks(files, strict).mapInArrow(parse_blocks, columns))
        if files.summary.n_bulky
        else df
    )


def _decompressed_blocks(files: FileSet, strict: bool) -> DataFrame:
    """Decompress large files into (`path`, `number`, `records`) blocks and repartition them across tasks."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for block_index, records in enumerate(
                    read_blocks(file["path"], 0, file["size"], strict=strict)
                ):
                    yield pa.record_batch(
                        {
                            "path": [file["path"]],
                            "number": [block_index],
                            "records": [records],
                        }
                    )

    large_files_df = files.deal(
        files.rows.filter(files.is_bulky).select("path", "size"), col("size"), ["path"]
    )
    blocks_df = large_files_df.mapInArrow(
        decompress, "path string, number long, records binary"
    )
    return blocks_df.repartition(
        int(files.spark.conf.get("spark.sql.shuffle.partitions")), "path", "number"
    )


def _plan_byte_ranges(files: FileSet) -> DataFrame:
    """Return each byte range's `path`, `start` and `stop`, with its `starts_quoted` and `ends_quoted` flags.

    If no file exceeds the per-task size limit, the flags are omitted and each task resolves them by scanning backward.
    """
    split_size = when(has_codec(col("path")), col("size")).otherwise(files.task_bytes)
    ranges_df = split_into_ranges(
        files.rows.filter(~files.is_bulky), split_size
    ).select(*_RANGE)
    if files.summary.largest <= max_task_bytes(files.spark):
        return ranges_df

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | scan_quote_state(**row) for row in batch.to_pylist()]
            )

    schema = "path string, start long, stop long, is_settled boolean, flips long"
    quote_states_df = files.deal_ranges(ranges_df).mapInArrow(scan_ranges, schema)
    file_window = Window.partitionBy("path").orderBy("start")
    running_flips = col("flips_so_far")
    pre_reset_flips = zero_if_null(
        F.max(when(col("is_settled"), running_flips - col("flips"))).over(file_window)
    )
    return (
        quote_states_df.withColumn(
            "flips_so_far", running_total("flips", ["path"], "start")
        )
        .withColumn("ends_quoted", (running_flips - pre_reset_flips) % 2 == 1)
        .select(
            *_RANGE,
            lag("ends_quoted", default=False).over(file_window).alias("starts_quoted"),
            "ends_quoted",
        )
    )


def _infer_types(raw_df: DataFrame) -> list[DataType]:
    """Infer each column's type as the first of `_INFERRED_TYPES` that fits all its non-null values, or else string."""

    def match_type(value: Column, kind: str) -> Column:
        is_valid = (
            value.rlike(rf"\A(?:{_INFERRED_TYPES[kind]})\z")
            & value.try_cast(kind).isNotNull()
        )
        return when(bool_and(when(value.isNotNull(), is_valid)), kind)

    type_exprs = [
        coalesce(*[match_type(col(name), kind) for kind in _INFERRED_TYPES])
        for name in raw_df.columns
    ]
    return [
        DataType.fromDDL(kind or "string") for kind in raw_df.agg(*type_exprs).first()
    ]


def _cast_or_raise(column: str, kind: DataType, name: str) -> Column:
    value = col(column)
    if kind == StringType():
        return value.alias(name)
    error_message = concat(
        lit(f"The column {name} holds a value that is no {kind.simpleString()}: "),
        value,
    )
    return when(
        value.isNotNull(), coalesce(value.try_cast(kind), raise_error(error_message))
    ).alias(name)
