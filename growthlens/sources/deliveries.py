"""Read delivered CSV files line by line, so that a malformed record cannot corrupt the next one.

A delivery is a directory with a `<table>.csv` or `<table>_*.csv` for each table, or with a subdirectory
per table. Files that arrive as a table of lines are first reconstructed by `unpack_delivery`.
"""

from __future__ import annotations

import shutil
import threading
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

from growthlens.functions.csv_text import has_valid_quoting, split_fields
from growthlens.functions.numeric import integer_divide
from growthlens.operators.reshape import running_total, explode_rows
from growthlens.operators.skew import join_dimension
from growthlens.runtime import session_override, temporary_folder
from growthlens.sources.csv_files import read_raw_records
from growthlens.sources.file_sets import FileSet, has_codec, is_bulky
from growthlens.sources.folders import Folder
from growthlens.sources.task_files import (
    create_file,
    file_exists,
    is_mounted,
    open_file,
    open_stream,
    rename_file,
    write_at,
)

# Lines are sorted in parts of this size, so that no single task has to sort an entire large file.
LINES_PER_PART = 250_000

# Chunk size for reading a file's header.
_PROBE_BYTES = 4_096

# Large compressed files are repartitioned in runs of this many consecutive lines.
_LINES_PER_RUN = 1_024

_COPY_BYTES = 8 << 20

_PART_FILE_PATTERN = r"/(table=[^/]+/file=[^/]+)/part=(\d+)/[^/]+\z"
_UNPACKED_FILE_PATTERN = r"/file=_([^/]*)\.txt\z"

# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1

# Serializes session config overrides. Otherwise the first block to exit would revert them while another is running.
_read_lock = threading.RLock()


def unpack_delivery(
    lines_df: DataFrame,
    folder: str,
    *,
    lines_per_part: int = LINES_PER_PART,
    in_place: bool = True,
) -> None:
    """Reconstruct files in `folder` from rows of `table_name`, `file_name`, `line_no` and `line_text`.

    Each file is written to `table=_<table>/file=_<name>.txt`, ordered by `line_no` and then `line_id`.
    Its parts are sorted in parallel. On a mounted file system they are also merged in parallel;
    elsewhere each file is merged by a single task. Disable `in_place` for a mounted object store,
    which supports only one writer per file. A folder can hold only one delivery.
    """
    spark = lines_df.sparkSession
    target = Folder(spark, folder)
    if target.last_name("table=_*/file=_*.txt"):
        raise FileExistsError(f"{folder} already holds a delivery.")
    assemble = (
        assemble_in_place if in_place and is_mounted(target.uri()) else assemble_files
    )
    partition_cols = {
        "table": _encode_path_segment(col("table_name")),
        "file": _encode_path_segment(col("file_name")),
        "part": floor(greatest("line_no", lit(0)) / lines_per_part),
    }
    with temporary_folder(spark, "parts") as temp_dir:
        # Constant folding would drop a literal name from the sort, which the writer would then replace with its own.
        partitioned_df = lines_df.select(
            explode_rows([partition_cols]), "line_no", "line_id", "line_text"
        ).repartition(*partition_cols)
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "line_no", "line_id"
        )
        writer = (
            sorted_df.select(*partition_cols, "line_text")
            .write.partitionBy(*partition_cols)
            .option("maxRecordsPerFile", 0)
        )
        writer.text(f"{temp_dir}/parts", lineSep="\n")
        assemble(FileSet(spark, [f"{temp_dir}/parts"]), folder).count()


def assemble_files(parts: FileSet, folder: str) -> DataFrame:
    """Return the `name` and `size` of each file merged from `parts`. Evaluating a row writes its file to `folder`.

    Parts are read from `table=<table>/file=<name>/part=<number>`. Files are assigned to tasks by
    size, so a large file gets its own task and small files share one.
    """
    root = Folder(parts.spark, folder).make()

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with create_file(f"{root}/{file['name']}.txt") as output_file:
                    for path in file["parts"]:
                        with open_file(path) as part_file:
                            shutil.copyfileobj(part_file, output_file, _COPY_BYTES)
            yield batch.select(["name", "size"])

    sorted_paths = sort_array(collect_list("place"))["path"]
    files_df = (
        _with_part_positions(parts)
        .groupBy("name")
        .agg(sorted_paths.alias("parts"), F.sum("size").alias("size"))
    )
    return parts.deal(files_df, col("size"), ["name"]).mapInArrow(
        concatenate_parts, "name string, size long"
    )


def assemble_in_place(parts: FileSet, folder: str) -> DataFrame:
    """Like `assemble_files`, but for a mounted file system. Also returns the number of `writers` per file.

    A running total of sizes gives each part's byte offset. Tasks are assigned parts rather than files,
    so even a single file is written in parallel. They write to a hidden temporary file, which is renamed
    once every part's last byte is verified. Retries are idempotent: they write the same bytes at the same offset.
    """
    root = Folder(parts.spark, folder).make()
    job_id = uuid.uuid4().hex[:8]

    def get_temp_uri(name: str) -> str:
        return f"{root}/{name.replace('/file=', f'/.{job_id}')}"

    def copy_part(name: str, path: str, size: int, end: int) -> bytes:
        with open_file(path) as part_file, write_at(
            get_temp_uri(name), end - size
        ) as output_file:
            shutil.copyfileobj(part_file, output_file, _COPY_BYTES)
            return part_file.read_at(1, size - 1)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_bytes = pa.array(
                [copy_part(**part) for part in batch.to_pylist()], pa.binary()
            )
            yield batch.drop_columns("path").append_column("last_byte", last_bytes)

    def finalize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                finalize_temp_file(
                    get_temp_uri(file["name"]),
                    f"{root}/{file['name']}.txt",
                    file["parts"],
                )
            yield batch.drop_columns("parts")

    offsets_df = _with_part_positions(parts).select(
        "name", "path", "size", running_total("size", ["name"], "place").alias("end")
    )
    partitioned_df = parts.deal(offsets_df, col("size"), ["path"])
    copied_df = partitioned_df.mapInArrow(
        copy_parts, "name string, size long, end long, last_byte binary"
    )
    files_df = (
        copied_df.withColumn("task", spark_partition_id())
        .groupBy("name")
        .agg(
            F.sum("size").alias("size"),
            F.size(collect_set("task")).alias("writers"),
            collect_list(struct("end", "last_byte")).alias("parts"),
        )
    )
    return files_df.mapInArrow(finalize_files, "name string, size long, writers int")


def finalize_temp_file(temp_uri: str, uri: str, parts: Sequence[dict]) -> None:
    """Verify each part's `last_byte` at offset `end - 1`, then rename `temp_uri` to `uri`. No-op if `uri` exists."""
    if file_exists(uri):
        return
    with open_file(temp_uri) as file:
        if any(
            part["end"] > file.size()
            or file.read_at(1, part["end"] - 1) != part["last_byte"]
            for part in parts
        ):
            raise OSError(
                f"The file system lost a part of {uri}, so it takes one writer a file. Turn in_place off."
            )
    rename_file(temp_uri, uri)


def _with_part_positions(parts: FileSet) -> DataFrame:
    """Add each part's output file `name` and its sort key within that file, `place`."""
    name, part_no = (
        regexp_extract("path", _PART_FILE_PATTERN, group) for group in (1, 2)
    )
    return parts.rows.withColumns(
        {"name": name, "place": struct(part_no.cast("long"), "path")}
    )


def _encode_path_segment(name: Column) -> Column:
    """Encode `name` as a non-empty path segment that is valid on any file system and that Spark does not escape."""
    return concat(
        lit("_"), translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")
    )


def delivered_name(file_path: Column) -> Column:
    """Return the original name under which the file at `file_path` was delivered."""
    unpacked_name = translate(
        regexp_extract(file_path, _UNPACKED_FILE_PATTERN, 1), "~", "%"
    )
    base_name = replace(substring_index(file_path, "/", -1), lit("+"), lit("%2B"))
    return url_decode(
        when(file_path.rlike(_UNPACKED_FILE_PATTERN), unpacked_name).otherwise(
            base_name
        )
    )


def delivered_folder(file_path: Column) -> Column:
    """Return the URI of a delivered file's parent directory, or null if it was unpacked from a table of lines."""
    return when(
        ~file_path.rlike(_UNPACKED_FILE_PATTERN),
        regexp_replace(file_path, r"/[^/]*+\z", ""),
    )


def table_files(spark: SparkSession, delivery_dir: str, table: str) -> list[str]:
    """List the files and directories in `delivery_dir` that belong to `table`."""
    pattern = f"{{{table},{table}.csv*,{table}_*.csv*,table=_{table}}}"
    return [
        f"{delivery_dir}/{name}" for name in Folder(spark, delivery_dir).names(pattern)
    ]


def table_for_file(relative_path: Column, tables: Iterable[str]) -> Column:
    """Return the table whose `table_files` cover this path within a delivery, or null if none of `tables` match."""
    table_pattern = "|".join(tables)
    pattern = rf"\A(?:table=_(?=(?:{table_pattern})/))?({table_pattern})(?:\z|/|\.csv|_[^/]*\.csv)"
    return nullif(regexp_extract(relative_path, pattern, 1), lit(""))


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the LF-delimited lines under `paths` into a `value` column, including blank lines."""
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)


class DeliveryReader:
    """Reads file headers and data records separately. Obtain an instance from `reading_deliveries`."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def headers(self, paths: Sequence[str]) -> DataFrame:
        """Return the `path`, `file_name`, `header` and header line ending (`is_crlf`) of each file under `paths`.

        Only the first few kilobytes of each file are read.
        """
        files_df = (
            FileSet(self._spark, paths)
            .rows.select("path")
            .coalesce(self._spark.sparkContext.defaultParallelism)
        )
        first_lines_df = files_df.mapInArrow(
            _read_first_lines, "path string, value string"
        ).filter(col("value").isNotNull())
        is_crlf = col("value").endswith("\r")
        file_name = delivered_name(col("path")).alias("file_name")
        return first_lines_df.select(
            "path",
            file_name,
            _line_text(is_crlf).alias("header"),
            is_crlf.alias("is_crlf"),
        )

    def records(self, paths: Sequence[str], headers_df: DataFrame) -> DataFrame:
        """Return `file_name` and `line_text` for each non-header line, using the file's line ending in `headers_df`.

        A large compressed file is decompressed by one task, then repartitioned so that parsing runs in parallel.
        """
        scan_df = scan_lines(self._spark, paths)
        if headers_df.filter(has_codec(col("path"))).isEmpty():
            lines_df = _non_header_lines(scan_df)
        else:
            needs_repartition = is_bulky(
                self._spark, col("_metadata.file_path"), col("_metadata.file_size")
            )
            repartitioned_df = _non_header_lines(
                scan_df.filter(needs_repartition)
            ).repartition("path", "run")
            lines_df = _non_header_lines(scan_df.filter(~needs_repartition)).union(
                repartitioned_df
            )
        return _join_file_metadata(lines_df.drop("run"), headers_df).select(
            "file_name", _line_text(col("is_crlf")).alias("line_text")
        )

    def spanning_records(
        self, paths: Sequence[str], headers_df: DataFrame, n_fields: int
    ) -> DataFrame:
        """Like `records`, but supports multiline quoted fields. Files are still split across tasks.

        A multiline record is kept intact only if it has valid quoting and exactly `n_fields` fields.
        Otherwise it is split into individual lines, so that a line truncated inside a quoted field
        does not corrupt adjacent records.
        """
        records_df = _join_file_metadata(
            read_raw_records(FileSet(self._spark, paths)), headers_df
        )
        text = _line_text(col("is_crlf"))
        fields = split_fields(text)
        is_single_record = ~col("value").contains("\n") | (
            (F.size(fields) == n_fields) & has_valid_quoting(text, fields)
        )
        record = explode(
            when(is_single_record, array("value")).otherwise(split("value", "\n"))
        )
        return records_df.select("file_name", "is_crlf", record.alias("value")).select(
            "file_name", text.alias("line_text")
        )


def _join_file_metadata(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    return join_dimension(
        lines_df,
        headers_df.select("path", "file_name", "is_crlf"),
        ["path"],
        spread_by="value",
    )


def _non_header_lines(scan_df: DataFrame) -> DataFrame:
    """Return the `path` and `value` of each non-header line, with a `run` ID that groups consecutive lines."""
    position = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + col(
        "_metadata.file_block_start"
    )
    lines_df = scan_df.select(
        col("_metadata.file_path").alias("path"), "value", position.alias("place")
    ).filter("place > 0")
    return lines_df.select(
        "path", "value", integer_divide(col("place"), _LINES_PER_RUN).alias("run")
    )


@contextmanager
def reading_deliveries(spark: SparkSession) -> Iterator[DeliveryReader]:
    """Yield a reader whose DataFrames must be evaluated inside the `with` block.

    The text source does not provide line numbers. Inside the block each task reads from only one file,
    so a header is the first row of a task that starts at byte 0.
    """
    with (
        _read_lock,
        session_override(
            spark,
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ),
        session_override(spark, "spark.sql.files.maxPartitionNum", str(2**31 - 1)),
    ):
        yield DeliveryReader(spark)


def read_first_line(stream: pa.NativeFile) -> str | None:
    """Return the text before the first line feed with any BOM removed, or None if the stream is empty."""
    chunks = []
    while chunk := stream.read(_PROBE_BYTES):
        head, newline, _ = chunk.partition(b"\n")
        chunks.append(head)
        if newline:
            break
    return (
        b"".join(chunks).removeprefix(BOM_UTF8).decode(errors="replace")
        if chunks
        else None
    )


def _read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_header(path: str) -> str | None:
        with open_stream(path) as stream:
            return read_first_line(stream)

    for batch in batches:
        yield batch.append_column(
            "value", pa.array(map(read_header, batch["path"].to_pylist()), pa.string())
        )


def _line_text(is_crlf: Column) -> Column:
    line = col("value")
    return when(is_crlf & line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
