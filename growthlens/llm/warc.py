"""Write pages to WARC files, deduplicated with revisit records, and read WARC files in parallel byte-range splits."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthlens.llm.arrays import split_batches_by_size
from growthlens.llm.files import MANIFEST, new_file, create_output_folder
from growthlens.llm.frames import map_batches, stored, id_as_long
from growthlens.llm.gzip_members import read_members_in_range
from growthlens.llm.warc_records import (
    is_record,
    parse_records,
    build_response_record,
    build_revisit_record,
)
from growthlens.runtime import temporary_folder
from growthlens.sources.folders import Folder
from growthlens.sources.task_files import open_file

_SUFFIX = ".warc.gz"
_BATCH_BYTES = 4 << 20
# Minimum and maximum size in bytes of an automatically sized split.
_SPLIT_BYTES_RANGE = (64 << 10, 32 << 20)
_MANIFEST_SCHEMA = "file string, length long"
_RECORD_SCHEMA = """
    record_id string, record_type string, url string, date string, page_id long, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary, path string, offset long
"""


def write_warc(
    pages: DataFrame,
    target: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`), each as a separate gzip member.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the
    response record and the rest get revisit records. Files roll over at `file_bytes`. The manifest is written
    last and lists only files from committed tasks, so readers never see partial output from a lost executor.

    Null html becomes an empty payload, a null url becomes `about:blank`, and spaces and control characters
    in a url are percent-encoded. Null ids sort lowest. Rows that tie for the largest id are all
    written as responses. Other columns are ignored, and an empty table produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, target)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    hashed_pages = pages.select(
        id_as_long(pages, "page_id"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(record, level, wbits=31)
            for record in _serialize_records(batches, date)
        )
        for first_member in members:
            with new_file(
                folder, f"pages-{TaskContext.get().partitionId():06}", _SUFFIX
            ) as (file_name, stream):
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += stream.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "length": [bytes_written]})

    with temporary_folder(spark, "warc") as temp_dir:
        content_groups = hashed_pages.groupBy("content").agg(
            F.max("page_id").alias("original"), count("*").alias("n_pages")
        )
        originals = stored(
            content_groups.where(col("n_pages") > 1).drop("n_pages"),
            f"{temp_dir}/originals",
        )
        pages_with_original = hashed_pages.join(originals, "content", "left").select(
            "page_id", "url", "payload", "original"
        )
        map_batches(
            pages_with_original, write_partition, _MANIFEST_SCHEMA
        ).write.parquet(f"{target}/{MANIFEST}")


def read_warc(
    spark: SparkSession,
    source: str,
    *,
    split_bytes: int | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read records from the archives in the manifest of `source`, or from all its `.warc.gz` files if it has none.

    Files are divided into splits of `split_bytes`, and each task reads the records that start in its split.
    By default, splits are sized so that every core gets several and no task reads all of the largest file.
    The columns are the fields of `warc_records.Record`, followed by the `path` and `offset` of the gzip member.
    A corrupt or truncated record fails the job.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    archives = _list_archives(spark, source).where(col("length") > 0)
    split_bytes = split_bytes or _choose_split_bytes(archives)
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = archives.select("path", starts.alias("start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for records in _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(
        splits.repartition(max(1, splits.count())), read_partition, schema
    )


def _choose_split_bytes(archives: DataFrame) -> int:
    bytes_per_core = (
        F.sum("length") / archives.sparkSession.sparkContext.defaultParallelism
    )
    (target_bytes,) = archives.agg(
        ceil(least(bytes_per_core / 4, F.max("length") / 2))
    ).first()
    min_bytes, max_bytes = _SPLIT_BYTES_RANGE
    return min(max_bytes, max(min_bytes, target_bytes or 0))


def _list_archives(spark: SparkSession, source: str) -> DataFrame:
    """Return the `path` and `length` of each archive file."""
    folder = Folder(spark, source)
    if folder.exists(MANIFEST):
        files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{source}/{MANIFEST}")
        return files.select(
            concat(lit(f"{folder.uri()}/"), "file").alias("path"), "length"
        )
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("path"), "length")


def _serialize_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[bytes]:
    for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES):
        for page_id, url, payload, original_id in zip(*batch.to_pydict().values()):
            if original_id in (None, page_id):
                yield build_response_record(page_id, url, date, payload)
            else:
                yield build_revisit_record(page_id, url, date, payload, original_id)


def _read_range(path: str, start: int, end: int) -> Iterator[list[dict]]:
    """Yield the records that start in a byte range, in size-limited batches."""
    records, buffered_bytes = [], 0
    with open_file(path) as file:
        for member in read_members_in_range(file, start, end, is_record):
            location = {"path": path, "offset": member.start}
            records += [
                record._asdict() | location for record in parse_records(member.content)
            ]
            buffered_bytes += len(member.content)
            if buffered_bytes >= _BATCH_BYTES:
                yield records
                records, buffered_bytes = [], 0
    if records:
        yield records
