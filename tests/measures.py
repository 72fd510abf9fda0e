"""Test helpers for measuring read I/O and inspecting query plans."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from growthlens.sources.table import Table
from growthlens.sources.task_files import open_file


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of bytes read through Spark's Hadoop file systems."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


@contextmanager
def table_rows_read(table_name: str) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the rows in all `table_name` files read via `Table.read` within the block."""
    original_read, input_files = Table.read, set()

    def read_and_track_files(table: Table, *partitions) -> DataFrame:
        df = original_read(table, *partitions)
        input_files.update(uri for uri in df.inputFiles() if f"/{table_name}/" in uri)
        return df

    with patch.object(Table, "read", read_and_track_files):
        yield lambda: sum(
            pq.read_metadata(open_file(uri)).num_rows for uri in input_files
        )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
