"""File listings as DataFrames, and size-based distribution of file processing across tasks.

A row that references a file is only a few bytes but can represent gigabytes of work. Adaptive query execution
sees only the row size and would coalesce all such rows into one task, so they are partitioned explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    substring_index,
    xxhash64,
)

from growthlens.functions.numeric import total
from growthlens.operators.reshape import create_local_dataframe
from growthlens.runtime import ship_package_to_workers
from growthlens.sources.task_files import CODECS

# Estimated cost of opening a file, in equivalent bytes processed. Also used as the minimum task size.
FILE_OPEN_COST_BYTES = 2 << 20

# Estimated ratio of uncompressed to compressed text size.
_COMPRESSION_RATIO = 5


def max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task should read from a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def has_codec(path: Column) -> Column:
    """Return true for a compressed file, which is not splittable."""
    return substring_index(path, ".", -1).isin(*CODECS)


def is_bulky(spark: SparkSession, path: Column, size: Column) -> Column:
    """Return true for a compressed file too large for one task to parse. Its reader only decompresses and shuffles."""
    return has_codec(path) & (size > max_task_bytes(spark) // _COMPRESSION_RATIO)


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `scan_df`, including empty files, which Spark never opens.

    Reuses the listing from scan planning, so no job is triggered. Paths are formatted as in `_metadata.file_path`.
    """
    return create_local_dataframe(
        scan_df.sparkSession,
        [(uri.replace(":///", ":/", 1),) for uri in scan_df.inputFiles()],
        "path string",
    )


def split_into_ranges(files_df: DataFrame, split_bytes: Column) -> DataFrame:
    """Split each file into `start`/`stop` byte ranges of up to `split_bytes`. Each file's `size` must be positive."""
    size = col("size")
    ranges_df = files_df.withColumn(
        "start", explode(sequence(lit(0), size - 1, split_bytes))
    )
    return ranges_df.withColumn("stop", least(col("start") + split_bytes, size))


class FileSet:
    """The non-hidden, non-empty files under `paths`, exposed as `rows` of `path` (a URI), `size` and `modified`."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        ship_package_to_workers(spark)
        self.spark = spark
        self._scan = spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        files_df = self._scan.filter(col("length") > 0)
        self.rows = files_df.select(
            "_metadata.file_path", "length", "modificationTime"
        ).toDF("path", "size", "modified")
        self.is_bulky = is_bulky(spark, col("path"), col("size"))

    @property
    def listed(self) -> DataFrame:
        """The `path` of every listed file, including empty files."""
        return listed_files(self._scan)

    @property
    def sizes(self) -> DataFrame:
        """The `path` and `size` of all `listed` files, obtained without opening them."""
        sizes_df = self.rows.select("path", "size").union(
            self.listed.withColumn("size", lit(0))
        )
        return sizes_df.groupBy("path").agg(F.max("size").alias("size"))

    @cached_property
    def summary(self) -> Row:
        """File stats: `n_files`, `n_bulky`, total `size`, `largest` size, `first` path and metadata hash `version`."""
        return self.rows.agg(
            count("*").alias("n_files"),
            count_if(self.is_bulky).alias("n_bulky"),
            total("size").alias("size"),
            F.max("size").alias("largest"),
            F.min("path").alias("first"),
            bit_xor(xxhash64("path", "size", "modified"))
            .cast("string")
            .alias("version"),
        ).first()

    @property
    def task_bytes(self) -> int:
        """The target bytes per task. As in Spark's own file scans, it is sized to use all cores, up to a limit."""
        max_bytes = max_task_bytes(self.spark)
        total_bytes = self.summary.size + FILE_OPEN_COST_BYTES * self.summary.n_files
        return min(
            max_bytes,
            max(
                FILE_OPEN_COST_BYTES,
                math.ceil(total_bytes / self.spark.sparkContext.defaultParallelism),
            ),
        )

    def deal(self, df: DataFrame, size: Column, key_cols: Sequence[str]) -> DataFrame:
        """Repartition `df` by bytes. Each row is identified by `key_cols` and represents `size` bytes of these files.

        Rows are sorted by descending size and assigned to tasks by the cumulative cost of the preceding rows.
        A task therefore exceeds its target size by less than one row.
        """
        open_cost = min(FILE_OPEN_COST_BYTES, self.task_bytes)
        n_tasks = max(
            1,
            round(
                (self.summary.size + open_cost * self.summary.n_files) / self.task_bytes
            ),
        )
        cost = (size + open_cost).cast("double")
        window = Window.orderBy(size.desc(), *key_cols)
        preceding_cost = (
            F.sum(cost).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cost
        )
        total_cost = F.sum(cost).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        assigned_df = df.withColumn(
            "task", (preceding_cost * n_tasks / total_cost).cast("int")
        )
        return assigned_df.repartitionById(n_tasks, "task").drop("task")

    def deal_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Distribute byte ranges (`path`, `start`, `stop`) of these files across tasks by size."""
        return self.deal(ranges_df, col("stop") - col("start"), ["path", "start"])
