"""Verify the integrity of a delivery against its inventory (file manifest).

A parser cannot detect a part file that was lost in transit or truncated at a line boundary. The sender
therefore adds an `inventory.csv` to the folder, and the receiver validates the files against it.

The inventory is a CSV file with a header, or a folder of such files, and can be written by any tool.
`file_name` is the path relative to the delivery folder. `size_bytes` and `crc32` (in hex) may be absent
or empty, and other columns are ignored.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from growthlens.runtime import scratch_folder, temporary_folder
from growthlens.sources.csv_files import read_csv, write_csv
from growthlens.sources.file_checksums import file_checksums
from growthlens.sources.file_sets import FileSet
from growthlens.sources.folders import Folder
from growthlens.sources.publishing import materialize

INVENTORY = "inventory.csv"
INTACT, UNLISTED = "intact", "unlisted_file"


def has_inventory(spark: SparkSession, delivery: str) -> bool:
    """Return whether a delivery includes an inventory."""
    return Folder(spark, delivery).exists(INVENTORY)


def write_inventory(spark: SparkSession, delivery: str) -> DataFrame:
    """Write and return an inventory of a delivery's non-hidden files. Raises if one already exists."""
    if has_inventory(spark, delivery):
        raise FileExistsError(f"{delivery} is already sealed.")
    write_csv(
        _compute_inventory(spark, delivery, with_checksums=True),
        f"{delivery}/{INVENTORY}",
    )
    return read_inventory(spark, delivery)


def read_inventory(spark: SparkSession, delivery: str) -> DataFrame:
    """Read the expected `file_name`, `size_bytes` and `crc32` of each file from a delivery's inventory."""
    schema = StructType.fromDDL("file_name string, size_bytes long, crc32 string")
    return read_csv(
        spark, f"{delivery}/{INVENTORY}", schema, by_name=True, required=["file_name"]
    )


def verify_delivery(spark: SparkSession, delivery: str) -> DataFrame:
    """Compare a delivery with its inventory, returning each file's actual and expected size and checksum.

    `status` is the first match among `missing_file`, `unlisted_file`, `wrong_size` and `wrong_checksum`,
    or `intact` otherwise. A file with conflicting inventory entries gets one row per entry. File contents
    are read only if the inventory has checksums.
    """
    with temporary_folder(spark, "inventory") as scratch:
        expected = (
            read_inventory(spark, delivery)
            .toDF("file_name", "expected_bytes", "expected_crc32")
            .distinct()
        )
        expected = materialize(
            expected.withColumn("is_listed", lit(True)), f"{scratch}/listed"
        )
        actual = _compute_inventory(
            spark,
            delivery,
            with_checksums=not expected.dropna(subset="expected_crc32").isEmpty(),
        )
        # Other tools may write checksums in uppercase or without leading zeros.
        crc32, expected_crc32 = (
            ltrim(lower(name), lit("0")) for name in ("crc32", "expected_crc32")
        )
        status = (
            when(col("size_bytes").isNull(), "missing_file")
            .when(col("is_listed").isNull(), UNLISTED)
            .when(col("size_bytes") != col("expected_bytes"), "wrong_size")
            .when(crc32 != expected_crc32, "wrong_checksum")
            .otherwise(INTACT)
        )
        detail_columns = ["size_bytes", "expected_bytes", "crc32", "expected_crc32"]
        comparison = actual.join(expected, "file_name", "full").select(
            "file_name", status.alias("status"), *detail_columns
        )
        return materialize(comparison, scratch_folder(spark, "checked_files"))


def _compute_inventory(
    spark: SparkSession, delivery: str, *, with_checksums: bool
) -> DataFrame:
    """Build an inventory from the files currently in a delivery."""
    files = FileSet(spark, [delivery])
    file_stats = (
        file_checksums(files)
        if with_checksums
        else files.sizes.withColumn("crc32", lit(None).cast("string"))
    )
    depth = urlsplit(Folder(spark, delivery).uri()).path.rstrip("/").count("/")
    relative_path = regexp_replace(
        "path", rf"\A[^:]++:(//[^/]*+)?+(/[^/]++){{{depth}}}/", ""
    )
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    inventory = file_stats.select(
        file_name.alias("file_name"), col("size").alias("size_bytes"), "crc32"
    )
    return inventory.filter(substring_index("file_name", "/", 1) != INVENTORY)
