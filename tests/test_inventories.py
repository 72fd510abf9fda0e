"""Tests for file checksums (compared with zlib) and delivery inventories. All file corruption is simulated."""

import random
import zlib
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from growthlens.jobs import inventories
from growthlens.jobs.inventories import verify_delivery, write_inventory
from growthlens.jobs.loading import (
    DELIVERED_TABLES,
    DeliveryRejectedError,
    ingest_tables,
)
from growthlens.operators.profiling import file_inventory, mark_copied_files
from growthlens.operators.reshape import create_local_dataframe
from growthlens.plans.loading import delivery_checksums
from growthlens.runtime import session_override
from growthlens.sources.deliveries import table_files, table_for_file
from growthlens.sources.file_checksums import file_checksums, compute_partial_crc
from growthlens.sources.file_sets import FileSet
from growthlens.sources.publishing import resolve_published_path
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse
from tests.awkward_tables import VALID_LINES, HEADERS, write_delivery
from tests.builders import values


def size_and_checksum(content: bytes) -> tuple[int, str]:
    return len(content), f"{zlib.crc32(content):08x}"


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_inventory_files(folder: str) -> dict[str, bytes]:
    return {
        f"inventory.csv/{file.name}": file.read_bytes()
        for file in Path(folder).glob("inventory.csv/*.csv")
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.binary(min_size=1, max_size=300), st.integers(1, 100))
def test_partial_crcs_combine_into_file_checksum(tmp_path_factory, content, chunk_size):
    file = tmp_path_factory.getbasetemp() / "shares.bin"
    crc = 0
    size = file.write_bytes(content)
    for start, stop in pairwise([*range(0, size, chunk_size), size]):
        crc ^= compute_partial_crc(file.as_uri(), size, start, stop)
    assert crc == zlib.crc32(content)
    with pytest.raises(OSError, match="still being written"):
        compute_partial_crc(file.as_uri(), size - 1, 0, 1)


def test_large_file_checksum_is_split_across_tasks(spark, tmp_path, monkeypatch):
    contents = {
        "large.csv.gz": random.Random(0).randbytes(1_000_003),
        "zeros": bytes(250_000),
        "empty": b"",
    }
    original_method, splits = FileSet.deal_ranges, []
    monkeypatch.setattr(
        FileSet,
        "deal_ranges",
        lambda *args: splits.append(original_method(*args)) or splits[-1],
    )
    with session_override(spark, "spark.sql.files.maxPartitionBytes", "100000"):
        checksums = file_checksums(
            FileSet(spark, [write_files(tmp_path, contents)])
        ).collect()
    assert sorted((Path(row.path).name, *row[1:]) for row in checksums) == sorted(
        (name, *size_and_checksum(content)) for name, content in contents.items()
    )
    assert (
        len(
            {
                task
                for path, task in splits[0]
                .select("path", spark_partition_id())
                .collect()
                if ".gz" in path
            }
        )
        >= 8
    )


@pytest.mark.parametrize("tables", ["small_source", "awkward_source", "empty_source"])
def test_delivery_checksums_match_files_rebuilt_from_lines(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = []
    first_file_by_content = {}
    lines = (
        Warehouse(spark, source)
        .table("upload_lines")
        .orderBy("file_name", "line_no", "line_id")
        .collect()
    )
    for name, file_lines in groupby(lines, lambda line: line.file_name):
        content = "".join(f"{line.line_text}\n" for line in file_lines).encode()
        expected.append(
            (name, *size_and_checksum(content), first_file_by_content.get(content))
        )
        first_file_by_content.setdefault(content, name)
    assert sorted(delivery_checksums(spark, source).collect()) == sorted(expected)


def test_duplicate_files_reference_first_file_with_same_content(spark):
    rows = [
        ("c", 5, "ff"),
        ("a", 5, "ff"),
        ("b", 5, "00"),
        ("d", 6, "ff"),
        ("e", 5, "ff"),
    ]
    marked = mark_copied_files(
        create_local_dataframe(
            spark, rows, "file_name string, size_bytes long, crc32 string"
        )
    )
    assert dict(values(marked, "file_name", "copy_of")) == {
        "a": None,
        "b": None,
        "c": "a",
        "d": None,
        "e": "a",
    }


def test_inventory_includes_empty_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "a b%20ü+",
        {"full é.csv": b"a\n1\n", "header.csv": b"a\n", "not yet+.csv": b""},
    )
    inventory = sorted(file_inventory(spark, [folder]).collect())
    assert [row[:3] for row in inventory] == [
        ("full é.csv", 1, 4),
        ("header.csv", 0, 2),
        ("not yet+.csv", 0, 0),
    ]
    assert len({row.folder for row in inventory}) == 1


def test_verify_delivery_reports_every_inventory_mismatch(spark, tmp_path):
    intact = {'odd/a b+ü%41,"x".csv': b"a\n1\n", "empty.csv": b""}
    sent = intact | {
        "lost.csv": b"a\n",
        "cut.csv": b"a\n1\n2\n",
        "emptied.csv": b"a\n",
        "flipped.csv": b"a\n1\n",
    }
    source = write_files(tmp_path / "sent é+", sent)
    assert {row[0]: row[1:] for row in write_inventory(spark, source).collect()} == {
        name: size_and_checksum(content) for name, content in sent.items()
    }
    with pytest.raises(FileExistsError, match="already sealed"):
        write_inventory(spark, source)

    received = intact | {
        "cut.csv": b"a\n1\n",
        "emptied.csv": b"",
        "flipped.csv": b"a\n7\n",
        "odd/cut.csv": b"a\n",
    }
    report = verify_delivery(
        spark,
        write_files(tmp_path / "in/arrived", received | read_inventory_files(source))
        + "/",
    )
    assert dict(values(report, "file_name", "status")) == dict.fromkeys(
        intact, "intact"
    ) | {
        "lost.csv": "missing_file",
        "cut.csv": "wrong_size",
        "emptied.csv": "wrong_size",
        "flipped.csv": "wrong_checksum",
        "odd/cut.csv": "unlisted_file",
    }


def test_external_inventory_allows_alternate_formats_and_missing_values(
    spark, tmp_path, monkeypatch
):
    content = next(
        text
        for i in range(999)
        if size_and_checksum(text := b"%d" % i)[1].startswith("0")
    )
    inventory = f"CRC32,sender,file_name\r\n{zlib.crc32(content):X},me,a.csv\r\n,me,b.csv\r\n".encode()
    source = write_files(
        tmp_path, {"a.csv": content, "b.csv": b"any", "inventory.csv": inventory}
    )
    assert values(verify_delivery(spark, source), "status") == ["intact"] * 2

    write_files(
        tmp_path, {"inventory.csv": b"file_name,size_bytes\na.csv,\nb.csv,4\nb.csv,4\n"}
    )
    monkeypatch.setattr(
        inventories,
        "file_checksums",
        lambda files: pytest.fail("Sizes alone need no reading."),
    )
    assert sorted(values(verify_delivery(spark, source), "status")) == [
        "intact",
        "wrong_size",
    ]


def test_ingest_rejects_delivery_with_missing_or_truncated_files(spark, tmp_path):
    source = write_delivery(tmp_path / "sent")
    target = str(tmp_path / "warehouse")
    original_files = {file.name: file.read_bytes() for file in Path(source).iterdir()}
    Path(source, "events_2.csv").write_text(
        f"{HEADERS['events']}\n{VALID_LINES['events']}\n"
    )
    write_inventory(spark, source)
    Path(source, "notes.txt").write_text("belongs to no table")
    ingest_tables(spark, source, target)
    published_path = resolve_published_path(spark, target)

    received = (
        original_files
        | read_inventory_files(source)
        | {"users.csv": f"{HEADERS['users']}\n".encode()}
    )
    with pytest.raises(DeliveryRejectedError, match="differs from the inventory"):
        ingest_tables(spark, write_files(tmp_path / "arrived", received), target)
    assert resolve_published_path(spark, target) == published_path
    assert sorted(
        values(
            Table(spark, f"{target}/refusals").read(),
            "table_name",
            "file_name",
            "reason",
        )
    ) == [
        ("events", "events_2.csv", "missing_file"),
        ("users", "users.csv", "wrong_size"),
    ]


def test_table_for_file_is_consistent_with_table_files(spark, tmp_path):
    names = [
        "users.csv",
        "users_2.csv.gz",
        "events/a/b",
        "table=_sessions/x",
        "users_1.txt",
        "old/users.csv",
        "usersx",
    ]
    source = write_files(tmp_path, dict.fromkeys(names, b""))
    expected = {
        Path(path).name: table
        for table in DELIVERED_TABLES
        for path in table_files(spark, source, table)
    }
    actual = (
        spark.range(1)
        .select(*[table_for_file(lit(name), DELIVERED_TABLES) for name in names])
        .first()
    )
    assert list(actual) == [expected.get(name.split("/")[0]) for name in names]
