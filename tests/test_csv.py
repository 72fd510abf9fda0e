"""Tests for writing, reading and ingesting CSV files."""

import csv
import gzip
import io
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, substring_index

from growthlens.jobs import loading
from growthlens.jobs.loading import (
    DeliveryRejectedError,
    ingest_tables,
    publish_csv_extract,
    screen_delivery,
)
from growthlens.operators.kpis import executive_kpis
from growthlens.operators.profiling import file_inventory
from growthlens.operators.records import parse_records
from growthlens.operators.reshape import create_local_dataframe
from growthlens.runtime import session_override
from growthlens.sources import schemas
from growthlens.sources.csv_files import (
    read_csv,
    verify_round_trip,
    write_csv,
    write_csv_with_checksum,
)
from growthlens.sources.deliveries import (
    assemble_files,
    assemble_in_place,
    finalize_temp_file,
    read_first_line,
    reading_deliveries,
    unpack_delivery,
)
from growthlens.sources.file_sets import FileSet
from growthlens.sources.publishing import (
    resolve_published_path,
    read_published,
    parallel_writes,
)
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse, load_table
from tests.awkward_tables import VALID_LINES, HEADERS, write_delivery
from tests.builders import at, event, user, values
from tests.comparison import assert_same_rows
from tests.measures import measure_bytes_read

# All strings of one to three characters that CSV writers and readers commonly mishandle.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a," \\\n\r\t#🜁', repeat=length)
]


def read_reference_records(folder: Path) -> list[list[str]]:
    texts = [file.read_bytes().decode() for file in sorted(folder.glob("*.csv"))]
    return [
        record
        for text in texts
        for record in list(csv.reader(io.StringIO(text, newline=""), strict=True))[1:]
    ]


def read_records(spark, folder) -> list:
    with reading_deliveries(spark) as reader:
        return reader.records([str(folder)], reader.headers([str(folder)])).collect()


def test_special_characters_round_trip_through_read_csv_and_stdlib_reader(
    spark, tmp_path
):
    df = create_local_dataframe(
        spark, [(text, text) for text in EDGE_CASE_TEXTS], "first string, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema).collect(), df.collect()
    )
    assert_same_rows(read_reference_records(tmp_path / "out"), df.collect())


def test_strict_parser_reads_stdlib_writer_output(spark):
    def to_csv_line(text: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([text, text])
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_local_dataframe(
        spark,
        [(text, to_csv_line(text)) for text in EDGE_CASE_TEXTS],
        "file_name string, line_text string",
    )
    parsed_df = parse_records(lines_df, schemas.LOGGED_EVENTS[:2])
    assert_same_rows(
        parsed_df.collect(),
        [(text, text, None, None, None) for text in EDGE_CASE_TEXTS],
    )


def test_extract_formats_values_and_is_replaced_on_rerun(spark, frames, tmp_path):
    publish_csv_extract(spark, {"users": frames.users(user("old"))}, str(tmp_path))
    tables = {
        "users": frames.users(user("a", country="", d7_retained=False)),
        "events": frames.events(event("a", "x", at(seconds=1.9))).select(
            "event_timestamp"
        ),
    }
    publish_csv_extract(spark, tables, str(tmp_path))
    extract_path = Path(resolve_published_path(spark, str(tmp_path)))
    assert read_reference_records(extract_path / "users") == [
        "a,p,2026-01-04,free,,,,control,,True,False,".split(",")
    ]
    assert read_reference_records(extract_path / "events") == [["2026-01-04 00:00:01"]]


@pytest.mark.parametrize(
    "read_back", [[user("a")], [user("a"), user("a ")], [user("a")] * 3]
)
def test_round_trip_check_fails_on_missing_changed_or_extra_row(
    frames, tmp_path, read_back
):
    checksum = write_csv_with_checksum(
        frames.users(user("a"), user("a")), str(tmp_path / "out")
    )
    with pytest.raises(ValueError, match="read back"):
        verify_round_trip(checksum, frames.users(*read_back))


def test_extract_scans_source_once(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    profile_df = publish_csv_extract(
        spark,
        {"ids": spark.range(900).mapInArrow(count_rows, "id long")},
        str(tmp_path),
    )
    assert values(profile_df, "row_count") == [900] and rows_scanned.value == 900


def test_extract_with_swapped_columns_is_not_published(spark, tmp_path, monkeypatch):
    df = create_local_dataframe(spark, [("x", None)], "a string, b string")
    original_read = loading.read_written_csv
    monkeypatch.setattr(
        loading,
        "read_written_csv",
        lambda *args: original_read(*args).selectExpr("b AS a", "a AS b"),
    )
    with pytest.raises(ValueError, match="read back"):
        publish_csv_extract(spark, {"pairs": df}, str(tmp_path))
    assert resolve_published_path(spark, str(tmp_path)) == str(tmp_path)


def test_type_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,flag\n1,True\n")
    assert read_csv(spark, str(tmp_path)).first() == ("1", "True")
    assert read_csv(spark, str(tmp_path), infer_types=True).first() == (1, True)


def test_only_first_line_of_each_file_is_header_for_any_split_size(spark, tmp_path):
    files = {
        "long.csv": ["head", *[f"line {i}" for i in range(400)], "head", ""],
        "a b+.csv": ["", "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    expected = [(name, line) for name, lines in files.items() for line in lines[1:]]
    for split_bytes in ("500", "1000000"):
        with (
            session_override(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
            session_override(spark, "spark.sql.files.openCostInBytes", "1"),
            session_override(spark, "spark.sql.files.maxPartitionNum", "1"),
        ):
            assert_same_rows(read_records(spark, tmp_path), expected)


def test_unpack_merges_parts_into_one_file(spark, tmp_path):
    texts = ["head", "é", "", "x" * 2_547, "z"]
    rows = [
        ("t", "dir/ü.csv", line_no, text)
        for line_no, text in reversed(list(enumerate(texts, start=1)))
    ]
    lines_df = create_local_dataframe(
        spark,
        rows,
        "table_name string, file_name string, line_no long, line_text string",
    )
    folder = str(tmp_path / "delivery")
    unpack_delivery(lines_df.withColumn("line_id", lit(0)), folder, lines_per_part=2)
    (file,) = Path(folder).glob("*/*")
    assert file.read_bytes().decode() == "\n".join(texts) + "\n"
    assert file_inventory(spark, [folder]).collect() == [
        ("dir/ü.csv", 4, 2_559, 2, None)
    ]
    assert sorted(row.line_text for row in read_records(spark, folder)) == sorted(
        texts[1:]
    )


def test_unpack_preserves_line_order_with_constant_table_name(spark, tmp_path):
    lines_df = spark.range(0, 9, 1, 1).selectExpr(
        "id AS line_id", "9 - id AS line_no", "string(9 - id) AS line_text"
    )
    unpack_delivery(
        lines_df.selectExpr(
            "*", "'t' AS table_name", "string(line_no % 2) AS file_name"
        ),
        str(tmp_path),
    )
    assert [file.read_text() for file in sorted(tmp_path.glob("*/*.txt"))] == [
        "2\n4\n6\n8\n",
        "1\n3\n5\n7\n9\n",
    ]


def test_assembly_is_parallel_and_large_file_gets_own_partition(spark, tmp_path):
    part_sizes_by_file = {f"f{i}": [200_000] for i in range(63)} | {
        "large": [2_000_000] * 3
    }
    for name, part_sizes in part_sizes_by_file.items():
        for part_no, size in enumerate(part_sizes):
            folder = tmp_path / f"parts/table=_t/file=_{name}/part={part_no}"
            folder.mkdir(parents=True)
            (folder / "lines.txt").write_text(str(part_no) * size)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    with session_override(spark, "spark.sql.files.maxPartitionBytes", "6000000"):
        files_df = assemble_files(
            FileSet(spark, [str(tmp_path / "parts")]), str(tmp_path / "whole")
        )
        partition_stats = (
            files_df.groupBy(spark_partition_id())
            .agg(F.sum("size"), count("*"))
            .collect()
        )
    assert (
        len(partition_stats) >= 8
        and sum(row[2] for row in partition_stats) == 64
        and max(row[1:] for row in partition_stats) == (6e6, 1)
    )
    assert (tmp_path / "whole/table=_t/file=_large.txt").read_text() == "".join(
        digit * 2_000_000 for digit in "012"
    )


def test_in_place_assembly_of_large_file_is_parallel_and_idempotent(spark, tmp_path):
    parts_by_file = {
        "large": [f"{i}," * (90_000 + i) for i in range(24)],
        "small": ["é"],
    }
    for name, texts in parts_by_file.items():
        for part_no, text in enumerate(texts):
            folder = tmp_path / f"parts/table=_t/file=_{name}/part={part_no}"
            folder.mkdir(parents=True)
            (folder / "lines.txt").write_text(text)
    with session_override(spark, "spark.sql.files.maxPartitionBytes", "6000000"):
        files_df = assemble_in_place(
            FileSet(spark, [str(tmp_path / "parts")]), str(tmp_path / "all whole")
        )
    for _ in range(2):
        writer_counts = dict(
            files_df.select(substring_index("name", "_", -1), "writers").collect()
        )
        assert writer_counts["large"] >= 8 and writer_counts["small"] == 1
        assert FileSet(spark, [str(tmp_path / "all whole")]).summary.n_files == 2
        for name, texts in parts_by_file.items():
            assert (
                tmp_path / f"all whole/table=_t/file=_{name}.txt"
            ).read_text() == "".join(texts)
    with pytest.raises(FileExistsError, match="already holds a delivery"):
        unpack_delivery(spark.range(0), str(tmp_path / "all whole"))


@pytest.mark.parametrize("left", [b"\0\0b\n", b"a\n"], ids=["hole", "short"])
def test_temp_file_with_missing_part_is_not_finalized(tmp_path, left):
    # Simulate the temp file left by a file system that keeps only the last writer's bytes.
    (tmp_path / ".draft").write_bytes(left)
    parts = [{"end": end, "last_byte": b"\n"} for end in (2, 4)]
    with pytest.raises(OSError, match="lost a part"):
        finalize_temp_file(
            (tmp_path / ".draft").as_uri(), (tmp_path / "whole.txt").as_uri(), parts
        )
    assert not (tmp_path / "whole.txt").exists()


def test_inventory_distinguishes_same_file_name_in_different_folders(spark, tmp_path):
    for table, text in {"users": "a\n1\n", "events": "a\n1\n2\n3\n"}.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "part-0.csv").write_text(text)
    inventory_df = file_inventory(spark, [str(tmp_path)]).withColumn(
        "folder", substring_index("folder", "/", -1)
    )
    assert sorted(inventory_df.collect()) == [
        ("part-0.csv", 1, 4, 0, "users"),
        ("part-0.csv", 3, 8, 0, "events"),
    ]


def test_large_compressed_file_is_read_once_and_parsed_in_parallel(spark, tmp_path):
    lines = [f"{i},{i**7}" for i in range(30_000)]
    compressed_size = (tmp_path / "large.csv.gz").write_bytes(
        gzip.compress("\r\n".join(["a,b", *lines]).encode())
    )
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"a,b\nsmall\n"))
    (tmp_path / "plain.csv").write_text("a,b\nplain\n")
    paths, actual = [str(tmp_path)], []
    with (
        session_override(spark, "spark.sql.files.maxPartitionBytes", "1000000"),
        parallel_writes(spark),
        reading_deliveries(spark) as reader,
    ):
        records_df = reader.records(paths, reader.headers(paths)).withColumn(
            "task", spark_partition_id()
        )
        assert (
            measure_bytes_read(spark, lambda: actual.extend(records_df.collect()))
            < 1.2 * compressed_size
        )
    small_file_rows = [("small.csv.gz", "small"), ("plain.csv", "plain")]
    assert_same_rows(
        [row[:2] for row in actual],
        [*product(["large.csv.gz"], lines), *small_file_rows],
    )
    assert len({row.task for row in actual if row.file_name == "large.csv.gz"}) >= 4


@pytest.mark.parametrize(
    "header",
    ["a,b", "", "a,b\r", "wide," * 3_000],
    ids=["short", "blank", "CR LF", "long"],
)
def test_header_is_read_without_scanning_whole_file(header):
    stream = io.BytesIO(f"\ufeff{header}\n".encode() + b"line\n" * 1_000_000)
    assert read_first_line(stream) == header and stream.tell() < len(header) + 5_000
    assert (
        read_first_line(io.BytesIO(b"")) is None
        and read_first_line(io.BytesIO(b"no end")) == "no end"
    )


def test_ingest_scans_delivery_about_once(spark, tmp_path):
    source = write_delivery(tmp_path / "delivery")
    for i in range(4):
        line = VALID_LINES["events"].replace("{}", "x" * 5_000)
        Path(source, f"events_{i}.csv").write_text(
            "\n".join([HEADERS["events"], *[line] * 500])
        )
    scan_bytes = measure_bytes_read(spark, lambda: spark.read.text(source).count())
    assert (
        scan_bytes
        < measure_bytes_read(
            spark, lambda: ingest_tables(spark, source, f"{tmp_path}/out")
        )
        < 1.1 * scan_bytes
    )


@pytest.fixture
def delivery(tmp_path) -> str:
    """Write a delivery of CSV files with CRLF line endings, synthetic malformed lines and no subscriptions."""
    bad_lines = ["", 'e2,"open', "e3,short", ",,,,,,", "e4,,,,2026-02-30 00:00:00,,"]
    files = {
        "users.csv": [HEADERS["users"], VALID_LINES["users"]],
        "sessions_1.csv.gz": [HEADERS["sessions"], VALID_LINES["sessions"]],
        "events/a.csv": [
            HEADERS["events"],
            VALID_LINES["events"],
            *bad_lines,
            VALID_LINES["events"],
        ],
    }
    for name, lines in files.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(exist_ok=True)
        content = "\r\n".join(lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(tmp_path / "delivery")


def test_ingest_is_idempotent_records_rejection_reasons_and_feeds_reports(
    spark, delivery, tmp_path
):
    target = str(tmp_path / "warehouse")
    first_df, second_df = (
        ingest_tables(spark, delivery, target, allow_missing=True) for _ in range(2)
    )
    assert_same_rows(first_df.collect(), second_df.collect())
    with pytest.raises(
        FileNotFoundError, match="no files for events, sessions, users, subscriptions"
    ):
        ingest_tables(spark, f"{delivery}-mistyped", target)

    rejected_df = read_published(spark, target, "rejected_lines")
    assert set(values(rejected_df, "table_name", "file_name")) == {("events", "a.csv")}
    assert dict(values(rejected_df, "reason", "line_text")) == {
        "blank_line": "",
        "broken_quoting": 'e2,"open',
        "wrong_field_count": "e3,short",
        "missing_event_id": ",,,,,,",
        "invalid_event_timestamp": "e4,,,,2026-02-30 00:00:00,,",
    }

    warehouse = Warehouse(spark, target)
    published_path = resolve_published_path(spark, target)
    warehouse.check()
    assert load_table(spark, "app_events", target).count() == 2
    assert Path(published_path, "app_events.parquet/event_date=2026-01-04").is_dir()
    assert Path(published_path, "app_sessions.parquet/session_date=2026-01-04").is_dir()
    assert values(
        executive_kpis(warehouse.users, warehouse.sessions, warehouse.subscriptions),
        "avg_session_mins",
    ) == [1.0]


def test_reads_lf_and_crlf_files_together(spark, tmp_path):
    (tmp_path / "windows 1.csv").write_bytes(b'id,plan\r\n1,pro\r\n2,"a\r\nb"\r\n')
    (tmp_path / "unix.csv").write_bytes(b'id,plan\n3,team\n4,"c\r\nd"\n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "plan"]
    assert sorted(df.collect()) == [
        ("1", "pro"),
        ("2", "a\r\nb"),
        ("3", "team"),
        ("4", "c\r\nd"),
    ]
    lines = {row.line_text for row in read_records(spark, tmp_path)}
    assert lines == {"1,pro", '2,"a', 'b"', "3,team", '4,"c\r', 'd"'}


@pytest.mark.parametrize(
    ("content", "refusal"),
    [
        (
            HEADERS["users"].replace("country,platform", "platform,country"),
            ("users.csv", "wrong_header"),
        ),
        ("", (None, "no_header")),
    ],
)
def test_invalid_header_rejects_delivery_without_publishing(
    spark, tmp_path, content, refusal
):
    source = write_delivery(tmp_path / "delivery")
    target = str(tmp_path / "warehouse")
    ingest_tables(spark, source, target)
    previous_snapshot = resolve_published_path(spark, target)
    Path(source, "users.csv").write_text(content)
    with pytest.raises(DeliveryRejectedError, match="users"):
        ingest_tables(spark, source, target)
    assert (
        resolve_published_path(spark, target) == previous_snapshot
        and Warehouse(spark, target).users.count() == 1
    )
    assert values(Table(spark, f"{target}/refusals").read(), "file_name", "reason") == [
        refusal
    ]


def test_screening_reports_line_endings_and_stored_table_stats_after_rejection(
    spark, delivery, tmp_path
):
    def run_screening() -> dict:
        report_df = screen_delivery(
            spark, delivery, str(tmp_path / "warehouse"), allow_missing=True
        )
        return {row.table_name: row[1:] for row in report_df.collect()}

    table_stats = {
        "users": (1, 1, 35),
        "sessions": (1, 1, 11),
        "events": (2, 0, 42),
        "subscriptions": (0, 0, 0),
    }
    assert run_screening() == {
        name: ("published", name != "subscriptions", *stats)
        for name, stats in table_stats.items()
    }
    Path(delivery, "users.csv").write_text("not,the,header\n")
    assert run_screening() == {
        name: ("refused", name in ("sessions", "events"), *stats)
        for name, stats in table_stats.items()
    }


@pytest.mark.parametrize(
    ("name", "end"), [("a.csv", "\n"), ("a.csv", "\r\n"), ("a.csv.gz", "\n")]
)
def test_multiline_records_are_read_in_parallel_and_truncated_lines_are_isolated(
    spark, tmp_path, name, end
):
    templates = [
        '{},"two\nlines"',
        '{},"cut off',
        "{},plain",
        '{},"quoted, é"',
        "",
        '{},"1,""a""\r\n2,b"',
    ]
    records = [
        *(templates[i % 6].format(i**3) for i in range(3_000)),
        '-1,"never closed',
        "-2,last",
    ]
    content = end.join(["\ufeffid,note", *records]).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    with (
        session_override(spark, "spark.sql.files.maxPartitionBytes", "6000"),
        reading_deliveries(spark) as reader,
    ):
        actual = reader.spanning_records(
            [str(tmp_path)], reader.headers([str(tmp_path)]), 2
        )
        actual = actual.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], list(product([name], records)))
    assert name.endswith(".gz") or len({row.task for row in actual}) >= 8


def test_too_many_bad_records_reject_delivery_and_multiline_is_opt_in(
    spark, delivery, tmp_path
):
    target = str(tmp_path / "warehouse")
    note = "{'note':\n'two, lines'}"
    record = VALID_LINES["events"].replace("{}", f'"{note}"')
    Path(delivery, "events/b.csv").write_text(
        "\n".join([HEADERS["events"], *[record] * 3])
    )
    with pytest.raises(
        DeliveryRejectedError,
        match="events has 11 bad records among 13, most often for broken_quoting",
    ):
        ingest_tables(
            spark, delivery, target, allow_missing=True, max_rejected_share=0.5
        )
    assert resolve_published_path(spark, target) == target
    rejections_df = Table(spark, f"{target}/refusals").read()
    assert values(rejections_df, "table_name", "reason") == [
        ("events", "too_many_rejected")
    ]

    ingest_tables(
        spark,
        delivery,
        target,
        allow_missing=True,
        max_rejected_share=0.5,
        multiline=True,
    )
    assert (
        sorted(values(load_table(spark, "app_events", target), "properties"))
        == [note] * 3 + ["{}"] * 2
    )
    assert read_published(spark, target, "rejected_lines").count() == 5
