"""Tests for byte-range CSV reads, using Python's csv module as the reference. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from datetime import date, datetime
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from growthlens.runtime import session_override
from growthlens.sources import csv_files, csv_ranges
from growthlens.sources.csv_blocks import CsvBlockParser, record_texts
from growthlens.sources.csv_files import read_csv
from tests.comparison import assert_same_rows

QUOTED = st.text('a,"\n\r\ufeff', max_size=6).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
UNQUOTED = st.text('aé"\ufeff', max_size=3).map(lambda text: text.lstrip('"'))
RECORDS = st.tuples(
    QUOTED | UNQUOTED,
    st.just(","),
    QUOTED | UNQUOTED,
    st.sampled_from(["\n", "\r\n", "\n\n"]),
)


def reference_records(text: str) -> list[tuple]:
    records = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    )
    return [tuple(field or None for field in record) for record in records][1:]


@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(
    st.lists(RECORDS.map("".join), max_size=8),
    st.integers(1, 30),
    st.sampled_from(["", "\ufeff"]),
    st.booleans(),
)
def test_each_record_is_read_once_for_any_range_size(
    tmp_path_factory, records, range_size, bom, has_final_newline
):
    text = f'{bom}"a\n",b\n' + "".join(records)
    file = tmp_path_factory.getbasetemp() / "cut anywhere.csv"
    size = file.write_bytes(
        (text if has_final_newline else text.rstrip("\r\n")).encode()
    )
    parser = CsvBlockParser(["a\n", "b"])
    actual = []
    ends_in_quotes = False
    for start, stop in pairwise([*range(0, size, range_size), size]):
        quote_state = csv_ranges.scan_quote_state(file.as_uri(), start, stop)
        starts_in_quotes = ends_in_quotes
        ends_in_quotes = (
            quote_state["flips"] + (ends_in_quotes and not quote_state["is_settled"])
        ) % 2 == 1
        assert tuple(
            csv_ranges.resolve_boundary_quote_states(
                file.as_uri(), start, stop
            ).values()
        ) == (starts_in_quotes, ends_in_quotes)
        for batch in csv_ranges.read_range(
            parser, file.as_uri(), start, stop, starts_in_quotes, ends_in_quotes
        ):
            actual += zip(*batch.to_pydict().values())
    assert actual == reference_records(text)


def test_large_file_with_quoted_newlines_is_read_in_parallel(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    notes = [
        "plain",
        'say "hi"',
        "two\nlines",
        "\n",
        "",
        "ends with a comma,",
        "é\r\n🜁",
    ]
    rows = [(i, rng.choice(notes), rng.choice(notes)) for i in range(6_000)]
    # Insert a field of CSV-like text that spans several ranges, followed by ranges whose quote state is ambiguous.
    rows[3_000:3_000] = [
        (-1, "1,looks,real\n" * 5_000, ""),
        *[(-2, "\n", "7,8,\n")] * 4_000,
    ]
    csv.writer(buffer).writerows([("id", "note", "other"), *rows])
    (tmp_path / "large ü.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress(b'id,note,other\n-3,"a\nb",c')
    )
    with session_override(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        actual = (
            read_csv(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:3] for row in actual],
        [*reference_records(buffer.getvalue()), ("-3", "a\nb", "c")],
    )
    assert len({row.task for row in actual}) >= 8


@pytest.mark.parametrize(
    ("name", "task_bytes"), [("notes.csv.gz", "100000"), ("notes.csv", "128MB")]
)
def test_compressed_or_medium_sized_file_is_parsed_in_parallel(
    spark, tmp_path, name, task_bytes
):
    note = 'a "line",\r\n' * 400
    text = "\ufeffid,note\n" + "".join(
        f"""{i},"{note.replace('"', '""')}"\n""" for i in range(5_000)
    )
    with pa.output_stream(str(tmp_path / name)) as stream:
        stream.write(text.encode())
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"id,note\n-1,other"))
    with session_override(spark, "spark.sql.files.maxPartitionBytes", task_bytes):
        actual = (
            read_csv(spark, str(tmp_path))
            .select("id", col("note") == note, spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:2] for row in actual], [(str(i), i >= 0) for i in range(-1, 5_000)]
    )
    assert (
        len(
            {
                partition_id
                for _, from_large_file, partition_id in actual
                if from_large_file
            }
        )
        >= 3
    )


@pytest.mark.parametrize(
    "damage",
    [b'1,"open\n' + b"2,3\n" * 500_000, b"x" * 2_000_000],
    ids=["quote", "no line end"],
)
def test_oversized_record_fails_before_whole_file_is_read(monkeypatch, damage):
    end_offsets = []

    class TrackingReader(pa.BufferReader):
        def read_at(self, size, offset):
            end_offsets.append(offset + size)
            return super().read_at(size, offset)

    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 100_000)
    monkeypatch.setattr(
        csv_ranges, "open_file", lambda path: TrackingReader(b"a,b\n" + damage)
    )
    monkeypatch.setattr(csv_ranges, "open_stream", csv_ranges.open_file)
    for name in ("long.csv", "long.csv.gz"):
        with pytest.raises(
            ValueError, match=f"{name} is not well-formed CSV: a record runs on"
        ):
            list(
                csv_ranges.read_range(
                    CsvBlockParser(["a", "b"]), name, 0, 1_000, False, True
                )
            )
    assert max(end_offsets) < 200_000


def test_quote_scan_reads_only_range_tail_when_quotes_are_unambiguous(monkeypatch):
    read_sizes = []

    class TrackingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    monkeypatch.setattr(
        csv_ranges,
        "open_file",
        lambda path: TrackingReader(b'1,"two\nlines"\n' * 1_000_000),
    )
    assert csv_ranges.scan_quote_state("any", 14, 7_000_003) == {
        "is_settled": True,
        "flips": 1,
    }
    assert sum(read_sizes) < 60_000


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b\n1,"open\n2,3\n', "never closed"),
        ("a,b\n1\n", "Expected 2 columns"),
        ("b,a\n1,2\n", "its header is"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, content, complaint
):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text(content)
    with pytest.raises(
        Exception, match=f"second.csv is not well-formed CSV.*{complaint}"
    ):
        read_csv(spark, str(tmp_path)).collect()


def test_declared_and_inferred_types_are_checked_against_every_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,x,d,t,,n,e\n1,1,2026-01-04,2026-03-08 02:30:00,a,1,\n,2.5,,2026-01-04,7,x,\n"
    )
    inferred_df = read_csv(spark, str(tmp_path / "a.csv"), infer_types=True)
    assert inferred_df.columns == ["n0", "x", "d", "t", "_c4", "n5", "e"]
    assert inferred_df.first() == (
        1,
        1.0,
        date(2026, 1, 4),
        datetime(2026, 3, 8, 2, 30),
        "a",
        "1",
        None,
    )
    (tmp_path / "b.csv").write_text("n\n1\none\n")
    with pytest.raises(Exception, match="n holds a value that is no bigint: one"):
        read_csv(spark, str(tmp_path / "b.csv"), StructType.fromDDL("n long")).collect()


@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS.map("".join), max_size=8), st.booleans())
def test_short_rows_are_padded_and_record_texts_are_lossless(
    records, has_final_newline
):
    text = "a,b,c,d\n1,2,3,4\n" + "".join(records)
    text = text if has_final_newline else text.rstrip("\r\n")
    table = pa.Table.from_batches(
        CsvBlockParser(list("abcd"), pad_short_rows=True)("any", text.encode(), True)
    )
    assert list(zip(*table.to_pydict().values())) == [
        (*record, None, None)[:4] for record in reference_records(text)
    ]

    raw_records = [
        f"{value.decode()}\n"
        for value in record_texts("any", text.encode(), True)[0]["value"].to_pylist()
    ]
    assert "a,b,c,d\n" + "".join(raw_records) == text + "\n" * (not has_final_newline)
    assert [
        parsed for raw in raw_records if (parsed := reference_records(f"a\n{raw}"))
    ] == [[row] for row in reference_records(text)]


def test_padding_still_rejects_rows_with_extra_fields():
    with pytest.raises(ValueError, match="Expected 2 columns, got 3"):
        CsvBlockParser(["a", "b"], pad_short_rows=True)("any", b"a,b\n1\n1,2,3\n", True)


def test_files_with_different_columns_are_matched_by_name_in_every_range(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("id,plan\n-1,pro\n")
    (tmp_path / "2.csv").write_text(
        "\ufeffnote,ID\n" + "".join(f'"a\n{i}",{i}\n' for i in range(3_000))
    )
    reordered_csv = "plan,note,id\n" + "".join(
        f"free,{i**5},{i}\n" for i in range(3_000, 4_000)
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    expected = [("-1", "pro", None), *[(str(i), None, f"a\n{i}") for i in range(3_000)]]
    expected += [(str(i), "free", str(i**5)) for i in range(3_000, 4_000)]
    with session_override(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        merged_df = read_csv(spark, str(tmp_path), by_name=True)
        assert merged_df.columns == ["id", "plan", "note"]
        assert_same_rows(merged_df.collect(), expected)
        projected_df = read_csv(
            spark, str(tmp_path), StructType.fromDDL("age long, id long"), by_name=True
        )
        assert_same_rows(
            projected_df.collect(), [(None, int(row[0])) for row in expected]
        )


def test_matching_by_name_rejects_incompatible_schemas(spark, tmp_path, monkeypatch):
    (tmp_path / "ours.csv").write_text("id,plan\n1,pro\n")
    (tmp_path / "theirs.csv").write_text("plan,price\npro,20\n")
    with pytest.raises(
        Exception, match=r"theirs.csv lacks the required columns \['id'\]"
    ):
        read_csv(spark, str(tmp_path), by_name=True, required=["id"]).collect()
    with pytest.raises(Exception, match="theirs.csv lacks all of the columns"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id long"), by_name=True
        ).collect()
    monkeypatch.setattr(csv_files, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="over 2 columns"):
        read_csv(spark, str(tmp_path), by_name=True)
