"""Tests for Merkle manifests against a pure-Python reference tree. The tampered texts are synthetic test data."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from growthlens.llm.merkle import (
    leaf_digest,
    compute_root_from_proof,
    read_manifest,
    verify_documents,
    write_manifest,
)
from growthlens.llm.midstates import ParentNode
from growthlens.operators.reshape import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_merkle import digest, build_manifest_entries, leaf_of


def table(spark, rows):
    return create_local_dataframe(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )


def make_rows(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 10_007 - 50, source, "en", 3, f"Text {i}")
        for i, source in enumerate(sources)
    ]


def assert_matches_reference_tree(audit, rows, fan_out, modify_row=lambda row: row):
    def build_expected_row(entry) -> tuple:
        computed_root = entry.folded_root(modify_row(entry.row))
        return (
            *entry.row[:2],
            entry.leaf,
            entry.subroot,
            entry.root,
            computed_root,
            computed_root == entry.root,
            tuple(entry.proof),
        )

    actual = audit.select(
        "doc_id",
        "source",
        "leaf",
        "subroot",
        "root",
        "folded_root",
        "verified",
        "proof",
    ).collect()
    assert Counter((*row[:-1], tuple(row.proof)) for row in actual) == Counter(
        map(build_expected_row, build_manifest_entries(rows, fan_out))
    )


def test_fold_resumes_from_cached_midstate_without_reading_left_siblings():
    children = [digest(str(i)) for i in range(5)]
    replacement = digest("other")
    for slot in range(5):
        parent = ParentNode("".join(children).encode())
        parent.children = b"?" * 64 * (slot + 1) + parent.children[64 * (slot + 1) :]
        expected = digest(
            "".join([*children[:slot], replacement, *children[slot + 1 :]])
        )
        assert parent.fold(slot, replacement.encode()).decode() == expected
        assert parent.fold(slot, children[slot].encode()) == parent.digest


@pytest.mark.parametrize(
    ("fan_out", "sizes"),
    [
        (
            16,
            {None: 1, "": 2, "Z": 16, "a": 17, "\uffff": 256, "🙂": 257, "hot": 4_097},
        ),
        (2, {f"source {size}": size for size in (*range(1, 18), 65)}),
        (3, {"only": 9}),
        (16, {"only": 1}),
    ],
)
def test_roots_proofs_and_recomputed_roots_match_reference_tree(
    spark, tmp_path, no_broadcast, fan_out, sizes
):
    def modify_row(row: tuple) -> tuple:
        return (*row[:4], row[4].lower()) if row[0] % 3 == 1 else row

    rows = make_rows(sizes)
    target = str(tmp_path / "manifest")
    assert write_manifest(table(spark, rows), target, fan_out=fan_out) == read_manifest(
        spark, target
    )
    audit = verify_documents(
        table(spark, list(map(modify_row, rows))), read_manifest(spark, target)
    )
    assert_matches_reference_tree(audit, rows, fan_out, modify_row)


def test_each_edge_case_row_has_a_leaf(spark, tmp_path):
    rows = [
        (doc_id, "s", None, None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "-", "long " * 500_000])
    ]
    rows += [
        (None,) * 5,
        (None, "s", "", 0, "no id"),
        (3, "s", "de", -1, "same id"),
        *[(7, "t", "en", 4, "copy")] * 40,
    ]
    docs = with_conflicting_columns(
        table(spark, rows),
        "leaf",
        "digest",
        "position",
        "tile",
        "root",
        "origin",
        "piece",
    )
    assert_matches_reference_tree(
        verify_documents(docs, write_manifest(docs, str(tmp_path / "manifest"))),
        rows,
        16,
    )


def test_moved_removed_and_added_rows_fail_verification(spark, tmp_path):
    unchanged, moved, removed, added = (
        (doc_id, "s", "en", 1, "x") for doc_id in range(4)
    )
    manifest = write_manifest(
        table(spark, [unchanged, moved, removed]), str(tmp_path / "manifest")
    )
    audit = verify_documents(
        table(spark, [unchanged, (1, "t", "en", 1, "x"), added]), manifest
    )
    assert sorted(
        (row.doc_id, row.leaf, row.folded_root is None, row.verified)
        for row in audit.collect()
    ) == [
        (0, leaf_of(unchanged), False, True),
        (1, leaf_of(moved), False, False),
        (2, leaf_of(removed), True, False),
        (3, None, True, False),
    ]


def test_counts_missing_modified_and_extra_duplicates(spark, tmp_path):
    partly_removed, duplicated, original = (
        (doc_id, None, "en", 1, "x") for doc_id in (1, 2, None)
    )
    manifest_rows = [*[partly_removed] * 11, duplicated, *[original] * 3]
    modified = (None, None, "en", 1, "y")
    manifest = write_manifest(
        table(spark, manifest_rows), str(tmp_path / "manifest"), fan_out=2
    )
    audit = verify_documents(
        table(
            spark, [*[partly_removed] * 2, *[duplicated] * 5, original, *[modified] * 3]
        ),
        manifest,
    )
    results = audit.select(
        "doc_id", "verified", col("folded_root").isNotNull(), "added_copies"
    )
    assert Counter(map(tuple, results.collect())) == {
        (1, True, True, None): 2,
        (1, False, False, None): 9,
        (2, True, True, None): 1,
        (2, False, False, 4): 1,
        (None, True, True, None): 1,
        (None, False, True, None): 2,
        (None, False, False, 1): 1,
    }


def test_recomputes_root_from_proof_with_duplicate_leaves(spark, tmp_path):
    rows = [
        (doc_id, f"source {doc_id % 2}", "en", 1, f"text {doc_id % 3}")
        for doc_id in range(14)
    ]
    manifest = write_manifest(
        table(spark, rows), str(tmp_path / "manifest"), fields=["text"], fan_out=3
    )
    docs = table(spark, [(*row[:4], "other") if row[0] == 6 else row for row in rows])
    audit = verify_documents(docs, manifest).join(
        docs.select("doc_id", "text"), "doc_id"
    )
    actual = audit.withColumn(
        "led_to", compute_root_from_proof(leaf_digest(["text"]), col("proof"))
    ).collect()
    assert len(actual) == 14 and all(row.led_to == row.folded_root for row in actual)
    assert [
        row.doc_id for row in actual if row.led_to != manifest.root or not row.verified
    ] == [6]


def test_empty_table_has_no_root_and_manifest_cannot_be_overwritten(spark, tmp_path):
    manifest = write_manifest(table(spark, []), str(tmp_path / "manifest"))
    assert (
        manifest.root is None and verify_documents(table(spark, []), manifest).isEmpty()
    )
    with pytest.raises(Exception, match="already exists"):
        write_manifest(table(spark, []), manifest.folder)


def test_non_integer_ids_fail_fast(spark, tmp_path):
    docs = with_conflicting_columns(table(spark, make_rows({"s": 1})), "doc_id")
    with pytest.raises(TypeError, match="doc_id must be a whole number"):
        write_manifest(docs, str(tmp_path / "manifest"))


ORIGINAL_ROWS = [
    (doc_id, "a" if doc_id < 7 else "b", "en", 1, "x") for doc_id in range(9)
]
INJECTED_ROW = (99, "a", "en", 1, "planted")


def last_tile_of_source_a(tiles: list[dict]) -> dict:
    return next(tile for tile in tiles if (tile["source"], tile["tile"]) == ("a", 1))


def without_b(stored: list[dict]) -> list[dict]:
    return [row for row in stored if row["source"] != "b"]


def with_planted(tiles: list[dict]) -> list[dict]:
    return [
        *tiles,
        last_tile_of_source_a(tiles)
        | {
            "tile": 2,
            "doc_ids": [INJECTED_ROW[0]],
            "nodes": leaf_of(INJECTED_ROW).encode(),
        },
    ]


# Each case pairs tampered rows with the manifest table edits that make the stored leaves match them.
TAMPERING_CASES = {
    "lost tile": (
        ORIGINAL_ROWS[:4] + ORIGINAL_ROWS[7:],
        {
            "sources/tier-0": lambda rows: [
                t for t in rows if t != last_tile_of_source_a(rows)
            ]
        },
    ),
    "lost source": (
        ORIGINAL_ROWS[:7],
        {"sources/tier-0": without_b, "subroots": without_b},
    ),
    "doubled tile": (
        ORIGINAL_ROWS + ORIGINAL_ROWS[4:7],
        {"sources/tier-0": lambda rows: [*rows, last_tile_of_source_a(rows)]},
    ),
    "planted tile": ([*ORIGINAL_ROWS, INJECTED_ROW], {"sources/tier-0": with_planted}),
}


@pytest.fixture(scope="module")
def sealed(spark, tmp_path_factory) -> Path:
    manifest_dir = tmp_path_factory.mktemp("sealed")
    write_manifest(table(spark, ORIGINAL_ROWS), str(manifest_dir), fan_out=2)
    return manifest_dir


@pytest.mark.parametrize("forgery", TAMPERING_CASES)
def test_detects_tampering_when_manifest_leaves_are_edited_to_match(
    spark, sealed, tmp_path, forgery
):
    rows, edits = TAMPERING_CASES[forgery]
    tampered_dir = tmp_path / "forged"
    shutil.copytree(
        sealed,
        tampered_dir,
        ignore=lambda folder, names: names if folder.endswith(tuple(edits)) else [],
    )
    for name, edit in edits.items():
        original = pq.read_table(sealed / name)
        pq.write_table(
            pa.Table.from_pylist(edit(original.to_pylist()), original.schema),
            tampered_dir / name / "part.parquet",
        )
    with pytest.raises(Exception, match="manifest is damaged"):
        verify_documents(
            table(spark, rows), read_manifest(spark, str(tampered_dir))
        ).collect()
