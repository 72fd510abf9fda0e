"""Merkle manifests for dataset integrity: one root hash over all rows, and a short inclusion proof per row.

Each leaf is the SHA-256 of a row's fields. Within a source, leaves are sorted by `doc_id` and hashed
in groups of `fan_out`, including a final partial group, level by level until one node remains: the
source's subroot. The subroots are sorted by source and combined the same way to produce the root.

Trees are stored and processed as tiles (two-level subtrees). The tile roots of one tier are the
input nodes of the next, so a source of any size is distributed across all tasks, and five tiers
hold a trillion rows. During verification, each tile receives its few ancestors, rebuilds their hash
states and its own, and uses them to recompute the root for each of its rows.

All fields are nullable. Null sources and ids sort first, rows with the same id are ordered by leaf
digest, and each duplicate row has its own leaf. Texts are hashed in full, and null differs from empty.
Other columns are ignored regardless of name. An empty table has no root.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    overlay,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
)

from growthlens.functions.numeric import integer_divide
from growthlens.functions.text import column_named
from growthlens.llm.arrays import lengths_to_bounds
from growthlens.llm.frames import map_batches, stored, id_as_long, with_arrow_column
from growthlens.llm.midstates import DIGEST_CHARS, ParentNode, ProofStep, Subtree, fold
from growthlens.operators.batching import number_rows
from growthlens.operators.reshape import join_groups, create_local_dataframe, union_all
from growthlens.runtime import scratch_folder, temporary_folder
from growthlens.sources.folders import Folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_LEVELS = 2
# A row with its path or proof takes about a kilobyte per level.
_ROWS_PER_BATCH = 1024
_MANIFEST_FILE = "manifest.json"
_TILES_SCHEMA = "source string, tile long, doc_ids array<long>, nodes binary, digest string, is_top boolean"
_SUBROOTS_SCHEMA = "source string, position long, tier int, subroot string"
_PATH_TYPE = "array<struct<slot: int, children: binary>>"
_PROOFS_SCHEMA = (
    "doc_id long, source string, leaf string, subroot string, folded_root string, "
    "proof array<struct<slot: int, siblings: string>>"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for the manifest stored in `folder`. `root` is the hash to publish or sign."""

    folder: str
    root: str | None
    fields: Sequence[str]
    fan_out: int
    source_tiers: int
    root_tiers: int


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = [column_named(name).cast("string") for name in fields]
    prefixes = [
        coalesce(concat(octet_length(text).cast("string"), lit(":")), lit("-"))
        for text in texts
    ]
    return sha2(
        concat_ws("", *(part for field in zip(prefixes, texts) for part in field)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a `leaf` and its `proof` from `verify_documents`, or null if either is null.

    Compare the result with the published root to verify individual rows without access to the manifest.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            overlay(step["siblings"], node, step["slot"] * DIGEST_CHARS + 1, 0), 256
        )

    return aggregate(proof, leaf, hash_parent)


def write_manifest(
    docs: DataFrame,
    target: str,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fan_out: int = 16,
) -> Manifest:
    """Write Merkle trees over the `fields` of `docs` to a new `target` folder. Texts are read once, never shuffled."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    spark = docs.sparkSession
    with temporary_folder(spark, "merkle") as scratch:
        leaves = stored(_build_leaves(docs, fields), f"{scratch}/leaves")
        leaves = number_rows(
            leaves,
            within=["source"],
            order_by=["doc_id", "digest"],
            scratch=f"{scratch}/numbered",
        )
        tiers = _write_tiers(leaves, f"{target}/sources", fan_out)
        top_tiles = union_all(
            tiles.filter("is_top").withColumn("tier", lit(tier))
            for tier, tiles in enumerate(tiers)
        )
        subroots = top_tiles.select("source", "tier", col("digest").alias("subroot"))
        subroots = stored(
            number_rows(subroots, order_by=["source"], scratch=f"{scratch}/tops"),
            f"{target}/subroots",
        )
    leaf_cols = {
        "source": lit(None).cast("string"),
        "doc_id": lit(None).cast("long"),
        "digest": col("subroot"),
    }
    root_tiers = _write_tiers(
        subroots.withColumns(leaf_cols), f"{target}/root", fan_out
    )
    (root,) = root_tiers[-1].select("digest").first() or (None,)
    manifest = Manifest(
        target, root, list(fields), fan_out, len(tiers), len(root_tiers)
    )
    Folder(spark, target).create_text(_MANIFEST_FILE, json.dumps(asdict(manifest)))
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a completed manifest from `folder`, whether written there by `write_manifest` or copied there."""
    return Manifest(
        **json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
        | {"folder": folder}
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify `docs` against `manifest` by recomputing the root from each leaf's current row and original siblings.

    Returns one row per leaf with `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof` (the `slot`
    and concatenated `siblings` at each level up to the root). `folded_root` is the root recomputed
    from the current row, and `verified` is true if it matches `root`.

    Each leaf is matched to an unchanged row if one exists, or else to a modified row with the same id.
    If there is no match, `folded_root` is null. Duplicates are counted, and missing copies are attributed
    to the row's last leaves. Each added row or row with excess copies gets one extra, unverified output
    row with only its id and `added_copies`. All rows verify only if `docs` matches the manifest exactly.

    Stored tiles need not be trusted. A modified tile produces a different root, and a missing,
    duplicated or orphaned tile fails the job, so rows cannot be hidden by removing their leaves.
    """
    spark = docs.sparkSession
    subroots = spark.read.schema(_SUBROOTS_SCHEMA).parquet(
        f"{manifest.folder}/subroots"
    )
    root_tiers = _read_tiers(spark, f"{manifest.folder}/root", manifest.root_tiers)
    root_rows = (
        [(None, len(root_tiers) - 1, manifest.root, [])] if manifest.root else []
    )
    root_rows = create_local_dataframe(
        spark, root_rows, f"source string, tier int, subroot string, path {_PATH_TYPE}"
    )
    paths = _node_paths(
        _propagate_paths_to_leaf_tiles(root_tiers, root_rows, manifest.fan_out),
        manifest.fan_out,
    )
    subroot_paths = subroots.join(
        paths.select("position", "path"), "position", "full"
    ).fillna(0, "tier")

    tiers = _read_tiers(spark, f"{manifest.folder}/sources", manifest.source_tiers)
    changes, added = _diff_leaves(
        tiers[0], _build_leaves(docs, manifest.fields), manifest.fan_out**_TILE_LEVELS
    )
    tiles = _propagate_paths_to_leaf_tiles(
        tiers, subroot_paths, manifest.fan_out, changes
    )
    proofs = map_batches(
        tiles, partial(_compute_tile_proofs, fan_out=manifest.fan_out), _PROOFS_SCHEMA
    )
    root = lit(manifest.root).cast("string")
    verified = coalesce(col("folded_root") == root, lit(False))
    return union_all([proofs, added]).withColumns({"root": root, "verified": verified})


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(
        col("source").cast("string"),
        id_as_long(docs),
        leaf_digest(fields).alias("digest"),
    )


def _write_tiers(nodes: DataFrame, folder: str, fan_out: int) -> list[DataFrame]:
    """Write and return tiers of tiles over each source's `nodes` until every source has a root tile (`is_top`)."""
    width, tiers = fan_out**_TILE_LEVELS, []
    tile_nodes = array_sort(collect_list(struct("position", "doc_id", "digest")))

    def hash_tiles(tiles: pa.StructArray) -> pa.Array:
        return pa.array(
            (_build_subtree(tile.as_py(), fan_out).digest for tile in tiles),
            pa.string(),
            size=len(tiles),
        )

    for tier in count():
        tiles = nodes.groupBy(
            "source", integer_divide(col("position"), width).alias("tile")
        ).agg(
            tile_nodes["doc_id"].alias("doc_ids"),
            array_join(tile_nodes["digest"], "").cast("binary").alias("nodes"),
        )
        tiles = with_arrow_column(
            tiles, "digest", hash_tiles, struct("tile", "nodes"), "string"
        )
        # A full first tile may also be the source's only tile. Its digest then passes through the next tier unchanged.
        is_top = (col("tile") == 0) & (size("doc_ids") < width)
        tiers.append(
            stored(tiles.withColumn("is_top", is_top), f"{folder}/tier-{tier}")
        )
        remaining = tiers[-1].filter(~col("is_top"))
        if remaining.isEmpty():
            return tiers
        nodes = remaining.withColumns(
            {"position": col("tile"), "doc_id": lit(None).cast("long")}
        )


def _read_tiers(spark: SparkSession, folder: str, n_tiers: int) -> list[DataFrame]:
    return [
        spark.read.schema(_TILES_SCHEMA).parquet(f"{folder}/tier-{tier}")
        for tier in range(n_tiers)
    ]


def _propagate_paths_to_leaf_tiles(
    tiers: Sequence[DataFrame], roots: DataFrame, fan_out: int, *metadata: DataFrame
) -> DataFrame:
    """Return the leaf tiles with `subroot` and `path` propagated from `roots`, merged with any per-tile `metadata`."""
    tiles = None
    for tier in reversed(range(len(tiers))):
        tile_paths = roots.filter(col("tier") == tier).select(
            "source", lit(0).alias("tile"), "subroot", "path"
        )
        if tiles is not None:
            tile_paths = tile_paths.union(_node_paths(tiles, fan_out))
        tiles = _merge_tile_parts(tiers[tier], tile_paths, *(() if tier else metadata))
    return tiles


def _node_paths(tiles: DataFrame, fan_out: int) -> DataFrame:
    """Return the `source`, `position`, `subroot` and full `path` of every node in `tiles`."""

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(_iter_tile_nodes(batches, fan_out), _ROWS_PER_BATCH):
            yield pa.record_batch(
                {
                    "source": pa.array(
                        [tile["source"] for tile, _, _ in chunk], pa.string()
                    ),
                    "position": [
                        tile["tile"] * fan_out**_TILE_LEVELS + pos
                        for tile, pos, _ in chunk
                    ],
                    "subroot": [tile["subroot"] for tile, _, _ in chunk],
                    "path": _paths_to_arrow([path for _, _, path in chunk], "children"),
                }
            )

    return map_batches(
        tiles,
        compute_paths,
        f"source string, position long, subroot string, path {_PATH_TYPE}",
    )


def _diff_leaves(
    tiles: DataFrame, current: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-tile `changes` (ranges of missing leaves, each with a nullable `replacement`) and the added rows."""
    mismatches = stored(
        _find_count_mismatches(tiles, current, width),
        scratch_folder(tiles.sparkSession, "manifest-differences"),
    )
    added = mismatches.filter("surplus > 0").select("doc_id", "digest", "surplus")
    replacements = added.groupBy("doc_id").agg(F.min("digest").alias("replacement"))
    missing = join_groups(
        mismatches.filter("surplus < 0"), replacements, ["doc_id"], "left"
    )

    # Duplicate rows have adjacent leaves, so a range of positions is enough to identify the missing copies.
    first = col("last") + col("surplus") + 1
    last = col("last")
    tile_start = col("tile") * width
    affected = missing.withColumn(
        "tile",
        explode(sequence(integer_divide(first, width), integer_divide(last, width))),
    )
    start = greatest(first - tile_start, lit(0))
    stop = least(last - tile_start + 1, lit(width))
    change = struct(start.alias("start"), stop.alias("stop"), "replacement")
    changes = affected.groupBy("source", "tile").agg(
        collect_list(change).alias("changes")
    )

    deltas = added.union(missing.select("doc_id", "replacement", "surplus")).groupBy(
        "doc_id", "digest"
    )
    return changes, deltas.agg(F.sum("surplus").alias("added_copies")).filter(
        "added_copies > 0"
    ).drop("digest")


def _find_count_mismatches(
    tiles: DataFrame, current: DataFrame, width: int
) -> DataFrame:
    """Return rows whose counts differ, with `surplus` (current minus manifest count) and the `last` leaf position."""
    expected = tiles.select(
        "source", "tile", "nodes", posexplode("doc_ids").alias("at", "doc_id")
    )
    pos = col("at")
    digest = (
        substring("nodes", pos * DIGEST_CHARS + 1, DIGEST_CHARS)
        .cast("string")
        .alias("digest")
    )
    expected = expected.select(
        "source", "doc_id", digest, (col("tile") * width + pos).alias("position")
    )
    count_diff = (F.count("*") - 2 * F.count("position")).alias("surplus")
    grouped = union_all([expected, current]).groupBy("source", "doc_id", "digest")
    return grouped.agg(count_diff, F.max("position").alias("last")).filter(
        "surplus != 0"
    )


def _merge_tile_parts(*parts: DataFrame) -> DataFrame:
    """Merge `parts` into one row per tile. `is_linked` is true if the tile is stored once and has exactly one path.

    Each tile expands to hundreds of times its size downstream, so small partitions must not be coalesced.
    """
    rows = union_all(parts).drop("digest", "is_top")
    key_cols = ["source", "tile"]
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in rows.drop(*key_cols).columns
    ]
    is_linked = (
        (F.count("doc_ids") == 1) & (F.count("nodes") == 1) & (F.count("path") == 1)
    )
    repartitioned = rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )
    return repartitioned.groupBy(*key_cols).agg(
        *agg_exprs, is_linked.alias("is_linked")
    )


def _build_subtree(tile: dict, fan_out: int) -> Subtree:
    """Build a tile's subtree. Only the first tile can be the root, so later tiles are full height even if partial."""
    return Subtree(tile["nodes"], fan_out, _TILE_LEVELS if tile["tile"] else 0)


def _iter_tile_nodes(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[tuple[dict, int, list[ProofStep]]]:
    """Validate each tile and yield `(tile, position in tile, ancestor path)` for each of its nodes."""
    for batch in batches:
        for row in batch.to_struct_array():
            tile = row.as_py()
            if not (
                tile["is_linked"]
                and 0 < len(tile["doc_ids"]) * DIGEST_CHARS == len(tile["nodes"])
            ):
                raise ValueError(
                    "The manifest is damaged: a tile is missing, doubled, cut or unknown to its parent."
                )
            subtree = _build_subtree(tile, fan_out)
            ancestors = [
                (ParentNode(step["children"]), step["slot"]) for step in tile["path"]
            ]
            runs = tile.get("changes") or ()
            tile["changes"] = {
                pos: run["replacement"]
                for run in runs
                for pos in range(run["start"], run["stop"])
            }
            for pos in range(subtree.n_nodes):
                yield tile, pos, subtree.path(pos) + ancestors


def _compute_tile_proofs(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[pa.RecordBatch]:
    def build_proof_row(tile: dict, pos: int, path: list[ProofStep]) -> tuple:
        leaf = tile["nodes"][pos * DIGEST_CHARS : (pos + 1) * DIGEST_CHARS].decode()
        current_leaf = tile["changes"].get(pos, leaf)
        folded_root = current_leaf and fold(path, current_leaf.encode())
        return (
            tile["doc_ids"][pos],
            tile["source"],
            leaf,
            tile["subroot"],
            folded_root,
            path,
        )

    for chunk in batched(_iter_tile_nodes(batches, fan_out), _ROWS_PER_BATCH):
        doc_ids, *string_cols, paths = zip(*(build_proof_row(*node) for node in chunk))
        columns = [
            pa.array(doc_ids, pa.int64()),
            *(pa.array(column, pa.string()) for column in string_cols),
        ]
        names = ["doc_id", "source", "leaf", "subroot", "folded_root", "proof"]
        yield pa.record_batch([*columns, _paths_to_arrow(paths, "siblings")], names)


def _paths_to_arrow(
    paths: Sequence[list[ProofStep]], digest_field: str
) -> pa.ListArray:
    """Convert paths to Arrow lists of structs with each step's `slot` and either all `children` or only `siblings`."""
    steps = [step for path in paths for step in path]
    if digest_field == "children":
        digests = pa.array([parent.children for parent, _ in steps], pa.binary())
    else:
        digests = pa.array(
            [parent.siblings(slot) for parent, slot in steps], pa.binary()
        ).view(pa.string())
    slots = pa.array([slot for _, slot in steps], pa.int32())
    structs = pa.StructArray.from_arrays([slots, digests], ["slot", digest_field])
    return pa.ListArray.from_arrays(
        lengths_to_bounds([len(path) for path in paths]), structs
    )
