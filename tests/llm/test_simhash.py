"""Tests for SimHash fingerprints, pigeonring links and connected components against an all-pairs reference."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_if, spark_partition_id

from growthlens.llm import queries
from growthlens.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    find_grandparents,
)
from growthlens.llm.frames import stored
from growthlens.llm.pigeonring import (
    find_close_pairs,
    find_hamming_links,
    build_ring_chains,
)
from growthlens.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from growthlens.runtime import session_override
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint's ID to the smallest ID in its connected component."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            bits = fingerprints[frontier.pop()]
            unvisited = fingerprints.keys() - labels.keys()
            neighbours = [
                node
                for node in unvisited
                if ((fingerprints[node] ^ bits) % 2**64).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return labels


def test_simhash_matches_reference_on_edge_cases_and_long_texts():
    long_text = random_text(random.Random(0), 400_000)
    for text in [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c",
        "a b c d",
        long_text,
        "one" + " " * 2_500_000 + "two",
    ]:
        assert compute_simhash((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_close_pair_matches_at_least_one_chain(max_distance):
    chains = build_ring_chains(0, max_distance, 2 * max_distance + 1)
    for bits in itertools.combinations(range(64), max_distance):
        flips = sum(1 << bit for bit in bits)
        assert any(
            not flips & chain.equal
            and all(
                (flips & mask).bit_count() <= budget for mask, budget in chain.budgets
            )
            for chain in chains
        )


def test_chain_prunes_pair_exceeding_prefix_distance_budget():
    first_chain = build_ring_chains(0, 2, 5)[0]
    fingerprints = np.array([0, 0b11 << 26, 1 << 28 | 1 << 60])
    pairs = [
        pair
        for batch in find_close_pairs(fingerprints, np.zeros(3), first_chain, 2)
        for pair in zip(*batch)
    ]
    assert pairs == [(0, fingerprints[2])]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1024), (2, 40), (3, 1024), (0, 1024)]
)
def test_oversized_buckets_preserve_connectivity(
    spark, tmp_path, max_distance, max_bucket
):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        variable_bits = rng.sample(range(64), 22)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 5)))
            for _ in range(200)
        }
    fingerprints = [bits - (bits >> 63 << 64) for bits in fingerprints]
    df = spark.createDataFrame(
        [(bits,) for bits in fingerprints * 2], "fingerprint long"
    )
    links = find_hamming_links(
        df, str(tmp_path), max_distance=max_distance, max_bucket=max_bucket
    )
    expected = reference_connected_components(
        {bits: bits for bits in fingerprints}, max_distance
    )
    actual = dict(connected_components(links, str(tmp_path)).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}
    assert (tmp_path / "crowd-0").exists() == (max_bucket == 40)


def test_connected_components_spanning_multiple_tasks(spark, tmp_path):
    nodes = random.Random(2).sample(range(300), 300)
    paths = [nodes[:120], nodes[120:200]]
    star = nodes[200:]
    pairs = [
        *itertools.chain(*map(itertools.pairwise, paths)),
        *((max(star), leaf) for leaf in sorted(star)[:-1]),
    ]
    links = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], LINKS_SCHEMA
    )
    actual = connected_components(links, str(tmp_path), links_per_task=60).collect()
    assert sorted(actual) == sorted(
        (node, min(group)) for group in (*paths, star) for node in sorted(group)[1:]
    )


def test_skewed_star_graph_join_is_split_across_tasks(spark, no_broadcast, tmp_path):
    star_df = spark.range(1, 120_001, numPartitions=12).selectExpr(
        "id AS node", "0L AS parent"
    )
    links = stored(star_df, str(tmp_path / "links"))
    joined_df = links.join(
        find_grandparents(links, str(tmp_path / "grandparents")), "parent", "left"
    )
    with (
        session_override(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1"
        ),
        session_override(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1"),
    ):
        counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("grandparent").isNull())
        )
        partition_sizes = [n_links for _, n_links in counts_df.collect()]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) <= 30_000


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    text = random_text(random.Random(3), 3_000)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, text),
        (8, text),
        (9, f"{text} more"),
        (None, text),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "variant", "fingerprint", "group", "component_id"
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    expected = [(5, 5), (6, 5), (7, 5), (8, 8), (8, 8), (9, 8), (None, 8), (None, None)]
    assert sorted(groups, key=repr) == sorted(expected, key=repr)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == [
        (5, None),
        (8, text),
        (None, "alone"),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, small_source):
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text)
        for doc in sample_table(spark, "documents").collect()
    }
    components = reference_connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, small_source).collect()) == expected
