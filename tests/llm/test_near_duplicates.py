"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from wearline.llm import jobs
from wearline.llm.components import connected_components
from wearline.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from wearline.llm.vantage_trees import HALF_MASKS, ShardTree, find_close_pairs


def plain_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            ).tolist(),
        )
    )


def reference_component_ids(
    points: np.ndarray, node_ids: list[int], radius: int = 3
) -> list[int]:
    pairs = brute_force_close_pairs(points, radius)
    component_ids = list(node_ids)
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Random points with neighbours 1 to 5 bits away, one dense cluster, and points with identical low-order bits."""
    rng = np.random.default_rng(7)

    def flip_random_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
        return values ^ np.bitwise_or.reduce(
            1 << rng.integers(64, size=(num_bits, len(values)), dtype=np.uint64)
        )

    base_points = rng.integers(2**64, size=1_500, dtype=np.uint64)
    neighbours = [
        flip_random_bits(base_points[num_bits::5], num_bits) for num_bits in range(1, 6)
    ]
    cluster = [
        flip_random_bits(base_points[:1].repeat(300), num_bits)
        for num_bits in (2, 3, 5)
    ]
    return rng.permutation(
        np.unique(
            np.concatenate(
                [base_points, *neighbours, *cluster, base_points[:700] << 48]
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_vp_tree_search_matches_brute_force(points, radius):
    batches = [
        batch for mask in HALF_MASKS for batch in find_close_pairs(points, mask, radius)
    ]
    assert {
        pair for batch in batches for pair in zip(*(side.tolist() for side in batch))
    } == brute_force_close_pairs(points, radius)


def test_shard_size_and_overlap_are_bounded():
    points = np.random.default_rng(1).integers(2**64, size=200_000, dtype=np.uint64)
    sizes = [
        len(shard)
        for _, shard in ShardTree.fit(
            points[:6_400], HALF_MASKS[0], 3, leaf_points=64
        ).route(points)
    ]
    assert max(sizes) < 8_000 and sum(sizes) < 4 * len(points)


def test_sharding_preserves_connected_components(spark, points):
    signed_points = points.view(np.int64).tolist()
    edges = build_fingerprint_edges(
        table(spark, [(bits,) for bits in signed_points], "bits long"),
        SimHashSettings(shard_size=128),
    )
    expected = [
        (node, root)
        for node, root in zip(
            signed_points, reference_component_ids(points, signed_points)
        )
        if node != root
    ]
    assert collect_sorted_rows(connected_components(edges)) == sort_rows(expected)


def test_job_matches_reference_implementation(spark, medium_data):
    documents = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    fingerprints = np.array(
        list(map(plain_fingerprint, documents["text"])), dtype=np.uint64
    )
    expected = zip(
        documents["doc_id"],
        (f"{bits:016x}" for bits in fingerprints),
        reference_component_ids(fingerprints, documents["doc_id"]),
    )
    assert collect_sorted_rows(
        jobs.simhash_dedup(spark, medium_data), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_limits")
def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    groups = {
        -1: [(-1, None), (2, ""), (3, " \n")],
        4: [
            (4, "Two\vWORDS"),
            (4, "Two\vWORDS"),
            (5, "two words"),
            (None, "two words"),
        ],
        6: [(6, "É")],
        7: [(7, "é")],
        8: [(8, long_text), (9, f"{long_text} more")],
        None: [(None, "a\xa0b c d e")],
    }
    documents = with_conflicting_columns(table(spark, sum(groups.values(), [])))
    expected = [
        (i, f"{plain_fingerprint(text):016x}", component_id)
        for component_id, rows in groups.items()
        for i, text in rows
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(documents), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    deduped_df = drop_near_duplicates(documents)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        documents.columns,
        sort_rows(zip(groups)),
    )
