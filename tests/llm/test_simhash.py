"""Tests for SimHash connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from keyloom.llm import queries
from keyloom.llm.components import connected_components
from keyloom.llm.simhash import SimHash, build_covering_masks
from tests.llm.support import CLUSTER_LIKE_CONF, documents, read_rows
from tests.support import row_multiset, make_df, rows, settings


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_cluster_ids(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    cluster_ids = {node: node for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= radius and cluster_ids[left] != cluster_ids[right]:
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                node: low if label == high else label
                for node, label in cluster_ids.items()
            }
    return cluster_ids


@pytest.mark.parametrize("fixed", [0, build_covering_masks(4)[0]])
def test_masks_cover_all_bit_flips_within_hamming_radius(fixed):
    masks = build_covering_masks(4, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert len(masks) == 31 and all(mask & fixed == fixed != mask for mask in masks)
    assert all(
        any(not mask & flipped_bits for mask in masks)
        for flipped_bits in map(sum, combinations(free_bits, 4))
    )


def test_components_match_brute_force_on_sample_corpus(spark, data_root):
    texts = read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    cluster_ids = expected_cluster_ids(fingerprints, 4)
    assert len(set(cluster_ids.values())) < len(cluster_ids)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in fingerprints
    )
    assert (
        rows(queries.near_duplicate_components(spark, str(data_root / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_splitting_skewed_buckets_preserves_components(spark, bucket_rows):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randrange(7)))
        for _ in range(200)
    ]
    fingerprints = {
        center ^ flip_mask for center in centers for flip_mask in flip_masks
    }
    cluster_ids = expected_cluster_ids({value: value for value in fingerprints}, 2)
    expected = {
        node: cluster_id
        for node, cluster_id in cluster_ids.items()
        if node != cluster_id
    }
    with settings(spark, CLUSTER_LIKE_CONF):
        forest = SimHash(radius=2, bucket_rows=bucket_rows).link(
            make_df(spark, "fingerprint long", zip(fingerprints))
        )
    assert rows(forest.rows, "node", "parent") == Counter(expected.items())


def test_components_of_long_chains_across_slices(spark):
    shuffled_nodes = random.Random(1).sample(range(600), 600)
    chains = [shuffled_nodes[:400], shuffled_nodes[400:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        forest = connected_components(
            make_df(spark, "node long, parent long", edges), slice_rows=50
        )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert rows(forest.rows, "node", "parent") == Counter(expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    values = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "Two Words"),
        (4, "two\twords"),
        (5, long_text),
        (6, long_text + " more"),
    ]
    values += [(7, "Ä b"), (7, "Ä b"), (7, "ä b")]
    docs_df = documents(spark, values)
    cluster_ids = [1, 1, 1, None, None, 5, 5, 7, 7, 7]
    actual = Counter(
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in SimHash().components(docs_df).collect()
    )
    assert actual == Counter(
        (doc_id, fingerprint(text), cluster_id)
        for (doc_id, text), cluster_id in zip(values, cluster_ids)
    )
    deduped_df = SimHash().drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == row_multiset(
        (1, None), (None, "Two Words"), (5, long_text), (7, "Ä b"), (7, "ä b")
    )


def test_empty_input_and_null_text(spark):
    assert not rows(SimHash().drop_near_duplicates(documents(spark, [])))
    assert rows(SimHash().components(documents(spark, [(1, None)]))) == row_multiset(
        (1, 0, 1)
    )
