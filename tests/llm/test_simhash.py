"""Tests that compare SimHash fingerprints and connected components with brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from aisleflow.llm import simhash
from aisleflow.llm.queries import near_duplicate_groups
from aisleflow.llm.stars import contract_to_stars
from tests.llm.corpora import (
    collect_sorted_by_id,
    apply_random_edits,
    make_text_df,
    generate_prose,
    table,
)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(fingerprints, radius=4):
    """Return the smallest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_near_duplicate_groups_match_brute_force(spark, corpus, corpus_texts):
    fingerprints = list(map(plain_fingerprint, corpus_texts))
    expected = list(
        zip(
            (f"{value:016x}" for value in fingerprints),
            find_reference_components(fingerprints),
        )
    )
    assert (
        collect_sorted_by_id(
            near_duplicate_groups(spark, corpus), "fingerprint", "component_id"
        )
        == expected
    )


def test_fingerprints_match_reference_for_edge_case_texts():
    texts = [
        "",
        " \t\n",
        "one",
        "A b",
        "a  B\x0bc\x0cd e",
        "É é\xa0x",
        "a " * 6,
        generate_prose(0, 70_000),
    ]
    fingerprints = simhash.fingerprints([text.encode() for text in texts], 4).view(
        np.uint64
    )
    assert fingerprints.tolist() == list(map(plain_fingerprint, texts))


def test_skips_tiles_when_popcount_gap_exceeds_radius():
    sparse = np.zeros(300, np.uint64)
    dense = np.full(300, 0b11111, np.uint64)
    assert not list(simhash.find_close_pairs(sparse, dense, 4))
    assert (
        sum(len(rows) for rows, _ in simhash.find_close_pairs(sparse, dense, 5))
        == 300 * 300
    )


@pytest.mark.parametrize("cells", [1, 5_000, 10_000_000])
def test_any_four_bit_flips_preserve_at_least_one_blocking_key(cells):
    rng = random.Random(0)
    masks = simhash.build_block_masks(4, cells)
    assert all(2 ** (mask % 2**64).bit_count() >= cells for mask in masks)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_skewed_buckets_preserve_connected_components(spark):
    rng, fingerprints = random.Random(1), set()
    centre = walk_value = rng.getrandbits(63)
    for _ in range(300):
        walk_value ^= sum(
            1 << bit for bit in rng.sample(range(63), rng.choice([4] * 9 + [5]))
        )
        neighbour = centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4))
        fingerprints |= {walk_value, neighbour, rng.getrandbits(63)}
    fingerprints = sorted(fingerprints)
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    components_df = simhash.link_fingerprints(fingerprints_df, 4, cell_rows=8)
    expected = {
        value: fingerprints[root]
        for value, root in zip(fingerprints, find_reference_components(fingerprints))
    }
    assert dict(components_df.collect()) == expected


def test_chain_contracts_to_minimum_node(spark):
    edges_df = table(
        spark, "node long, root long", [(node + 1, node) for node in range(40)]
    )
    assert sorted(contract_to_stars(edges_df).collect()) == [
        (node, 0) for node in range(1, 41)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(0, 4_000)
    texts = [
        generate_prose(1, 100),
        text,
        text.upper(),
        apply_random_edits(text, 0, 1),
        None,
        " ",
        generate_prose(2, 100),
    ]
    docs_df = make_text_df(spark, texts)
    assert collect_sorted_by_id(
        simhash.drop_near_duplicates(docs_df.union(docs_df)), "doc_id"
    ) == [0, 1, 4, 6]
