import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from propmart.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.samples import table
from tests.support import create_df, collect_sorted


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def links(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(docs, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in links(fingerprints, 2):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert any(
        len({fingerprints[doc_id] for doc_id in members}) > 1
        for members in components.values()
    )

    actual = [
        (doc_id, bits % 2**64, root)
        for doc_id, bits, root in collect_sorted(simhash_groups(docs))
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], min(components[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "segments"), [(1, 32), (2, 32), (2, 4), (3, 16), (4, 8)]
)
def test_finds_each_pair_within_hamming_distance_once(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flippable_bits = [0, 1, 2, 3, 4, 30, 31, 32, 33, 60, 61, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, n % 5)) for n in range(400)
    ]
    fingerprints = dict(enumerate(rng.choice(centres) ^ mask for mask in flip_masks))
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    nodes_df = create_df(spark, "node BIGINT, fingerprint BIGINT", signed_rows)
    assert collect_sorted(find_similar_pairs(nodes_df, distance, segments)) == links(
        fingerprints, distance
    )


def test_keeps_one_unmodified_document_per_group(spark):
    input_df = table(
        spark, [(3, "A b c d"), (2, "a B c\nd"), (5, None), (4, ""), (9, "other words")]
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted(deduped_df) == collect_sorted(
        input_df.filter("doc_id IN (2, 4, 9)")
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash_groups(no_docs).collect() == []
