import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from creditloom.llm import queries
from creditloom.llm.bitslice import find_close_pairs
from creditloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from creditloom.runtime.scratch import Scratch
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    prose,
    read_docs,
    table,
    split_words,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_rows(docs):
    fingerprints = [fingerprint(doc.text) for doc in docs]
    components = find_connected_components(
        set(fingerprints), brute_force_near_pairs(set(fingerprints), 2)
    )
    member_ids = {}
    for doc, fp in zip(docs, fingerprints):
        member_ids.setdefault(components[fp], []).append(doc.doc_id)
    min_ids = {
        key: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for key, ids in member_ids.items()
    }
    return [
        (
            doc.doc_id,
            f"{fp:016x}",
            min_ids[components[fp]],
            len(member_ids[components[fp]]),
        )
        for doc, fp in zip(docs, fingerprints)
    ]


def make_fingerprint_cluster(rng, count, max_flips):
    """Simulate near-duplicate texts by flipping up to `max_flips` bits of one random fingerprint."""
    centre = rng.getrandbits(64)
    return {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(count)
    }


@pytest.fixture(scope="module")
def docs():
    words = prose(1, 1500).split()
    edited_docs = [
        Doc(100 + n, " ".join([*words[: 90 * n], "changed", *words[90 * n + 1 :]]))
        for n in range(15)
    ]
    return [
        *make_edge_case_docs(),
        *edited_docs,
        Doc(5, prose(9004).upper()),
        Doc(9009, prose(9009) + " "),
        Doc(6, prose(6)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_finds_pairs_within_hamming_radius(radius):
    rng = random.Random(radius)
    buckets = [
        [*make_fingerprint_cluster(rng, size, 4), 7, 7]
        for size in (0, 150, 3, 62, 1, 200)
    ]
    fingerprints = [fp for bucket in buckets for fp in bucket]
    bucket_ids = [bucket_id for bucket_id, bucket in enumerate(buckets) for _ in bucket]
    right_indices, left_indices = find_close_pairs(
        np.array(fingerprints, np.uint64),
        np.array([len(bucket) for bucket in buckets]),
        radius,
    )
    close_pairs = {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    }
    assert (
        {(a, b) for a, b in close_pairs if bucket_ids[a] == bucket_ids[b]}
        <= set(zip(left_indices, right_indices))
        <= close_pairs
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 4096), (2, 8), (3, 64), (0, 2)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, max_bucket
):
    rng = random.Random(3)
    fingerprints = [
        fp - 2**63
        for fp in make_fingerprint_cluster(rng, 500, 4)
        | make_fingerprint_cluster(rng, 60, 2)
    ]
    scratch = Scratch(spark, "test")
    fingerprints_df = scratch.keep(
        table(spark, "fingerprint bigint", zip(fingerprints))
    )
    edges = to_rows(
        find_near_duplicate_edges(fingerprints_df, radius, scratch, max_bucket)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )


def test_components_match_brute_force_on_edge_cases(
    spark, docs, without_auto_broadcast
):
    expected = expected_rows(docs)
    assert len({row[1] for row in expected if row[2] == 100}) > 2
    assert_same_rows(find_near_duplicates(documents(spark, docs)), expected)


def test_deduplication_keeps_one_row_per_component(spark, docs):
    deduplicated = collect_docs(drop_near_duplicates(documents(spark, docs)))
    canonical_rows = {
        doc: row for doc, row in zip(docs, expected_rows(docs)) if row[0] == row[2]
    }
    assert set(deduplicated) <= set(canonical_rows)
    assert Counter(canonical_rows[doc] for doc in deduplicated.elements()) == Counter(
        set(canonical_rows.values())
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert find_near_duplicates(empty_df).isEmpty()
    assert drop_near_duplicates(empty_df).toArrow().column_names == empty_df.columns


def test_query_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir), expected_rows(read_docs(sample_dir))
    )
