import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.simhash import (
    bit_planes,
    find_close_pairs,
    drop_near_duplicates,
    hamming_edges,
    simhash_groups,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    sample,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import assert_rows_equal, data_dir, table


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_distances_are_exact(radius):
    fingerprints = generate_clustered_fingerprints(192, radius)
    query_indices, block_indices = np.divmod(np.arange(192 * 3), 3)
    matches, neighbors = find_close_pairs(
        to_signed_int64(fingerprints)[query_indices],
        block_indices,
        bit_planes(to_signed_int64(fingerprints)),
        radius,
    )
    assert [
        (a, b) for a, b in zip(query_indices[matches], neighbors) if a < b
    ] == reference_near_duplicate_pairs(fingerprints, radius)


@pytest.mark.parametrize(("radius", "chunk_rows"), [(2, 4096), (2, 20), (3, 70)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius, chunk_rows):
    fingerprints = generate_clustered_fingerprints(700, 1)
    index_by_fingerprint = {
        int(fingerprint): index
        for index, fingerprint in enumerate(to_signed_int64(fingerprints))
    }
    edges = hamming_edges(
        table(spark, "node long", *zip(index_by_fingerprint)), radius, chunk_rows
    ).collect()
    actual = reference_connected_components(
        700, ((index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in edges)
    )
    assert actual == reference_connected_components(
        700, reference_near_duplicate_pairs(fingerprints, radius)
    )


def test_groups_edge_case_long_and_duplicate_texts(spark):
    long_text = prose(1, 8_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        f"Other {long_text.upper()}",
        long_text[:20_000],
        *["a hot text"] * 8,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        len(texts), reference_near_duplicate_pairs(fingerprints, 2)
    )
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (3, "one", None),
        (None, "ONE", None),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"node": F.lit(0), "fingerprint": F.lit("x")}
    )
    expected = list(
        zip(range(len(texts)), to_signed_int64(fingerprints).tolist(), roots)
    )
    assert roots[:3] == [0, 0, 0] and roots[10:14] == [10, 10, 10, 13]
    assert_rows_equal(
        simhash_groups(docs_df), [*expected, expected[3], (None, *expected[3][1:])]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third, fourth = (prose(seed) for seed in range(4))
    unique_rows = [
        (1, first, "en"),
        (2, second, "en"),
        (None, third, None),
        (1, fourth, "en"),
        (7, None, "en"),
    ]
    duplicate_rows = [
        (1, first, "en"),
        (2, first, "en"),
        (None, second, "en"),
        (None, third, None),
        (8, " ", "en"),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, *duplicate_rows, *unique_rows).withColumn(
        "_row0", F.lit(5)
    )
    assert_rows_equal(drop_near_duplicates(docs_df), [(*row, 5) for row in unique_rows])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA)).count() == 0


def test_sample_duplicate_groups_match_reference(spark):
    docs = sorted(sample("documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    roots = reference_connected_components(
        len(docs), reference_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in enumerate(zip(fingerprints, roots))
    ]
    assert_rows_equal(queries.simhash_duplicates(spark, data_dir("sf0.001")), expected)
