"""Near-duplicate text detection using SimHash fingerprints and bit-sliced Hamming distance.

Identical fingerprints are deduplicated into one node, so any number of copies costs one row in the
search. Two fingerprints within the radius differ in at most ``radius`` bands. They are bucketed by
each combination of bands that could match and compared within each bucket, 64 at a time, so there
are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm.batches import (
    flatten_bytes,
    apply_in_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_size,
    split_words,
)
from cartlens.llm.columns import text_or_empty, unique_column_name
from cartlens.llm.components import spanning_edges, with_component
from cartlens.llm.tiles import find_candidate_members, build_tiles
from cartlens.operators.ordering import top_n_per_group
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.runtime import checkpoint

BITS = 64
HASH_SEED = 42

_SLICE_BYTES = 1 << 19
_BLOCKS_PER_BATCH = 1 << 15
_PLANES_BETWEEN_CHECKS = 8


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace and repeated shingles count each time. A
    text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_in_slices(
        fingerprint_fn, text_or_empty(text_col), "long", _SLICE_BYTES
    )


def simhash_groups(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its group.

    Groups are the connected components of fingerprints within Hamming distance ``radius``; blank
    texts are matched like any others. Duplicate rows are preserved. Null keys are ignored when taking
    the minimum, so a group with only null keys has a null ``component_id``.
    """
    fingerprints = checkpoint(
        docs.select(
            F.col(key_col).alias("key"), simhash(text_col, shingle_words).alias("node")
        )
    )
    nodes = checkpoint(fingerprints.groupBy("node").agg(F.min("key").alias("name")))
    components = with_component(nodes, hamming_edges(nodes, radius, chunk_rows))
    return fingerprints.join(prepare_for_skew_join(components, "node"), "node").select(
        F.col("key").alias(key_col),
        F.col("node").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` group, preserving all columns.

    Keeps the row with the minimum key, nulls last. Duplicate rows and keys in a group also leave one row.
    """
    row_id_col = unique_column_name(docs, "row")
    row_id = F.struct(
        F.isnull(key_col).alias("unnamed"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("digest"),
    )
    keyed_docs = docs.withColumn(row_id_col, row_id)
    groups = simhash_groups(keyed_docs, row_id_col, text_col, shingle_words, radius)
    canonical_ids = (
        groups.filter(F.col(row_id_col) == F.col("component_id"))
        .select(row_id_col)
        .distinct()
    )
    rank_col = unique_column_name(keyed_docs, "copy")
    unique_docs = top_n_per_group(keyed_docs, [row_id_col], [row_id_col], 1, rank_col)
    return unique_docs.join(canonical_ids, row_id_col, "left_semi").drop(
        row_id_col, rank_col
    )


def hamming_edges(nodes: DataFrame, radius: int, chunk_rows: int = 4096) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"The radius must lie between 0 and {BITS - 2}.")
    buckets = [
        F.xxhash64(F.lit(mask_index), F.col("node").bitwiseAND(mask))
        for mask_index, mask in enumerate(_band_masks(radius))
    ]
    null_clique = F.lit(None).cast("int").alias("clique")
    members = nodes.select(
        "node", null_clique, F.explode(F.array(*buckets)).alias("bucket")
    )
    tiles = build_tiles(find_candidate_members(members, chunk_rows), F.col("node"))
    return tiles.mapInArrow(partial(_tile_edges, radius=radius), "a long, b long")


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit j of ``planes[p, b]`` is bit p of fingerprint 64 * b + j."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS)).astype("<i8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<i8")


def find_close_pairs(
    queries: np.ndarray, blocks: np.ndarray, planes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's 64 fingerprints; return indices of pairs within ``radius``.

    A block's 64 Hamming distances accumulate in bit-sliced counters, one machine word per counter
    bit. A carry-save adder feeds two planes at a time into the lowest bit. Counters are initialised to
    overflow when the distance exceeds the radius, and a block is pruned once all have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(queries), -(initial_count >> i & 1)) for i in range(counter_width)
    ]
    overflow = np.zeros(len(queries), np.int64)
    query_indices = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[bit].take(blocks) ^ -(queries >> bit & 1)
            for bit in (plane, plane + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        overflow |= carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = overflow != -1
            query_indices, queries, blocks, overflow, *counter_bits = (
                values[active]
                for values in (query_indices, queries, blocks, overflow, *counter_bits)
            )
    within_radius = np.unpackbits(
        (~overflow).astype("<i8").view(np.uint8), bitorder="little"
    )
    matches, lanes = np.divmod(np.flatnonzero(within_radius), BITS)
    return query_indices[matches], blocks[matches] * BITS + lanes


def _band_masks(radius: int) -> list[int]:
    """Return a mask per pair of ``radius + 2`` bands; near duplicates match under at least one."""
    bands = np.array_split(np.left_shift(1, np.arange(BITS)), radius + 2)
    return [
        int(np.bitwise_or.reduce(np.concatenate(pair)))
        for pair in combinations(bands, 2)
    ]


def _tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["items"].flatten().to_numpy()
        sizes = batch["items"].value_lengths().to_numpy()
        tile_indices = lengths_to_parent_indices(sizes)
        offsets = lengths_to_offsets(sizes)
        indices = np.arange(len(fingerprints))
        # Compare each fingerprint with those in the index range [low, high).
        right_starts = (offsets[:-1] + batch["split"].to_numpy())[tile_indices]
        low = np.where(
            batch["diagonal"].to_numpy(zero_copy_only=False)[tile_indices],
            indices + 1,
            right_starts,
        )
        high = offsets[1:][tile_indices]
        block_counts = np.where(
            (indices < low) & (low < high), (high - 1) // BITS - low // BITS + 1, 0
        )
        planes = bit_planes(fingerprints)
        for span in slices_by_size(block_counts, _BLOCKS_PER_BATCH):
            query_indices = np.repeat(indices[span], block_counts[span])
            blocks = concat_ranges(low[span] // BITS, block_counts[span])
            hits, match_indices = find_close_pairs(
                fingerprints[query_indices], blocks, planes, radius
            )
            query_indices = query_indices[hits]
            in_tile = (low[query_indices] <= match_indices) & (
                match_indices < high[query_indices]
            )
            a, b = spanning_edges(
                fingerprints[query_indices[in_tile]],
                fingerprints[match_indices[in_tile]],
            )
            yield pa.record_batch({"a": a, "b": b})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts).cast(pa.string()))
    # Append a space to every word so that each shingle is a slice of one contiguous buffer.
    buffer, word_offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    buffer = buffer.tobytes()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_indices = lengths_to_parent_indices(shingle_counts)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    bounds = zip(
        word_offsets[shingle_starts].data,
        (word_offsets[shingle_starts + widths[text_indices]] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(text_indices),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
