"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a hash key. Spark computes exact byte and row counts between candidate keys
(probes), and the probes are refined wherever a target boundary is still too far from the nearest one.
These passes read only each row's key and size. The full rows are shuffled once, at the end.

The same search splits each shard into several ranges, so that no task holds a whole shard. The
histogram gives the number of rows before each range, so slots are numbered without another pass.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.batches import lengths_to_offsets
from cartlens.llm.columns import constant_array, scratch_tables, unique_column_name

ROW_OVERHEAD_BYTES = 8

# A sort key has 62 bits: the group hash in the high bits and the row hash in the low bits.
_GROUP_BITS, _ROW_BITS = 38, 24
_KEY_END = 1 << (_GROUP_BITS + _ROW_BITS)
_PROBES_PER_SPLITTER = 32
# Ranges within a shard only distribute work across tasks, so an error of 20% of a range is acceptable.
_RANGE_TOLERANCE = 0.2


class Splitters(NamedTuple):
    """The lower-bound key of each range and the number of rows with a smaller key."""

    keys: np.ndarray
    rows_below: np.ndarray


def row_size(text: str) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus ``ROW_OVERHEAD_BYTES``."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    text: str = "text",
    group: str | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within it, contiguous from 0.

    A shard's byte size differs from the mean by at most ``tolerance`` times the mean, or by the largest
    row size if that is greater. Rows with the same ``group`` value are adjacent and are split across
    shards only when balancing requires it; without a group the order is pseudorandom. The result does
    not depend on the input partitioning, but ``docs`` is read twice and must be deterministic.

    Null keys and texts are treated as ordinary values. Rows with the same key, text and group count as
    one large row and get consecutive slots. With fewer rows than shards, some shards are empty. All
    rows are preserved, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    ranges_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    range_ids = np.arange(num_shards * ranges_per_shard)
    is_shard_start = range_ids % ranges_per_shard == 0
    tolerances = np.where(
        is_shard_start, tolerance / 2 / num_shards, _RANGE_TOLERANCE / len(range_ids)
    )

    row_hash = F.xxhash64(key, text)
    group_bits = F.shiftrightunsigned(
        row_hash if group is None else F.xxhash64(group), 64 - _GROUP_BITS
    )
    sort_key = F.shiftleft(group_bits, _ROW_BITS) + F.pmod(
        row_hash, F.lit(1 << _ROW_BITS)
    )
    with scratch_tables(spark, "shard-keys") as materialize:
        sizes = materialize(
            docs.select(sort_key.alias("key"), row_size(text).alias("size"))
        )
        splitters = find_splitters(sizes, range_ids / len(range_ids), tolerances)
    first_slots = splitters.rows_below - np.repeat(
        splitters.rows_below[is_shard_start], ranges_per_shard
    )

    sort_col = unique_column_name(docs, "order")
    range_col = unique_column_name(docs, "range")
    ranged_df = _with_interval_index(
        docs.withColumn(sort_col, sort_key), sort_col, splitters.keys, range_col
    )
    rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(sort_col, key, row_hash)
    )
    slot = F.get(constant_array(first_slots), range_col) + rank - 1
    shard_cols = {
        "shard": F.floor(F.col(range_col) / ranges_per_shard).cast("int"),
        "slot": slot,
    }
    return (
        ranged_df.repartitionById(len(range_ids), range_col)
        .withColumns(shard_cols)
        .drop(sort_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet dataset, partitioned by shard with files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, quantiles: np.ndarray, tolerances: np.ndarray
) -> Splitters:
    """Find the ``key`` at each of the ascending ``quantiles``, weighted by ``size``.

    A splitter has converged when it is within its tolerance, a fraction of the total size, or when
    only one key lies between the probes around its target, in which case the nearer probe is optimal.
    """
    probes = _evenly_spaced(0, _KEY_END, len(quantiles) * _PROBES_PER_SPLITTER)
    while True:
        byte_counts, row_counts, min_keys, max_keys = _histogram(sizes, probes)
        edges = np.append(probes, _KEY_END)
        bytes_below = lengths_to_offsets(byte_counts)
        targets = quantiles * bytes_below[-1]
        bins = np.searchsorted(bytes_below[:-1], targets, "right") - 1
        nearest = bins + (bytes_below[bins + 1] - targets < targets - bytes_below[bins])
        exceeds_tolerance = (
            np.abs(bytes_below[nearest] - targets) > tolerances * bytes_below[-1]
        )
        bins_to_refine, target_counts = np.unique(
            bins[exceeds_tolerance & (min_keys < max_keys)[bins]], return_counts=True
        )
        if not len(bins_to_refine):
            return Splitters(edges[nearest], lengths_to_offsets(row_counts)[nearest])
        refined_probes = (
            _evenly_spaced(
                int(min_keys[bin_idx]) + 1,
                int(max_keys[bin_idx]) + 1,
                int(count) * _PROBES_PER_SPLITTER,
            )
            for bin_idx, count in zip(bins_to_refine, target_counts)
        )
        probes = np.unique(
            np.concatenate(
                [[0, _KEY_END], edges[bins], edges[bins + 1], *refined_probes]
            )
        )[:-1]


def _evenly_spaced(start: int, stop: int, count: int) -> np.ndarray:
    return np.array([start + (stop - start) * step // count for step in range(count)])


def _histogram(sizes: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Return the total bytes, row count, minimum key and maximum key of the bin starting at each probe."""
    grouped = _with_interval_index(sizes, "key", probes, "cell").groupBy("cell")
    bin_ids, *aggregates = (
        grouped.agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key"))
        .toArrow()
        .columns
    )
    histogram = np.zeros((len(aggregates), len(probes)), np.int64)
    histogram[:, bin_ids.to_numpy()] = [
        aggregate.to_numpy() for aggregate in aggregates
    ]
    return histogram


def _with_interval_index(
    df: DataFrame, key: str, starts: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the last value in the sorted ``starts`` that is at most the key, using binary search."""
    starts_array = constant_array(starts)
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range((len(starts) - 1).bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(F.get(starts_array, candidate) <= F.col(key), candidate).otherwise(
                index
            ),
        )
    return df
