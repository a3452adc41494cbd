import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.sharding import assign_shards, find_splitters, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    sample,
)
from tests.support import assert_rows_equal, data_dir, table


def row_size_bytes(text):
    return len((text or "").encode()) + 8


def assert_balanced(assignments, num_shards, tolerance=0.001):
    """Assert that shard sizes are balanced and slots are contiguous, given one (shard, slot, size) per row."""
    slots_by_shard = defaultdict(list)
    shard_sizes = np.zeros(num_shards)
    for shard, slot, size in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        tolerance * shard_sizes.mean(), *(row[2] for row in assignments)
    )


def test_splitters_converge_on_clustered_keys(spark):
    keys = [*range(3_000), *range(2**40, 2**40 + 1_000)]
    sizes_df = table(spark, "key long, size long", *((key, 5) for key in keys))
    splitters = find_splitters(sizes_df, np.arange(8) / 8, np.zeros(8))
    assert splitters.rows_below.tolist() == list(range(0, 4_000, 500))
    assert np.searchsorted(keys, splitters.keys).tolist() == list(range(0, 4_000, 500))


def test_splits_skewed_group_and_colocates_other_duplicates(spark):
    rng = random.Random(0)
    texts = ["the hot text " * 9] * 2_000 + [
        f"{n} {'é' * rng.randint(0, 60)}" for n in range(1_500)
    ] * 2
    sharded_df = assign_shards(make_documents_df(spark, texts), 3, group="text")
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced(
        [(row.shard, row.slot, row_size_bytes(row.text)) for row in rows], 3
    )
    assert len({(row.text, row.shard) for row in rows}) <= 1_501 + 2
    assert np.bincount([row.task for row in rows]).max() < len(rows) / 5
    rerun_df = assign_shards(
        make_documents_df(spark, texts, partitions=1), 3, group="text"
    )
    assert_rows_equal(rerun_df, [row[:-1] for row in rows])


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_handles_edge_case_rows_and_column_name_collisions(spark, shards):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "x" * 500_000])
    ] + [(None, None, "en")] * 3
    docs_df = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"shard": F.lit("x"), "_range0": F.lit(7)}
    )
    actual = assign_shards(docs_df, shards).collect()
    assert_rows_equal(
        [(*row[:3], row["_range0"]) for row in actual], [(*row, 7) for row in rows]
    )
    assert_balanced(
        [(row.shard, row.slot, row_size_bytes(row.text)) for row in actual], shards
    )


def test_handles_empty_input(spark):
    assert assign_shards(table(spark, DOCUMENTS_SCHEMA), 4).count() == 0


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [f"text {i}" for i in range(60)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df.collect(),
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_sample_is_balanced_with_single_shuffle(spark):
    sharded_df = queries.balanced_shards(spark, data_dir("sf0.01"))
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    rows = sharded_df.collect()
    texts = {doc["doc_id"]: doc["text"] for doc in sample("documents", "sf0.01")}
    expected = [
        (doc_id, row_size_bytes(text), zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_balanced([(row.shard, row.slot, row.size) for row in rows], 24)
