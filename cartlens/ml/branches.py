"""Evaluate trees whose size scales with the training data, without holding a full tree in any process.

The large nodes of each tree, its *trunk*, are split level by level as in any tree group. The rows of
each smaller node are then shuffled to one group, which trains that subtree, or *branch*, emits its
results and discards it. The trees are identical to those trained in one piece.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.ml.groves import Blocks, bin_matrix, draw_sample, in_blocks, read_blocks
from cartlens.ml.trees import Growth, Tree, pick
from cartlens.runtime import map_concurrently, union_all
from cartlens.session import temporary_settings
from cartlens.sources.parquet import compact_checkpoint

# Maximum number of training rows per branch.
BRANCH_ROWS = 1 << 16

_BLOCKS_PER_BATCH = 16
# A tree group shuffles its rows once per tree, so limit how many groups have shuffle files at once.
_MAX_CONCURRENT_TREE_GROUPS = 4
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BRANCH_KEY = ("seed", "path", "value", "is_final", "part")
_BRANCH_KEY_SCHEMA = "seed long, path long, value double, is_final boolean, part long"
_TRAINING_ROWS_SCHEMA = f"{_BRANCH_KEY_SCHEMA}, bins binary, draws binary, sums binary"
_PREDICTION_ROWS_SCHEMA = f"{_BRANCH_KEY_SCHEMA}, asked binary, numbers binary"
_BRANCH_RESULT_SCHEMA = (
    "seed long, decrease array<double>, row array<long>, estimate array<double>"
)


def estimate_max_trunk_nodes(row_count: int, max_depth: int) -> int:
    """Estimate the maximum number of nodes in one tree's trunk."""
    return 1 + 2 * max_depth * (row_count // BRANCH_ROWS + 1)


def impurity_decreases(blocks: Blocks, seed_groups: Sequence[range]) -> np.ndarray:
    """Return the impurity decrease per tree and feature. ``seed_groups`` holds each tree group's seeds."""

    def sum_decreases(trunks: list[Tree]) -> list[np.ndarray]:
        branches = _grow_branches(_training_rows(blocks, trunks), blocks.growth)
        feature_sums = F.array(
            *(
                F.sum(F.col("decrease")[feature])
                for feature in range(trunks[0].features)
            )
        )
        branch_decreases = dict(branches.groupBy("seed").agg(feature_sums).collect())
        return [
            trunk.decrease + branch_decreases.get(trunk.seed, 0.0) for trunk in trunks
        ]

    return np.concatenate(_map_trunks(blocks, seed_groups, sum_decreases))


def mean_predictions(
    blocks: Blocks, seed_groups: Sequence[range], features_df: DataFrame
) -> DataFrame:
    """Return the trees' mean ``estimate`` per ``row``, given a materialised table of row ids and ``features``."""

    def sum_predictions(trunks: list[Tree]) -> DataFrame:
        route_rows = partial(
            _route_prediction_rows, trunks=trunks, growth=blocks.growth
        )
        prediction_rows = features_df.select("row", "features").mapInArrow(
            route_rows, _PREDICTION_ROWS_SCHEMA
        )
        combined_rows = _training_rows(blocks, trunks).unionByName(
            prediction_rows, allowMissingColumns=True
        )
        predictions = _grow_branches(combined_rows, blocks.growth).select(
            F.inline(F.arrays_zip("row", "estimate"))
        )
        return compact_checkpoint(
            predictions.groupBy("row").agg(F.sum("estimate").alias("estimate"))
        )

    partial_sums = union_all(_map_trunks(blocks, seed_groups, sum_predictions))
    return partial_sums.groupBy("row").agg(
        (F.sum("estimate") / sum(map(len, seed_groups))).alias("estimate")
    )


def _map_trunks[T](
    blocks: Blocks, seed_groups: Sequence[range], func: Callable[[list[Tree]], T]
) -> list[T]:
    spark = blocks.table.sparkSession
    trunks = {
        trunk.seed: trunk for trunk in blocks.grow(chain(*seed_groups), BRANCH_ROWS)
    }
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        results = map_concurrently(
            spark,
            lambda seeds: func([trunks[seed] for seed in seeds]),
            seed_groups,
            _MAX_CONCURRENT_TREE_GROUPS,
        )
    return list(results.values())


def _group_by_branch(
    trunk: Tree, node_indices: np.ndarray
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield the branch key and row indices of each non-empty node. Large unsplit nodes are marked final."""
    order = np.argsort(
        node_indices.astype(np.min_scalar_type(len(trunk.nodes))), kind="stable"
    )
    counts = np.bincount(node_indices)
    nonempty_nodes = np.flatnonzero(counts)
    for node, row_indices in zip(
        trunk.nodes[nonempty_nodes], np.split(order, counts[nonempty_nodes].cumsum())
    ):
        path, value, row_count = node[["path", "value", "rows"]].item()
        yield dict(
            zip(_BRANCH_KEY, (trunk.seed, path, value, row_count > BRANCH_ROWS, 0))
        ), row_indices


def _training_rows(blocks: Blocks, trunks: list[Tree]) -> DataFrame:
    return blocks.table.mapInArrow(
        partial(_route_training_samples, trunks=trunks, growth=blocks.growth),
        _TRAINING_ROWS_SCHEMA,
    )


def _route_training_samples(
    batches: Iterator[pa.RecordBatch], trunks: list[Tree], growth: Growth
) -> Iterator[pa.RecordBatch]:
    for blocks in batched(read_blocks(batches, growth), _BLOCKS_PER_BATCH):
        for trunk in trunks:
            bins, totals, node_indices = map(
                np.concatenate, zip(*(draw_sample(trunk, *block) for block in blocks))
            )
            columns = {
                "bins": bins,
                "draws": totals.real.astype(np.int8),
                "sums": totals.imag.copy(),
            }
            if rows := [
                key
                | {
                    name: pick(values, row_indices).tobytes()
                    for name, values in columns.items()
                }
                for key, row_indices in _group_by_branch(trunk, node_indices)
                if not key["is_final"]
            ]:
                yield pa.RecordBatch.from_pylist(rows)


def _route_prediction_rows(
    batches: Iterator[pa.RecordBatch], trunks: list[Tree], growth: Growth
) -> Iterator[pa.RecordBatch]:
    """Route prediction rows to their branches.

    Final nodes can receive any number of rows and need no training data, so their keys are salted by block.
    """
    for block, bins in in_blocks(batches, growth):
        row_ids = block["row"].to_numpy()
        yield pa.RecordBatch.from_pylist(
            [
                key
                | {"part": int(row_ids[0]) if key["is_final"] else 0}
                | {
                    "asked": pick(bins, row_indices).tobytes(),
                    "numbers": pick(row_ids, row_indices).tobytes(),
                }
                for trunk in trunks
                for key, row_indices in _group_by_branch(trunk, trunk.route(bins))
            ]
        )


def _grow_branches(rows: DataFrame, growth: Growth) -> DataFrame:
    return rows.groupBy(*_BRANCH_KEY).applyInArrow(
        lambda group: _grow_branch(group, growth), _BRANCH_RESULT_SCHEMA
    )


def _grow_branch(table: pa.Table, growth: Growth) -> pa.Table:
    def concat_bytes(name: str) -> bytes:
        return b"".join(
            table[name].drop_null().to_pylist() if name in table.column_names else []
        )

    seed, path, value = (table[name][0].as_py() for name in ("seed", "path", "value"))
    totals = np.frombuffer(concat_bytes("draws"), np.int8) + 1j * np.frombuffer(
        concat_bytes("sums")
    )
    branch = Tree.start(seed, growth, value, path).finish(
        bin_matrix(concat_bytes("bins"), growth), totals, growth
    )
    predictions = pick(
        branch.nodes["value"], branch.route(bin_matrix(concat_bytes("asked"), growth))
    )
    row_ids = np.frombuffer(concat_bytes("numbers"), np.int64)
    return pa.table(
        {
            "seed": [seed],
            "decrease": [branch.decrease],
            "row": [row_ids],
            "estimate": [predictions],
        }
    )
