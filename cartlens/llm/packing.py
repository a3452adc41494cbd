"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous passes.

Each pass range-partitions and sorts the pending pieces together with the gaps (free space) in the
sequences, by descending size. In that order the nearest free gap before a piece is its best fit.
Matching is modelled as a stack: gaps push and pieces pop. A row's stack level follows from its rank
in its partition and a carried-in depth, so all partitions are processed in parallel, and pieces that
compete for a gap get consecutive levels by rank. Each piece is matched with the preceding row on its
level. The gaps are then updated, and the next pass handles the unmatched pieces.

Sizes are bounded by the capacity, so neither the rows per level nor the run summaries grow with the
data. The number of passes depends on the length distribution and hardly on the number of pieces;
about eight is typical.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.columns import unique_column_name
from cartlens.runtime import checkpoint, create_small_df, union_all

_RUN_KEY = ("range", "size", "is_piece")
_CARRIES_SCHEMA = "range int, size long, is_piece boolean, first long, depth long, places long, floor long"
_NEW_RANGE = -1


class _Run(NamedTuple):
    """A run of equal-sized pieces or gaps in one range partition, with serial numbers from ``first``."""

    range: int
    size: int
    is_piece: bool
    first: int
    rows: int


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    length: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0, without splitting it.

    Ties in length are broken by a hash of ``key``, so the result does not depend on the partitioning.
    Null and duplicate keys are packed normally. A piece with a null or non-positive length takes no
    space and gets nulls; one that exceeds the capacity raises ``ValueError``. All rows are preserved,
    and existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = checkpoint(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    state = pieces.filter(F.col(length) > 0).select(
        F.col(length).cast("long").alias("size"),
        F.lit(True).alias("is_piece"),
        F.xxhash64(*key).alias("turn"),
        F.col(row_id_col).alias("item"),
    )
    placements = []
    num_sequences = 0
    has_pending = True
    while has_pending:
        ranked, runs = _range_sort(state)
        if runs and runs[0].size > capacity:
            raise ValueError(
                f"A piece of length {runs[0].size} exceeds the capacity of {capacity}."
            )
        new_run = _Run(
            _NEW_RANGE,
            capacity,
            False,
            num_sequences,
            _count_new_sequences(runs, capacity),
        )
        carries, has_pending = _compute_carries([new_run, *runs])
        levels_df = _with_levels(
            ranked.unionByName(_empty_sequences(ranked, new_run)), carries
        )
        has_match = F.col("low") <= F.col("high")
        matches = checkpoint(_match(levels_df.filter(has_match), capacity))
        gaps = matches.filter(F.col("gap") > 0).select(
            "gap", F.lit(False), "sequence_id", "sequence_id"
        )
        state = levels_df.filter(~has_match).select(state.columns).union(gaps)
        placements.append(
            matches.select(F.col("item").alias(row_id_col), "sequence_id", "offset")
        )
        num_sequences += new_run.rows
    return (
        pieces.drop("sequence_id", "offset")
        .join(union_all(placements), row_id_col, "left")
        .drop(row_id_col)
    )


def assemble_sequences(
    packed: DataFrame, ids: str = "ids", length: str = "length"
) -> DataFrame:
    """Aggregate ``pack_best_fit`` output per sequence into binary ``ids`` and ``piece_lengths``, in offset order."""
    piece = F.struct("offset", F.col(length).alias("length"), F.col(ids).alias("ids"))
    sorted_pieces = F.sort_array(F.collect_list(piece))
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.reduce(
                sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            sorted_pieces["length"].alias("piece_lengths"),
        )
    )


def _range_sort(state: DataFrame) -> tuple[DataFrame, list[_Run]]:
    """Range-partition and sort by descending size, returning the ranked rows and their runs.

    Rows of equal size can span partitions. There are at most two runs per size plus one per partition.
    """
    sort_cols = [F.desc("size"), "is_piece", "turn", "item"]
    ranked = checkpoint(
        state.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    runs = ranked.groupBy(*_RUN_KEY).agg(F.min("serial"), F.count("*")).collect()
    return ranked, sorted((_Run(*run) for run in runs), key=lambda run: run.first)


def _count_new_sequences(runs: Sequence[_Run], capacity: int) -> int:
    """Return a lower bound on the new sequences needed by pieces over half as long as the longest.

    Shorter pieces are excluded so that they try the existing gaps first.
    """
    sizes, counts = (
        np.array([getattr(run, name) for run in runs], np.int64)
        for name in ("size", "rows")
    )
    is_piece = np.array([run.is_piece for run in runs], bool)
    lengths = np.unique(sizes[is_piece])
    lower_bound = 0
    for min_size in lengths[2 * lengths > lengths.max(initial=0)]:
        piece_mask = is_piece & (sizes >= min_size)
        gap_mask = ~is_piece & (sizes >= min_size)
        excess_tokens = (
            counts[piece_mask] @ sizes[piece_mask] - counts[gap_mask] @ sizes[gap_mask]
        )
        excess_pieces = counts[piece_mask].sum() - counts[gap_mask] @ (
            sizes[gap_mask] // min_size
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_size)),
        )
    return int(lower_bound)


def _empty_sequences(ranked: DataFrame, run: _Run) -> DataFrame:
    sequence_ids = ranked.sparkSession.range(run.first, run.first + run.rows)
    constants = (F.lit(getattr(run, name)).alias(name) for name in _RUN_KEY)
    return sequence_ids.select(
        *constants, *(F.col("id").alias(name) for name in ("turn", "item", "serial"))
    )


def _compute_carries(runs: Sequence[_Run]) -> tuple[list[tuple], bool]:
    """Return the stack state carried into each run, and whether any piece is unmatched in this pass.

    A gap's ``places`` is its size divided by the longest pending piece that fits it, rounded down, so
    any set of that many pieces fits. Gaps too small for every piece get no carry, which closes them.
    ``depth`` is the stack depth before the run, and ``floor`` is the minimum depth after it.
    """
    depth_deltas, max_piece_size = [], None
    for run in reversed(runs):
        max_piece_size = run.size if run.is_piece else max_piece_size
        depth_deltas.append(
            -1 if run.is_piece else run.size // max_piece_size if max_piece_size else 0
        )
    depth_deltas.reverse()
    depths, has_pending = [0], False
    for run, delta in zip(runs, depth_deltas):
        has_pending |= depths[-1] + delta * run.rows < 0
        depths.append(max(depths[-1] + delta * run.rows, 0))
    min_depths = np.minimum.accumulate(depths[:0:-1])[::-1].tolist()
    carries = [
        (run.range, run.size, run.is_piece, run.first, depth, delta, min_depth)
        for run, depth, delta, min_depth in zip(runs, depths, depth_deltas, min_depths)
        if delta
    ]
    return carries, has_pending


def _with_levels(ranked: DataFrame, carries: list[tuple]) -> DataFrame:
    """Add the range of stack levels, ``low`` to ``high``, on which a row has a match; empty if ``low > high``."""
    rank = F.col("serial") - F.col("first")
    delta = F.col("places")
    depth_before = F.col("depth") + rank * delta
    depth_after = F.col("depth") + (rank + 1) * delta
    joined = ranked.join(
        F.broadcast(create_small_df(ranked.sparkSession, carries, _CARRIES_SCHEMA)),
        list(_RUN_KEY),
    )
    return joined.withColumns(
        {
            "low": F.greatest(F.least(depth_before, depth_after), "floor") + 1,
            "high": F.greatest(depth_before, depth_after),
        }
    )


def _match(levels_df: DataFrame, capacity: int) -> DataFrame:
    """Return each matched piece's sequence and offset; a sequence's last piece has the remaining ``gap``."""
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), "is_piece")
    sequence_window = Window.partitionBy("sequence_id").orderBy("serial")
    remaining_space = F.col("room") - F.sum("size").over(sequence_window)
    return (
        levels_df.withColumn("level", F.explode(F.sequence("low", "high")))
        .withColumns(
            {
                "sequence_id": F.lag("item").over(level_window),
                "room": F.lag("size").over(level_window),
            }
        )
        .filter("is_piece")
        .select(
            "item",
            "sequence_id",
            (capacity - remaining_space - F.col("size")).alias("offset"),
            F.when(
                F.isnull(F.lead("item").over(sequence_window)), remaining_space
            ).alias("gap"),
        )
    )
