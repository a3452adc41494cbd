"""Ranks and running aggregates over tables or groups that are too large for one task.

Spark processes each window partition in a single task. These operators instead range-partition
the rows by sort key, compute within each partition, and combine the results with small summaries
of the preceding partitions. Spark picks range boundaries by sampling, so the partitioned rows are
checkpointed to keep the boundaries stable across later stages and retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.runtime import checkpoint

SortKey = Sequence[Column | str]

_RANGE = "_range"
_SERIAL = "_serial"


def with_global_row_number(
    df: DataFrame, order_by: SortKey, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in one shuffle. ``order_by`` must uniquely identify a row."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned.groupBy(_RANGE).agg(F.min(_SERIAL), F.count("*")).collect()
    )
    first_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][_RANGE] + 1 if partition_stats else 1)
    for (partition_id, first_row_id, _), first_position in zip(
        partition_stats, first_positions
    ):
        offsets[partition_id] = first_position - first_row_id
    row_number = F.col(_SERIAL) + F.get(F.lit(offsets), _RANGE)
    return partitioned.withColumn(output_col, row_number).drop(_RANGE, _SERIAL)


def with_unique_rank(
    df: DataFrame, column: str, tiebreaker: str, output_col: str = "rank"
) -> DataFrame:
    """Add a unique rank in ascending order of ``column``, then ``tiebreaker``."""
    return with_global_row_number(df, [column, tiebreaker], output_col)


def with_descending_rank(
    df: DataFrame, measure: str, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank by descending ``measure``. Ties share a rank and leave gaps."""
    checkpointed = checkpoint(df)
    value_counts = checkpointed.groupBy(measure).count()
    running_counts = with_running_aggregates(
        value_counts, [F.desc(measure)], sum_before={output_col: "count"}
    )
    return checkpointed.join(
        running_counts.select(measure, (F.col(output_col) + 1).alias(output_col)),
        measure,
        "left",
    ).select(*df.columns, output_col)


def with_running_aggregates(
    df: DataFrame,
    order_by: SortKey,
    partition_by: Sequence[str] = (),
    *,
    sum_before: Mapping[str, Column | str] | None = None,
    max_before: Mapping[str, Column | str] | None = None,
    sum_overall: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates per group in ``order_by`` order, splitting large groups across tasks.

    Each keyword-only argument maps output column names to input columns. ``sum_before`` and
    ``max_before`` aggregate the preceding rows of the group, returning 0 and null respectively for
    the first row. ``sum_overall`` aggregates the whole group.
    ``order_by`` must be unique within each group, so aggregate ties beforehand.
    """
    sum_before = sum_before or {}
    max_before = max_before or {}
    sum_overall = sum_overall or {}
    partitioned = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _RANGE, F.spark_partition_id()
        )
    )
    chunk_window = Window.partitionBy(*partition_by, _RANGE)
    preceding_rows = chunk_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = Window.partitionBy(*partition_by)
    preceding_chunks = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )

    chunk_aggs, carry_exprs, output_exprs = [], [], {}
    carry = F.col("_carry")
    for name, value in sum_before.items():
        chunk_aggs.append(F.sum(value).alias(name))
        carry_exprs.append(F.sum(name).over(preceding_chunks).alias(name))
        output_exprs[name] = F.zeroifnull(
            F.sum(value).over(preceding_rows)
        ) + F.zeroifnull(carry[name])
    for name, value in max_before.items():
        chunk_aggs.append(F.max(value).alias(name))
        carry_exprs.append(F.max(name).over(preceding_chunks).alias(name))
        output_exprs[name] = F.greatest(F.max(value).over(preceding_rows), carry[name])
    for name, value in sum_overall.items():
        chunk_aggs.append(F.sum(value).alias(name))
        carry_exprs.append(F.sum(name).over(group_window).alias(name))
        output_exprs[name] = F.coalesce(carry[name], F.sum(value).over(chunk_window))

    # Only the first and last group in a partition can span other partitions, so at most two rows
    # per shuffle partition are broadcast. The struct join key makes the join null-safe.
    chunk_key = F.struct(*partition_by, _RANGE)
    carry_df = (
        partitioned.groupBy(*partition_by, _RANGE)
        .agg(*chunk_aggs)
        .select(
            chunk_key.alias("_piece"),
            F.struct(*carry_exprs).alias("_carry"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )
    return (
        partitioned.withColumn("_piece", chunk_key)
        .join(F.broadcast(carry_df), "_piece", "left")
        .select(*df.columns, *(expr.alias(name) for name, expr in output_exprs.items()))
    )


def top_n(
    df: DataFrame, order_by: SortKey, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKey,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
