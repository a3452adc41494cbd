"""Exact quantiles over whole columns and per group.

Spark's ``percentile`` holds all distinct values of a group in one buffer. Whole-column quantiles
here use iterative histogram refinement instead: count the values per bin, find the bin containing
the target position, and subdivide it until the value is determined. Each pass scans one column
and returns a bounded number of bins; monetary columns need two passes. Per-group quantiles use the
range-partitioned running counts of :mod:`cartlens.operators.ordering`.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import with_running_aggregates

Number = int | float | Decimal

# The value range is unknown on the first pass, so it uses log-scale bins. Amounts up to one
# million fit in 3,600 bins, and all finite doubles in fewer than 364,000.
_BINS_PER_LOG_UNIT = 256
_BINS_PER_REFINEMENT = 2048


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value count and its values at selected 0-based positions in ascending order."""

    count: int
    at: Mapping[int, Number]


@dataclass(frozen=True)
class _HistogramBin:
    """A bin of ``count`` values in ``[low, high]``, beginning at sorted position ``start``."""

    column: str
    start: int
    count: int
    low: Number
    high: Number

    def value_at(self, position: int) -> Number | None:
        """Return the value at ``position`` if the bin's bounds determine it, otherwise ``None``."""
        if position == self.start or self.low == self.high:
            return self.low
        return self.high if position == self.start + self.count - 1 else None


def order_statistics(
    df: DataFrame, columns: Sequence[str], positions_fn: Callable[[int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Find the values at ``positions_fn(n)`` among the ``n`` sorted values of each numeric column.

    Nulls and NaNs are ignored. All columns share the same passes over ``df``.
    """
    values = df.unpivot([], list(columns), "column", "value").dropna(subset="value")
    coarse_bins = _build_coarse_bins(values, columns)
    counts = {
        column: sum(bin_.count for bin_ in coarse_bins[column]) for column in columns
    }
    pending = [
        (_find_bin(coarse_bins[column], position), position)
        for column in columns
        if counts[column]
        for position in set(positions_fn(counts[column]))
    ]
    resolved: dict[str, dict[int, Number]] = {column: {} for column in columns}
    while pending:
        unresolved = []
        for bin_, position in pending:
            if (value := bin_.value_at(position)) is None:
                unresolved.append((bin_, position))
            else:
                resolved[bin_.column][position] = value
        refined = _refine_bins(
            values, list(dict.fromkeys(bin_ for bin_, _ in unresolved))
        )
        pending = [
            (_find_bin(refined[bin_], position), position)
            for bin_, position in unresolved
        ]
    return {
        column: OrderStatistics(counts[column], resolved[column]) for column in columns
    }


def _build_coarse_bins(
    values: DataFrame, columns: Sequence[str]
) -> dict[str, list[_HistogramBin]]:
    value = F.col("value").cast("double")
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    histogram = _histogram(values, bin_id)
    return {
        column: _build_bins_with_offsets(column, 0, histogram.get(column, []))
        for column in columns
    }


def _refine_bins(
    values: DataFrame, bins: Sequence[_HistogramBin]
) -> dict[_HistogramBin, list[_HistogramBin]]:
    if not bins:
        return {}
    value = F.col("value")
    subdivisions = []
    for index, bin_ in enumerate(bins):
        in_bin = (F.col("column") == bin_.column) & value.between(bin_.low, bin_.high)
        normalized = (value - bin_.low).cast("double") / float(bin_.high - bin_.low)
        # Normalized values lie in [0, 1], so an offset of 2 per bin prevents sub-bin ID collisions.
        subdivisions.append(F.when(in_bin, normalized + 2 * index))
    histogram = _histogram(
        values, F.floor(F.coalesce(*subdivisions) * _BINS_PER_REFINEMENT)
    )
    return {
        bin_: _build_bins_with_offsets(
            bin_.column,
            bin_.start,
            [
                stats
                for stats in histogram[bin_.column]
                if bin_.low <= stats[0] <= bin_.high
            ],
        )
        for bin_ in bins
    }


def _histogram(
    values: DataFrame, bin_id: Column
) -> dict[str, list[tuple[Number, Number, int]]]:
    """Collect the min, max and count of each non-empty bin, keyed by column."""
    bin_stats = (
        values.withColumn("cell", bin_id)
        .dropna(subset="cell")
        .groupBy("column", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histogram: dict[str, list[tuple[Number, Number, int]]] = {}
    for column, _, low, high, count in bin_stats.collect():
        histogram.setdefault(column, []).append((low, high, count))
    return histogram


def _build_bins_with_offsets(
    column: str, start: int, bin_stats: Iterable[tuple[Number, Number, int]]
) -> list[_HistogramBin]:
    bins = []
    for low, high, count in sorted(bin_stats):
        bins.append(_HistogramBin(column, start, count, low, high))
        start += count
    return bins


def _find_bin(bins: Sequence[_HistogramBin], position: int) -> _HistogramBin:
    return bins[bisect_right(bins, position, key=lambda bin_: bin_.start) - 1]


def quantile_bin_edges(
    df: DataFrame, columns: Sequence[str], max_buckets: int
) -> dict[str, list[float]]:
    """Return the lower edges of up to ``max_buckets`` roughly equal-frequency buckets per column.

    A column with at most ``max_buckets`` distinct values gets one bucket per value. Histogram bins
    with multiple distinct values are refined while buckets remain unused or the bins exceed the
    target bucket size. Unlike a quantile sketch, the result does not depend on row order.
    """

    def find_start_bins(bins: list[_HistogramBin]) -> list[_HistogramBin]:
        """Return the first histogram bin of each bucket.

        A frequent value fills one bucket, and later rows are divided among the remaining buckets.
        """
        count = sum(bin_.count for bin_ in bins)
        start_bins = bins[:1]
        for index, bin_ in enumerate(bins[1:], start=1):
            remaining_buckets = max_buckets - len(start_bins)
            is_full = (bin_.start - start_bins[-1].start) * (
                remaining_buckets + 1
            ) >= count - start_bins[-1].start
            if is_full or len(bins) - index <= remaining_buckets:
                start_bins.append(bin_)
        return start_bins

    def find_bins_to_refine(bins: list[_HistogramBin]) -> list[_HistogramBin]:
        """Return the histogram bins that need further subdivision.

        Earlier buckets' target sizes also apply, since coarse bins may have left them underfilled.
        """
        count = sum(bin_.count for bin_ in bins)
        starts = [bin_.start for bin_ in find_start_bins(bins)]
        target_sizes = [
            (count - start) / (max_buckets - index)
            for index, start in enumerate(starts)
        ]
        splittable = [bin_ for bin_ in bins if bin_.low < bin_.high]
        if len(bins) < max_buckets:
            return splittable
        return [
            bin_
            for bin_ in splittable
            if bin_.count > min(target_sizes[: bisect_right(starts, bin_.start)])
        ]

    values = df.unpivot([], list(columns), "column", "value").dropna(subset="value")
    histograms = _build_coarse_bins(values, columns)
    while refined := _refine_bins(
        values,
        [bin_ for bins in histograms.values() for bin_ in find_bins_to_refine(bins)],
    ):
        histograms = {
            name: [sub_bin for bin_ in bins for sub_bin in refined.get(bin_, [bin_])]
            for name, bins in histograms.items()
        }
    return {
        name: [float(bin_.low) for bin_ in find_start_bins(bins)]
        for name, bins in histograms.items()
    }


def approx_keys_at_positions(
    keys: DataFrame, positions: Sequence[int], max_rank_error: int
) -> list[bytes]:
    """For each position in ascending key order, return a key at most ``max_rank_error`` ranks after it.

    ``keys`` must have a single binary column of unique values. Keys are counted by range to avoid a
    sort: each range containing a position is split on the next two bytes until it is small enough.
    """
    values = keys.toDF("value").withColumn("column", F.lit("key"))
    value = F.col("value")
    bins = _build_bins_with_offsets(
        "key", 0, _histogram(values, F.lit(0)).get("key", [])
    ) * len(positions)
    while oversized_bins := list(
        dict.fromkeys(bin_ for bin_ in bins if bin_.count > max_rank_error + 1)
    ):
        prefixes = (
            F.when(
                value.between(bin_.low, bin_.high),
                F.substring(value, 1, _common_prefix_length(bin_) + 2),
            )
            for bin_ in oversized_bins
        )
        bin_stats = _histogram(values, F.coalesce(*prefixes))["key"]
        refined = {
            bin_: _build_bins_with_offsets(
                "key",
                bin_.start,
                (stats for stats in bin_stats if bin_.low <= stats[0] <= bin_.high),
            )
            for bin_ in oversized_bins
        }
        bins = [
            _find_bin(refined.get(bin_, [bin_]), position)
            for bin_, position in zip(bins, positions)
        ]
    return [bin_.high for bin_ in bins]


def _common_prefix_length(bin_: _HistogramBin) -> int:
    return len(commonprefix([bin_.low, bin_.high]))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Fraction | None]]:
    """Compute exact quantiles per column by linear interpolation at position ``(n - 1) * p``.

    Results are fractions, so bounds derived from them have no rounding error. Quantiles are
    ``None`` for a column with no values.
    """

    def get_positions(count: int) -> list[Fraction]:
        return [
            (count - 1) * Fraction(str(probability)) for probability in probabilities
        ]

    def get_adjacent_indices(count: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, position: Fraction) -> Fraction | None:
        if not stats.count:
            return None
        lower = Fraction(stats.at[math.floor(position)])
        upper = Fraction(stats.at[math.ceil(position)])
        return lower + (upper - lower) * (position % 1)

    return {
        column: [
            interpolate(stats, position) for position in get_positions(stats.count)
        ]
        for column, stats in order_statistics(df, columns, get_adjacent_indices).items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the two middle values for an even count."""
    quantiles = exact_quantiles(df, columns, [0.5])
    return {
        column: None if median is None else float(median)
        for column, [median] in quantiles.items()
    }


def double_literal(value: Fraction | float | None) -> Column:
    """Return ``value`` as a literal column of type double, with ``None`` mapped to null."""
    return F.lit(None if value is None else float(value)).cast("double")


def edge_positions(count: int, num_buckets: int) -> list[int]:
    """Return the last 0-based sorted position of each quantile bucket except the highest."""
    return (
        [(count - 1) * edge // num_buckets for edge in range(1, num_buckets)]
        if count
        else []
    )


def bucket_by_edges(value: Column, edges: Sequence[Column | Number]) -> Column:
    """Return the 1-based bucket of ``value`` given ascending, inclusive upper ``edges``. Nulls stay null."""
    first_bucket = F.when(value.isNotNull(), 1)
    return sum(((value > edge).cast("int") for edge in edges), first_bucket)


def quantile_bucket(
    df: DataFrame,
    column: str,
    num_buckets: int = 5,
    reverse: bool = False,
    output_col: str = "bucket",
) -> DataFrame:
    """Add a quantile bucket column. Bucket 1 holds the lowest values, or the highest if ``reverse``.

    Unlike ``ntile``, this assigns all tied values to the bucket of their lowest rank.
    """
    stats = order_statistics(
        df, [column], lambda count: edge_positions(count, num_buckets)
    )[column]
    edges = [
        stats.at[position] for position in edge_positions(stats.count, num_buckets)
    ]
    bucket = bucket_by_edges(F.col(column), edges)
    return df.withColumn(output_col, num_buckets + 1 - bucket if reverse else bucket)


def group_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact interpolated quantiles and any additional ``aggregates`` per group.

    ``value_counts`` must have one row per group and value, with the value's frequency in ``count``.
    Quantiles ignore nulls, and decimal inputs produce exact decimal results.
    """
    weight = F.when(F.col(value).isNotNull(), F.col("count"))
    cumulative_counts = with_running_aggregates(
        value_counts,
        [value],
        keys,
        sum_before={"_before": weight},
        sum_overall={"_total": weight},
    )

    def interpolate(probability: float) -> Column:
        position = (F.col("_total") - 1) * Decimal(str(probability))
        lower, upper = (
            F.max(F.when(F.col("_before") <= round_fn(position), F.col(value)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position % 1).cast("decimal(7,6)")

    quantile_exprs = [
        interpolate(probability).alias(name) for name, probability in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*quantile_exprs, *aggregates)
