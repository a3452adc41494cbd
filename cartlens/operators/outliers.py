"""Outlier detection and filtering using the interquartile range (IQR) rule."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from cartlens.functions.logic import any_of
from cartlens.functions.measures import MONEY_TOTAL_TYPE, money_sum
from cartlens.operators.ordering import with_running_aggregates
from cartlens.operators.quantiles import (
    double_literal,
    exact_quantiles,
    group_quantiles,
)
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.runtime import checkpoint, create_small_df

QUARTILES = (0.25, 0.75)

# Values more than this many IQRs below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = Decimal("1.5")


@dataclass(frozen=True)
class Bounds:
    """Exact IQR bounds of a column. If it has no values, bounds are ``None`` and no rows are kept."""

    q1: Fraction | None
    q3: Fraction | None
    data_type: DataType
    reach: Decimal | float = IQR_MULTIPLIER

    @property
    def lower(self) -> Fraction | None:
        return (
            None
            if self.q1 is None
            else self.q1 - Fraction(self.reach) * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> Fraction | None:
        return (
            None
            if self.q1 is None
            else self.q3 + Fraction(self.reach) * (self.q3 - self.q1)
        )

    def is_below(self, column: str) -> Column:
        return F.col(column) < self._literal(self.lower, math.ceil)

    def is_above(self, column: str) -> Column:
        return F.col(column) > self._literal(self.upper, math.floor)

    def keeps(self, column: str) -> Column:
        """Return whether the value is within the bounds (inclusive), or null for a null value."""
        return ~self.is_below(column) & ~self.is_above(column)

    def as_columns(self) -> list[Column]:
        """Return the quartiles and bounds as literal columns for a report."""
        stats = {
            "q1": self.q1,
            "q3": self.q3,
            "lower_bound": self.lower,
            "upper_bound": self.upper,
        }
        return [double_literal(value).alias(name) for name, value in stats.items()]

    def _literal(
        self, bound: Fraction | None, round_fn: Callable[[Fraction], int]
    ) -> Column:
        # Matching the column's decimal scale avoids a cast, allowing Parquet predicate pushdown.
        if bound is None or not isinstance(self.data_type, DecimalType):
            return double_literal(bound)
        scale = self.data_type.scale
        return F.lit(Decimal(round_fn(bound * 10**scale)).scaleb(-scale))


def compute_iqr_bounds(
    df: DataFrame, column: str, multiplier: Decimal | float = IQR_MULTIPLIER
) -> Bounds:
    """Compute IQR bounds from a column's exact quartiles, including duplicate rows."""
    q1, q3 = exact_quantiles(df, [column], QUARTILES)[column]
    return Bounds(q1, q3, df.schema[column].dataType, multiplier)


def filter_iqr(
    df: DataFrame, column: str, multiplier: Decimal | float = IQR_MULTIPLIER
) -> DataFrame:
    """Drop rows where ``column`` is an outlier or null, applying the IQR rule once."""
    return df.filter(compute_iqr_bounds(df, column, multiplier).keeps(column))


def bounds_report(df: DataFrame, column: str) -> DataFrame:
    """Return one row with exact IQR bounds, row counts below, within and above them, and a null count."""
    bounds = compute_iqr_bounds(df, column)
    return df.agg(
        *bounds.as_columns(),
        F.count_if(bounds.is_below(column)).alias("rows_below"),
        F.count_if(bounds.keeps(column)).alias("rows_kept"),
        F.count_if(bounds.is_above(column)).alias("rows_above"),
        F.count_if(F.isnull(column)).alias("rows_null"),
    )


def approx_bounds_report(
    df: DataFrame, column: str, accuracy: int = 2_000
) -> DataFrame:
    """Return one row with IQR bounds from approximate quartiles (rank error at most ``n / accuracy``)."""
    approx_quartiles = df.agg(F.percentile_approx(column, QUARTILES, accuracy)).first()[
        0
    ]
    q1, q3 = map(Fraction, approx_quartiles) if approx_quartiles else (None, None)
    bounds = Bounds(q1, q3, df.schema[column].dataType)
    return df.agg(
        F.count(column).alias("value_count"),
        *bounds.as_columns(),
        F.count_if(bounds.keeps(column)).alias("rows_kept"),
    )


def outlier_impact(
    items: DataFrame, group_col: str, global_bounds: Bounds
) -> DataFrame:
    """Compare the rows and revenue dropped from each group by global and per-group price bounds."""
    price_counts = checkpoint(
        items.dropna(subset=[group_col, "price"]).groupBy(group_col, "price").count()
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    group_bounds = group_quantiles(
        price_counts, [group_col], "price", dict(zip(("q1", "q3"), QUARTILES))
    ).select(
        group_col,
        (F.col("q1") - margin).alias("own_lower"),
        (F.col("q3") + margin).alias("own_upper"),
    )
    revenue = F.col("price") * F.col("count")

    def aggregate_dropped(prefix: str, in_bounds: Column) -> list[Column]:
        return [
            F.sum(F.when(in_bounds, 0).otherwise(F.col("count"))).alias(
                f"{prefix}_dropped_rows"
            ),
            money_sum(F.when(~in_bounds, revenue)).alias(f"{prefix}_dropped_revenue"),
        ]

    return (
        price_counts.join(prepare_for_skew_join(group_bounds, group_col), group_col)
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("item_rows"),
            money_sum(revenue).alias("revenue"),
            *aggregate_dropped("global", global_bounds.keeps("price")),
            F.max("own_lower").cast("double").alias("own_lower"),
            F.max("own_upper").cast("double").alias("own_upper"),
            *aggregate_dropped(
                "own", F.col("price").between(F.col("own_lower"), F.col("own_upper"))
            ),
        )
    )


def iterative_trim_report(df: DataFrame, column: str) -> DataFrame:
    """Apply the IQR rule to a monetary column until no outliers remain, reporting each iteration.

    Each iteration leaves a contiguous range of the sorted values. The table is therefore scanned
    once to build cumulative counts per distinct amount, and each iteration only looks up the
    quartiles and new endpoints of the remaining range.
    """
    value = F.col(column)
    frequency = F.col("count")
    rows_before = F.col("rows_before")
    cumulative_counts = checkpoint(
        with_running_aggregates(
            df.dropna(subset=column).groupBy(column).count(),
            [column],
            sum_before={"rows_before": frequency},
        )
    )
    report_rows = []
    remaining, start, rows_in = (
        cumulative_counts,
        0,
        cumulative_counts.agg(F.sum(frequency)).first()[0],
    )
    for iteration in count(1) if rows_in else ():
        positions = [
            start + (rows_in - 1) * Fraction(quartile) for quartile in QUARTILES
        ]
        bounds = Bounds(
            *_interpolate_at_positions(remaining, column, positions),
            df.schema[column].dataType,
        )
        remaining = remaining.filter(bounds.keeps(column))
        start, rows_kept, revenue_kept = remaining.agg(
            F.min(rows_before), F.sum(frequency), money_sum(value * frequency)
        ).first()
        report_rows.append(
            (
                iteration,
                rows_in,
                float(bounds.lower),
                float(bounds.upper),
                rows_in - rows_kept,
                revenue_kept,
            )
        )
        if rows_kept == rows_in:
            break
        rows_in = rows_kept
    return create_small_df(
        df.sparkSession,
        report_rows,
        "round_no int, rows_in bigint, lower_bound double, upper_bound double, "
        f"rows_removed bigint, revenue_kept {MONEY_TOTAL_TYPE}",
    )


def _interpolate_at_positions(
    cumulative_counts: DataFrame, column: str, positions: list[Fraction]
) -> list[Fraction]:
    """Interpolate values at fractional sorted positions, collecting at most two rows for each."""
    first_index = F.col("rows_before")
    last_index = first_index + F.col("count") - 1
    covers_position = any_of(
        (first_index <= math.ceil(pos)) & (last_index >= math.floor(pos))
        for pos in positions
    )
    rows = (
        cumulative_counts.filter(covers_position).select(first_index, column).collect()
    )

    def value_at(index: int) -> Fraction:
        return Fraction(max(value for start, value in rows if start <= index))

    return [
        value_at(math.floor(pos)) * (1 - pos % 1) + value_at(math.ceil(pos)) * (pos % 1)
        for pos in positions
    ]
