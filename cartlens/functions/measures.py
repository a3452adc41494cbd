"""Aggregates and ratios with the conventions that all reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to the cent, independent of row order. Empty or all-null input gives 0."""
    return to_money(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Sum partial counts. Empty or all-null input gives 0."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(numerator, denominator) * 100


def mean(value: Column | str) -> Column:
    """Return the mean as a double. Spark's ``avg`` keeps only six decimal places for money columns."""
    return ratio(F.sum(value), F.count(value))


def has_variation(value: Column | str) -> Column:
    """Check whether the values differ. Avoids variance, which rounding error can make nonzero for a constant."""
    return F.min(value) < F.max(value)


def top_label_by(label: Column | str, measure: Column | str) -> Column:
    """Return the non-null label with the largest measure, breaking ties by ascending code-point order."""
    label = _to_column(label)
    sort_key = F.struct((-_to_column(measure)).alias("behind"), label.alias("label"))
    return F.min(F.when(label.isNotNull(), sort_key))["label"]
