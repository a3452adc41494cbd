"""Features derived from joined order lines. Each is null if any of its inputs is null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.times import calendar_days, elapsed_days, year_month
from cartlens.schemas import PURCHASED_AT


def delivery_time() -> Column:
    """Return the whole days elapsed from purchase to customer delivery."""
    return elapsed_days(F.col(PURCHASED_AT), F.col("order_delivered_customer_date"))


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative if delivered early."""
    return calendar_days(
        F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
    )


def is_delivered() -> Column:
    """Check whether the status is exactly ``delivered``; other spellings do not match."""
    return F.col("order_status") == "delivered"


def total_order_value() -> Column:
    """Return price plus freight for a single order line, not the whole order."""
    return F.col("price") + F.col("freight_value")


def order_date_parts() -> dict[str, Column]:
    """Return the purchase month and year expressions, keyed by column name."""
    return {"order_month": F.month(PURCHASED_AT), "order_year": F.year(PURCHASED_AT)}


def purchase_month() -> Column:
    """Return the purchase month as ``yyyy-MM``, aliased to ``year_month``."""
    return year_month(F.col(PURCHASED_AT)).alias("year_month")


def with_line_features(lines: DataFrame) -> DataFrame:
    """Add delivery time, line value, and the month and year of the purchase."""
    return lines.withColumns(
        {
            "delivery_time": delivery_time(),
            "total_order_value": total_order_value(),
            **order_date_parts(),
        }
    )
