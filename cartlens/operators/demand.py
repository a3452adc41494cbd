"""Monthly demand per product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import to_money
from cartlens.functions.times import month_label, month_number
from cartlens.runtime import checkpoint
from cartlens.schemas import PURCHASED_AT


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Aggregate units and revenue per ``category`` for every ``month`` from first sale to last.

    ``month`` is a :func:`~cartlens.functions.times.month_number`. Months without sales are zero-filled.
    """
    monthly_sales = checkpoint(
        lines.dropna(subset=PURCHASED_AT)
        .groupBy("category", month_number(F.col(PURCHASED_AT)).alias("month"))
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    all_months = monthly_sales.select(
        F.sequence(F.min("month"), F.max("month"))
    ).scalar()
    return (
        monthly_sales.select("category")
        .distinct()
        .withColumn("months", all_months)
        .select("category", F.explode("months").alias("month"))
        .join(monthly_sales, ["category", "month"], "left")
        .withColumns({"units": F.zeroifnull("units"), "revenue": to_money("revenue")})
    )


def demand_trend(demand: DataFrame) -> DataFrame:
    """Add a three-month moving average and a 12-month lag of units to :func:`monthly_demand`."""
    category_window = Window.partitionBy("category").orderBy("month")
    return demand.select(
        "category",
        month_label(F.col("month")).alias("year_month"),
        "units",
        "revenue",
        F.avg("units").over(category_window.rowsBetween(-2, 0)).alias("units_avg_3m"),
        F.lag("units", 12).over(category_window).alias("units_year_before"),
    )
