"""Delivery performance metrics, review scores by lateness, and seller scorecards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import money_sum, percent, ratio
from cartlens.operators.features import days_late, delivery_time, is_delivered
from cartlens.operators.joins import ensure_customer_identity, order_lines
from cartlens.operators.ordering import with_descending_rank
from cartlens.operators.quantiles import group_quantiles
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.runtime import checkpoint
from cartlens.schemas import CUSTOMER_UNIQUE_ID

VERY_LATE_AFTER_DAYS = 7
LOW_SCORE_THRESHOLD = 2


def _percent_true(condition: Column) -> Column:
    """Return the percentage of rows where ``condition`` is true, ignoring nulls."""
    return percent(F.count_if(condition), F.count(condition))


def delivery_by_state(customer_orders: DataFrame) -> DataFrame:
    """Return the order count, delivery rate, delivery time statistics and late rate per state."""
    days, order_count = F.col("days"), F.col("count")
    by_duration = (
        customer_orders.dropna(subset="customer_state")
        .groupBy("customer_state", delivery_time().alias("days"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_delivered()).alias("delivered"),
            F.count(days_late()).alias("promised"),
            F.count_if(days_late() > 0).alias("late"),
        )
    )
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    state_metrics = group_quantiles(
        by_duration,
        ["customer_state"],
        "days",
        quantiles,
        F.sum(order_count).alias("order_count"),
        percent(F.sum("delivered"), F.sum(order_count)).alias("delivered_pct"),
        ratio(
            F.sum(days * order_count), F.sum(F.when(days.isNotNull(), order_count))
        ).alias("avg_days"),
        percent(F.sum("late"), F.sum("promised")).alias("late_pct"),
    )
    return state_metrics.select(
        "customer_state",
        "order_count",
        "delivered_pct",
        "avg_days",
        *(F.col(name).cast("double") for name in quantiles),
        "late_pct",
    )


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review score statistics and the comment rate per delivery lateness category."""
    lateness = (
        F.when(F.isnull("order_delivered_customer_date"), "undelivered")
        .when(F.isnull("order_estimated_delivery_date"), "no_estimate")
        .when(days_late() <= 0, "on_time")
        .when(days_late() <= VERY_LATE_AFTER_DAYS, "late")
        .otherwise("very_late")
    )
    # Reduce the message to a boolean flag before the join to avoid shuffling review text.
    review_scores = reviews.select(
        "order_id",
        "review_score",
        F.isnotnull("review_comment_message").alias("commented"),
    )
    return (
        review_scores.join(
            prepare_for_skew_join(orders.withColumn("lateness", lateness), "order_id"),
            "order_id",
        )
        .groupBy("lateness")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("avg_score"),
            _percent_true(F.col("review_score") <= LOW_SCORE_THRESHOLD).alias(
                "low_score_pct"
            ),
            _percent_true(F.col("commented")).alias("commented_pct"),
        )
    )


def seller_scorecard(
    orders: DataFrame, items: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each seller's sales, customer count, median price, late items, review score and rank.

    Items can be heavily skewed towards one seller, so each aggregation first groups by seller
    together with price, order or customer.
    """
    order_scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    shipped_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    scored_orders = ensure_customer_identity(
        orders.join(order_scores, "order_id", "left"), customers
    )
    lines = order_lines(scored_orders, items)
    sales = checkpoint(
        lines.select(
            "seller_id",
            "order_id",
            CUSTOMER_UNIQUE_ID,
            "price",
            "score",
            shipped_late.alias("late"),
        )
    )

    by_price = sales.groupBy("seller_id", "price").agg(
        F.count("*").alias("count"), F.count_if("late").alias("late")
    )
    item_metrics = group_quantiles(
        by_price,
        ["seller_id"],
        "price",
        {"median_price": 0.5},
        F.sum("count").alias("item_count"),
        money_sum(F.col("price") * F.col("count")).alias("revenue"),
        F.sum("late").alias("late_items"),
    )

    by_order = sales.groupBy("seller_id", CUSTOMER_UNIQUE_ID, "order_id").agg(
        F.max("score").alias("score")
    )
    order_metrics = by_order.groupBy("seller_id").agg(
        F.count("*").alias("order_count"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("people"),
        F.avg("score").alias("avg_review_score"),
    )
    return with_descending_rank(
        item_metrics.join(order_metrics, "seller_id"), "revenue", "revenue_rank"
    ).select(
        "seller_id",
        "item_count",
        "order_count",
        "people",
        "revenue",
        F.col("median_price").cast("double"),
        "late_items",
        "avg_review_score",
        "revenue_rank",
    )
