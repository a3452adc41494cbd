"""Customer segmentation by recency, frequency and monetary value (RFM).

Each metric is scored from 1 to 5 by quintile across all customers. Most customers tie on
frequency, so it is ranked with the customer ID as a tiebreaker. Recency and monetary value need
no ranking: each is scored against four exact quintile edges.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import money_sum, ratio
from cartlens.functions.times import elapsed_days
from cartlens.operators.ordering import with_unique_rank
from cartlens.operators.quantiles import (
    Number,
    bucket_by_edges,
    edge_positions,
    approx_keys_at_positions,
    order_statistics,
)
from cartlens.runtime import checkpoint
from cartlens.schemas import CUSTOMER_UNIQUE_ID, PURCHASED_AT

PREMIUM = "Premium"
REGULAR = "Regular"
NEEDS_ATTENTION = "Needs Attention"
CHURNED = "Churned"

SCORE_LEVELS = 5

# Minimum total RFM score and recommended marketing action for each segment.
SEGMENT_MIN_SCORES = {PREMIUM: 12, REGULAR: 9, NEEDS_ATTENTION: 6, CHURNED: 3}
SEGMENT_ACTIONS = {
    PREMIUM: "loyalty rewards",
    REGULAR: "repeat-purchase discount",
    NEEDS_ATTENTION: "win-back offer with free shipping",
    CHURNED: "strong discount with feedback request",
}

MEASURES = ("recency", "frequency", "monetary")

# How frequency is measured: row count, distinct orders, or the sum of ``lines`` for order-level input.
type Frequency = Literal["rows", "orders", "lines"]

# Maximum rank error of an approximate frequency edge, as a fraction of the customer count.
_EDGE_TOLERANCE = 0.002


def rfm_metrics(lines: DataFrame, frequency: Frequency = "rows") -> DataFrame:
    """Compute ``last_purchase``, ``frequency`` and ``monetary`` per customer with a known purchase time."""
    weight = {"rows": F.lit(1), "orders": F.lit(1), "lines": F.col("lines")}[frequency]
    if frequency == "orders":
        lines = lines.groupBy(CUSTOMER_UNIQUE_ID, "order_id").agg(
            F.max(PURCHASED_AT).alias(PURCHASED_AT), F.sum("price").alias("price")
        )
    return (
        lines.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.sum(weight).alias("frequency"),
            money_sum("price").alias("monetary"),
        )
        .dropna(subset=[CUSTOMER_UNIQUE_ID, "last_purchase"])
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``, the number of whole days since each customer's last purchase.

    The reference time is the latest purchase in the dataset, not the current date.
    """
    latest_purchase = customers.agg(F.max("last_purchase").cast("string")).first()[0]
    days = elapsed_days(
        F.col("last_purchase"), F.lit(latest_purchase).cast("timestamp_ntz")
    )
    return customers.withColumn("recency", days)


def churn_probability(min_recency: Number | None, max_recency: Number | None) -> Column:
    """Return recency min-max scaled to [0, 1]. This is a heuristic, not a model prediction."""
    min_recency = F.lit(min_recency).cast("long")
    max_recency = F.lit(max_recency).cast("long")
    return ratio(F.col("recency") - min_recency, max_recency - min_recency)


def segment_for_score(score: Column) -> Column:
    """Map a total RFM score (3 to 15) to its segment."""
    return F.coalesce(
        *(
            F.when(score >= min_score, name)
            for name, min_score in SEGMENT_MIN_SCORES.items()
        )
    )


def rfm_scores(
    customers: DataFrame,
    recency_edges: Sequence[Number],
    frequency_score: Column,
    monetary_edges: Sequence[Number],
) -> DataFrame:
    """Return each customer's RFM metrics, component scores, total score and segment."""
    recency_score = SCORE_LEVELS + 1 - bucket_by_edges(F.col("recency"), recency_edges)
    total_score = (
        F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    )
    return (
        customers.select(
            CUSTOMER_UNIQUE_ID,
            *MEASURES,
            recency_score.alias("recency_score"),
            frequency_score.alias("frequency_score"),
            bucket_by_edges(F.col("monetary"), monetary_edges).alias("monetary_score"),
        )
        .withColumn("rfm_score", total_score)
        .withColumn("segment", segment_for_score(F.col("rfm_score")))
    )


def segment_customers(metrics: DataFrame) -> DataFrame:
    """Score and segment the customers from :func:`rfm_metrics`, and add their churn probability."""
    customers = with_recency(
        with_unique_rank(metrics, "frequency", CUSTOMER_UNIQUE_ID, "frequency_rank")
    )
    stats = order_statistics(
        customers,
        ["recency", "monetary"],
        lambda count: [0, *edge_positions(count, SCORE_LEVELS), count - 1],
    )
    recency_stats = stats["recency"]
    monetary_stats = stats["monetary"]
    positions = edge_positions(recency_stats.count, SCORE_LEVELS)
    scored = rfm_scores(
        customers,
        [int(recency_stats.at[position]) for position in positions],
        bucket_by_edges(F.col("frequency_rank") - 1, positions),
        [monetary_stats.at[position] for position in positions],
    )
    churn_risk = churn_probability(
        recency_stats.at.get(0), recency_stats.at.get(recency_stats.count - 1)
    )
    return scored.withColumn("churn_probability", churn_risk)


def rfm_segments(lines: DataFrame, frequency: Frequency = "rows") -> DataFrame:
    """Compute RFM customer segments from a table of order lines."""
    return segment_customers(rfm_metrics(lines, frequency))


def approx_rfm_segments(lines: DataFrame, frequency: Frequency = "rows") -> DataFrame:
    """Segment customers using quintile edges estimated over all customers, avoiding a global sort.

    Recency and monetary edges come from quantile sketches. Sketches cannot order by frequency and
    then customer ID, so frequency edges come from range counts over a composite binary sort key.
    """
    customers = with_recency(checkpoint(rfm_metrics(lines, frequency)))
    probabilities = [edge / SCORE_LEVELS for edge in range(1, SCORE_LEVELS)]
    customer_count, recency_edges, monetary_edges = customers.agg(
        F.count("*"),
        F.percentile_approx("recency", probabilities),
        F.percentile_approx("monetary", probabilities),
    ).first()

    sort_key = F.concat(
        F.unhex(F.lpad(F.hex("frequency"), 16, "0")),
        F.col(CUSTOMER_UNIQUE_ID).cast("binary"),
    )
    positions = edge_positions(customer_count, SCORE_LEVELS)
    frequency_edges = approx_keys_at_positions(
        customers.select(sort_key), positions, int(customer_count * _EDGE_TOLERANCE)
    )
    return rfm_scores(
        customers,
        recency_edges or [],
        bucket_by_edges(sort_key, frequency_edges),
        monetary_edges or [],
    )


def recommend_actions(
    segments: DataFrame, actions: Mapping[str, str] = SEGMENT_ACTIONS
) -> DataFrame:
    """Add the ``recommendation`` for each customer's segment, or null if no action is defined."""
    action_map = F.create_map(
        *(F.lit(text) for pair in actions.items() for text in pair)
    )
    return segments.withColumn(
        "recommendation", F.try_element_at(action_map, F.col("segment"))
    )
