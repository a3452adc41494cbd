"""Customer order history, cohort retention and segment analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import money_sum, percent
from cartlens.functions.times import elapsed_days, month_label, month_number
from cartlens.operators.columns import project_columns
from cartlens.operators.joins import (
    full_outer_join_on_key,
    customer_orders,
    ensure_customer_identity,
)
from cartlens.operators.ordering import top_n_per_group, with_running_aggregates
from cartlens.operators.profiling import histogram
from cartlens.operators.revenue import with_share
from cartlens.operators.rfm import MEASURES, SEGMENT_MIN_SCORES, rfm_segments
from cartlens.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    union_labelled,
)
from cartlens.schemas import ENGLISH_CATEGORY, CUSTOMER_UNIQUE_ID, PURCHASED_AT

NEW_CUSTOMER = "New"


def orders_per_customer(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """Count order rows per customer key."""
    return orders.groupBy(key).agg(F.count("*").alias("order_count"))


def order_frequency_histogram(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build order count histograms by the per-order ``customer_id`` and by unique customer ID."""
    orders_by_key = {
        "customer_id": orders,
        CUSTOMER_UNIQUE_ID: customer_orders(orders, customers),
    }
    histograms = map_concurrently(
        orders.sparkSession,
        lambda key: histogram(
            orders_per_customer(orders_by_key[key], key), "order_count"
        ),
        orders_by_key,
    )
    return union_labelled(histograms, "basis").withColumnRenamed(
        "count", "customer_count"
    )


def order_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's customer, sequence number and days since their previous order.

    Orders missing a customer or purchase timestamp are kept but not numbered. A skewed customer,
    such as a reseller with a large share of all orders, is split across many tasks.
    """
    purchases = ensure_customer_identity(orders, customers).select(
        "order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT
    )
    is_valid = F.isnotnull(CUSTOMER_UNIQUE_ID) & F.isnotnull(PURCHASED_AT)
    history = with_running_aggregates(
        purchases,
        [PURCHASED_AT, "order_id"],
        [CUSTOMER_UNIQUE_ID],
        sum_before={"earlier_orders": is_valid.cast("int")},
        max_before={"previous_purchase": PURCHASED_AT},
    )
    days_since_previous = elapsed_days(F.col("previous_purchase"), F.col(PURCHASED_AT))
    return history.select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        F.when(is_valid, F.col("earlier_orders") + 1).alias("order_number"),
        F.when(is_valid, days_since_previous).alias("days_since_previous"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Orders are pre-aggregated by customer and month, so window size is bounded by the month count.
    """
    active_months = (
        orders.dropna(subset=PURCHASED_AT)
        .groupBy(CUSTOMER_UNIQUE_ID, month_number(F.col(PURCHASED_AT)).alias("month"))
        .count()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    cohort_activity = active_months.groupBy("cohort", "month").agg(
        F.sum("count").alias("order_count"), F.count("*").alias("active_people")
    )
    # All members are active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "order_count",
        "active_people",
        cohort_size.alias("cohort_people"),
        percent("active_people", cohort_size).alias("retention_pct"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Summarize each segment's customer count, customer share, revenue and average metrics."""
    avg_columns = ("recency", "frequency", "churn_probability")
    summary = segments.groupBy("segment").agg(
        F.count("*").alias("people"),
        money_sum("monetary").alias("revenue"),
        *(F.avg(column).alias(f"avg_{column}") for column in avg_columns),
    )
    return with_share(summary, "people").select(
        "segment",
        "people",
        "share_pct",
        "revenue",
        *(f"avg_{column}" for column in avg_columns),
    )


def segment_column(segment: str) -> str:
    """Return the name of a segment's customer count column in :func:`churn_summary`."""
    return segment.lower().replace(" ", "_")


def churn_summary(segments: DataFrame) -> DataFrame:
    """Return one row with customer counts per segment and the overall mean churn probability."""
    return segments.agg(
        *(
            F.count_if(F.col("segment") == name).alias(segment_column(name))
            for name in SEGMENT_MIN_SCORES
        ),
        F.avg("churn_probability").alias("avg_churn_probability"),
    )


def compare_segments(segments: DataFrame, published: DataFrame) -> DataFrame:
    """Compare each customer's segment with their published segment and flag mismatches."""
    baseline = project_columns(
        published,
        [CUSTOMER_UNIQUE_ID, "segment"],
        rename={"segment": "published_segment"},
    )
    return (
        segments.select(CUSTOMER_UNIQUE_ID, *MEASURES, "rfm_score", "segment")
        .join(baseline, CUSTOMER_UNIQUE_ID, "left")
        .withColumn("differs", ~F.col("segment").eqNullSafe(F.col("published_segment")))
    )


def segment_migration(order_totals: DataFrame, days: int = 90) -> DataFrame:
    """Count customer transitions between segments over the last ``days`` days of data."""
    purchases = checkpoint(
        order_totals.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT, "lines", "price")
    )
    cutoff = purchases.select(
        F.max(PURCHASED_AT) - F.make_dt_interval(F.lit(days))
    ).scalar()
    current, previous = run_concurrently(
        purchases.sparkSession,
        lambda: rfm_segments(purchases, "lines"),
        lambda: rfm_segments(purchases.filter(F.col(PURCHASED_AT) <= cutoff), "lines"),
    )
    snapshots = [
        project_columns(
            segments,
            [CUSTOMER_UNIQUE_ID, "segment"],
            rename={"segment": f"segment_{suffix}"},
        )
        for suffix, segments in (("now", current), ("before", previous))
    ]
    transitions = (
        full_outer_join_on_key(snapshots, CUSTOMER_UNIQUE_ID)
        .fillna({"segment_before": NEW_CUSTOMER})
        .groupBy("segment_before", "segment_now")
        .agg(F.count("*").alias("people"))
    )
    return with_share(transitions, "people", "segment_before")


def segment_top_categories(
    master: DataFrame, segments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top categories by revenue for each segment and state.

    Lines are pre-aggregated by customer, state and category before the join. This avoids skew from
    high-volume customers and replaces the distinct customer count with a plain count.
    """
    group_columns = ["segment", "customer_state"]
    spending = (
        master.dropna(subset="customer_state")
        .groupBy(
            CUSTOMER_UNIQUE_ID,
            "customer_state",
            F.col(ENGLISH_CATEGORY).alias("category"),
        )
        .agg(F.sum("price").alias("spent"))
    )
    sales = (
        spending.join(
            segments.select(CUSTOMER_UNIQUE_ID, "segment"), CUSTOMER_UNIQUE_ID
        )
        .groupBy(*group_columns, "category")
        .agg(money_sum("spent").alias("revenue"), F.count("*").alias("people"))
    )
    top_categories = top_n_per_group(
        with_share(sales, "revenue", *group_columns),
        group_columns,
        [F.desc("revenue"), "category"],
        top_n,
    )
    return top_categories.select(
        *group_columns, "position", "category", "revenue", "people", "share_pct"
    )
