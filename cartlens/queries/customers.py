"""Customer segments, recommendations and purchase behaviour."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartlens.ml import clusters, suggestions
from cartlens.operators import customers, joins, rfm
from cartlens.operators.cleaning import filter_equals
from cartlens.plans import charts
from cartlens.plans.publishing import RFM_TABLE, Outputs
from cartlens.plans.study import RECOMMENDATIONS_EXTRACT
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.runtime import checkpoint, run_concurrently, union_labelled
from cartlens.schemas import ENGLISH_CATEGORY, ITEMS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from cartlens.sources.csv import export_csv
from cartlens.sources.parquet import compact_checkpoint

logger = logging.getLogger(__name__)


def rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and segment every customer in the master table, and write the RFM table."""
    segments = RefreshTables.from_parquet(spark, data_dir).segments
    return Outputs.at(spark, output_dir).store(segments, RFM_TABLE)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, share, spend and churn risk."""
    return customers.segment_summary(
        RefreshTables.from_parquet(spark, data_dir).segments
    )


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's customer count per segment and the overall mean churn probability."""
    return customers.churn_summary(
        StudyTables.from_parquet(spark, data_dir).recommendations
    )


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's churned customers and their scores, for a win-back campaign."""
    return filter_equals(
        StudyTables.from_parquet(spark, data_dir).recommendations,
        "segment",
        rfm.CHURNED,
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved orders per unique customer."""
    orders = RefreshTables.from_parquet(spark, data_dir).customer_orders
    return customers.orders_per_customer(orders, CUSTOMER_UNIQUE_ID)


def customer_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment customers from their order lines, assign marketing actions, and export to CSV."""
    recommendations = StudyTables.from_parquet(spark, data_dir).recommendations
    export_csv(
        recommendations, Outputs.at(spark, output_dir).extract(RECOMMENDATIONS_EXTRACT)
    )
    return recommendations


def personal_product_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five new product suggestions per customer, and return the holdout evaluation results.

    The evaluation holds out each customer's last product. Its hit rate is written with a best-seller baseline.
    """
    refresh = RefreshTables.from_parquet(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    purchases = suggestions.owned_products(
        joins.order_lines(refresh.customer_orders, refresh.exports[ITEMS])
    )
    id_mapping = suggestions.NumberedIds.of(purchases)
    holdout, baseline_rate, _ = run_concurrently(
        spark,
        lambda: compact_checkpoint(suggestions.held_out_suggestions(id_mapping.owned)),
        lambda: checkpoint(
            suggestions.hit_rate(
                suggestions.held_out_suggestions(id_mapping.owned, personalised=False)
            )
        ),
        lambda: outputs.store(
            id_mapping.named(suggestions.suggest_products(id_mapping.owned)),
            "product_suggestions",
        ),
    )
    hit_rates = union_labelled(
        {"personalised": suggestions.hit_rate(holdout), "best sellers": baseline_rate},
        "method",
    )
    logger.info(
        "Hit rates: %s", outputs.store(hit_rates, "suggestion_hit_rates").collect()
    )
    return id_mapping.named(holdout)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quantiles, for very large customer bases."""
    return rfm.approx_rfm_segments(
        StudyTables.from_parquet(spark, data_dir).customer_order_totals, "lines"
    )


def rfm_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published segments with those based on distinct orders and spend without join fan-out."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    fanout_totals = refresh.master_totals
    order_totals = refresh.customer_order_totals
    corrected, published = run_concurrently(
        spark,
        lambda: rfm.rfm_segments(order_totals, "orders"),
        lambda: rfm.rfm_segments(fanout_totals, "lines"),
    )
    return customers.compare_segments(corrected, published)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between segments over the last 90 days of data."""
    return customers.segment_migration(
        RefreshTables.from_parquet(spark, data_dir).master_totals
    )


def segment_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling categories per segment and state, for regional campaigns."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    lines = checkpoint(
        refresh.master_with(
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            "price",
            "customer_state",
            ENGLISH_CATEGORY,
        )
    )
    return customers.segment_top_categories(lines, rfm.rfm_segments(lines))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four k-means clusters, to compare with the four rule-based segments."""
    return clusters.rfm_clusters(
        StudyTables.from_parquet(spark, data_dir).recommendations
    )


def order_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-bin order frequency histograms, by per-order customer ID and by unique customer ID."""
    return charts.order_frequency(StudyTables.from_parquet(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position in its customer's purchase history."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    return customers.order_history(refresh.orders, refresh.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(
        RefreshTables.from_parquet(spark, data_dir).customer_orders
    )
