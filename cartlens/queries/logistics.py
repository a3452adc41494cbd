"""Delivery, seller and geography queries."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import geography, logistics
from cartlens.plans.tables import RefreshTables
from cartlens.runtime import run_concurrently
from cartlens.schemas import GEOLOCATION, REVIEWS
from cartlens.sources.parquet import ParquetExports


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery success, speed and lateness metrics per customer state."""
    return logistics.delivery_by_state(
        RefreshTables.from_parquet(spark, data_dir).customer_orders
    )


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score and comment metrics by delivery delay, including undelivered orders."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    return logistics.review_score_by_lateness(refresh.orders, refresh.exports[REVIEWS])


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's revenue, customer reach, typical price, missed deadlines and review score."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    return logistics.seller_scorecard(
        refresh.orders, refresh.items, refresh.customers, refresh.exports[REVIEWS]
    )


def zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair and place name per zip code prefix."""
    return geography.zip_centres(ParquetExports(spark, data_dir)[GEOLOCATION])


def _zip_positions(refresh: RefreshTables) -> DataFrame:
    return geography.zip_positions(geography.valid_points(refresh.exports[GEOLOCATION]))


def zip_revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, customer count and coordinates per zip code prefix."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    orders, zip_coords = run_concurrently(
        spark, lambda: refresh.customer_order_totals, lambda: _zip_positions(refresh)
    )
    return geography.zip_revenue_map(orders, zip_coords)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost and delivery time by seller-to-customer distance."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    items, zip_coords = run_concurrently(
        spark, lambda: refresh.items, lambda: _zip_positions(refresh)
    )
    return geography.freight_by_distance(
        refresh.customer_orders, items, refresh.sellers, zip_coords
    )
