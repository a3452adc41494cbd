"""Cleaned exports and the denormalized tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import joins
from cartlens.operators.cleaning import drop_duplicate_rows
from cartlens.plans.publishing import MASTER_TABLE, Outputs
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.plans.validation import report_unreadable_times
from cartlens.schemas import GEOLOCATION, ORDERS, PRODUCTS, TRANSLATIONS
from cartlens.sources.parquet import ParquetExports


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per approved order with parsed timestamps, and log parse failure counts."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    report_unreadable_times(refresh.exports, [ORDERS])
    return refresh.orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order items, excluding price outliers."""
    return RefreshTables.from_parquet(spark, data_dir).items


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments, excluding outliers and zero-value payments of undefined type."""
    return RefreshTables.from_parquet(spark, data_dir).payments


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews, with placeholders for missing text and both timestamps parsed."""
    return StudyTables.from_parquet(spark, data_dir).reviews


def impute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have measurements, with missing values imputed for the models."""
    return StudyTables.from_parquet(spark, data_dir).products


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category, plus any unmatched translations."""
    exports = ParquetExports(spark, data_dir)
    return joins.translate_categories(exports[PRODUCTS], exports[TRANSLATIONS])


def dedupe_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geolocation export, which contains many duplicate rows."""
    return drop_duplicate_rows(ParquetExports(spark, data_dir)[GEOLOCATION])


def build_master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the refresh master table, which feeds the report and the dashboard."""
    master = RefreshTables.from_parquet(spark, data_dir).master
    return Outputs.at(spark, output_dir).store(master, MASTER_TABLE)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's items joined to approved orders, used for revenue trends."""
    return StudyTables.from_parquet(spark, data_dir).order_lines


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's items with their English category, used for category rankings."""
    return StudyTables.from_parquet(spark, data_dir).product_lines


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's base join of items, orders and customers, without payment or review fan-out."""
    return StudyTables.from_parquet(spark, data_dir).customer_lines


def study_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's master table, with each customer's churn label."""
    return StudyTables.from_parquet(spark, data_dir).master
