"""Data profiling and data quality audits for the raw exports."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import audits, cleaning, outliers, profiling
from cartlens.operators.joins import with_category
from cartlens.plans import charts
from cartlens.plans.publishing import Outputs
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.plans.validation import validate_times
from cartlens.runtime import map_concurrently, union_all, union_labelled
from cartlens.schemas import (
    CATEGORY,
    CUSTOMERS,
    ITEM_KEY,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    STUDY_INPUTS,
    TRANSLATIONS,
)
from cartlens.sources.parquet import ParquetExports

_ALL_TEXT_TABLES = (ORDERS, TRANSLATIONS)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile: Callable[[DataFrame], DataFrame],
    tables: Iterable[str] = STUDY_INPUTS,
) -> DataFrame:
    exports = ParquetExports(spark, data_dir)
    profiles = map_concurrently(spark, lambda table: profile(exports[table]), tables)
    return union_labelled(profiles, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of all nine exports and each column's type, non-null count and null count."""
    return _profile_tables(spark, data_dir, profiling.column_info)


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    tables = [table for table in STUDY_INPUTS if table not in _ALL_TEXT_TABLES]
    return _profile_tables(spark, data_dir, profiling.describe_numeric, tables)


def describe_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each column in the string-only exports."""
    return _profile_tables(
        spark, data_dir, profiling.describe_strings, _ALL_TEXT_TABLES
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each export."""
    return _profile_tables(spark, data_dir, profiling.duplicate_count)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order statuses and review titles that cleaning has to handle."""
    exports = ParquetExports(spark, data_dir)
    statuses = profiling.distinct_values(exports[ORDERS], ["order_status"])
    return statuses.unionByName(
        profiling.distinct_values(exports[REVIEWS], ["review_comment_title"])
    )


def preview_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten order items by key, regardless of storage order."""
    return profiling.preview(ParquetExports(spark, data_dir)[ITEMS], ITEM_KEY, rows=10)


def suspect_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-value and undefined payments, flagging those that cleaning drops."""
    return cleaning.suspect_payments(ParquetExports(spark, data_dir)[PAYMENTS])


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between price, freight and item position, excluding price outliers."""
    return charts.correlations(StudyTables.from_parquet(spark, data_dir))


def validate_timestamps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate all eight timestamp columns and quarantine rows with unparseable values."""
    quarantine = Outputs.at(spark, output_dir).quarantine("unreadable_times")
    return validate_times(ParquetExports(spark, data_dir), quarantine, strict)


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact price and payment outlier bounds used in cleaning and the rows they remove."""
    exports = ParquetExports(spark, data_dir)
    measures = {
        "price": (exports[ITEMS], "price"),
        "payment_value": (exports[PAYMENTS], "payment_value"),
        "defined_payment_value": (
            cleaning.drop_undefined_payments(exports[PAYMENTS]),
            "payment_value",
        ),
    }
    reports = map_concurrently(
        spark, lambda name: outliers.bounds_report(*measures[name]), measures
    )
    return union_labelled(reports, "measure")


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price and payment outlier bounds from approximate quartiles."""
    exports = ParquetExports(spark, data_dir)
    tables = {"price": exports[ITEMS], "payment_value": exports[PAYMENTS]}
    reports = map_concurrently(
        spark,
        lambda column: outliers.approx_bounds_report(tables[column], column),
        tables,
    )
    return union_labelled(reports, "measure")


def category_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impact of global and per-category price bounds on each category."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    items = with_category(refresh.exports[ITEMS], refresh.categories)
    return outliers.outlier_impact(items, "category", refresh.price_bounds)


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price outlier filter until it converges, for comparison with a single pass."""
    return outliers.iterative_trim_report(
        ParquetExports(spark, data_dir)[ITEMS], "price"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export retained after cleaning in the refresh and study pipelines."""
    exports = ParquetExports(spark, data_dir)
    variants = {
        "refresh": RefreshTables(spark, exports),
        "study": StudyTables(spark, exports),
    }
    counts = map_concurrently(
        spark,
        lambda name: audits.row_survival(exports, variants[name].cleaned_exports()),
        variants,
    )
    return union_labelled(counts, "variant")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each master table join would drop or fan out."""
    exports = ParquetExports(spark, data_dir)
    order_audits = [
        audits.audit_link(exports, ORDERS, child_table, "order_id", both_ways=True)
        for child_table in (ITEMS, PAYMENTS, REVIEWS)
    ]
    lookup_audits = [
        audits.audit_link(exports, ORDERS, CUSTOMERS, "customer_id"),
        audits.audit_link(exports, ITEMS, PRODUCTS, "product_id"),
        audits.audit_link(exports, ITEMS, SELLERS, "seller_id"),
        audits.audit_link(exports, PRODUCTS, TRANSLATIONS, CATEGORY),
    ]
    return union_all([*order_audits, *lookup_audits])


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much multiple payments or reviews per order inflate master table revenue."""
    return audits.fanout_audit(RefreshTables.from_parquet(spark, data_dir).master)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each order."""
    exports = ParquetExports(spark, data_dir)
    return audits.reconcile_payments(exports[ITEMS], exports[PAYMENTS])
