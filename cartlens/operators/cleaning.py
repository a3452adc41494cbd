"""Reusable cleaning steps and the cleaning pipeline for each source table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.times import parse_time
from cartlens.operators.outliers import Bounds, filter_iqr
from cartlens.operators.quantiles import double_literal, exact_medians
from cartlens.schemas import (
    CATEGORY,
    ITEM_KEY,
    ITEMS,
    ORDER_KEY,
    ORDERS,
    PAYMENT_KEY,
    REVIEWS,
    TIME_COLUMNS,
)

# Placeholders for missing review text and categories, and the sentinel for a missing payment type.
NO_TITLE = "No Title"
NO_COMMENT = "No Comment"
NO_MESSAGE = "No Message"
NO_CATEGORY = "unknown"
UNDEFINED_PAYMENT_TYPE = "not_defined"

PRODUCT_LISTING_METRICS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
PRODUCT_MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse strings as timestamps. Invalid values become null, or fail the job if ``strict``."""

    def parse_column(column: str) -> Column:
        text = F.col(column)
        if not strict:
            return parse_time(text)
        error = F.raise_error(F.concat(F.lit(f"Unreadable time in {column}: "), text))
        return F.when(text.isNotNull(), F.coalesce(parse_time(text), error))

    return df.withColumns({column: parse_column(column) for column in columns})


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.dropna(subset=list(subset))


def fill_constant(df: DataFrame, values: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls with a constant per column. Empty and blank strings are left unchanged."""
    return df.fillna(dict(values))


def fill_numbers(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with a number per column, widening to double to avoid truncating fractions."""
    return df.withColumns(
        {
            column: F.coalesce(column, double_literal(value))
            for column, value in values.items()
        }
    )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's exact median. All-null columns stay null."""
    return fill_numbers(df, exact_medians(df, columns))


def drop_duplicate_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal.

    Pass ``key`` when rows sharing it are known to be exact duplicates. Streaming queries then keep
    only the key in state. Batch queries group by the key and all string columns, since aggregating
    strings would force a sort. Spark can hash-aggregate the other columns, or prune them if unused.
    """
    if not key:
        return df.distinct()
    string_columns = (
        []
        if df.isStreaming
        else [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return df.dropDuplicates(list(dict.fromkeys([*key, *string_columns])))


def _is_zero_payment() -> Column:
    return F.col("payment_value").eqNullSafe(0)


def _is_undefined_payment() -> Column:
    return F.col("payment_type").eqNullSafe(UNDEFINED_PAYMENT_TYPE)


def drop_undefined_payments(payments: DataFrame) -> DataFrame:
    """Drop payments that have both an undefined type and a zero value."""
    return payments.filter(~(_is_zero_payment() & _is_undefined_payment()))


def suspect_payments(payments: DataFrame) -> DataFrame:
    """Return zero-value or undefined-type payments, flagging those that are both as ``unusable``."""
    is_zero = _is_zero_payment()
    is_undefined = _is_undefined_payment()
    return payments.filter(is_zero | is_undefined).withColumns(
        {
            "is_zero": is_zero,
            "is_undefined": is_undefined,
            "unusable": is_zero & is_undefined,
        }
    )


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; ``None`` matches nulls."""
    return df.filter(F.col(column).eqNullSafe(value))


def approved_orders(orders: DataFrame) -> DataFrame:
    """Parse all timestamps and keep orders with a valid approval time. Duplicates are retained."""
    return drop_null_rows(
        parse_timestamps(orders, TIME_COLUMNS[ORDERS]), ["order_approved_at"]
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated approved orders."""
    return drop_duplicate_rows(approved_orders(orders), ORDER_KEY)


def filter_items_by_price(items: DataFrame, price_bounds: Bounds) -> DataFrame:
    """Drop price outliers and parse the shipping deadline. Duplicates are retained."""
    return parse_timestamps(
        items.filter(price_bounds.keeps("price")), TIME_COLUMNS[ITEMS]
    )


def clean_order_items(items: DataFrame, price_bounds: Bounds) -> DataFrame:
    """Drop price outliers and deduplicate order items."""
    return drop_duplicate_rows(filter_items_by_price(items, price_bounds), ITEM_KEY)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop outlier, unusable and duplicate payments. IQR bounds are computed on all input rows."""
    valid_payments = drop_undefined_payments(filter_iqr(payments, "payment_value"))
    return drop_duplicate_rows(valid_payments, PAYMENT_KEY)


def fill_review_text(reviews: DataFrame, default_message: str) -> DataFrame:
    """Fill missing review titles and messages with placeholders."""
    return fill_constant(
        reviews,
        {"review_comment_title": NO_TITLE, "review_comment_message": default_message},
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Fill missing review text and parse both timestamps, keeping all rows."""
    return parse_timestamps(
        fill_review_text(reviews, NO_MESSAGE), TIME_COLUMNS[REVIEWS]
    )


def filter_products_with_measurements(products: DataFrame) -> DataFrame:
    """Keep products with known weight and dimensions, filling null categories with a placeholder."""
    return fill_constant(
        drop_null_rows(products, PRODUCT_MEASUREMENTS), {CATEGORY: NO_CATEGORY}
    )


def impute_products(products: DataFrame) -> DataFrame:
    """Keep products with complete measurements and impute missing listing metrics with medians."""
    return fill_median(
        filter_products_with_measurements(products), PRODUCT_LISTING_METRICS
    )
