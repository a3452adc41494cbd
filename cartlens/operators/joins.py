"""Joins between the source tables.

No broadcast hints are used, since every table except the translations grows with the business.
Spark broadcasts a side if it turns out to be small, and otherwise shuffles and splits partitions
skewed by hot seller, product and order keys.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import to_money
from cartlens.operators.features import with_line_features
from cartlens.operators.rfm import CHURNED
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.schemas import CATEGORY, ENGLISH_CATEGORY, CUSTOMER_UNIQUE_ID

UNTRANSLATED = "Unknown"


def _joined_column_names(*tables: DataFrame) -> list[str]:
    """Return the tables' column names in order, keeping the first occurrence of each join key."""
    return list(dict.fromkeys(column for table in tables for column in table.columns))


def translate_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Set both category columns to the English category name, keeping all products."""
    english_name = F.coalesce(ENGLISH_CATEGORY, F.lit(UNTRANSLATED))
    return (
        products.join(translations, CATEGORY, "left")
        .withColumns({CATEGORY: english_name, ENGLISH_CATEGORY: english_name})
        .select(_joined_column_names(products, translations))
    )


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate products and append a row with null product fields for each unused translation.

    A full outer join would give the same rows, but would shuffle all products on a few dozen
    heavily skewed keys.
    """
    unused = translations.join(
        products.select(CATEGORY).distinct(), CATEGORY, "left_anti"
    )
    return translate_products(products, translations).unionByName(
        unused.withColumn(CATEGORY, F.col(ENGLISH_CATEGORY)), allowMissingColumns=True
    )


def product_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build a lookup from ``product_id`` to English ``category``."""
    translated = translate_products(
        products.select("product_id", CATEGORY), translations
    )
    return translated.select("product_id", F.col(ENGLISH_CATEGORY).alias("category"))


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the English ``category``, keeping rows whose product is missing from the catalogue."""
    return df.join(categories, "product_id", "left").fillna({"category": UNTRANSLATED})


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join items to their orders."""
    return prepare_for_skew_join(orders, "order_id").join(items, "order_id")


def product_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to their products, regardless of order status."""
    return items.join(products, "product_id").select(
        _joined_column_names(items, products)
    )


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to their customer and address details."""
    return orders.join(customers, "customer_id")


def customer_lines(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join items to orders and customers. Customers are joined first, so items are shuffled once."""
    lines = order_lines(customer_orders(orders, customers), items)
    return lines.select(_joined_column_names(orders, items, customers))


def ensure_customer_identity(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the unique customer ID if ``df`` lacks it; null where ``customer_id`` has no match."""
    if CUSTOMER_UNIQUE_ID in df.columns:
        return df
    return df.join(
        customers.select("customer_id", CUSTOMER_UNIQUE_ID), "customer_id", "left"
    )


def attach_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join reviews by order, giving one row per line and review. Unreviewed lines are kept."""
    return lines.join(reviews, "order_id", "left")


class MasterInputs(NamedTuple):
    """Cleaned input tables for the master table, in output column order."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    reviews: DataFrame

    def order_side(self) -> DataFrame:
        return customer_orders(self.orders, self.customers)

    def item_side(self) -> DataFrame:
        return product_lines(self.items, self.products).join(self.sellers, "seller_id")


def build_master(inputs: MasterInputs) -> DataFrame:
    """Build the master table: one row per order item, payment and review, with line features.

    The joins fan out: an order with two payments has each item price twice.

    Lookups on other keys happen while rows are still narrow, and items are joined last, so the wide
    rows are never shuffled. Each join on ``order_id`` reads fresh shuffles, which lets Spark split
    orders skewed by many items, payments or reviews regardless of the session config.
    """
    order_payments = prepare_for_skew_join(inputs.order_side(), "order_id").join(
        inputs.payments, "order_id"
    )
    joined = order_lines(
        attach_reviews(
            prepare_for_skew_join(order_payments, "order_id"), inputs.reviews
        ),
        inputs.item_side(),
    )
    return with_line_features(joined.select(_joined_column_names(*inputs)))


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate :func:`order_lines` per order: order columns, ``lines`` count and total ``price``.

    Both sides are pre-aggregated by order before the shuffle, so the join key cannot be skewed.
    """
    first_values = [
        F.first(column).alias(column)
        for column in orders.columns
        if column != "order_id"
    ]
    unique_orders = orders.groupBy("order_id").agg(
        *first_values, F.count("*").alias("count")
    )
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price")
    )
    return _scale_totals_by_count(unique_orders.join(item_totals, "order_id"))


def master_totals(inputs: MasterInputs) -> DataFrame:
    """Compute :func:`order_totals` for :func:`build_master`, scaling by counts to avoid fan-out."""
    totals = order_totals(inputs.order_side(), inputs.item_side())
    scaled_totals = _scale_totals_by_count(
        totals.join(inputs.payments.groupBy("order_id").count(), "order_id")
    )
    return _scale_totals_by_count(
        attach_reviews(scaled_totals, inputs.reviews.groupBy("order_id").count())
    )


def _scale_totals_by_count(totals: DataFrame) -> DataFrame:
    """Multiply each order's ``lines`` and ``price`` by ``count``, treating a null count as 1."""
    multiplier = F.coalesce("count", F.lit(1))
    scaled_columns = {
        "lines": F.col("lines") * multiplier,
        "price": to_money(F.col("price") * multiplier),
    }
    return totals.withColumns(scaled_columns).drop("count")


def attach_churn_label(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``churn``: 1 for churned customers, 0 for other segments, null if there is no segment."""
    churn = (F.col("segment") == CHURNED).cast("int").alias("churn")
    return df.join(
        segments.select(CUSTOMER_UNIQUE_ID, churn), CUSTOMER_UNIQUE_ID, "left"
    ).select(*df.columns, "churn")


def full_outer_join_on_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join tables that each have one row per ``key``."""
    return reduce(lambda acc, table: acc.join(table, key, "full"), tables)
