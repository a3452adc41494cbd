import random
from collections import Counter, defaultdict

import pytest
from cartlens.queries.customers import personal_product_suggestions
from cartlens.queries.sql import expand_placeholders
from cartlens.schemas import CUSTOMER_UNIQUE_ID
from tests.support import assert_rows_equal, connect, data_dir, table

PURCHASES_SQL = f"""
SELECT {CUSTOMER_UNIQUE_ID}, product_id
FROM order_items JOIN ${{clean_orders}} USING (order_id) JOIN order_customers USING (customer_id)
ORDER BY order_purchase_timestamp NULLS FIRST, order_id, order_item_id
"""


def reference_holdout_split(input_dir):
    """Return the training products and the held-out product, each keyed by customer."""
    purchases = defaultdict(list)
    for customer, product in (
        connect(input_dir).sql(expand_placeholders(PURCHASES_SQL)).fetchall()
    ):
        purchases[customer].append(product)
    held_out = {
        customer: products[-1] if len(set(products)) > 1 else None
        for customer, products in purchases.items()
    }
    return {
        customer: set(products) - {held_out[customer]}
        for customer, products in purchases.items()
    }, held_out


def validated_suggestion_lists(rows, purchases):
    """Return each customer's suggestions in rank order.

    Assert that each customer gets five distinct products they have not purchased, or all if fewer remain.
    """
    suggestions = defaultdict(list)
    catalog = set().union(*purchases.values())
    for customer, rank, product, *_ in sorted(rows, key=lambda row: row[:2]):
        suggestions[customer].append(product)
        assert (
            rank == len(suggestions[customer])
            and product in catalog
            and product not in purchases[customer]
        )
    for customer, products in purchases.items():
        assert (
            len(set(suggestions[customer]))
            == len(suggestions[customer])
            == min(5, len(catalog) - len(products))
        )
    return suggestions


def test_empty_exports_produce_no_suggestions(spark, empty_dir):
    assert_rows_equal(personal_product_suggestions(spark, empty_dir), [])


def test_suggestions_exclude_purchased_products_and_beat_best_seller_baseline(
    spark, outputs
):
    input_dir = data_dir("sf0.1")
    train_purchases, held_out = reference_holdout_split(input_dir)
    eval_rows = personal_product_suggestions(spark, input_dir, outputs.root).collect()
    assert all(row.held_out_product_id == held_out[row[0]] for row in eval_rows)
    hits = sum(
        held_out[customer] in suggested
        for customer, suggested in validated_suggestion_lists(
            eval_rows, train_purchases
        ).items()
    )

    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        held_out[customer]
        in [
            product
            for product in best_sellers[: len(products) + 5]
            if product not in products
        ][:5]
        for customer, products in train_purchases.items()
    )
    assert hits >= 1.25 * baseline_hits
    hit_rates_df = spark.read.parquet(outputs.table("suggestion_hit_rates")).select(
        "method", "hits"
    )
    assert_rows_equal(
        hit_rates_df, [("personalised", hits), ("best sellers", baseline_hits)]
    )
    all_purchases = {
        customer: products | {held_out[customer]} - {None}
        for customer, products in train_purchases.items()
    }
    validated_suggestion_lists(
        spark.read.parquet(outputs.table("product_suggestions")).collect(),
        all_purchases,
    )
