"""Test reports on small inputs against manually calculated results."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cartlens.ml.drift import predictor_drift
from cartlens.ml.preparation import PREDICTORS
from cartlens.operators.customers import cohort_retention, segment_migration
from cartlens.operators.logistics import seller_scorecard
from cartlens.schemas import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tests.support import assert_rows_equal, table


def make_datetime(month, day):
    return datetime(2024, month, day)


def test_seller_scorecard(spark):
    orders = [
        ("o1", "c1", make_datetime(1, 5)),
        ("o2", "c2", make_datetime(1, 3)),
        ("o3", "c3", None),
    ]
    items = [
        ("o1", "a", 10),
        ("o1", "a", 20),
        ("o2", "a", 30),
        ("o3", "a", 100),
        ("o2", "b", 160),
    ]
    items += [("o3", "c", 1), ("no order", "c", 900)]
    scorecard_df = seller_scorecard(
        table(
            spark,
            "order_id string, customer_id string, order_delivered_carrier_date timestamp_ntz",
            *orders,
        ),
        table(
            spark,
            "order_id string, seller_id string, price decimal(18,2), shipping_limit_date timestamp_ntz",
            *((*item, make_datetime(1, 3)) for item in items),
        ),
        table(
            spark,
            f"customer_id string, {CUSTOMER_UNIQUE_ID} string",
            ("c1", "p"),
            ("c2", "p"),
        ),
        table(
            spark,
            "order_id string, review_score int",
            ("o1", 1),
            ("o1", 2),
            ("o2", 5),
            ("o3", None),
        ),
    )
    assert_rows_equal(
        scorecard_df,
        [
            ("a", 4, 3, 1, 160, 25.0, 2, (1.5 + 5) / 2, 1),
            ("b", 1, 1, 1, 160, 160.0, 0, 5.0, 1),
            ("c", 1, 1, 0, 1, 1.0, 0, None, 3),
        ],
    )


def test_cohort_retention(spark):
    orders = [
        ("a", make_datetime(1, 31)),
        ("a", make_datetime(2, 1)),
        ("a", make_datetime(2, 9)),
        ("b", make_datetime(1, 1)),
        ("b", make_datetime(4, 1)),
    ]
    orders += [("c", make_datetime(2, 5)), ("c", None), ("d", None)]
    assert_rows_equal(
        cohort_retention(
            table(
                spark,
                f"{CUSTOMER_UNIQUE_ID} string, {PURCHASED_AT} timestamp_ntz",
                *orders,
            )
        ),
        [
            ("2024-01", 0, 2, 2, 2, 100.0),
            ("2024-01", 1, 2, 1, 2, 50.0),
            ("2024-01", 3, 1, 1, 2, 50.0),
            ("2024-02", 0, 1, 1, 1, 100.0),
        ],
    )


def test_segment_migration(spark):
    # RFM scores at the 2 September cutoff: a=3, b=9, c=15. Current scores: a=15, b=5, c=10, d=6.
    totals = [
        ("a", make_datetime(1, 1), 1, 10),
        ("b", make_datetime(2, 1), 2, 20),
        ("c", make_datetime(9, 2), 3, 30),
    ]
    totals += [("d", make_datetime(9, 3), 1, 5), ("a", make_datetime(12, 1), 5, 90)]
    schema = f"{CUSTOMER_UNIQUE_ID} string, {PURCHASED_AT} timestamp_ntz, lines long, price decimal(18,2)"
    assert_rows_equal(
        segment_migration(table(spark, schema, *totals)),
        [
            ("Churned", "Premium", 1, 100.0),
            ("Regular", "Churned", 1, 100.0),
            ("Premium", "Regular", 1, 100.0),
            ("New", "Needs Attention", 1, 100.0),
        ],
    )


def test_predictor_drift(spark):
    baseline_rows = [
        (make_datetime(1, 1), 1, "SP"),
        (make_datetime(1, 1), 2, "SP"),
        (make_datetime(1, 1), 3, "SP"),
        (make_datetime(9, 2), 4, "RJ"),
    ]
    recent_rows = [
        (make_datetime(9, 3), 3, "SP"),
        (make_datetime(12, 1), 9, "sp"),
        (make_datetime(12, 1), None, None),
    ]
    schema = f"{PURCHASED_AT} timestamp_ntz, price decimal(18,2), customer_state string"
    lines_df = table(
        spark, schema, *baseline_rows, *recent_rows, (None, Decimal(7), "MG")
    )
    null_columns = {
        name: F.lit(None).cast("double")
        for name in PREDICTORS
        if name not in lines_df.columns
    }
    drift_df = predictor_drift(lines_df.withColumns(null_columns))
    assert_rows_equal(
        drift_df.filter(
            "feature IN ('price', 'customer_state', 'seller_state', 'review_score')"
        ),
        [
            ("price", 4, 2, 0, 1, 0.5, None),
            ("customer_state", 4, 2, 0, 1, (0.25 + 0.25 + 0.5) / 2, 1),
            ("seller_state", 0, 0, 4, 3, None, 0),
            ("review_score", 0, 0, 4, 3, None, None),
        ],
    )
