from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from cartlens.operators.cleaning import clean_orders
from cartlens.plans.order_updates import MonthlyRevenue, OrderTable
from cartlens.queries import landing
from cartlens.queries.sql import load_statement
from cartlens.schemas import LANDING_FILES, ORDERS, SCHEMAS
from cartlens.sources.parquet import ParquetExports
from tests import landing_by_hand as by_hand
from tests.support import assert_rows_equal, connect, make_export_df, table


def test_upsert_keeps_latest_state_per_order(spark, exports_dir):
    assert_rows_equal(
        landing.upsert_orders(spark, exports_dir),
        by_hand.expected_upserted_orders(exports_dir),
    )


def test_upsert_is_idempotent_and_writes_parquet_snapshot(spark, awkward_dir, outputs):
    for _ in range(2):
        landing.upsert_orders(spark, awkward_dir, outputs.root)
        assert len(list(Path(outputs.table("orders/commits")).glob("*.json"))) == 2
    assert_rows_equal(
        spark.read.parquet(outputs.table("current_orders")),
        by_hand.expected_upserted_orders(awkward_dir),
    )


def test_upsert_handles_out_of_order_and_redelivered_files(spark, awkward_dir, outputs):
    exports = ParquetExports(spark, awkward_dir)
    orders = OrderTable(spark, outputs)
    files_df = exports[LANDING_FILES]
    is_newer = F.day("written_at") > 2
    orders.merge_files(files_df.filter(is_newer), "newer")
    orders.load_export(exports[ORDERS])
    orders.merge_files(files_df.filter(~is_newer), "older")
    orders.merge_files(files_df.filter(~is_newer), "older again")
    assert_rows_equal(orders.read(), by_hand.expected_upserted_orders(awkward_dir))


def test_restated_months_match_full_recomputation(spark, exports_dir):
    connection = connect(exports_dir)
    items = connection.sql(
        f"SELECT order_id, price FROM ({load_statement('clean_order_items')})"
    ).fetchall()
    snapshots = [
        connection.sql(load_statement("clean_orders")).fetchall(),
        by_hand.expected_upserted_orders(exports_dir),
    ]
    monthly_totals = defaultdict(lambda: [0, 0, 0, 0])
    for snapshot_index, rows in enumerate(snapshots):
        orders = {row[0]: row for row in rows if row[3] and row[4]}
        for order_id, price in items:
            if order := orders.get(order_id):
                monthly_totals[f"{order[3]:%Y-%m}"][snapshot_index] += price
                monthly_totals[f"{order[3]:%Y-%m}"][2 + snapshot_index] += price * (
                    order[2] == "delivered"
                )
    expected = [
        (month, *totals, totals[0::2] != totals[1::2])
        for month, totals in monthly_totals.items()
    ]
    assert_rows_equal(landing.restate_monthly_revenue(spark, exports_dir), expected)


def test_only_affected_month_partitions_are_rewritten(spark, outputs):
    def make_order(order_id, month):
        return [
            order_id,
            "c",
            "shipped",
            f"2024-{month}-01 00:00:00",
            "2024-01-01 00:00:00",
        ]

    def move_order_a_and_restate(month, day):
        text = f"{','.join(columns)}\n{','.join(make_order('a', month))},,,"
        file_metadata = {
            "file_name": f"orders_{day}.csv",
            "written_at": datetime(2024, 9, day),
        }
        orders.merge_files(
            make_export_df(spark, LANDING_FILES, file_metadata | {"file_text": text}),
            str(day),
        )
        return revenue.restate(orders.changes(), items_df)

    def list_february_files():
        return sorted(
            Path(outputs.table("monthly_revenue/year_month=2024-02")).iterdir()
        )

    columns = SCHEMAS[ORDERS].names
    raw_df = make_export_df(
        spark,
        ORDERS,
        dict(zip(columns, make_order("a", "01"))),
        dict(zip(columns, make_order("b", "02"))),
    )
    items_df = table(
        spark,
        "order_id string, price decimal(18,2)",
        ("a", Decimal(5)),
        ("b", Decimal(7)),
    )
    orders = OrderTable(spark, outputs)
    revenue = MonthlyRevenue(spark, outputs)
    orders.load_export(raw_df)
    revenue.publish(clean_orders(raw_df), items_df)
    original_files = list_february_files()

    assert move_order_a_and_restate("03", day=1) == 2
    assert move_order_a_and_restate("04", day=2) == 2
    assert revenue.restate(orders.changes(), items_df) == 0
    assert list_february_files() == original_files
    assert_rows_equal(
        revenue.read().select(
            "year_month", "revenue_before", "revenue_after", "restated"
        ),
        [("2024-01", 5, 0, True), ("2024-02", 7, 7, False), ("2024-04", 0, 5, True)],
    )
