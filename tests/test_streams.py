"""Streaming tests. Each stream restarts from its checkpoint between file deliveries and replays a batch."""

import os
import time
from pathlib import Path
from threading import Event

import pytest

from cartlens import cli
from cartlens.plans.tables import RefreshTables
from cartlens.queries.sql import expand_placeholders, load_statement
from cartlens.schemas import (
    ITEMS,
    LANDING_FILES,
    ORDERS,
    PAYMENTS,
    REFRESH_INPUTS,
    REVIEWS,
)
from cartlens.streaming.by_order import RowsByOrder
from cartlens.streaming.order_status import OrderStatus
from cartlens.streaming.payments import OrderPayments
from cartlens.streaming.running import (
    read_export_stream,
    run_until_stopped,
    start_stream,
)
from cartlens.streaming.totals import DailyOrders, RegionalRevenue
from tests import landing_by_hand as by_hand
from tests.awkward import generate_edge_case_exports, write_rows
from tests.support import assert_matches_sql, assert_rows_equal, column

EXPORTS = generate_edge_case_exports()


def delete_last_commit(outputs):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(outputs.root).glob("stream_state/*/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture
def deliver(spark, tmp_path, outputs):
    """Return a function that runs a streaming job on an empty file delivery, then three overlapping ones.

    Each delivery's file modification times are 90 days earlier than those of the previous delivery.
    """

    def run_job(job, *table_names):
        for index, row_slice in enumerate(
            [slice(0), slice(1, None, 2), slice(0, None, 3), slice(0, None, 2)]
        ):
            for name in table_names:
                path = tmp_path / name / f"{index}.parquet"
                write_rows(name, EXPORTS[name][row_slice], path)
                os.utime(path, (time.time() - index * 90 * 86_400,) * 2)
            run_until_stopped(
                job.start(
                    *(
                        read_export_stream(spark, str(tmp_path / n), n)
                        for n in table_names
                    )
                )
            )
            if index == 1:
                delete_last_commit(outputs)
        return job.read()

    return run_job


def test_daily_orders(spark, awkward_dir, outputs, deliver):
    job = DailyOrders(spark, outputs)
    assert_matches_sql(
        deliver(job, ORDERS), awkward_dir, load_statement("daily_orders")
    )
    null_timestamp_sql = "SELECT DISTINCT order_id FROM ${parsed_orders} WHERE order_purchase_timestamp IS NULL"
    assert_matches_sql(
        job.quarantined().select("order_id"),
        awkward_dir,
        expand_placeholders(null_timestamp_sql),
    )


def test_regional_revenue(spark, awkward_dir, outputs, deliver):
    static_tables = RefreshTables.from_parquet(spark, awkward_dir)
    job = RegionalRevenue(
        static_tables.customer_orders, static_tables.price_bounds, outputs
    )
    assert_matches_sql(
        deliver(job, ITEMS), awkward_dir, load_statement("regional_revenue")
    )
    outliers_sql = "SELECT DISTINCT * FROM order_items ANTI JOIN ${clean_order_items} USING (order_id, order_item_id)"
    assert_matches_sql(
        job.quarantined(), awkward_dir, expand_placeholders(outliers_sql)
    )


def test_order_status(spark, awkward_dir, outputs, deliver):
    assert_rows_equal(
        deliver(OrderStatus(spark, outputs), LANDING_FILES),
        by_hand.expected_current_statuses(awkward_dir),
    )


def test_order_payments(spark, awkward_dir, outputs, deliver):
    matched_df = deliver(OrderPayments(spark, outputs), ORDERS, PAYMENTS)
    assert_matches_sql(matched_df, awkward_dir, load_statement("matched_payments"))


def test_order_batch_writes_one_file_per_partition(spark, tmp_path, outputs):
    orders_df = spark.range(2_000).selectExpr(
        "string(id) AS order_id",
        "string(id) AS customer_id",
        "'2024-01-01 00:00:00' AS order_approved_at",
    )
    orders_df.write.parquet(str(tmp_path / ORDERS))
    write_rows(PAYMENTS, [], tmp_path / PAYMENTS / "none.parquet")
    streams = (
        read_export_stream(spark, str(tmp_path / name), name)
        for name in (ORDERS, PAYMENTS)
    )
    run_until_stopped(OrderPayments(spark, outputs).start(*streams))
    partition_dirs = [
        path.parent for path in Path(outputs.root).glob("**/known_orders/**/*.parquet")
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_stream_does_one_state_store_lookup_per_new_key(spark, tmp_path):
    input_dir = str(tmp_path / ITEMS)
    spark.range(2_000).selectExpr(
        "string(id) AS order_id", "1 AS order_item_id"
    ).write.parquet(input_dir)
    writer = (
        read_export_stream(spark, input_dir, ITEMS)
        .dropDuplicates(["order_id"])
        .writeStream.format("noop")
    )
    run_until_stopped(
        query := start_stream(spark, writer, str(tmp_path / "state"), None)
    )
    [state_operator] = query.recentProgress[0].stateOperators
    assert (
        state_operator.numRowsUpdated
        == state_operator.customMetrics["rocksdbGetCount"]
        == 2_000
    )


def test_small_batch_lookup_prunes_most_stored_orders(spark):
    orders_df = spark.range(4_000).selectExpr("string(id) AS order_id")
    candidate_ids = column(
        RowsByOrder.holding(orders_df).near(orders_df.filter("order_id = '7'")),
        "order_id",
    )
    assert "7" in candidate_ids and len(candidate_ids) < 400


def test_polling_stream_stops_on_request_and_resumes(
    spark, awkward_dir, tmp_path, outputs
):
    write_rows(ORDERS, EXPORTS[ORDERS], tmp_path / ORDERS / "all.parquet")
    job = DailyOrders(spark, outputs)
    stop_event = Event()
    query = job.start(
        read_export_stream(spark, str(tmp_path / ORDERS), ORDERS), interval="1 second"
    )
    stop_event.set()
    run_until_stopped(query, stop_event)
    assert not query.isActive

    cli.main(
        ["stream", "daily-orders", "--input", str(tmp_path), "--output", outputs.root]
    )
    assert_matches_sql(job.read(), awkward_dir, load_statement("daily_orders"))
