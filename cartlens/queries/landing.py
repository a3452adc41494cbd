"""Validate and ingest CSV landing files, and merge them into persisted tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.landing import ORDER_FILES, REVIEW_FILES, infer_schemas
from cartlens.plans.ingest import ingest_files, update_ledger
from cartlens.plans.order_updates import MonthlyRevenue, OrderTable
from cartlens.plans.publishing import Outputs
from cartlens.plans.tables import RefreshTables
from cartlens.runtime import run_concurrently
from cartlens.schemas import LANDING_FILES, ORDERS
from cartlens.sources.parquet import ParquetExports


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetExports(spark, data_dir)[LANDING_FILES]


def landing_file_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landing file's name and header, and record the result in the ledger."""
    return update_ledger(_files(spark, data_dir), Outputs.at(spark, output_dir))


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order landing files into a typed table, quarantining invalid records."""
    return ingest_files(
        _files(spark, data_dir), ORDER_FILES, Outputs.at(spark, output_dir)
    )


def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest review landing files with their text intact, quarantining invalid records."""
    records = ingest_files(
        _files(spark, data_dir), REVIEW_FILES, Outputs.at(spark, output_dir)
    )
    return records.drop("written_at")


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for landing files, showing schema drift between files of the same kind."""
    return infer_schemas(_files(spark, data_dir))


def _apply_order_updates(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> OrderTable:
    exports = ParquetExports(spark, data_dir)
    order_table = OrderTable(spark, outputs)
    order_table.load_export(exports[ORDERS])
    order_table.merge_new_files(exports[LANDING_FILES])
    return order_table


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order landing files into the order table, and return that table.

    If ``output_dir`` is set, also write a plain Parquet copy, ``current_orders``, for downstream tools.
    """
    outputs = Outputs.at(spark, output_dir)
    orders = _apply_order_updates(spark, data_dir, outputs).read()
    return outputs.store(orders, "current_orders") if output_dir else orders


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate monthly revenue from the landing files, flagging the months that changed."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    monthly_revenue = MonthlyRevenue(spark, outputs)
    order_table, _ = run_concurrently(
        spark,
        lambda: _apply_order_updates(spark, data_dir, outputs),
        lambda: monthly_revenue.publish(refresh.orders, refresh.items),
    )
    monthly_revenue.restate(order_table.changes(), refresh.items)
    return monthly_revenue.read()
